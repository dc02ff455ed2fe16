"""The audit of a lake: sound after ingestion, and each fault shown on its record's day."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from quaystream.plans import audit, cycle, ingest
from quaystream.sources import lake as L
from quaystream.sources.tables import read_table


def totals(rows):
    names = ("received", "bronze", "silver", "events", "quarantined", "lost", "repeated", "missing_offsets")
    return {n: sum(r[n] for r in rows) for n in names}


def altered(spark, lake, scratch, name, change):
    """A copy of the lake whose table ``name`` holds what ``change`` makes of its rows."""
    copy = os.path.join(scratch, f"altered-{len(os.listdir(scratch))}")
    shutil.copytree(lake, copy, ignore=lambda folder, names: [name] if folder == lake else [])
    change(L.read_tier(spark, lake, name)).write.partitionBy("batch").parquet(os.path.join(copy, name))
    return copy


def test_audit_shows_what_was_done_to_a_lake(spark, odd_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(audit, "OFFSETS", 50)
    lake = os.path.join(scratch_dir, "lake")
    ingest.ingest_batch(spark, odd_dir, lake)
    before = sorted(os.walk(lake))
    rows = audit.lake_audit(spark, odd_dir, lake).collect()
    messages = read_table(spark, odd_dir, "messages")
    sound = totals(rows)
    assert sound["received"] == sound["events"] + sound["quarantined"] == messages.select(*audit.PLACE).distinct().count()
    assert sound["events"] == ingest.stored_events(spark, lake).count() and sound["lost"] == sound["repeated"] == 0
    spans = messages.groupBy("msg_partition").agg(F.max("msg_offset") - F.min("msg_offset") + 1, F.count_distinct("msg_offset"))
    assert sound["missing_offsets"] == sum(r[1] - r[2] for r in spans.collect())
    assert sorted(os.walk(lake)) == before

    victim = ingest.stored_events(spark, lake).orderBy(*audit.PLACE).first()
    is_it = (F.col("msg_partition") == victim.msg_partition) & (F.col("msg_offset") == victim.msg_offset)
    day = messages.filter(is_it).select(F.to_date("msg_ts")).first()[0]
    for fault, table, change in (("lost", "events", lambda t: t.filter(~is_it)),
                                 ("repeated", "silver", lambda t: t.union(t.filter(is_it)))):
        worse = altered(spark, lake, scratch_dir, table, change)
        changed = audit.lake_audit(spark, odd_dir, worse).filter(F.col(fault) > 0).collect()
        assert [(r.msg_partition, r.day, r[fault]) for r in changed] == [(victim.msg_partition, day, 1)]
        assert [tuple(r) for r in audit.lake_faults(spark, odd_dir, worse).collect()] == [
            (victim.msg_partition, victim.msg_offset, day, fault, table)]


def test_recovered_readings_are_not_lost(spark, odd_dir, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    cycle.recover_quarantine(spark, odd_dir, lake)
    found = totals(audit.lake_audit(spark, odd_dir, lake).collect())
    assert found["lost"] == found["repeated"] == 0 and found["received"] == found["events"] + found["quarantined"]


def test_the_topic_is_screened_once(spark, odd_dir, scratch_dir):
    """Only one scan of the topic reads the records' bytes; the other needs their offsets alone."""
    ingest.ingest_batch(spark, odd_dir, scratch_dir)
    plan = audit.lake_audit(spark, odd_dir, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "messages.parquet" in line]
    assert len(scans) == 2 and sum("msg_value" in line for line in scans) == 1
