"""Ingestion meets any record and any batch: odd records, quiet batches, replays and repeated deliveries."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from quaystream.operators import validate as V
from quaystream.plans import batch, ingest, lake_jobs
from quaystream.plans.stored_reports import committed_state
from quaystream.sources import lake as L
from quaystream.sources.tables import read_table

UUID = "00000000-0000-4000-8000-00000000000"
DAY = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
SCHEMA = "msg_partition long, msg_offset long, msg_ts timestamp, msg_key string, msg_value binary"


def messages(spark, payloads):
    """Topic records made up for the test."""
    return spark.createDataFrame([(0, k, DAY, None, bytearray(p.encode())) for k, p in enumerate(payloads)], SCHEMA)


def reading(n=0, timestamp="2026-06-01T10:00:00Z", **fields):
    return json.dumps({"event_id": f"{UUID}{n}", "sensor_id": "S-GPS-1", "timestamp": timestamp} | fields)


def ingest_all(spark, root, lake, table, batch_id=0, run_ts=DAY):
    ingest.ingest_records(spark, table, *(read_table(spark, root, t) for t in ("vessels", "sensors", "containers")),
                          lake, batch_id, run_ts)


def test_odd_records_are_rejected_one_by_one(spark, small_dir, scratch_dir):
    good = [reading(1), reading(2, "2026-05-30"), reading(3, "2026-05-30 10:00"), reading(4, "2026-05-30t10:00:00.5z"),
            reading(5, "2026-05-30T10:00+02:00")]
    bad = [reading(6, 1780000000000000000), reading(7) + ",0]", reading(8) + "}", reading(9, event_id=f"{UUID}9\n")]
    ingest_all(spark, small_dir, scratch_dir, messages(spark, good + bad))
    assert ingest.stored_events(spark, scratch_dir).count() == len(good)
    rejects = L.read_tier(spark, scratch_dir, "quarantine").orderBy("msg_offset").collect()
    assert [r.reject_reason for r in rejects] == ["bad_type", "not_json", "not_json", "bad_event_id"]
    times = V.validate_payloads(messages(spark, good)).orderBy("msg_offset").select(
        F.date_format("event_ts", "dd HH:mm:ss.S").alias("t")).collect()
    assert [r.t for r in times] == ["01 10:00:00.0", "30 00:00:00.0", "30 10:00:00.0", "30 10:00:00.5", "30 08:00:00.0"]


def test_first_batch_may_be_quiet_or_wholly_rejected(spark, small_dir, scratch_dir):
    ingest_all(spark, small_dir, os.path.join(scratch_dir, "quiet"), messages(spark, [reading()]))
    assert ingest.stored_events(spark, os.path.join(scratch_dir, "quiet")).count() == 1
    ingest_all(spark, small_dir, os.path.join(scratch_dir, "bad"), messages(spark, ["junk"]))
    assert ingest.stored_events(spark, os.path.join(scratch_dir, "bad")).count() == 0


def test_writing_a_batch_again_replaces_it_whole(spark, small_dir, scratch_dir):
    ingest_all(spark, small_dir, scratch_dir, messages(spark, [reading(1), reading(2, "2026-05-01T00:00:00Z")]))
    ingest_all(spark, small_dir, scratch_dir, messages(spark, [reading(1)]), run_ts=DAY + dt.timedelta(days=1))
    assert [L.read_tier(spark, scratch_dir, t).count() for t in ("silver", "events")] == [1, 1]


def test_publishing_a_day_again_replaces_it(spark, small_dir, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    for batch_id, payloads in ((0, [reading(1), reading(2)]), (1, [reading(3)])):
        lake = os.path.join(scratch_dir, f"lake-{batch_id}")
        ingest_all(spark, small_dir, lake, messages(spark, payloads), batch_id)
        L.publish_lake_day(spark, lake, archive, DAY.date())
    assert L.read_tier(spark, archive, "silver").count() == 1


def test_dispatch_sends_each_alert_once(spark, small_dir, scratch_dir):
    log = os.path.join(scratch_dir, "sent")

    def send(alert):
        with open(log, "a") as out:
            out.write(alert["sensor_id"] + "\n")

    report = lake_jobs.dispatch_alerts(spark, small_dir, bot_id="bot", chat_id="chat", send=send,
                                       lake=os.path.join(scratch_dir, "lake"))
    n = report.filter("status = 'sent'").count()
    assert report.count() == n == len(open(log).readlines()) > 0


def test_stages_store_what_they_reject(spark, small_dir, scratch_dir):
    for job in ("parse_payloads", "validate_payloads", "enforce_constraints", "check_vessel_refs"):
        lake = os.path.join(scratch_dir, job)  # one lake for all: a stage's rejects must not replace another's
        rows = getattr(lake_jobs, job)(spark, small_dir, lake=scratch_dir)
        want = {(r.msg_partition, r.msg_offset, r.reject_reason) for r in rows.filter("reject_reason is not null").collect()}
        kept = L.read_tier(spark, lake, "quarantine")
        assert want == {(r.msg_partition, r.msg_offset, r.reject_reason) for r in (kept.collect() if kept else [])}
    assert L.read_tier(spark, os.path.join(scratch_dir, "validate_payloads"), "silver").count() > 0


def test_sweep_and_resolutions_store_their_side_results(spark, small_dir, scratch_dir):
    swept = lake_jobs.offline_sweep(spark, small_dir, lake=scratch_dir)
    assert sorted(swept.collect()) == sorted(batch.offline_sweep(spark, small_dir).select(*swept.columns).collect())
    fired = {r.sensor_id for r in swept.collect()}
    state = committed_state(spark, scratch_dir, "sensors")
    assert fired and state.filter(F.col("sensor_id").isin(*fired) & F.col("is_active")).count() == 0
    lake_jobs.resolve_anomalies(spark, small_dir, lake=scratch_dir)
    reasons = {r.reason for r in L.read_tier(spark, scratch_dir, "resolution_rejects").select("reason").collect()}
    assert reasons == {"unknown_id", "bad_resolved_by"}
