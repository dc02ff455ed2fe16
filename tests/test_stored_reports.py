"""Reports read from the stored lake equal the reports computed from the readings."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from quaystream.plans import batch as B
from quaystream.plans import ingest as I
from quaystream.plans import stored_reports as SR


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_reports_equal_direct_ones(spark, odd_dir, scratch_dir):
    I.rebuild_from_silver(spark, odd_dir, scratch_dir)
    as_of = dt.datetime(2026, 6, 1, 18, 0, tzinfo=dt.timezone.utc)
    assert _same(SR.live_zone_stats(spark, scratch_dir, as_of), B.live_zone_stats(spark, odd_dir, as_of))
    assert _same(SR.sensor_health(spark, scratch_dir, as_of), B.sensor_health(spark, odd_dir, as_of))
    assert _same(SR.container_positions(spark, scratch_dir, as_of), B.container_positions(spark, odd_dir, as_of))


def test_last_hour_read_prunes_months(spark, odd_dir, scratch_dir):
    I.rebuild_from_silver(spark, odd_dir, scratch_dir)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        SR.stored_events(spark, scratch_dir, dt.datetime(2026, 6, 1, 23, 0)).explain(mode="formatted")
    text = buf.getvalue()
    assert "PartitionFilters: [isnotnull(event_month" in text and "2026-06-01" in text
    assert "GreaterThanOrEqual(event_timestamp" in text


def test_stored_container_history_equals_direct(spark, odd_dir, scratch_dir):
    I.rebuild_from_silver(spark, odd_dir, scratch_dir)
    direct = B.container_history(spark, odd_dir, limit=30)
    cid = B.container_history(spark, odd_dir, limit=1).collect()
    busiest = spark.read.parquet(f"{odd_dir}/telemetry.parquet").filter("container_id <> ''").dropDuplicates(
        ["msg_partition", "msg_offset"]).groupBy("container_id").count().orderBy(
        F.desc("count"), "container_id").first()["container_id"]
    stored = SR.container_history(spark, scratch_dir, busiest, limit=30)
    got = [tuple(r) for r in stored.collect()]
    want = [tuple(r) for r in direct.collect()]
    assert len(cid) == 1 and got == want
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored.explain(mode="formatted")
    assert f"EqualTo(container_id,{busiest})" in buf.getvalue()


def test_stored_state_carries_audit_stamps(spark, odd_dir, scratch_dir):
    run_ts = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    I.rebuild_from_silver(spark, odd_dir, scratch_dir, run_ts=run_ts)
    stamps = B.stamp_audit(spark, odd_dir, run_ts)
    for kind, name, key in (("sensor", "sensors", "sensor_id"), ("container", "containers", "container_id")):
        stored = SR.committed_state(spark, scratch_dir, name).select(
            F.col(key).alias("entity_id"), "created_at", "updated_at")
        expected = stamps.filter(F.col("kind") == kind).drop("kind")
        assert _same(stored, expected), kind
