"""One lake through its life: records in any order, sweeps, resolutions, recovery and the dashboard."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_AS_OF
from quaystream.operators import offline as K
from quaystream.operators import status as D
from quaystream.plans import batch as B
from quaystream.plans import cycle, dashboard, lake_jobs
from quaystream.plans import ingest as I
from quaystream.plans import stored_reports as SR
from quaystream.sources import lake as L
from quaystream.sources.tables import TABLES, read_table
from quaystream.streaming import jobs as J

STAMPS = ("created_at", "updated_at")


def rows(df, *drop):
    return sorted(map(str, df.drop("batch", "processed_at", *drop).select(sorted(set(df.columns) - {
        "batch", "processed_at", *drop})).collect()))


def same_lake(spark, a, b):
    """Events, anomalies and state of two lakes are equal."""
    for name in ("events", "anomalies"):
        assert rows(L.current(spark, a, name), *STAMPS) == rows(L.current(spark, b, name), *STAMPS), name
    for name in ("sensors", "containers"):
        assert rows(SR.committed_state(spark, a, name), *STAMPS) == rows(SR.committed_state(spark, b, name), *STAMPS), name


@pytest.fixture(scope="module")
def whole(spark, odd_dir, tmp_path_factory):
    """The lake of one batch."""
    lake = str(tmp_path_factory.mktemp("whole"))
    I.ingest_batch(spark, odd_dir, lake)
    return lake


@pytest.fixture(scope="module")
def shuffled(spark, odd_dir, tmp_path_factory):
    """The tables with the topic in three files: the newest records first, and some of them again at the end."""
    root = str(tmp_path_factory.mktemp("shuffled"))
    for name in TABLES:
        if name != "messages":
            shutil.copy(f"{odd_dir}/{name}.parquet", f"{root}/{name}.parquet")
    records = read_table(spark, odd_dir, "messages")
    cut = records.selectExpr("percentile_approx(unix_micros(msg_ts), 0.5)").first()[0]
    late = F.unix_micros("msg_ts") > cut
    for part in (records.filter(late), records.filter(~late), records.filter(late & (F.col("msg_offset") % 3 == 0))):
        part.coalesce(1).write.mode("append").parquet(f"{root}/messages.parquet")
    return root


def test_cycle_on_records_in_any_order(spark, odd_dir, shuffled, whole, scratch_dir):
    sent = os.path.join(scratch_dir, "sent")

    def send(alert):
        with open(sent, "a") as out:
            out.write(alert["message"].replace("\n", " ") + "\n")

    lake = os.path.join(scratch_dir, "lake")
    log = cycle.terminal_cycle(spark, shuffled, lake, bot_id="bot", chat_id="chat", send=send)
    first = rows(log)
    swept = {r.sensor_id: r for r in K.offline_sweep(SR.committed_state(spark, whole, "sensors"), DEFAULT_AS_OF).collect()}
    offline = {r.ref: r for r in log.filter("origin = 'offline'").collect()}
    assert offline.keys() == swept.keys() and len(swept) > 10
    hits = L.current(spark, whole, "anomalies").select(F.concat_ws(":", "msg_partition", "msg_offset"), "anomaly_type")
    assert sorted(log.filter("origin = 'rule'").select("ref", "anomaly_type").collect()) == sorted(hits.collect())
    stored = log.filter("origin = 'stored'").select(F.col("ref").alias("id"), "is_resolved", "resolved_at", "resolved_by")
    assert rows(stored) == rows(lake_jobs.resolve_anomalies(spark, odd_dir, os.path.join(scratch_dir, "r")))
    with open(sent) as lines:
        told = {line.rstrip("\n") for line in lines}
    assert {r.message.replace("\n", " ") for r in log.filter("message is not null").collect()} <= told
    inactive = SR.committed_state(spark, lake, "sensors").filter("NOT is_active").select("sensor_id").collect()
    assert swept.keys() <= {r.sensor_id for r in inactive}
    assert rows(I.stored_events(spark, lake)) == rows(I.stored_events(spark, whole))
    containers = [SR.committed_state(spark, x, "containers") for x in (lake, whole)]
    assert rows(containers[0], *STAMPS) == rows(containers[1], *STAMPS)

    assert rows(cycle.terminal_cycle(spark, shuffled, lake)) == first
    received = L.current(spark, lake, "bronze", fmt="json").select("msg_partition", "msg_offset")
    assert received.count() == received.distinct().count()


def test_recovered_readings_take_their_place(spark, odd_dir, scratch_dir):
    lake, known = os.path.join(scratch_dir, "lake"), os.path.join(scratch_dir, "known")
    got = cycle.recover_quarantine(spark, odd_dir, lake)
    assert got.filter("recovered").count() > 0
    once = rows(got)
    vessels = lake_jobs.seed_vessels(spark, odd_dir, lake=os.path.join(scratch_dir, "v"))
    I.ingest_records(spark, read_table(spark, odd_dir, "messages"), vessels, read_table(spark, odd_dir, "sensors"),
                     read_table(spark, odd_dir, "containers"), known, 0, DEFAULT_AS_OF)
    same_lake(spark, lake, known)
    held = [x.select("msg_partition", "msg_offset", "reject_reason") for x in (
        cycle.quarantined(spark, lake), L.read_tier(spark, known, "quarantine"))]
    assert rows(held[0]) == rows(held[1])
    assert rows(cycle.recover_quarantine(spark, odd_dir, lake)) == once


def test_streams_run_on_a_timer_until_stopped(spark, odd_dir, shuffled, whole, scratch_dir):
    timer = {"processingTime": "10 seconds"}
    lake = os.path.join(scratch_dir, "lake")
    for _ in range(2):  # stopped after its first batch, then resumed
        before = L.last_commit(spark, lake)
        query = J.start_ingest_stream(spark, shuffled, lake, trigger=timer)
        while L.last_commit(spark, lake) == before and query.exception() is None:
            time.sleep(1)
        query.stop()
    J.start_ingest_stream(spark, shuffled, lake).awaitTermination()
    same_lake(spark, lake, whole)

    gold = os.path.join(scratch_dir, "gold")
    query = J.start_gold_stream(spark, odd_dir, gold)
    while J.gold_documents(spark, gold).count() < 2 and query.exception() is None:
        time.sleep(1)
    query.stop()
    assert J.gold_documents(spark, gold).count() >= 2


def test_dashboard_is_of_one_version(spark, odd_dir, whole):
    as_of = dt.datetime(2026, 6, 1, 18, tzinfo=dt.timezone.utc)
    row = dashboard.dashboard_from_lake(spark, odd_dir, whole, as_of).first()
    zones = {r.zone: r for r in SR.live_zone_stats(spark, whole, as_of).collect()}
    assert [(z.zone, z.anomaly_count) for z in row.zones] == [
        (z, zones[z].anomaly_count) for z in sorted(zones, key=lambda z: (z is None, z))]
    log = cycle.anomaly_log(spark, whole, read_table(spark, odd_dir, "anomalies")).filter("NOT is_resolved").collect()
    order = lambda r: (-r.detected_at.timestamp(), r.sensor_id, r.anomaly_type, r.severity, r.zone is None, r.zone or "")
    assert [order(r) for r in row.open_anomalies] == [order(r) for r in sorted(log, key=order)[:20]]
    assert row.kpis.open_anomalies == len(log)
    board = D.sensor_health_board(SR.sensor_health(spark, whole, as_of))
    assert rows(dashboard.sensor_panel(spark, whole)) == rows(board)
    version = L.last_commit(spark, whole)
    lake_jobs.sweep(spark, whole, DEFAULT_AS_OF)
    assert dashboard.dashboard(spark, odd_dir, whole, as_of, upto=version).first() == row
    assert dashboard.dashboard(spark, odd_dir, whole, as_of).first() != row
