"""Orders, limits, filters and board classifications of the lookups."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quaystream.operators import lookups as Q
from quaystream.operators import status as D
from quaystream.plans import batch as B


def test_limits_are_checked(spark, odd_dir):
    sensors = spark.read.parquet(f"{odd_dir}/sensors.parquet")
    for bad in (0, 1001, -1, True):
        with pytest.raises(ValueError):
            Q.list_sensors(sensors, limit=bad)
    with pytest.raises(ValueError):
        Q.container_history(spark.read.parquet(f"{odd_dir}/telemetry.parquet"),
                            spark.read.parquet(f"{odd_dir}/containers.parquet"), limit=501)


def test_list_sensors_order_and_filters(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/sensors.parquet").to_pylist()
    got = B.list_sensors(spark, odd_dir, limit=1000).collect()
    assert [r["sensor_id"] for r in got] == sorted(r["sensor_id"] for r in rows)[:1000]
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    inactive = B.list_sensors(spark, odd_dir, is_active=False, limit=1000).collect()
    assert {r["sensor_id"] for r in inactive} == {r["sensor_id"] for r in rows if r["is_active"] is False}
    zoned = B.list_sensors(spark, odd_dir, zone="QUAY_A", limit=5).collect()
    assert len(zoned) <= 5 and all(r["zone"] == "QUAY_A" for r in zoned)


def test_list_containers_newest_first_nulls_first(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/containers.parquet").to_pylist()
    expected = sorted(rows, key=lambda r: (r["last_seen"] is not None,
                                           -(r["last_seen"].timestamp() if r["last_seen"] else 0), r["container_id"]))
    got = B.list_containers(spark, odd_dir, limit=1000).collect()
    assert [r["container_id"] for r in got] == [r["container_id"] for r in expected]
    flagged = B.list_containers(spark, odd_dir, is_flagged=False, limit=1000).collect()
    assert all(r["is_flagged"] is False for r in flagged)


def test_list_vessels_arrival_nulls_last(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/vessels.parquet").to_pylist()
    expected = sorted(rows, key=lambda r: (r["arrival_time"] is None,
                                           r["arrival_time"].timestamp() if r["arrival_time"] else 0, r["vessel_id"]))
    got = B.list_vessels(spark, odd_dir).collect()
    assert [r["vessel_id"] for r in got] == [r["vessel_id"] for r in expected]
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))


def test_list_anomalies_order(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/anomalies.parquet").to_pylist()
    expected = sorted(rows, key=lambda r: (-r["detected_at"].timestamp(), r["id"]))[:50]
    got = B.list_anomalies(spark, odd_dir).collect()
    assert [r["id"] for r in got] == [r["id"] for r in expected]


def test_container_history_newest_first(spark, small_dir):
    got = B.container_history(spark, small_dir, limit=20).collect()
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    times = [r["event_timestamp"] for r in got]
    assert times == sorted(times, reverse=True)
    assert B.container_history(spark, small_dir, container_id="NO-SUCH").count() == 0


def test_container_history_all_keeps_at_most_50(spark, small_dir):
    df = B.container_history_all(spark, small_dir)
    per = df.groupBy("container_id").agg(F.max("position").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["m"] == r["n"] <= 50 for r in per)


def test_band_and_level_bounds(spark):
    health = spark.createDataFrame(
        [("a", 14.99, -64.99, 5.0, True), ("b", 15.0, -65.0, 5.01, True), ("c", 35.0, -80.0, None, True),
         ("d", None, None, None, False)],
        "sensor_id string, avg_battery double, avg_signal double, minutes_since_last double, is_active boolean")
    bat = {r[0]: r[2] for r in D.battery_bands(health).collect()}
    sig = {r[0]: r[2] for r in D.signal_bands(health).collect()}
    onl = {r[0]: r[3] for r in D.sensor_online_status(health).collect()}
    assert bat == {"a": "red", "b": "orange", "c": "green", "d": "unknown"}
    assert sig == {"a": "green", "b": "yellow", "c": "red", "d": "unknown"}
    assert onl == {"a": "ONLINE", "b": "OFFLINE", "c": "ONLINE", "d": "OFFLINE"}
    zones = spark.createDataFrame([("QUAY_A", 0), ("YARD_NORTH", 5), (None, 6)], "zone string, anomaly_count long")
    got = {r["zone"]: (r["level"], r["label"]) for r in D.zone_health(zones).collect()}
    assert got == {"QUAY_A": ("ok", "QUAY A"), "YARD_NORTH": ("warn", "YARD NORTH"), None: ("danger", "?")}


def test_open_anomaly_feed_ages(spark):
    as_of = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    base = dt.datetime(2026, 6, 2)
    ages = [59.6, 59.4, 3599, 3600, 5400, 86400]
    rows = [(f"id{i}", "LOW_BATTERY", "MEDIUM", "s", None, base - dt.timedelta(seconds=a), False)
            for i, a in enumerate(ages)] + [("resolved", "LOW_BATTERY", "MEDIUM", "s", None, base, True)]
    anomalies = spark.createDataFrame(
        rows, "id string, anomaly_type string, severity string, sensor_id string, zone string, detected_at timestamp, "
              "is_resolved boolean")
    got = [(r["id"], r["age"]) for r in D.open_anomaly_feed(anomalies, as_of).collect()]
    assert got == [("id1", "59s ago"), ("id0", "60s ago"), ("id2", "60m ago"), ("id3", "1h ago"), ("id4", "2h ago"),
                   ("id5", "24h ago")]


def test_approx_zone_stats_close_to_exact(spark, small_dir):
    exact = {r["zone"]: r for r in B.live_zone_stats(spark, small_dir).collect()}
    approx = {r["zone"]: r for r in B.live_zone_stats_approx(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for zone, e in exact.items():
        a = approx[zone]
        assert (a["active_sensors"] == 0) == (e["active_sensors"] == 0)
        assert abs(a["active_sensors"] - e["active_sensors"]) <= 0.05 * e["active_sensors"] + 1e-9
        assert (a["total_events_1h"], a["anomaly_count"]) == (e["total_events_1h"], e["anomaly_count"])
