"""Hand cases of state and reports with readings built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt

from quaystream.operators import reports as R
from quaystream.operators import rules as RU
from quaystream.operators import state as ST

AS_OF = dt.datetime(2026, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 6, 1, 11, 30)
SCHEMA = ("msg_partition long, msg_offset long, msg_ts timestamp, event_id string, sensor_id string, "
          "event_ts timestamp, zone string, container_id string, vessel_id string, battery_level double, "
          "signal_strength double, latitude double, longitude double, speed_kmh double, temperature double, "
          "equipment_status string, payload string")
CONTAINERS = ("container_id string, owner string, container_type string, max_weight_kg decimal(10,2), "
              "vessel_id string, current_zone string, current_lat decimal(10,7), current_lon decimal(10,7), "
              "prev_lat decimal(10,7), prev_lon decimal(10,7), equipment_status string, "
              "temperature_celsius decimal(5,2), last_seen timestamp, is_flagged boolean")
SENSORS = ("sensor_id string, sensor_type string, zone string, location_name string, manufacturer string, "
           "model string, firmware_version string, installation_date date, last_seen timestamp, is_active boolean, "
           "metadata string")


def reading(offset, minutes, sensor="S-CMB-1", zone="QUAY_A", container=None, vessel=None, battery=None,
            temperature=None, status=None, event_ts=None):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (0, offset, ts, f"e{offset}", sensor, event_ts or ts, zone, container, vessel, battery, None, None, None,
            None, temperature, status, "{}")


def test_sparse_reading_keeps_vessel_and_flag(spark):
    tel = spark.createDataFrame([
        reading(1, 0, container="C1", vessel="V1", temperature=90.0, status="ERROR"),
        reading(2, 1, zone="YARD_NORTH", container="C1"),
    ], SCHEMA)
    con = spark.createDataFrame([], CONTAINERS)
    row = ST.container_state(con, tel).collect()[0]
    assert (row["vessel_id"], row["current_zone"], row["temperature_celsius"], row["equipment_status"],
            row["is_flagged"], row["container_type"]) == ("V1", "YARD_NORTH", None, "ACTIVE", True, "20ft")


def test_older_event_arriving_last_moves_last_seen_back(spark):
    late = T0 - dt.timedelta(hours=2)
    tel = spark.createDataFrame([reading(1, 0, zone="QUAY_A"), reading(2, 1, zone=None, event_ts=late)], SCHEMA)
    row = ST.sensor_state(spark.createDataFrame([], SENSORS), tel).collect()[0]
    assert (row["zone"], row["last_seen"], row["is_active"], row["sensor_type"]) == (None, late, True, "COMBINED")


def test_zone_change_moves_the_whole_hour(spark):
    tel = spark.createDataFrame([
        reading(1, 0, zone="QUAY_A", battery=50.0),
        reading(2, 10, zone="QUAY_A", battery=5.0),
        reading(3, 20, zone="GATE_EXIT", battery=60.0),
    ], SCHEMA)
    con = spark.createDataFrame([], CONTAINERS)
    state = ST.sensor_state(spark.createDataFrame([], SENSORS), tel)
    stats = {r["zone"]: r for r in R.live_zone_stats(state, RU.annotate_events(tel, con), AS_OF).collect()}
    assert set(stats) == {"GATE_EXIT"}
    g = stats["GATE_EXIT"]
    assert (g["active_sensors"], g["total_events_1h"], g["anomaly_count"]) == (1, 3, 1)
    assert abs(g["avg_battery"] - 115.0 / 3) < 1e-12


def test_window_bounds_differ_between_zone_stats_and_health(spark):
    hour_ago = AS_OF.replace(tzinfo=None) - dt.timedelta(hours=1)
    tel = spark.createDataFrame([reading(1, 0, event_ts=hour_ago, battery=40.0)], SCHEMA)
    con = spark.createDataFrame([], CONTAINERS)
    state = ST.sensor_state(spark.createDataFrame([], SENSORS), tel)
    zone = R.live_zone_stats(state, RU.annotate_events(tel, con), AS_OF).collect()[0]
    health = R.sensor_health(state, tel, AS_OF).collect()[0]
    assert zone["total_events_1h"] == 1
    assert health["events_last_hour"] == 0 and health["last_heartbeat"] is None and health["avg_battery"] is None


def test_empty_tables_give_one_row_of_zeros(spark):
    containers = spark.createDataFrame([], CONTAINERS)
    anomalies = spark.createDataFrame([], "id string, is_resolved boolean, severity string")
    sensors = spark.createDataFrame([], SENSORS)
    vessels = spark.createDataFrame([], "vessel_id string")
    assert [tuple(r) for r in R.kpis(containers, anomalies, sensors, vessels).collect()] == [(0, 0, 0, 0, 0)]
    assert [tuple(r) for r in R.container_summary(containers).collect()] == [(0, 0)]
    assert R.severity_summary(anomalies).count() == 0


def test_delivery_report_skips_and_goes_on(spark):
    from quaystream.operators.alerts import delivery_report

    outbox = spark.createDataFrame(
        [("bot", "chat", "S-1", "LOW_BATTERY", "m1"), ("bot", "chat", "S-FAIL", "LOW_BATTERY", "m2"),
         ("", "chat", "S-2", "LOW_BATTERY", "m3"), ("bot", None, "S-3", "LOW_BATTERY", "m4"),
         ("bot", "chat", "S-4", "HIGH_TEMPERATURE", "m5")],
        "bot_id string, chat_id string, sensor_id string, anomaly_type string, message string")

    def send(body):
        if body["sensor_id"] == "S-FAIL":
            raise RuntimeError("bot service down")

    got = {r["sensor_id"]: r["status"] for r in delivery_report(outbox, send).collect()}
    assert got == {"S-1": "sent", "S-FAIL": "failed: bot service down", "S-2": "skipped", "S-3": "skipped",
                   "S-4": "sent"}
    assert {r["status"] for r in delivery_report(outbox, None).collect()} == {"skipped"}
