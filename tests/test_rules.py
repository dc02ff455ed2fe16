"""Reading rules and their texts against a one-reading-at-a-time Python model."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from quaystream.operators import rules as RU
from tests import reference_models as M
from tests.conftest import data_dir

LIMITED = {"YARD_NORTH", "YARD_SOUTH", "WAREHOUSE_1", "WAREHOUSE_2", "GATE_ENTRY", "GATE_EXIT"}


def _arrival(r):
    return (r["msg_ts"], r["msg_partition"], r["msg_offset"])


def expected_hits(root):
    rows = sorted(pq.read_table(f"{root}/telemetry.parquet").to_pylist(), key=_arrival)
    seen, events = set(), []
    for r in rows:
        place = (r["msg_partition"], r["msg_offset"])
        if place not in seen:
            seen.add(place)
            events.append(r)
    seeds = {}
    for c in pq.read_table(f"{root}/containers.parquet").to_pylist():
        lat, lon = c["current_lat"], c["current_lon"]
        seeds[c["container_id"]] = (None if lat is None else float(lat), None if lon is None else float(lon))
    moved, _ = M.walk(events, seeds)
    hits = {}
    for e in events:
        p = (e["msg_partition"], e["msg_offset"])
        t, lat, lon, b, v = e["temperature"], e["latitude"], e["longitude"], e["battery_level"], e["speed_kmh"]
        if t is not None and t > 85.0:
            hits[p + ("HIGH_TEMPERATURE",)] = f"Temperature {t}°C exceeds threshold 85.0°C"
        if lat is not None and lon is not None and not (33.0 <= lat <= 34.5 and -8.5 <= lon <= -7.0):
            hits[p + ("INVALID_GPS",)] = f"GPS ({lat}, {lon}) outside port bounds."
        if e["equipment_status"] in ("ERROR", "OFFLINE"):
            hits[p + ("EQUIPMENT_ERROR",)] = f"Equipment reported status: {e['equipment_status']}"
        if b is not None and b < 15.0:
            hits[p + ("LOW_BATTERY",)] = f"Sensor {e['sensor_id']} battery at {b:.1f}% (threshold 15.0%)"
        if v is not None and e["zone"] in LIMITED and v > 25.0:
            hits[p + ("SPEED_VIOLATION",)] = f"Speed {v} km/h exceeds limit 25.0 km/h in {e['zone']}"
        if p in moved:
            hits[p + ("UNEXPECTED_MOVEMENT",)] = f"Container {e['container_id']} moved {moved[p]:.0f} m unexpectedly."
    return hits, moved, events


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_detect_anomalies_matches_model(spark, folder):
    root = data_dir(folder)
    hits, moved, events = expected_hits(root)
    got = RU.detect_anomalies(spark.read.parquet(f"{root}/telemetry.parquet"),
                              spark.read.parquet(f"{root}/containers.parquet")).collect()
    got_map = {(r["msg_partition"], r["msg_offset"], r["anomaly_type"]): r for r in got}
    assert set(got_map) == set(hits)
    for key, text in hits.items():
        assert got_map[key]["description"] == text, key
    for (p, o), d in moved.items():
        value = got_map[(p, o, "UNEXPECTED_MOVEMENT")]["detected_value"]
        assert float(value) == float(Decimal(repr(d)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
    ids = [r["anomaly_id"] for r in got]
    assert len(set(ids)) == len(ids)
    flags = RU.flag_events(spark.read.parquet(f"{root}/telemetry.parquet"),
                           spark.read.parquet(f"{root}/containers.parquet")).collect()
    assert len(flags) == len(events)
    flagged = {(r["msg_partition"], r["msg_offset"]) for r in flags if r["is_anomaly"]}
    assert flagged == {k[:2] for k in hits}


def test_single_rules_equal_fan_out(spark, odd_dir):
    tel = spark.read.parquet(f"{odd_dir}/telemetry.parquet")
    con = spark.read.parquet(f"{odd_dir}/containers.parquet")
    fan = RU.detect_anomalies(tel, con)
    for kind, fn in [("HIGH_TEMPERATURE", RU.high_temperature), ("INVALID_GPS", RU.invalid_gps),
                     ("EQUIPMENT_ERROR", RU.equipment_error), ("LOW_BATTERY", RU.low_battery),
                     ("SPEED_VIOLATION", RU.speed_violation)]:
        single = fn(tel).select("msg_partition", "msg_offset", "description")
        part = fan.filter(fan.anomaly_type == kind).select("msg_partition", "msg_offset", "description")
        assert single.exceptAll(part).count() == 0 and part.exceptAll(single).count() == 0, kind


def _readings(spark, rows):
    schema = ("msg_partition long, msg_offset long, msg_ts timestamp, event_id string, sensor_id string, "
              "event_ts timestamp, zone string, container_id string, vessel_id string, battery_level double, "
              "latitude double, longitude double, speed_kmh double, temperature double, equipment_status string, "
              "payload string")
    return spark.createDataFrame(rows, schema)


def test_threshold_hand_cases(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 6, 1, 12, 0)
    # made-up readings at and around each rule's threshold
    base = dict(event_id="e", sensor_id="S-CMB-1", zone=None, container_id=None, vessel_id=None, battery_level=None,
                latitude=None, longitude=None, speed_kmh=None, temperature=None, equipment_status=None, payload="{}")
    cases = [
        dict(temperature=85.0), dict(temperature=85.004),
        dict(latitude=33.0, longitude=-8.5), dict(latitude=34.5, longitude=-7.0), dict(latitude=33.7, longitude=-6.9),
        dict(latitude=99.0),
        dict(equipment_status="OFFLINE"), dict(equipment_status="MAINTENANCE"),
        dict(battery_level=15.0), dict(battery_level=0.0), dict(battery_level=14.35),
        dict(speed_kmh=25.0, zone="YARD_NORTH"), dict(speed_kmh=25.1, zone="YARD_NORTH"),
        dict(speed_kmh=40.0, zone="QUAY_A"), dict(speed_kmh=40.0),
        dict(temperature=90.0, battery_level=5.0),
    ]
    rows = []
    for i, c in enumerate(cases):
        r = dict(base, **c)
        rows.append((0, i, t0, r["event_id"], r["sensor_id"], t0, r["zone"], r["container_id"], r["vessel_id"],
                     r["battery_level"], r["latitude"], r["longitude"], r["speed_kmh"], r["temperature"],
                     r["equipment_status"], r["payload"]))
    tel = _readings(spark, rows)
    con = spark.createDataFrame([], "container_id string, current_lat decimal(10,7), current_lon decimal(10,7)")
    got = {(r["msg_offset"], r["anomaly_type"]): r for r in RU.detect_anomalies(tel, con).collect()}
    assert set(got) == {(1, "HIGH_TEMPERATURE"), (4, "INVALID_GPS"), (6, "EQUIPMENT_ERROR"), (9, "LOW_BATTERY"),
                        (10, "LOW_BATTERY"), (12, "SPEED_VIOLATION"), (15, "HIGH_TEMPERATURE"), (15, "LOW_BATTERY")}
    assert got[(1, "HIGH_TEMPERATURE")]["description"] == "Temperature 85.004°C exceeds threshold 85.0°C"
    assert float(got[(4, "INVALID_GPS")]["detected_value"]) == 33.7
    assert got[(10, "LOW_BATTERY")]["description"] == "Sensor S-CMB-1 battery at 14.3% (threshold 15.0%)"
    flags = {r["msg_offset"]: r for r in RU.flag_events(tel, con).collect()}
    assert flags[15]["is_anomaly"] and flags[15]["hit_count"] == 2


def test_one_container_walk(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 6, 1, 12, 0)
    # made-up positions of one container, in arrival order
    path = [(33.6, -7.6), (33.6017, -7.6), (33.6035, -7.6), (None, None), (33.7, -7.6), (36.0, -4.0), (33.7, -7.6)]
    rows = [(0, i, t0 + dt.timedelta(minutes=i), f"e{i}", "S-GPS-1", t0, "QUAY_A", "C1", None, None, lat, lon,
             None, None, None, "{}") for i, (lat, lon) in enumerate(path)]
    tel = _readings(spark, rows)
    con = spark.createDataFrame([], "container_id string, current_lat decimal(10,7), current_lon decimal(10,7)")
    got = {r["msg_offset"]: r["distance_m"] for r in RU.unexpected_movement(tel, con).collect()}
    assert got == {2: 200.2, 5: 416266.2, 6: 416266.2}


def test_walk_crosses_arrival_slices(spark, odd_dir):
    from quaystream.config import TerminalConfig

    tel = spark.read.parquet(f"{odd_dir}/telemetry.parquet")
    con = spark.read.parquet(f"{odd_dir}/containers.parquet")
    wide = RU.unexpected_movement(tel, con, TerminalConfig(sequence_slice_seconds=10 ** 9))
    narrow = RU.unexpected_movement(tel, con, TerminalConfig(sequence_slice_seconds=60))
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


@pytest.mark.parametrize("hour", ["2026-05-30 06:00:00", "2026-05-31 13:30:00", "2026-06-01 23:00:00"])
def test_recent_events_equal_full_history_in_window(spark, odd_dir, hour):
    from pyspark.sql import functions as F

    tel = spark.read.parquet(f"{odd_dir}/telemetry.parquet")
    con = spark.read.parquet(f"{odd_dir}/containers.parquet")
    since = F.to_timestamp(F.lit(hour))
    cols = ["msg_partition", "msg_offset", "is_anomaly", "hit_count", "distance_m"]
    recent = RU.recent_events(tel, con, since).select(*cols)
    full = RU.annotate_events(tel, con).filter(F.col("event_ts") >= since).select(*cols)
    assert recent.count() > 0
    assert recent.exceptAll(full).count() == 0 and full.exceptAll(recent).count() == 0
