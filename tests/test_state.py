"""Sensor and container state folds against a one-reading-at-a-time model, and the
batch-split law: folding consecutive batches equals folding everything at once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quaystream.operators import offline as K
from quaystream.operators import state as ST
from quaystream.operators.project import sensor_type_of
from tests import reference_models as M
from tests.conftest import data_dir
from tests.test_rules import expected_hits


def _model_sensor_state(root):
    rows = sorted(pq.read_table(f"{root}/telemetry.parquet").to_pylist(),
                  key=lambda r: (r["msg_ts"], r["msg_partition"], r["msg_offset"]))
    state = {r["sensor_id"]: dict(r) for r in pq.read_table(f"{root}/sensors.parquet").to_pylist()}
    for r in rows:
        s = state.setdefault(r["sensor_id"], {"sensor_id": r["sensor_id"], "sensor_type": None, "new": True})
        s.update(zone=r["zone"], last_seen=r["event_ts"], is_active=True)
    return state


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sensor_state_matches_model(spark, folder):
    root = data_dir(folder)
    model = _model_sensor_state(root)
    got = {r["sensor_id"]: r for r in ST.sensor_state(spark.read.parquet(f"{root}/sensors.parquet"),
                                                        spark.read.parquet(f"{root}/telemetry.parquet")).collect()}
    assert set(got) == set(model)
    for sid, m in model.items():
        g = got[sid]
        assert g["zone"] == m["zone"]
        assert (g["last_seen"], g["is_active"]) == (
            None if m["last_seen"] is None else m["last_seen"].replace(tzinfo=None), m["is_active"])
        if not m.get("new"):
            assert g["sensor_type"] == m["sensor_type"]


def test_sensor_types(spark):
    ids = ["TEMP-GPS-1", "gps-1", "S-TEMP-GPS-1", "S-MOV-2", "X-EQP-3", "S-CMB-9"]
    df = spark.createDataFrame([(i,) for i in ids], "sensor_id string")
    got = {r[0]: r[1] for r in df.select("sensor_id", sensor_type_of(F.col("sensor_id"))).collect()}
    assert got == {"TEMP-GPS-1": "GPS", "gps-1": "COMBINED", "S-TEMP-GPS-1": "GPS", "S-MOV-2": "MOVEMENT",
                   "X-EQP-3": "EQUIPMENT_STATUS", "S-CMB-9": "COMBINED"}


def _model_container_state(root):
    hits, moved, events = expected_hits(root)
    flagged = {k[:2] for k in hits}
    prior = {c["container_id"]: dict(c) for c in pq.read_table(f"{root}/containers.parquet").to_pylist()}
    state = {k: dict(v) for k, v in prior.items()}
    for e in events:
        c = e["container_id"]
        if not c:
            continue
        s = state.setdefault(c, {"container_id": c, "vessel_id": None, "current_lat": None, "current_lon": None,
                                 "is_flagged": False, "container_type": "20ft"})
        if e["vessel_id"] is not None:
            s["vessel_id"] = e["vessel_id"]
        s["prev_lat"], s["prev_lon"] = s.get("current_lat"), s.get("current_lon")
        s["current_lat"] = None if e["latitude"] is None else M._round_half_up(e["latitude"], 7)
        s["current_lon"] = None if e["longitude"] is None else M._round_half_up(e["longitude"], 7)
        s["current_zone"] = e["zone"]
        s["equipment_status"] = e["equipment_status"] or ("ACTIVE" if e["equipment_status"] is None else "")
        s["last_seen"] = e["event_ts"]
        s["is_flagged"] = bool(s.get("is_flagged")) or (e["msg_partition"], e["msg_offset"]) in flagged
    return state


def _f(x):
    return None if x is None else float(x)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_container_state_matches_model(spark, folder):
    root = data_dir(folder)
    model = _model_container_state(root)
    got = {r["container_id"]: r for r in ST.container_state(
        spark.read.parquet(f"{root}/containers.parquet"), spark.read.parquet(f"{root}/telemetry.parquet")).collect()}
    assert set(got) == set(model)
    for cid, m in model.items():
        g = got[cid]
        assert g["vessel_id"] == m["vessel_id"], cid
        assert _f(g["current_lat"]) == _f(m["current_lat"]) and _f(g["current_lon"]) == _f(m["current_lon"]), cid
        assert _f(g["prev_lat"]) == _f(m.get("prev_lat")) and _f(g["prev_lon"]) == _f(m.get("prev_lon")), cid
        assert g["is_flagged"] == m["is_flagged"], cid
        assert g["current_zone"] == m.get("current_zone"), cid


def test_batch_split_law(spark, odd_dir):
    tel = spark.read.parquet(f"{odd_dir}/telemetry.parquet")
    con = spark.read.parquet(f"{odd_dir}/containers.parquet")
    sen = spark.read.parquet(f"{odd_dir}/sensors.parquet")
    cut = tel.selectExpr("percentile_approx(unix_micros(msg_ts), 0.5)").first()[0]
    first = tel.filter(F.unix_micros("msg_ts") <= cut)
    second = tel.filter(F.unix_micros("msg_ts") > cut)
    once = ST.container_state(con, tel)
    twice = ST.container_state(ST.container_state(con, first), second)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    s_once = ST.sensor_state(sen, tel)
    s_twice = ST.sensor_state(ST.sensor_state(sen, first), second)
    assert s_once.exceptAll(s_twice).count() == 0 and s_twice.exceptAll(s_once).count() == 0


def test_offline_episodes_match_model(spark, odd_dir):
    as_of = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    rows = sorted(pq.read_table(f"{odd_dir}/telemetry.parquet").to_pylist(),
                  key=lambda r: (r["msg_ts"], r["msg_partition"], r["msg_offset"]))
    seen, by_sensor = set(), {}
    for r in rows:
        if (r["msg_partition"], r["msg_offset"]) in seen:
            continue
        seen.add((r["msg_partition"], r["msg_offset"]))
        by_sensor.setdefault(r["sensor_id"], []).append(r["event_ts"])
    expected = []
    for sid, times in by_sensor.items():
        for i, t in enumerate(times):
            m = int(t.timestamp() * 1_000_000) + 300_000_000
            tick = m - m % 60_000_000 + 60_000_000
            tick_t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=tick)
            nxt = times[i + 1] if i + 1 < len(times) else None
            if tick_t <= as_of and (nxt is None or nxt > tick_t):
                expected.append((sid, t.replace(tzinfo=None), tick_t.replace(tzinfo=None)))
    got = [(r["sensor_id"], r["last_event_ts"], r["detected_at"]) for r in
           K.offline_episodes(spark.read.parquet(f"{odd_dir}/telemetry.parquet"), as_of).collect()]
    assert sorted(got) == sorted(expected)


def test_offline_sweep_hand_cases(spark):
    as_of = dt.datetime(2026, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    five = dt.datetime(2026, 6, 1, 11, 55)
    rows = [("a", "QUAY_A", five, True), ("b", None, five - dt.timedelta(seconds=1), True),
            ("c", "QUAY_B", None, True), ("d", "QUAY_C", five - dt.timedelta(hours=1), False),
            ("e", "QUAY_C", dt.datetime(2026, 6, 1, 13, 0), True)]
    state = spark.createDataFrame(rows, "sensor_id string, zone string, last_seen timestamp, is_active boolean")
    got = K.offline_sweep(state, as_of).collect()
    assert [(r["sensor_id"], r["description"]) for r in got] == [
        ("b", "Sensor b in zone None has not reported for over 5 minutes.")]
    after = {r["sensor_id"]: r["is_active"] for r in K.apply_sweep(state, as_of).collect()}
    assert after == {"a": True, "b": False, "c": True, "d": False, "e": True}
