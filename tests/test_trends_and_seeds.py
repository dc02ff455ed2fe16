"""Threshold trials, hourly zone history, vessel seeds and reports over an existing lake."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quaystream.operators import history, reports, rules, state
from quaystream.operators import validate as V
from quaystream.plans import batch as B
from quaystream.plans import ingest, lake_jobs
from quaystream.sources.tables import read_table


def test_usual_thresholds_give_the_alerts_of_their_rules(spark, odd_dir):
    counts = {(r.anomaly_type, r.threshold): (r.alerts, r.sensors) for r in B.threshold_backtest(spark, odd_dir).collect()}
    assert len(counts) == 12
    for kind, usual, rule in (("HIGH_TEMPERATURE", 85, B.high_temperature), ("LOW_BATTERY", 15, B.low_battery),
                              ("SPEED_VIOLATION", 25, B.speed_violation), ("SENSOR_OFFLINE", 5, B.offline_episodes)):
        rows = rule(spark, odd_dir)
        assert counts[kind, usual] == (rows.count(), rows.select("sensor_id").distinct().count())
    never = B.threshold_backtest(spark, odd_dir, trials={"SPEED_VIOLATION": [1e9, 1e9]}).collect()
    assert [(r.alerts, r.sensors) for r in never] == [(0, 0)]


@pytest.mark.parametrize("hour", [dt.datetime(2026, 5, 30, 1, tzinfo=dt.timezone.utc),
                                  dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)])
def test_history_shows_each_hour_as_it_was(spark, odd_dir, hour):
    sensors, containers, telemetry = (read_table(spark, odd_dir, t) for t in ("sensors", "containers", "telemetry"))
    shown = history.zone_stats_history(sensors, containers, telemetry, dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc))
    got = shown.filter(F.col("hour") == F.lit(hour)).drop("hour")
    known = telemetry.filter(F.col("msg_ts") <= F.lit(hour))
    want = reports.live_zone_stats(state.sensor_state(sensors, known), rules.annotate_events(known, containers), hour)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect())) != []


def test_history_without_readings_is_empty(spark, odd_dir):
    sensors, containers, telemetry = (read_table(spark, odd_dir, t) for t in ("sensors", "containers", "telemetry"))
    assert history.zone_stats_history(sensors, containers, telemetry.limit(0),
                                      dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)).count() == 0


def test_seeded_vessels_are_those_that_readings_name(spark, odd_dir, scratch_dir):
    known = {r.vessel_id: r for r in read_table(spark, odd_dir, "vessels").collect()}
    rows = {r.vessel_id: r for r in lake_jobs.seed_vessels(spark, odd_dir, lake=scratch_dir).collect()}
    good = V.screen_messages(read_table(spark, odd_dir, "messages"), read_table(spark, odd_dir, "vessels")).filter(
        "stage IN ('accepted', 'check_vessel_refs') AND vessel_id <> ''")
    assert set(rows) == set(known) | {r.vessel_id for r in good.select("vessel_id").collect()}
    assert all(rows[v].vessel_name == known[v].vessel_name for v in known)
    assert {rows[v].vessel_type for v in set(rows) - set(known)} <= {"Container Ship"}


def test_zone_stats_come_from_the_given_lake(spark, odd_dir, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    ingest.ingest_batch(spark, odd_dir, lake)
    from_lake = lake_jobs.zone_stats_from_lake(spark, os.path.join(scratch_dir, "no-tables-here"), lake)
    assert from_lake.agg(F.count("*")).first()[0] > 0
