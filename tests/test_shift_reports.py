"""Incidents, crane hours, cold-chain excursions and battery forecasts."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from quaystream.config import SEVERITIES, TerminalConfig
from quaystream.operators.cold_chain import cold_chain_excursions
from quaystream.operators.incidents import incidents
from quaystream.plans import batch as B
from quaystream.sources.tables import read_table

UTC = dt.timezone.utc


def test_incidents_equal_a_walk_over_the_log(spark, odd_dir):
    log = B.incident_log(spark, odd_dir).collect()
    start = lambda r: (str(r.sensor_id), r.anomaly_type)
    want = []
    for (sensor, kind), rows in itertools.groupby(sorted(log, key=lambda r: (*start(r), r.detected_at)), start):
        groups = []
        for r in rows:
            if not groups or r.detected_at - groups[-1][-1].detected_at > dt.timedelta(hours=6):
                groups.append([])
            groups[-1].append(r)
        for g in groups:
            open_ones = sum(not r.is_resolved for r in g)
            closed = max((r.resolved_at for r in g if r.resolved_at), default=None) if not open_ones else None
            want.append((sensor, kind, g[0].detected_at, g[-1].detected_at, len(g), open_ones,
                         max((r.severity for r in g), key=SEVERITIES.index), closed,
                         closed and (closed - g[0].detected_at) / dt.timedelta(microseconds=1) / 60_000_000))
    report = B.incident_report(spark, odd_dir).collect()
    assert sorted(map(repr, want)) == sorted(repr((str(r[0]), *r[1:])) for r in report)
    assert sum(r.anomalies for r in report) == len(log)


def test_a_larger_gap_gives_fewer_incidents(spark, odd_dir):
    logged = read_table(spark, odd_dir, "anomalies")
    counts = [incidents(logged, gap).count() for gap in (0, 1, 6, 48, 1000)]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == logged.select("sensor_id", "anomaly_type").distinct().count()
    assert incidents(logged.limit(0)).count() == 0


def test_crane_hours_add_up_and_ignore_copies(spark, odd_dir, scratch_dir):
    rows = B.crane_utilisation(spark, odd_dir)
    total = {r[0]: r[1] for r in rows.groupBy("sensor_id").agg(F.sum("observed_seconds")).collect()}
    reports = read_table(spark, odd_dir, "telemetry").filter("equipment_status IS NOT NULL")
    span = reports.groupBy("sensor_id").agg(F.min("event_ts").alias("a"), F.max("event_ts").alias("b")).collect()
    want = {r.sensor_id: (r.b - r.a).total_seconds() for r in span if r.sensor_id in total}
    assert total and total == pytest.approx(want)


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**7])
def test_excursions_span_slices_of_any_width(spark, slice_seconds):
    # Made-up temperatures, one every half hour: two excursions, the second still going on.
    temperatures = [4.0, 8.1, 9.5, 8.0, 7.0, 12.0, 11.0, 12.5]
    begin = dt.datetime(2026, 6, 1, tzinfo=UTC)
    time = [begin + dt.timedelta(minutes=30 * k) for k in range(len(temperatures))]
    rows = [(0, k, t, t, "TEMP-1", "C1", v) for k, (t, v) in enumerate(zip(time, temperatures))]
    rows += rows[2:4] + [(0, 90, begin, begin, "GPS-1", "C1", 50.0), (0, 91, begin, begin, "TEMP-1", "", 50.0)]
    telemetry = spark.createDataFrame(rows, "msg_partition long, msg_offset long, msg_ts timestamp, event_ts timestamp, "
                                            "sensor_id string, container_id string, temperature double")
    found = cold_chain_excursions(telemetry, cfg=TerminalConfig(sequence_slice_seconds=slice_seconds))
    found = found.withColumns({c: F.unix_micros(c) for c in ("started_at", "ended_at")}).orderBy("excursion").collect()
    micros = lambda t: round(t.timestamp() * 1_000_000)
    assert [tuple(r) for r in found] == [("C1", 1, micros(time[1]), micros(time[3]), 60.0, 2, 9.5),
                                         ("C1", 2, micros(time[5]), None, 60.0, 3, 12.5)]


def test_forecast_only_moves_its_levels_with_the_report_time(spark, odd_dir):
    now, later = (B.battery_forecast(spark, odd_dir, dt.datetime(2026, 6, d, tzinfo=UTC)) for d in (2, 12))
    fixed = ("sensor_id", "readings", "drain_per_day")
    assert sorted(map(repr, now.select(*fixed).collect())) == sorted(map(repr, later.select(*fixed).collect()))
    drop = now.join(later.select("sensor_id", F.col("level_now").alias("then")), "sensor_id").filter(
        F.abs(F.col("level_now") - F.col("then") - 10 * F.col("drain_per_day")) > 1e-4)
    assert drop.count() == 0
