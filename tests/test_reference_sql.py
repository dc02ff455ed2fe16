"""Distributed queries against their reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from quaystream.operators import (alerts, battery, cold_chain, dwell, lookups, offline, project, reports, resolve, rules,
                                  state, status, utilisation)
from quaystream.plans import batch as B
from tests.conftest import data_dir

AS_OF = "TIMESTAMPTZ '2026-06-02 00:00:00+00'"
TABLES = ("telemetry", "sensors", "containers", "vessels", "anomalies", "resolutions")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


HEALTH = reports.SENSOR_HEALTH_SQL.format(state=state.SENSOR_STATE_SQL, as_of=AS_OF)
ZONES = reports.LIVE_ZONE_STATS_SQL.format(flags=rules.FLAG_EVENTS_SQL, state=state.SENSOR_STATE_SQL, as_of=AS_OF)

CONTAINERS = state.CONTAINER_STATE_SQL.format(flags=rules.FLAG_EVENTS_SQL)

CASES = {
    "stale_positions": (lambda s, r: B.stale_positions(s, r), lookups.STALE_POSITIONS_SQL.format(as_of=AS_OF)),
    "container_dwell": (lambda s, r: B.container_dwell(s, r), dwell.CONTAINER_DWELL_SQL),
    "crane_utilisation": (lambda s, r: B.crane_utilisation(s, r), utilisation.CRANE_UTILISATION_SQL),
    "cold_chain_excursions": (lambda s, r: B.cold_chain_excursions(s, r), cold_chain.COLD_CHAIN_EXCURSIONS_SQL),
    "battery_forecast": (lambda s, r: B.battery_forecast(s, r), battery.BATTERY_FORECAST_SQL.format(as_of=AS_OF)),
    "open_anomaly_feed_by_zone": (lambda s, r: B.open_anomaly_feed_by_zone(s, r).drop("age"), status.ZONE_FEED_SQL),
    "flag_events": (lambda s, r: B.flag_events(s, r), rules.FLAG_EVENTS_SQL),
    "sensor_state": (lambda s, r: B.sensor_state(s, r), state.SENSOR_STATE_SQL),
    "live_zone_stats": (lambda s, r: B.live_zone_stats(s, r), reports.LIVE_ZONE_STATS_SQL.format(
        flags=rules.FLAG_EVENTS_SQL, state=state.SENSOR_STATE_SQL, as_of=AS_OF)),
    "sensor_health": (lambda s, r: B.sensor_health(s, r), reports.SENSOR_HEALTH_SQL.format(
        state=state.SENSOR_STATE_SQL, as_of=AS_OF)),
    "anomaly_summary": (lambda s, r: B.anomaly_summary(s, r), reports.ANOMALY_SUMMARY_SQL.format(as_of=AS_OF)),
    "vessel_status": (lambda s, r: B.vessel_status(s, r), reports.VESSEL_STATUS_SQL),
    "kpis": (lambda s, r: B.kpis(s, r), reports.KPIS_SQL),
    "severity_summary": (lambda s, r: B.severity_summary(s, r), reports.SEVERITY_SUMMARY_SQL),
    "container_summary": (lambda s, r: B.container_summary(s, r), reports.CONTAINER_SUMMARY_SQL),
    "offline_episodes": (lambda s, r: B.offline_episodes(s, r), offline.OFFLINE_EPISODES_SQL.format(as_of=AS_OF)),
    "resolve_anomalies": (lambda s, r: B.resolve_anomalies(s, r), resolve.RESOLVE_ANOMALIES_SQL),
    "high_temperature": (lambda s, r: B.high_temperature(s, r), rules.HIGH_TEMPERATURE_SQL),
    "invalid_gps": (lambda s, r: B.invalid_gps(s, r), rules.INVALID_GPS_SQL),
    "equipment_error": (lambda s, r: B.equipment_error(s, r), rules.EQUIPMENT_ERROR_SQL),
    "low_battery": (lambda s, r: B.low_battery(s, r), rules.LOW_BATTERY_SQL),
    "speed_violation": (lambda s, r: B.speed_violation(s, r), rules.SPEED_VIOLATION_SQL),
    "classify_sensors": (lambda s, r: B.classify_sensors(s, r), project.CLASSIFY_SENSORS_SQL),
    "anomaly_alerts": (lambda s, r: B.anomaly_alerts(s, r), alerts.ANOMALY_ALERTS_SQL),
    "offline_alerts": (lambda s, r: B.offline_alerts(s, r), alerts.OFFLINE_ALERTS_SQL),
    "battery_bands": (lambda s, r: B.battery_bands(s, r), status.BATTERY_BANDS_SQL.format(health=HEALTH)),
    "signal_bands": (lambda s, r: B.signal_bands(s, r), status.SIGNAL_BANDS_SQL.format(health=HEALTH)),
    "sensor_online_status": (lambda s, r: B.sensor_online_status(s, r),
                             status.SENSOR_ONLINE_STATUS_SQL.format(health=HEALTH)),
    "zone_health": (lambda s, r: B.zone_health(s, r), status.ZONE_HEALTH_SQL.format(zone_stats=ZONES)),
    "list_sensors": (lambda s, r: B.list_sensors(s, r), lookups.LIST_SENSORS_SQL),
    "list_anomalies": (lambda s, r: B.list_anomalies(s, r), lookups.LIST_ANOMALIES_SQL),
    "container_state": (lambda s, r: B.container_state(s, r), CONTAINERS),
    "container_positions": (lambda s, r: B.container_positions(s, r),
                            lookups.CONTAINER_POSITIONS_SQL.format(state=CONTAINERS, as_of=AS_OF)),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    build, sql = CASES[name]
    got = _rows(build(spark, root).collect())
    want = _rows(duck(root, sql))
    assert len(got) == len(want)
    assert got == want
