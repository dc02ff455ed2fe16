"""Batch jobs over the stored tables.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet dataset per
table, plus keyword parameters with the terminal's defaults, and returns a lazy
DataFrame. Report time defaults to the end of the recorded traffic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_AS_OF, DEFAULT_CONFIG, TerminalConfig
from quaystream.operators import alerts as A
from quaystream.operators import backtest
from quaystream.operators import battery
from quaystream.operators import cold_chain
from quaystream.operators import dwell
from quaystream.operators import history
from quaystream.operators import incidents
from quaystream.operators import lookups as Q
from quaystream.operators import offline as K
from quaystream.operators import project as P
from quaystream.operators import reports as R
from quaystream.operators import resolve as S
from quaystream.operators import rules as RU
from quaystream.operators import state as ST
from quaystream.operators import status as D
from quaystream.operators import utilisation
from quaystream.functions.timegrid import ts_lit
from quaystream.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# -- rules -------------------------------------------------------------------

def high_temperature(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return RU.high_temperature(_t(spark, root, "telemetry"), cfg)


def invalid_gps(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return RU.invalid_gps(_t(spark, root, "telemetry"), cfg)


def equipment_error(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return RU.equipment_error(_t(spark, root, "telemetry"), cfg)


def low_battery(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return RU.low_battery(_t(spark, root, "telemetry"), cfg)


def speed_violation(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return RU.speed_violation(_t(spark, root, "telemetry"), cfg)


def unexpected_movement(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return RU.unexpected_movement(_t(spark, root, "telemetry"), _t(spark, root, "containers"), cfg)


def detect_anomalies(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return RU.detect_anomalies(_t(spark, root, "telemetry"), _t(spark, root, "containers"), cfg)


def flag_events(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return RU.flag_events(_t(spark, root, "telemetry"), _t(spark, root, "containers"), cfg)


def project_events(spark: SparkSession, root: str) -> DataFrame:
    return P.project_events(_t(spark, root, "telemetry"))


def classify_sensors(spark: SparkSession, root: str) -> DataFrame:
    return P.classify_sensors(_t(spark, root, "telemetry"))


# -- state -------------------------------------------------------------------

def sensor_state(spark: SparkSession, root: str) -> DataFrame:
    return ST.sensor_state(_t(spark, root, "sensors"), _t(spark, root, "telemetry"))


def container_state(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return ST.container_state(_t(spark, root, "containers"), _t(spark, root, "telemetry"), cfg)


def stamp_audit(spark: SparkSession, root: str, run_ts: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ST.stamp_audit(_t(spark, root, "sensors"), _t(spark, root, "containers"),
                          _t(spark, root, "telemetry"), run_ts)


def offline_sweep(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                  cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return K.offline_sweep(sensor_state(spark, root), as_of, cfg)


def offline_episodes(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                     cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return K.offline_episodes(_t(spark, root, "telemetry"), as_of, cfg)


def resolve_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return S.resolve_anomalies(_t(spark, root, "anomalies"), _t(spark, root, "resolutions"))


def seed_dimensions(spark: SparkSession, root: str, seed: DataFrame | None = None) -> DataFrame:
    """Sensors plus the seed sensors whose id is absent; existing rows win."""
    sensors = _t(spark, root, "sensors")
    if seed is None:
        # the default seed: one GPS and one temperature sensor, other columns unknown
        seed = spark.createDataFrame(
            [(0, "S-GPS-SEED-001", "GPS"), (1, "S-TEMP-SEED-001", "TEMPERATURE")],
            "seed_order int, sensor_id string, sensor_type string")
    if "seed_order" not in seed.columns:
        seed = seed.withColumn("seed_order", F.monotonically_increasing_id())
    for field in sensors.schema.fields:
        if field.name not in seed.columns:
            seed = seed.withColumn(field.name, F.lit(None).cast(field.dataType))
    merged = S.seed_dimension(sensors, seed, "sensor_id")
    return merged.select("sensor_id", "sensor_type", "zone", "is_active")


# -- reports -----------------------------------------------------------------

def _annotated(spark: SparkSession, root: str, cfg: TerminalConfig) -> DataFrame:
    return RU.annotate_events(_t(spark, root, "telemetry"), _t(spark, root, "containers"), cfg)


def _last_hour(spark: SparkSession, root: str, as_of: _dt.datetime, cfg: TerminalConfig) -> DataFrame:
    since = ts_lit(as_of) - F.expr(f"INTERVAL {cfg.stats_lookback_minutes} MINUTES")
    return RU.recent_events(_t(spark, root, "telemetry"), _t(spark, root, "containers"), since, cfg)


def live_zone_stats(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.live_zone_stats(sensor_state(spark, root), _last_hour(spark, root, as_of, cfg), as_of, cfg)


def live_zone_stats_approx(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                           cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.live_zone_stats_approx(sensor_state(spark, root), _last_hour(spark, root, as_of, cfg), as_of, cfg)


def sensor_health(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                  cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.sensor_health(sensor_state(spark, root), _t(spark, root, "telemetry"), as_of, cfg)


def anomaly_summary(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.anomaly_summary(_t(spark, root, "anomalies"), as_of, cfg)


def vessel_status(spark: SparkSession, root: str) -> DataFrame:
    return R.vessel_status(_t(spark, root, "vessels"), _t(spark, root, "containers"))


def kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.kpis(_t(spark, root, "containers"), _t(spark, root, "anomalies"), _t(spark, root, "sensors"),
                  _t(spark, root, "vessels"))


def severity_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.severity_summary(_t(spark, root, "anomalies"))


def container_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.container_summary(_t(spark, root, "containers"))


def gold_snapshot(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                  cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    anomalies = _t(spark, root, "anomalies")
    return R.gold_snapshot(live_zone_stats(spark, root, as_of, cfg), R.severity_summary(anomalies),
                           R.container_summary(_t(spark, root, "containers")), as_of)


# -- lookups -----------------------------------------------------------------

def list_sensors(spark: SparkSession, root: str, zone: str | None = "", is_active: bool | None = None,
                 limit: int = 100) -> DataFrame:
    return Q.list_sensors(_t(spark, root, "sensors"), zone, is_active, limit)


def list_containers(spark: SparkSession, root: str, zone: str | None = None, is_flagged: bool | None = None,
                    vessel_id: str | None = None, limit: int = 50) -> DataFrame:
    return Q.list_containers(_t(spark, root, "containers"), zone, is_flagged, vessel_id, limit)


def container_history(spark: SparkSession, root: str, container_id: str | None = None, limit: int = 50,
                      cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return Q.container_history(_t(spark, root, "telemetry"), _t(spark, root, "containers"), container_id,
                               limit, cfg)


def container_history_all(spark: SparkSession, root: str, per_container: int = 50,
                          cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return Q.container_history_all(_t(spark, root, "telemetry"), _t(spark, root, "containers"),
                                   per_container, cfg)


def list_anomalies(spark: SparkSession, root: str, severity: str | None = None, is_resolved: bool | None = None,
                   anomaly_type: str | None = None, limit: int = 50) -> DataFrame:
    return Q.list_anomalies(_t(spark, root, "anomalies"), severity, is_resolved, anomaly_type, limit)


def list_vessels(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    return Q.list_vessels(_t(spark, root, "vessels"), status)


def vessel_containers(spark: SparkSession, root: str, vessel_id: str | None = None) -> DataFrame:
    return Q.vessel_containers(_t(spark, root, "containers"), vessel_id)


def container_positions(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                        cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return Q.container_positions(container_state(spark, root, cfg), as_of, cfg)


def stale_positions(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    hours: float = 6) -> DataFrame:
    return Q.stale_positions(_t(spark, root, "telemetry"), _t(spark, root, "containers"), as_of, hours)


def threshold_backtest(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                       trials: dict | None = None, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return backtest.threshold_backtest(_t(spark, root, "telemetry"), as_of, trials, cfg)


def zone_stats_history(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                       cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return history.zone_stats_history(_t(spark, root, "sensors"), _t(spark, root, "containers"),
                                      _t(spark, root, "telemetry"), as_of, cfg)


# -- status board ------------------------------------------------------------

def zone_health(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return D.zone_health(live_zone_stats(spark, root, as_of, cfg))


def battery_bands(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.battery_bands(sensor_health(spark, root, as_of))


def signal_bands(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.signal_bands(sensor_health(spark, root, as_of))


def sensor_online_status(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.sensor_online_status(sensor_health(spark, root, as_of))


def sensor_health_ranked(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.sensor_health_ranked(sensor_health(spark, root, as_of))


def sensor_health_board(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.sensor_health_board(sensor_health(spark, root, as_of))


def open_anomaly_feed(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.open_anomaly_feed(_t(spark, root, "anomalies"), as_of)


def open_anomaly_feed_by_zone(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                              per_zone: int = 20) -> DataFrame:
    return D.open_anomaly_feed_by_zone(_t(spark, root, "anomalies"), as_of, per_zone)


def container_dwell(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return dwell.container_dwell(_t(spark, root, "telemetry"), cfg)


def crane_utilisation(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return utilisation.crane_utilisation(_t(spark, root, "sensors"), _t(spark, root, "telemetry"), cfg)


def cold_chain_excursions(spark: SparkSession, root: str, limit: float = 8.0,
                          cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return cold_chain.cold_chain_excursions(_t(spark, root, "telemetry"), limit, cfg)


def battery_forecast(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                     limit: float = DEFAULT_CONFIG.low_battery) -> DataFrame:
    return battery.battery_forecast(_t(spark, root, "telemetry"), as_of, limit)


# -- alerts and the anomaly log ------------------------------------------------

def anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.anomaly_alerts(_t(spark, root, "anomalies"))


def offline_alerts(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return A.offline_alerts(_t(spark, root, "anomalies"), cfg)


def anomaly_log_rows(telemetry: DataFrame, containers: DataFrame, as_of: _dt.datetime,
                     cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule hits plus offline episodes of the readings, with stable ids, unresolved."""
    hits = RU.detect_anomalies(telemetry, containers, cfg).select(
        "anomaly_id", "anomaly_type", "severity", "sensor_id", "event_id", "zone", "detected_at", "description")
    opened = K.silence_openings(telemetry, as_of, cfg)
    offline = opened.select(
        K.offline_anomaly_id().alias("anomaly_id"), F.lit("SENSOR_OFFLINE").alias("anomaly_type"),
        F.lit("HIGH").alias("severity"), "sensor_id", F.lit(None).cast("string").alias("event_id"), "zone",
        "detected_at", K.offline_description(F.col("sensor_id"), F.col("zone"), cfg).alias("description"))
    return hits.unionByName(offline).withColumn("is_resolved", F.lit(False))


def anomaly_log(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return anomaly_log_rows(_t(spark, root, "telemetry"), _t(spark, root, "containers"), as_of, cfg)


def incident_log(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                 cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """All anomalies: those already logged, with their resolutions, and those of the readings."""
    shared = ("sensor_id", "anomaly_type", "severity", "detected_at")
    logged = S.resolve_anomalies(_t(spark, root, "anomalies"), _t(spark, root, "resolutions"), keep=shared)
    fresh = anomaly_log(spark, root, as_of, cfg).withColumn("resolved_at", F.lit(None).cast("timestamp"))
    columns = (*shared, "is_resolved", "resolved_at")
    return logged.select(*columns).unionByName(fresh.select(*columns))


def incident_report(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, gap_hours: float = 6,
                    cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return incidents.incidents(incident_log(spark, root, as_of, cfg), gap_hours)


def alert_outbox(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, bot_id: str = "bot-0",
                 chat_id: str = "chat-0", cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return A.outbox_rows(anomaly_log(spark, root, as_of, cfg), bot_id, chat_id, cfg)


def offline_alert_feed(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                       cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    opened = K.silence_openings(_t(spark, root, "telemetry"), as_of, cfg)
    return opened.select("sensor_id", "detected_at", F.lit("SENSOR_OFFLINE").alias("anomaly_type"),
                         A.offline_alert_text(F.col("sensor_id"), F.col("zone"), cfg).alias("message"))
