"""Operator lookups: filtered, ordered and limited views of sensors, containers,
readings, anomalies and vessels.

Optional filters are exact equalities ANDed before the limit; an empty string
or None means no filter while ``False`` does filter. Every order ends with the
key, so ties are broken the same way on every run, and null placement is
spelled out. Limits are checked and an out-of-range limit raises ValueError.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.numbering import with_position, with_position_small
from quaystream.functions.timegrid import ts_lit
from quaystream.operators.events import ARRIVAL, PLACE, has_container
from quaystream.operators.rules import container_events


def check_limit(limit: int, upper: int) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= upper:
        raise ValueError(f"limit must be an integer from 1 to {upper}, got {limit!r}")
    return limit


def _filtered(df: DataFrame, **filters) -> DataFrame:
    for col, value in filters.items():
        if value is None or (isinstance(value, str) and value == ""):
            continue
        df = df.filter(F.col(col) == F.lit(value))
    return df


def list_sensors(sensors: DataFrame, zone: str | None = "", is_active: bool | None = None,
                 limit: int = 100) -> DataFrame:
    """Sensors by id (binary order), optionally of one zone and activity."""
    check_limit(limit, 1000)
    rows = _filtered(sensors, zone=zone, is_active=is_active)
    order = [F.col("sensor_id").asc()]
    top = rows.select("sensor_id", "sensor_type", "zone", "is_active", "last_seen").orderBy(*order).limit(limit)
    return with_position_small(top, order)


_CONTAINER_VIEW = (
    "container_id", "vessel_id", "current_zone", "current_lat", "current_lon", "equipment_status",
    "temperature_celsius", "is_flagged", "last_seen",
)


def _container_view(df: DataFrame) -> DataFrame:
    return df.select(
        "container_id", "vessel_id", "current_zone",
        F.col("current_lat").cast("double").alias("current_lat"),
        F.col("current_lon").cast("double").alias("current_lon"),
        "equipment_status", F.col("temperature_celsius").cast("double").alias("temperature_celsius"),
        "is_flagged", "last_seen")


def _newest_container() -> list[Column]:
    return [F.col("last_seen").desc_nulls_first(), F.col("container_id").asc()]


def list_containers(containers: DataFrame, zone: str | None = None, is_flagged: bool | None = None,
                    vessel_id: str | None = None, limit: int = 50) -> DataFrame:
    """Most recently seen containers first (never-seen ones lead), with optional filters."""
    check_limit(limit, 1000)
    rows = _filtered(containers, current_zone=zone, is_flagged=is_flagged, vessel_id=vessel_id)
    top = _container_view(rows).orderBy(*_newest_container()).limit(limit)
    return with_position_small(top, _newest_container())


def busiest(df: DataFrame, key: str) -> DataFrame:
    """One row holding the key value with the most rows, ties to the smallest value."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc(key)).limit(1).select(key)


def _history_columns() -> list[Column]:
    return [
        "event_id", "sensor_id", "zone",
        F.round("temperature", 2).alias("temperature_celsius"),
        F.round("humidity", 2).alias("humidity"),
        F.round("latitude", 7).alias("latitude"),
        F.round("longitude", 7).alias("longitude"),
        F.round("speed_kmh", 2).alias("speed_kmh"),
        F.round("battery_level", 2).alias("battery_level"),
        "equipment_status", "is_anomaly",
        F.col("event_ts").alias("event_timestamp"),
    ]


def _newest_reading() -> list[Column]:
    return [F.col("event_ts").desc(), F.col("msg_ts").desc(), F.col("msg_partition").desc(),
            F.col("msg_offset").desc()]


def container_history(telemetry: DataFrame, containers: DataFrame, container_id: str | None = None,
                      limit: int = 50, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest readings of one container, newest event time first.

    Without ``container_id`` the container with the most distinct readings is
    used. Only that container's readings are walked to flag them.
    """
    check_limit(limit, 500)
    if container_id is None:
        pick = busiest(telemetry.filter(has_container()).select("container_id", *PLACE).distinct(), "container_id")
        mine = telemetry.join(F.broadcast(pick), "container_id", "left_semi")  # a single row
        prior = containers.join(F.broadcast(pick), "container_id", "left_semi")
    else:
        mine = telemetry.filter(F.col("container_id") == F.lit(container_id))
        prior = containers.filter(F.col("container_id") == F.lit(container_id))
    events = container_events(mine, prior, cfg)
    top = events.orderBy(*_newest_reading()).limit(limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*_newest_reading())).cast("int"))
    return numbered.select("position", *_history_columns()).orderBy("position")


def container_history_all(telemetry: DataFrame, containers: DataFrame, per_container: int = 50,
                          cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest ``per_container`` readings of every container, newest first within each.

    The rank filter lets Spark keep a partial top-k per container in every task
    before the shuffle, so a busy container sends at most k rows per task.
    """
    events = container_events(telemetry, containers, cfg)
    w = Window.partitionBy("container_id").orderBy(*_newest_reading())
    ranked = events.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= per_container)
    return ranked.select("container_id", F.col("position").cast("int").alias("position"), *_history_columns())


def _newest_anomaly() -> list[Column]:
    return [F.col("detected_at").desc(), F.col("id").asc()]


def list_anomalies(anomalies: DataFrame, severity: str | None = None, is_resolved: bool | None = None,
                   anomaly_type: str | None = None, limit: int = 50) -> DataFrame:
    """Newest anomalies first, optionally filtered by severity, resolution and type."""
    check_limit(limit, 1000)
    rows = _filtered(anomalies, severity=severity, is_resolved=is_resolved, anomaly_type=anomaly_type)
    top = rows.select("id", "sensor_id", "container_id", "anomaly_type", "severity", "description",
                      "detected_at", "is_resolved", "resolved_by", "resolved_at").orderBy(*_newest_anomaly()).limit(limit)
    return with_position_small(top, _newest_anomaly())


def list_vessels(vessels: DataFrame, status: str | None = None) -> DataFrame:
    """All vessels by arrival (unknown arrival last), optionally of one status."""
    rows = _filtered(vessels, status=status).select(
        "vessel_id", "vessel_name", "flag_country", "vessel_type", "berth_location", "status", "arrival_time",
        "departure_time", "captain_name", F.col("gross_tonnage").cast("double").alias("gross_tonnage"))
    return with_position(rows, [F.col("arrival_time").asc_nulls_last(), F.col("vessel_id").asc()])


def vessel_containers(containers: DataFrame, vessel_id: str | None = None) -> DataFrame:
    """All containers of one vessel, most recently seen first (never seen first of all).

    Without ``vessel_id`` the vessel holding the most containers is used.
    """
    if vessel_id is None:
        rows = containers.join(F.broadcast(busiest(containers, "vessel_id")), "vessel_id", "left_semi")
    else:
        rows = containers.filter(F.col("vessel_id") == F.lit(vessel_id))
    return with_position(_container_view(rows), _newest_container())


def container_positions(state: DataFrame, as_of: _dt.datetime, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Containers seen in the last 15 minutes (no upper bound), positions kept even when null."""
    since = ts_lit(as_of) - F.expr(f"INTERVAL {cfg.positions_lookback_minutes} MINUTES")
    return state.filter(F.col("last_seen") >= since).select(
        "container_id", "vessel_id", F.col("current_zone").alias("zone"),
        F.col("current_lat").cast("double").alias("latitude"),
        F.col("current_lon").cast("double").alias("longitude"),
        "equipment_status", F.col("temperature_celsius").cast("double").alias("temperature_celsius"),
        "is_flagged", "last_seen")


def stale_positions(telemetry: DataFrame, containers: DataFrame, as_of: _dt.datetime, hours: float = 6) -> DataFrame:
    """Containers last located over ``hours`` ago although their sensors report since.

    The stored container row counts as a position too; at equal times a reading
    wins over it, and a later arrival over an earlier one. Coordinates of zero
    are no position.
    """
    cutoff = ts_lit(as_of - _dt.timedelta(hours=hours))

    def position(at: str, lat: str, lon: str, *arrival: Column) -> Column:
        lat7, lon7 = (F.round(F.col(c).cast("double"), 7) for c in (lat, lon))
        known = F.col(at).isNotNull() & (lat7 != 0) & (lon7 != 0)
        return F.when(known, F.struct(F.col(at).alias("at"), *arrival, lat7.alias("lat"), lon7.alias("lon")))

    readings = telemetry.filter(has_container()).select(
        "container_id", "sensor_id", "event_ts",
        position("event_ts", "latitude", "longitude", *[F.col(c) for c in ARRIVAL]).alias("_p"))
    stored = containers.select(
        "container_id", F.lit(None).cast("string").alias("sensor_id"), F.lit(None).cast("timestamp").alias("event_ts"),
        position("last_seen", "current_lat", "current_lon", F.lit(None).cast("timestamp").alias("msg_ts"),
                 *[F.lit(None).cast("long").alias(c) for c in ARRIVAL[1:]]).alias("_p"))
    per_sensor = readings.unionByName(stored).groupBy("container_id", "sensor_id").agg(
        F.max("_p").alias("_p"), F.max("event_ts").alias("_seen"))
    return per_sensor.groupBy("container_id").agg(
        F.max("_p").alias("_p"), F.max("_seen").alias("last_report_ts"),
        F.count_if(F.col("_seen") >= cutoff).alias("reporting_sensors"),
    ).filter((F.col("_p.at") < cutoff) & (F.col("last_report_ts") >= cutoff)).select(
        "container_id", F.col("_p.lat").alias("latitude"), F.col("_p.lon").alias("longitude"),
        F.col("_p.at").alias("position_ts"), "last_report_ts", "reporting_sensors")


# Reference SQL (DuckDB) of the first page of sensors and of anomalies with default filters.
LIST_SENSORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sensor_id) AS INTEGER) AS position, sensor_id, sensor_type, zone,
       is_active, last_seen
FROM sensors ORDER BY sensor_id LIMIT 100
"""
LIST_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id) AS INTEGER) AS position, id, sensor_id, container_id,
       anomaly_type, severity, description, detected_at, is_resolved, resolved_by, resolved_at
FROM anomalies ORDER BY detected_at DESC, id LIMIT 50
"""

# Reference SQL (DuckDB; {state} is the container-state statement, {as_of} a TIMESTAMPTZ literal)
# of the containers seen in the last 15 minutes.
CONTAINER_POSITIONS_SQL = """
SELECT container_id, vessel_id, current_zone AS zone, CAST(current_lat AS DOUBLE) AS latitude,
       CAST(current_lon AS DOUBLE) AS longitude, equipment_status,
       CAST(temperature_celsius AS DOUBLE) AS temperature_celsius, is_flagged, last_seen
FROM ({state}) WHERE last_seen >= {as_of} - INTERVAL 15 MINUTE
"""

# Reference SQL (DuckDB; {as_of} is the report time) of containers not located for six hours.
STALE_POSITIONS_SQL = """
WITH r AS (SELECT DISTINCT msg_ts, msg_partition, msg_offset, container_id, sensor_id, event_ts, latitude, longitude
           FROM telemetry WHERE container_id <> ''),
p AS (
    SELECT container_id, event_ts AS located, 1 AS live, msg_ts, msg_partition AS p, msg_offset AS o,
           round(latitude, 7) AS lat, round(longitude, 7) AS lon FROM r
    UNION ALL
    SELECT container_id, last_seen, 0, NULL, NULL, NULL, CAST(current_lat AS DOUBLE), CAST(current_lon AS DOUBLE)
    FROM containers
),
best AS (
    SELECT * FROM p WHERE located IS NOT NULL AND lat <> 0 AND lon <> 0
    QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY located DESC, live DESC, msg_ts DESC, p DESC, o DESC) = 1
)
SELECT container_id, any_value(lat) AS latitude, any_value(lon) AS longitude, any_value(located) AS position_ts,
       max(event_ts) AS last_report_ts, count(DISTINCT sensor_id) AS reporting_sensors
FROM best JOIN r USING (container_id)
WHERE located < {as_of} - INTERVAL 6 HOUR AND event_ts >= {as_of} - INTERVAL 6 HOUR
GROUP BY container_id
"""
