"""Keyed current state of sensors and containers, folded from readings.

State is a fold ``new_state = f(old_state, readings)``: the readings of a batch
are reduced per key with order-aware aggregates (``max_by`` on the arrival key),
which Spark combines map-side, so a hot key costs one partial row per task.
The reduced batch is then upserted into the prior state with a full outer join,
choosing columns by a "has readings" marker rather than ``coalesce`` so that a
null in the last reading overwrites the stored value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import ts_lit
from quaystream.operators.events import arrival_key, has_container
from quaystream.operators.project import sensor_type_of
from quaystream.operators.rules import container_events

SENSOR_STATE_COLUMNS = (
    "sensor_id", "sensor_type", "zone", "location_name", "manufacturer", "model", "firmware_version",
    "installation_date", "last_seen", "is_active", "metadata",
)
_SENSOR_KEPT = ("location_name", "manufacturer", "model", "firmware_version", "installation_date", "metadata")

CONTAINER_STATE_COLUMNS = (
    "container_id", "owner", "container_type", "max_weight_kg", "vessel_id", "current_zone", "current_lat",
    "current_lon", "prev_lat", "prev_lon", "equipment_status", "temperature_celsius", "last_seen", "is_flagged",
)


def last_sensor_readings(readings: DataFrame) -> DataFrame:
    """Per sensor, the zone and time of its last reading in arrival order.

    Crash-replay copies need no removal: a copy has the same arrival key and values.
    """
    return readings.groupBy("sensor_id").agg(
        F.max_by(F.struct("zone", "event_ts"), arrival_key()).alias("_last"))


def fold_sensor_readings(prior: DataFrame, readings: DataFrame) -> DataFrame:
    """Like :func:`last_sensor_readings`, but over the readings already in ``prior`` too.

    State kept by a stream has ``applied``, the arrival key of the reading behind
    each row, so an older reading or a copy that comes in later does not replace it.
    ``_reported`` marks the sensors of ``readings``.
    """
    seen = readings.select("sensor_id", arrival_key().alias("applied"), F.struct("zone", "event_ts").alias("_beat"),
                           F.lit(True).alias("_now"))
    if "applied" in prior.columns:
        seen = seen.unionByName(prior.filter(F.col("applied").isNotNull()).select(
            "sensor_id", "applied", F.struct("zone", F.col("last_seen").alias("event_ts")).alias("_beat"),
            F.lit(False).alias("_now")))
    return seen.groupBy("sensor_id").agg(F.max_by("_beat", "applied").alias("_last"), F.max("applied").alias("applied"),
                                         F.bool_or("_now").alias("_reported"))


def upsert_sensors(prior: DataFrame, last: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Apply per-sensor last readings (``sensor_id``, ``_last``) to prior sensor state.

    ``carry`` names extra columns of ``last`` passed through (such as a day key).
    """
    old = prior.select(
        "sensor_id", F.col("sensor_type").alias("_type"), F.col("zone").alias("_zone"),
        F.col("last_seen").alias("_seen"), F.col("is_active").alias("_active"), *_SENSOR_KEPT,
        F.lit(True).alias("_known"))
    j = old.join(last, "sensor_id", "full_outer")
    seen = F.col("_last").isNotNull()
    reported = F.col("_reported") if "_reported" in last.columns else seen
    return j.select(
        "sensor_id",
        F.when(F.col("_known"), F.col("_type")).otherwise(sensor_type_of(F.col("sensor_id"))).alias("sensor_type"),
        F.when(seen, F.col("_last.zone")).otherwise(F.col("_zone")).alias("zone"),
        *_SENSOR_KEPT[:5],
        F.when(seen, F.col("_last.event_ts")).otherwise(F.col("_seen")).alias("last_seen"),
        F.when(reported, F.lit(True)).otherwise(F.col("_active")).alias("is_active"),
        "metadata", *carry,
    )


def sensor_state(sensors: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Upsert each sensor's zone, last_seen and activity from its last reading."""
    return upsert_sensors(sensors, last_sensor_readings(telemetry))


def reduce_container_events(events: DataFrame, *keys: str) -> DataFrame:
    """Per container (and ``keys``), what its walked and flagged readings leave behind."""
    last = F.struct(
        F.col("zone"), F.round("latitude", 7).alias("lat"), F.round("longitude", 7).alias("lon"),
        F.col("stored_lat"), F.col("stored_lon"), F.col("equipment_status"),
        F.round("temperature", 2).alias("temperature"), F.col("event_ts"))
    return events.groupBy("container_id", *keys).agg(
        F.max_by(last, arrival_key()).alias("_last"),
        F.max_by("vessel_id", F.when(F.col("vessel_id").isNotNull(), arrival_key())).alias("_vessel"),
        F.bool_or("is_anomaly").alias("_flagged"),
    )


def join_slices(slices: DataFrame) -> DataFrame:
    """Per container, the reductions of its arrival slices put together."""
    return slices.groupBy("container_id").agg(
        F.max_by("_last", "slice").alias("_last"),
        F.max_by("_vessel", F.when(F.col("_vessel").isNotNull(), F.col("slice"))).alias("_vessel"),
        F.bool_or("_flagged").alias("_flagged"))


def upsert_containers(prior: DataFrame, reduced: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Apply per-container reductions to prior container state; ``carry`` passes extra
    columns of ``reduced`` through."""
    old = prior.select(
        "container_id", "owner", F.col("container_type").alias("_ctype"), "max_weight_kg",
        F.col("vessel_id").alias("_vessel0"), F.col("current_zone").alias("_zone0"),
        F.col("current_lat").alias("_lat0"), F.col("current_lon").alias("_lon0"),
        F.col("prev_lat").alias("_plat0"), F.col("prev_lon").alias("_plon0"),
        F.col("equipment_status").alias("_status0"), F.col("temperature_celsius").alias("_temp0"),
        F.col("last_seen").alias("_seen0"), F.col("is_flagged").alias("_flag0"), F.lit(True).alias("_known"))
    j = old.join(reduced, "container_id", "full_outer")
    seen = F.col("_last").isNotNull()

    def pick(new, old_col):
        return F.when(seen, new).otherwise(F.col(old_col))

    return j.select(
        "container_id", "owner",
        F.when(F.col("_known"), F.col("_ctype")).otherwise(F.lit("20ft")).alias("container_type"),
        "max_weight_kg",
        F.coalesce(F.col("_vessel"), F.col("_vessel0")).alias("vessel_id"),
        pick(F.col("_last.zone"), "_zone0").alias("current_zone"),
        pick(F.col("_last.lat").try_cast("decimal(10,7)"), "_lat0").alias("current_lat"),
        pick(F.col("_last.lon").try_cast("decimal(10,7)"), "_lon0").alias("current_lon"),
        pick(F.col("_last.stored_lat").try_cast("decimal(10,7)"), "_plat0").alias("prev_lat"),
        pick(F.col("_last.stored_lon").try_cast("decimal(10,7)"), "_plon0").alias("prev_lon"),
        pick(F.coalesce(F.col("_last.equipment_status"), F.lit("ACTIVE")), "_status0").alias("equipment_status"),
        pick(F.col("_last.temperature").try_cast("decimal(5,2)"), "_temp0").alias("temperature_celsius"),
        pick(F.col("_last.event_ts"), "_seen0").alias("last_seen"),
        (F.coalesce(F.col("_flag0"), F.lit(False)) | F.coalesce(F.col("_flagged"), F.lit(False))).alias("is_flagged"),
        *carry,
    )


def container_state(containers: DataFrame, telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert each container's position, previous position, status, vessel and flag."""
    return upsert_containers(containers, reduce_container_events(container_events(telemetry, containers, cfg)))


def stamp_audit(sensors: DataFrame, containers: DataFrame, telemetry: DataFrame,
                run_ts: _dt.datetime) -> DataFrame:
    """Creation and update stamps of every sensor and container after an upsert at ``run_ts``."""
    run = ts_lit(run_ts)

    def stamps(kind: str, prior: DataFrame, key: str, touched: DataFrame) -> DataFrame:
        old = prior.select(F.col(key).alias("entity_id"), F.col("created_at").alias("_c"),
                           F.col("updated_at").alias("_u"), F.lit(True).alias("_known"))
        hit = touched.select(F.col(key).alias("entity_id")).groupBy("entity_id").agg(F.lit(True).alias("_touched"))
        j = old.join(hit, "entity_id", "full_outer")
        return j.select(
            F.lit(kind).alias("kind"), "entity_id",
            F.when(F.col("_known"), F.col("_c")).otherwise(run).alias("created_at"),
            F.when(F.col("_touched"), run).otherwise(F.col("_u")).alias("updated_at"))

    return stamps("sensor", sensors, "sensor_id", telemetry.select("sensor_id")).unionByName(
        stamps("container", containers, "container_id",
               telemetry.filter(has_container()).select("container_id")))


# Reference SQL (DuckDB) of the sensor upsert: last reading per sensor by arrival, nulls kept.
SENSOR_STATE_SQL = """
WITH last AS (
    SELECT sensor_id, zone, event_ts FROM (
        SELECT sensor_id, zone, event_ts,
               row_number() OVER (PARTITION BY sensor_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
        FROM telemetry) WHERE rn = 1
)
SELECT coalesce(s.sensor_id, l.sensor_id) AS sensor_id,
       CASE WHEN s.sensor_id IS NOT NULL THEN s.sensor_type
            WHEN contains(l.sensor_id, 'GPS') THEN 'GPS'
            WHEN contains(l.sensor_id, 'TEMP') THEN 'TEMPERATURE'
            WHEN contains(l.sensor_id, 'MOV') THEN 'MOVEMENT'
            WHEN contains(l.sensor_id, 'EQP') THEN 'EQUIPMENT_STATUS'
            ELSE 'COMBINED' END AS sensor_type,
       CASE WHEN l.sensor_id IS NOT NULL THEN l.zone ELSE s.zone END AS zone,
       s.location_name, s.manufacturer, s.model, s.firmware_version, s.installation_date,
       CASE WHEN l.sensor_id IS NOT NULL THEN l.event_ts ELSE s.last_seen END AS last_seen,
       CASE WHEN l.sensor_id IS NOT NULL THEN true ELSE s.is_active END AS is_active,
       s.metadata
FROM sensors s FULL OUTER JOIN last l ON s.sensor_id = l.sensor_id
"""


def with_audit_stamps(new_state: DataFrame, prior: DataFrame, key: str, touched: DataFrame,
                      run_ts: _dt.datetime) -> DataFrame:
    """Add ``created_at`` and ``updated_at`` to upserted state.

    A key new in this run is created and updated at ``run_ts``; an existing key
    touched by a reading keeps its creation time and is updated at ``run_ts``,
    even when no value changed; an untouched key keeps both stamps.
    """
    run = ts_lit(run_ts)
    old = prior.select(key, F.col("created_at").alias("_c"), F.col("updated_at").alias("_u"))
    hit = touched.select(key).distinct().withColumn("_touched", F.lit(True))
    j = new_state.join(old, key, "left").join(hit, key, "left")
    return j.withColumn("created_at", F.coalesce(F.col("_c"), run)).withColumn(
        "updated_at", F.when(F.col("_touched"), run).otherwise(F.col("_u"))).drop("_c", "_u", "_touched")


# Reference SQL (DuckDB; {flags} is the event-flag statement) of the container upsert: last
# reading's values with nulls, the last non-null vessel, the pair held before the last reading,
# and the flag carried over.
CONTAINER_STATE_SQL = """
WITH flags AS ({flags}),
ev AS (
    SELECT t.*, f.is_anomaly FROM (
        SELECT * EXCLUDE (copy_no) FROM (
            SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_ts) AS copy_no
            FROM telemetry) WHERE copy_no = 1 AND container_id IS NOT NULL AND container_id <> '') t
    JOIN flags f USING (msg_partition, msg_offset)
),
walked AS (
    SELECT *,
           row_number() OVER (PARTITION BY container_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn,
           row_number() OVER w AS fwd,
           lag(round(latitude, 7)) OVER w AS plat, lag(round(longitude, 7)) OVER w AS plon
    FROM ev WINDOW w AS (PARTITION BY container_id ORDER BY msg_ts, msg_partition, msg_offset)
),
per AS (
    SELECT container_id,
           arg_max(vessel_id, (msg_ts, msg_partition, msg_offset)) FILTER (WHERE vessel_id IS NOT NULL) AS vessel,
           bool_or(is_anomaly) AS flagged
    FROM ev GROUP BY container_id
),
last AS (SELECT w.*, p.vessel, p.flagged FROM walked w JOIN per p USING (container_id) WHERE rn = 1)
SELECT coalesce(c.container_id, l.container_id) AS container_id, c.owner,
       CASE WHEN c.container_id IS NOT NULL THEN c.container_type ELSE '20ft' END AS container_type,
       c.max_weight_kg,
       coalesce(l.vessel, c.vessel_id) AS vessel_id,
       CASE WHEN l.container_id IS NOT NULL THEN l.zone ELSE c.current_zone END AS current_zone,
       CASE WHEN l.container_id IS NOT NULL THEN CAST(round(l.latitude, 7) AS DECIMAL(10,7)) ELSE c.current_lat END AS current_lat,
       CASE WHEN l.container_id IS NOT NULL THEN CAST(round(l.longitude, 7) AS DECIMAL(10,7)) ELSE c.current_lon END AS current_lon,
       CASE WHEN l.container_id IS NULL THEN c.prev_lat WHEN l.fwd = 1 THEN c.current_lat
            ELSE CAST(l.plat AS DECIMAL(10,7)) END AS prev_lat,
       CASE WHEN l.container_id IS NULL THEN c.prev_lon WHEN l.fwd = 1 THEN c.current_lon
            ELSE CAST(l.plon AS DECIMAL(10,7)) END AS prev_lon,
       CASE WHEN l.container_id IS NOT NULL THEN coalesce(l.equipment_status, 'ACTIVE') ELSE c.equipment_status END
           AS equipment_status,
       CASE WHEN l.container_id IS NOT NULL THEN TRY_CAST(round(l.temperature, 2) AS DECIMAL(5,2))
            ELSE c.temperature_celsius END AS temperature_celsius,
       CASE WHEN l.container_id IS NOT NULL THEN l.event_ts ELSE c.last_seen END AS last_seen,
       coalesce(c.is_flagged, false) OR coalesce(l.flagged, false) AS is_flagged
FROM containers c FULL OUTER JOIN last l ON c.container_id = l.container_id
"""
