"""The six reading rules, their fan-out into anomaly rows, and event flags.

Rules are independent predicates over one reading, so a reading can raise up to
six anomalies. They compare the unrounded doubles with strict thresholds, and a
null input never fires. Five rules look at the reading alone and run as one
projection; the movement rule needs the container's previous position and
comes from :func:`quaystream.operators.events.walk_containers`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.ids import stable_uuid
from quaystream.functions.text import one_decimal, py_float_text
from quaystream.operators.events import distinct_records, has_container, walk_containers

RULE_TYPES = ("HIGH_TEMPERATURE", "INVALID_GPS", "EQUIPMENT_ERROR", "LOW_BATTERY",
              "SPEED_VIOLATION", "UNEXPECTED_MOVEMENT")
SEVERITY = {
    "HIGH_TEMPERATURE": "CRITICAL", "INVALID_GPS": "HIGH", "EQUIPMENT_ERROR": "HIGH",
    "LOW_BATTERY": "MEDIUM", "SPEED_VIOLATION": "HIGH", "UNEXPECTED_MOVEMENT": "HIGH",
}
def _null_double() -> Column:
    return F.lit(None).cast("double")


def _num(x: float) -> str:
    return repr(float(x))


# Rule predicates are left null on null input: in a filter or a ``when`` a null
# predicate does not fire, and the bare comparison can be pushed to the scan.

def high_temperature_fires(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    return F.col("temperature") > F.lit(cfg.high_temperature)


def invalid_gps_fires(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    outside = ~lat.between(cfg.lat_min, cfg.lat_max) | ~lon.between(cfg.lon_min, cfg.lon_max)
    return lat.isNotNull() & lon.isNotNull() & outside


def equipment_error_fires(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    return F.col("equipment_status").isin("ERROR", "OFFLINE")


def low_battery_fires(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    return F.col("battery_level") < F.lit(cfg.low_battery)


def speed_violation_fires(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    return F.col("zone").isin(*cfg.speed_limited_zones) & (F.col("speed_kmh") > F.lit(cfg.speed_limit_kmh))


def rule_hits(cfg: TerminalConfig = DEFAULT_CONFIG) -> dict[str, tuple[Column, Column, Column, Column]]:
    """Per rule: (fires, detected value, threshold, description).

    The movement rule reads ``moved`` and ``distance_m`` from the container walk.
    """
    t, b, v = F.col("temperature"), F.col("battery_level"), F.col("speed_kmh")
    lat, lon, dist = F.col("latitude"), F.col("longitude"), F.col("distance_m")
    return {
        "HIGH_TEMPERATURE": (
            high_temperature_fires(cfg), t, F.lit(cfg.high_temperature),
            F.concat(F.lit("Temperature "), py_float_text(t),
                     F.lit(f"°C exceeds threshold {_num(cfg.high_temperature)}°C"))),
        "INVALID_GPS": (
            invalid_gps_fires(cfg), lat, _null_double(),
            F.concat(F.lit("GPS ("), py_float_text(lat), F.lit(", "), py_float_text(lon),
                     F.lit(") outside port bounds."))),
        "EQUIPMENT_ERROR": (
            equipment_error_fires(cfg), _null_double(), _null_double(),
            F.concat(F.lit("Equipment reported status: "), F.col("equipment_status"))),
        "LOW_BATTERY": (
            low_battery_fires(cfg), b, F.lit(cfg.low_battery),
            F.concat(F.lit("Sensor "), F.col("sensor_id"), F.lit(" battery at "), one_decimal(b),
                     F.lit(f"% (threshold {_num(cfg.low_battery)}%)"))),
        "SPEED_VIOLATION": (
            speed_violation_fires(cfg), v, F.lit(cfg.speed_limit_kmh),
            F.concat(F.lit("Speed "), py_float_text(v),
                     F.lit(f" km/h exceeds limit {_num(cfg.speed_limit_kmh)} km/h in "), F.col("zone"))),
        "UNEXPECTED_MOVEMENT": (
            F.col("moved"), F.round(dist, 1), F.lit(cfg.movement_limit_m),
            F.concat(F.lit("Container "), F.col("container_id"), F.lit(" moved "),
                     F.bround(dist, 0).cast("long").cast("string"), F.lit(" m unexpectedly."))),
    }


def hit_detail(kind: Column, cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    """Severity, description and values of the hit of rule ``kind`` on the current row."""
    hits = rule_hits(cfg)

    def pick(i: int, cast: str) -> Column:
        out = None
        for k in RULE_TYPES:
            val = hits[k][i].cast(cast)
            out = F.when(kind == k, val) if out is None else out.when(kind == k, val)
        return out

    severity = None
    for k in RULE_TYPES:
        severity = F.when(kind == k, F.lit(SEVERITY[k])) if severity is None else severity.when(kind == k, F.lit(SEVERITY[k]))
    return F.struct(kind.alias("anomaly_type"), severity.alias("severity"), pick(3, "string").alias("description"),
                    pick(1, "double").alias("detected_value"), pick(2, "double").alias("threshold_value"))


def reading_rules_fire(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    """True when any of the five single-reading rules fires."""
    return (high_temperature_fires(cfg) | invalid_gps_fires(cfg) | equipment_error_fires(cfg)
            | low_battery_fires(cfg) | speed_violation_fires(cfg))


def with_hits(events: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``hits`` (fired rule types in rule order), ``hit_count`` and ``is_anomaly`` to walked events."""
    hits = rule_hits(cfg)
    kinds = F.filter(F.array(*[F.when(hits[k][0], F.lit(k)) for k in RULE_TYPES]), lambda h: h.isNotNull())
    events = events.withColumn("hits", kinds).withColumn("hit_count", F.size("hits").cast("int"))
    return events.withColumn("is_anomaly", F.col("hit_count") > 0)


def container_events(telemetry: DataFrame, containers: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct readings with a container, walked and with their rule hits."""
    return with_hits(walk_containers(telemetry, containers, cfg), cfg)


def unmoved(loose: DataFrame) -> DataFrame:
    """Distinct readings without a container, in the layout of walked ones."""
    return (distinct_records(loose).withColumn("stored_lat", _null_double()).withColumn("stored_lon", _null_double())
            .withColumn("distance_m", _null_double()).withColumn("moved", F.lit(False)))


def annotate_events(telemetry: DataFrame, containers: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG,
                    hits_only: bool = False) -> DataFrame:
    """Distinct events with their rule hits.

    Adds ``stored_lat``, ``stored_lon``, ``distance_m``, ``moved``, ``hits``
    (array of hit structs in rule order), ``hit_count`` and ``is_anomaly``.
    Container readings go through the position walk; the others (a fifth of
    the traffic, all under a null or empty key) bypass it and are only
    de-duplicated. With ``hits_only`` the result keeps only events with a hit,
    and readings without a container are filtered before de-duplication.
    """
    walked = walk_containers(telemetry, containers, cfg)
    loose = telemetry.filter(~has_container())
    if hits_only:
        loose = loose.filter(reading_rules_fire(cfg))
    events = with_hits(walked.unionByName(unmoved(loose)), cfg)
    if hits_only:
        events = events.filter(F.col("is_anomaly"))
    return events


def rule_anomaly_id(kind: Column) -> Column:
    """Stable id of a rule hit: one per (record, rule)."""
    return stable_uuid(F.lit("rule"), F.col("msg_partition"), F.col("msg_offset"), kind)


def detect_anomalies(telemetry: DataFrame, containers: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """All rule hits, one row per (event, rule), with the reading's identity and payload."""
    return anomaly_rows(annotate_events(telemetry, containers, cfg, hits_only=True), cfg)


def anomaly_rows(annotated: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fan annotated events out into one anomaly row per rule hit; ``carry`` passes extra columns through."""
    exploded = annotated.filter(F.col("hit_count") > 0).select("*", F.explode("hits").alias("_kind"))
    exploded = exploded.select("msg_partition", "msg_offset", "event_id", "sensor_id", "container_id", "zone",
                               "payload", "event_ts", hit_detail(F.col("_kind"), cfg).alias("h"), *carry)
    return exploded.select(
        "msg_partition", "msg_offset",
        rule_anomaly_id(F.col("h.anomaly_type")).alias("anomaly_id"),
        "event_id", "sensor_id", "container_id",
        F.col("h.anomaly_type").alias("anomaly_type"),
        F.col("h.severity").alias("severity"),
        F.col("h.description").alias("description"),
        F.col("h.detected_value").try_cast("decimal(12,4)").alias("detected_value"),
        F.col("h.threshold_value").try_cast("decimal(12,4)").alias("threshold_value"),
        "zone",
        F.col("payload").alias("raw_payload"),
        F.col("event_ts").alias("detected_at"), *carry,
    )


def flag_events(telemetry: DataFrame, containers: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per event with ``is_anomaly`` (never null) and its number of rule hits."""
    ev = annotate_events(telemetry, containers, cfg)
    return ev.select("msg_partition", "msg_offset", "event_id", "sensor_id", "container_id", "event_ts",
                     "is_anomaly", "hit_count")


def _single_rule(telemetry: DataFrame, kind: str, cfg: TerminalConfig) -> DataFrame:
    fires, value, threshold, description = rule_hits(cfg)[kind]
    # the output is a function of the record, so copies give equal rows
    return telemetry.filter(fires).select(
        "msg_partition", "msg_offset", "event_id", "sensor_id",
        value.cast("double").alias("detected_value"),
        threshold.cast("double").alias("threshold_value"),
        description.alias("description"),
    ).distinct()


def high_temperature(telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings hotter than the limit, as critical temperature hits."""
    return _single_rule(telemetry, "HIGH_TEMPERATURE", cfg)


def invalid_gps(telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings with both coordinates present and outside the terminal geofence."""
    return _single_rule(telemetry, "INVALID_GPS", cfg)


def equipment_error(telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings whose equipment reports ERROR or OFFLINE."""
    return _single_rule(telemetry, "EQUIPMENT_ERROR", cfg)


def low_battery(telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings with battery below the limit."""
    return _single_rule(telemetry, "LOW_BATTERY", cfg)


def speed_violation(telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings over the speed limit inside speed-limited zones."""
    return _single_rule(telemetry, "SPEED_VIOLATION", cfg)


def unexpected_movement(telemetry: DataFrame, containers: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Container readings farther than the movement limit from the stored position."""
    fires, value, threshold, description = rule_hits(cfg)["UNEXPECTED_MOVEMENT"]
    moved = walk_containers(telemetry, containers, cfg).filter(F.col("moved"))
    return moved.select(
        "msg_partition", "msg_offset", "event_id", "container_id",
        value.alias("distance_m"), threshold.cast("double").alias("threshold_value"),
        description.alias("description"),
    )


# Reference SQL (DuckDB dialect, tables as views by name) of the event flags: an
# independent statement of the rules used to check the distributed version.
FLAG_EVENTS_SQL = """
WITH ev AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_ts) AS copy_no
        FROM telemetry) WHERE copy_no = 1
),
walk AS (
    SELECT ev.msg_partition, ev.msg_offset, ev.latitude, ev.longitude,
           CASE WHEN row_number() OVER w = 1 THEN CAST(c.current_lat AS DOUBLE)
                ELSE lag(round(ev.latitude, 7)) OVER w END AS s_lat,
           CASE WHEN row_number() OVER w = 1 THEN CAST(c.current_lon AS DOUBLE)
                ELSE lag(round(ev.longitude, 7)) OVER w END AS s_lon
    FROM ev LEFT JOIN containers c ON c.container_id = ev.container_id
    WHERE ev.container_id IS NOT NULL AND ev.container_id <> ''
    WINDOW w AS (PARTITION BY ev.container_id ORDER BY ev.msg_ts, ev.msg_partition, ev.msg_offset)
),
moved AS (
    SELECT msg_partition, msg_offset FROM (
        SELECT *, pow(sin(radians(latitude - s_lat) / 2), 2)
                  + cos(radians(s_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - s_lon) / 2), 2) AS a
        FROM walk
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND s_lat IS NOT NULL AND s_lon IS NOT NULL
          AND s_lat <> 0 AND s_lon <> 0)
    WHERE 6371000.0 * 2 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) > 200.0
),
hits AS (
    SELECT ev.*,
           CAST(coalesce(temperature > 85.0, false) AS INTEGER)
         + CAST(coalesce(latitude IS NOT NULL AND longitude IS NOT NULL
                         AND NOT (latitude BETWEEN 33.0 AND 34.5 AND longitude BETWEEN -8.5 AND -7.0), false) AS INTEGER)
         + CAST(coalesce(equipment_status IN ('ERROR', 'OFFLINE'), false) AS INTEGER)
         + CAST(coalesce(battery_level < 15.0, false) AS INTEGER)
         + CAST(coalesce(zone IN ('YARD_NORTH', 'YARD_SOUTH', 'WAREHOUSE_1', 'WAREHOUSE_2', 'GATE_ENTRY', 'GATE_EXIT')
                         AND speed_kmh > 25.0, false) AS INTEGER)
         + CAST(m.msg_offset IS NOT NULL AS INTEGER) AS hit_count
    FROM ev LEFT JOIN moved m USING (msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset, event_id, sensor_id, container_id, event_ts, hit_count > 0 AS is_anomaly, hit_count
FROM hits
"""


def recent_events(telemetry: DataFrame, containers: DataFrame, since: Column,
                  cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct events with ``event_ts >= since``, annotated like :func:`annotate_events`.

    The movement rule needs each container reading's predecessor in arrival
    order, which may lie anywhere in the history. Only a container's readings
    from its first window arrival on take part in the walk; the reading just
    before them comes from a map-side ``max_by`` per container and seeds the
    walk in place of the stored container row. So the history is scanned once
    and reduced, and only the recent readings are shuffled and sorted.
    """
    arrival = F.struct(*[F.col(c) for c in ("msg_ts", "msg_partition", "msg_offset")])
    in_window = F.col("event_ts") >= since
    boxed = telemetry.filter(has_container())
    first = boxed.filter(in_window).groupBy("container_id").agg(F.min(arrival).alias("_a0"))
    tagged = boxed.join(first, "container_id").withColumn("_before", arrival < F.col("_a0"))
    recent = tagged.filter(~F.col("_before")).drop("_a0", "_before")
    before = tagged.filter(F.col("_before")).groupBy("container_id").agg(
        F.max_by(F.struct(F.round("latitude", 7).alias("lat"), F.round("longitude", 7).alias("lon")),
                 arrival).alias("_pred"))
    stored = containers.select("container_id", "current_lat", "current_lon")
    seeds = (first.select("container_id").join(before, "container_id", "left").join(stored, "container_id", "left")
             .select("container_id",
                     F.when(F.col("_pred").isNotNull(), F.col("_pred.lat").try_cast("decimal(10,7)"))
                     .otherwise(F.col("current_lat")).alias("current_lat"),
                     F.when(F.col("_pred").isNotNull(), F.col("_pred.lon").try_cast("decimal(10,7)"))
                     .otherwise(F.col("current_lon")).alias("current_lon")))
    walked = walk_containers(recent, seeds, cfg).filter(in_window)
    return with_hits(walked.unionByName(unmoved(telemetry.filter(~has_container() & in_window))), cfg)


# Reference SQL (DuckDB) of the single-reading rules, one statement per rule.
_RULE_SQL = """
SELECT DISTINCT msg_partition, msg_offset, event_id, sensor_id, {value} AS detected_value,
       {threshold} AS threshold_value, {description} AS description
FROM telemetry WHERE {condition}
"""
HIGH_TEMPERATURE_SQL = _RULE_SQL.format(
    value="temperature", threshold="85.0", condition="temperature > 85.0",
    description="'Temperature ' || CAST(temperature AS VARCHAR) || '°C exceeds threshold 85.0°C'")
INVALID_GPS_SQL = _RULE_SQL.format(
    value="latitude", threshold="CAST(NULL AS DOUBLE)",
    condition=("latitude IS NOT NULL AND longitude IS NOT NULL "
               "AND NOT (latitude BETWEEN 33.0 AND 34.5 AND longitude BETWEEN -8.5 AND -7.0)"),
    description="'GPS (' || CAST(latitude AS VARCHAR) || ', ' || CAST(longitude AS VARCHAR) || ') outside port bounds.'")
EQUIPMENT_ERROR_SQL = _RULE_SQL.format(
    value="CAST(NULL AS DOUBLE)", threshold="CAST(NULL AS DOUBLE)", condition="equipment_status IN ('ERROR', 'OFFLINE')",
    description="'Equipment reported status: ' || equipment_status")
LOW_BATTERY_SQL = _RULE_SQL.format(
    value="battery_level", threshold="15.0", condition="battery_level < 15.0",
    description="'Sensor ' || sensor_id || ' battery at ' || printf('%.1f', battery_level) || '% (threshold 15.0%)'")
SPEED_VIOLATION_SQL = _RULE_SQL.format(
    value="speed_kmh", threshold="25.0",
    condition=("zone IN ('YARD_NORTH', 'YARD_SOUTH', 'WAREHOUSE_1', 'WAREHOUSE_2', 'GATE_ENTRY', 'GATE_EXIT') "
               "AND speed_kmh > 25.0"),
    description="'Speed ' || CAST(speed_kmh AS VARCHAR) || ' km/h exceeds limit 25.0 km/h in ' || zone")
