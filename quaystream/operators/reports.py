"""Terminal reports: zone statistics, sensor health, anomaly and vessel summaries,
headline figures and the gold KPI document.

Look-backs are trailing ranges ending at ``as_of`` with no upper bound, so
future-dated readings count. Readings are reduced per sensor before they meet
the sensor table, and averages carry exact decimal sums and counts up to the
final division, never an average of averages.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import minutes_since, ts_lit

_DEC = "decimal(38,2)"

# Layout of a gold document line as stored.
GOLD_JSON_SCHEMA = (
    "snapshot_ts string, zone_statistics array<struct<zone:string,active_sensors:bigint,total_events_1h:bigint,"
    "avg_temperature:double,max_temperature:double,avg_battery:double>>, anomalies_summary array<struct<"
    "severity:string,count:bigint,resolved:bigint>>, containers_summary struct<total_containers:bigint,"
    "flagged_containers:bigint>, snapshot_date date, snapshot long"
)


def rounded(c: str) -> Column:
    """A measure rounded half away from zero to two decimals, as an exact decimal."""
    return F.round(F.col(c), 2).try_cast(_DEC)


def mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count)


def zone_window_by_sensor(events: DataFrame, since: Column) -> DataFrame:
    """Per sensor, sums and counts of distinct flagged events with ``event_ts >= since``."""
    win = events.filter(F.col("event_ts") >= since)
    return win.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(rounded("temperature")).alias("t_sum"), F.count(rounded("temperature")).alias("t_n"),
        F.max(rounded("temperature")).alias("t_max"),
        F.sum(rounded("battery_level")).alias("b_sum"), F.count(rounded("battery_level")).alias("b_n"),
        F.count_if(F.col("is_anomaly")).alias("flagged"),
    )


def live_zone_stats(state: DataFrame, events: DataFrame, as_of: _dt.datetime,
                    cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per current sensor zone (null included), the last hour's activity.

    ``state`` is the sensor state (``sensor_id``, ``zone``); ``events`` are
    distinct readings with ``is_anomaly``. Each reading counts under its
    sensor's current zone, and zones whose sensors were silent show zeros.
    """
    since = ts_lit(as_of) - F.expr(f"INTERVAL {cfg.stats_lookback_minutes} MINUTES")
    per_sensor = zone_window_by_sensor(events, since)
    zoned = state.select("sensor_id", "zone").join(per_sensor, "sensor_id", "left")
    return zoned.groupBy("zone").agg(
        F.count_if(F.col("n") > 0).alias("active_sensors"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_events_1h"),
        mean(F.sum("t_sum"), F.sum("t_n")).alias("avg_temperature"),
        F.max("t_max").cast("double").alias("max_temperature"),
        mean(F.sum("b_sum"), F.sum("b_n")).alias("avg_battery"),
        F.coalesce(F.sum("flagged"), F.lit(0)).cast("long").alias("anomaly_count"),
    )


def live_zone_stats_approx(state: DataFrame, events: DataFrame, as_of: _dt.datetime,
                           cfg: TerminalConfig = DEFAULT_CONFIG, rsd: float = 0.01) -> DataFrame:
    """``live_zone_stats`` with a HyperLogLog estimate of the reporting sensors per zone.

    Readings meet the sensor table first, then are reduced per zone directly, so
    no per-sensor group is formed; only the sketch of each zone is merged.
    """
    since = ts_lit(as_of) - F.expr(f"INTERVAL {cfg.stats_lookback_minutes} MINUTES")
    win = events.filter(F.col("event_ts") >= since).select(
        "sensor_id", rounded("temperature").alias("t"), rounded("battery_level").alias("b"), "is_anomaly")
    zoned = win.join(state.select("sensor_id", "zone"), "sensor_id")
    by_zone = zoned.groupBy("zone").agg(
        F.approx_count_distinct("sensor_id", rsd).alias("active_sensors"),
        F.count(F.lit(1)).alias("total_events_1h"),
        mean(F.sum("t"), F.count("t")).alias("avg_temperature"),
        F.max("t").cast("double").alias("max_temperature"),
        mean(F.sum("b"), F.count("b")).alias("avg_battery"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    )
    zones = state.select("zone").distinct()
    j = zones.join(by_zone, zones["zone"].eqNullSafe(by_zone["zone"]), "left").select(
        zones["zone"], *[by_zone[c] for c in by_zone.columns if c != "zone"])
    return j.select(
        "zone",
        F.coalesce("active_sensors", F.lit(0)).cast("long").alias("active_sensors"),
        F.coalesce("total_events_1h", F.lit(0)).cast("long").alias("total_events_1h"),
        "avg_temperature", "max_temperature", "avg_battery",
        F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
    )


def sensor_health(state: DataFrame, telemetry: DataFrame, as_of: _dt.datetime,
                  cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per sensor of the state, last-hour battery, signal, heartbeat and event count.

    The window is strict (``event_ts > as_of - 1 hour``); readings are filtered
    to the window before crash-replay copies are removed.
    """
    at = ts_lit(as_of)
    since = at - F.expr(f"INTERVAL {cfg.stats_lookback_minutes} MINUTES")
    win = telemetry.filter(F.col("event_ts") > since).select(
        "msg_partition", "msg_offset", "sensor_id", "event_ts", "battery_level", "signal_strength").distinct()
    per_sensor = win.groupBy("sensor_id").agg(
        F.sum(rounded("battery_level")).alias("b_sum"), F.count(rounded("battery_level")).alias("b_n"),
        F.min(rounded("battery_level")).cast("double").alias("min_battery"),
        F.sum(rounded("signal_strength")).alias("s_sum"), F.count(rounded("signal_strength")).alias("s_n"),
        F.max("event_ts").alias("last_heartbeat"),
        F.count(F.lit(1)).alias("events_last_hour"),
    )
    j = state.select("sensor_id", "sensor_type", "zone", "manufacturer", "model", "is_active").join(
        per_sensor, "sensor_id", "left")
    return j.select(
        "sensor_id", "sensor_type", "zone", "manufacturer", "model",
        mean(F.col("b_sum"), F.col("b_n")).alias("avg_battery"),
        "min_battery",
        mean(F.col("s_sum"), F.col("s_n")).alias("avg_signal"),
        "last_heartbeat",
        minutes_since(at, F.col("last_heartbeat")).alias("minutes_since_last"),
        F.coalesce(F.col("events_last_hour"), F.lit(0)).cast("long").alias("events_last_hour"),
        "is_active",
    )


def anomaly_summary(anomalies: DataFrame, as_of: _dt.datetime, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last-24-hour anomaly counts per type, severity and zone; largest total first."""
    since = ts_lit(as_of) - F.expr(f"INTERVAL {cfg.summary_lookback_hours} HOURS")
    recent = anomalies.filter(F.col("detected_at") >= since)
    return recent.groupBy("anomaly_type", "severity", "zone").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(~F.col("is_resolved")).alias("open_count"),
        F.max("detected_at").alias("latest_occurrence"),
    ).orderBy(F.desc("total_count"), "anomaly_type", "severity", F.asc_nulls_last("zone"))


def vessel_status(vessels: DataFrame, containers: DataFrame) -> DataFrame:
    """Each vessel with its container and flagged-container counts (zeros when empty)."""
    counts = containers.filter(F.col("vessel_id").isNotNull()).groupBy("vessel_id").agg(
        F.count(F.lit(1)).alias("container_count"), F.count_if(F.col("is_flagged")).alias("flagged_containers"))
    j = vessels.join(counts, "vessel_id", "left")
    return j.select(
        "vessel_id", "vessel_name", "flag_country", "vessel_type", "berth_location", "arrival_time",
        "departure_time", "status", "captain_name", F.col("gross_tonnage").cast("double").alias("gross_tonnage"),
        F.coalesce("container_count", F.lit(0)).cast("long").alias("container_count"),
        F.coalesce("flagged_containers", F.lit(0)).cast("long").alias("flagged_containers"),
    )


_KPI = ("total_containers", "open_anomalies", "active_sensors", "vessels_docked", "flagged_containers")


def _kpi_rows(df: DataFrame, **values: Column) -> DataFrame:
    return df.select(*[values.get(k, F.lit(0)).cast("long").alias(k) for k in _KPI])


def kpis(containers: DataFrame, anomalies: DataFrame, sensors: DataFrame, vessels: DataFrame) -> DataFrame:
    """One row of headline figures; ``vessels_docked`` counts every vessel whatever its status.

    The four tables are projected to 0/1 indicator rows and summed in one global
    aggregate, which always yields exactly one row.
    """
    one = F.lit(1)
    parts = (
        _kpi_rows(containers, total_containers=one,
                  flagged_containers=F.when(F.col("is_flagged"), 1).otherwise(0)),
        _kpi_rows(anomalies, open_anomalies=F.when(~F.col("is_resolved"), 1).otherwise(0)),
        _kpi_rows(sensors, active_sensors=F.when(F.col("is_active"), 1).otherwise(0)),
        _kpi_rows(vessels, vessels_docked=one),
    )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k) for k in _KPI])


def severity_summary(anomalies: DataFrame) -> DataFrame:
    """All-time anomaly count and resolved count per severity present."""
    return anomalies.groupBy("severity").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("is_resolved")).alias("resolved"))


def container_summary(containers: DataFrame) -> DataFrame:
    """Exactly one row: containers and flagged containers (zeros when empty)."""
    return containers.agg(
        F.count(F.lit(1)).cast("long").alias("total_containers"),
        F.coalesce(F.count_if(F.col("is_flagged")), F.lit(0)).cast("long").alias("flagged_containers"))


def gold_snapshot(zone_stats: DataFrame, severities: DataFrame, container_totals: DataFrame,
                  as_of: _dt.datetime) -> DataFrame:
    """The gold KPI document as one row of nested columns.

    Each part is a global aggregate of one row; they are stacked with a tag and
    folded into one row, so no cross product is formed.
    """
    zone_struct = F.struct(
        F.col("zone"), F.col("active_sensors").cast("long").alias("active_sensors"),
        F.col("total_events_1h").cast("long").alias("total_events_1h"),
        F.col("avg_temperature").cast("double").alias("avg_temperature"),
        F.col("max_temperature").cast("double").alias("max_temperature"),
        F.col("avg_battery").cast("double").alias("avg_battery"))
    zones = zone_stats.agg(F.transform(
        F.sort_array(F.collect_list(F.struct(F.col("zone").isNull().alias("k0"), F.col("zone").alias("k1"),
                                             zone_struct.alias("v")))),
        lambda x: x["v"]).alias("zone_statistics"))
    sev_struct = F.struct(F.col("severity"), F.col("count").cast("long").alias("count"),
                          F.col("resolved").cast("long").alias("resolved"))
    sevs = severities.agg(F.transform(
        F.sort_array(F.collect_list(F.struct(F.col("severity").isNull().alias("k0"),
                                             F.col("severity").alias("k1"), sev_struct.alias("v")))),
        lambda x: x["v"]).alias("anomalies_summary"))
    cont = container_totals.select(F.struct(
        F.col("total_containers").cast("long").alias("total_containers"),
        F.col("flagged_containers").cast("long").alias("flagged_containers")).alias("containers_summary"))
    z_t = zones.schema["zone_statistics"].dataType
    s_t = sevs.schema["anomalies_summary"].dataType
    c_t = cont.schema["containers_summary"].dataType
    stacked = (
        zones.select("zone_statistics", F.lit(None).cast(s_t).alias("anomalies_summary"),
                     F.lit(None).cast(c_t).alias("containers_summary"))
        .unionByName(sevs.select(F.lit(None).cast(z_t).alias("zone_statistics"), "anomalies_summary",
                                 F.lit(None).cast(c_t).alias("containers_summary")))
        .unionByName(cont.select(F.lit(None).cast(z_t).alias("zone_statistics"),
                                 F.lit(None).cast(s_t).alias("anomalies_summary"), "containers_summary"))
    )
    return stacked.agg(
        ts_lit(as_of).alias("snapshot_ts"),
        F.first("zone_statistics", ignorenulls=True).alias("zone_statistics"),
        F.first("anomalies_summary", ignorenulls=True).alias("anomalies_summary"),
        F.first("containers_summary", ignorenulls=True).alias("containers_summary"),
    )


# Reference SQL (DuckDB; {flags} is the event-flag statement, {state} the sensor
# state statement, {as_of} a TIMESTAMPTZ literal) of the last-hour zone statistics.
LIVE_ZONE_STATS_SQL = """
WITH flags AS ({flags}),
ev AS (
    SELECT t.*, f.is_anomaly FROM (
        SELECT * EXCLUDE (copy_no) FROM (
            SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_ts) AS copy_no
            FROM telemetry) WHERE copy_no = 1) t
    JOIN flags f USING (msg_partition, msg_offset)
    WHERE t.event_ts >= {as_of} - INTERVAL 1 HOUR
),
state AS ({state})
SELECT s.zone,
       count(DISTINCT ev.sensor_id) AS active_sensors,
       count(ev.sensor_id) AS total_events_1h,
       avg(round(ev.temperature, 2)) AS avg_temperature,
       max(round(ev.temperature, 2)) AS max_temperature,
       avg(round(ev.battery_level, 2)) AS avg_battery,
       count(*) FILTER (WHERE ev.is_anomaly) AS anomaly_count
FROM state s LEFT JOIN ev ON ev.sensor_id = s.sensor_id
GROUP BY s.zone
"""

# Reference SQL (DuckDB) of the per-sensor last-hour health (strict window bound).
SENSOR_HEALTH_SQL = """
WITH ev AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_ts) AS copy_no
        FROM telemetry) WHERE copy_no = 1 AND event_ts > {as_of} - INTERVAL 1 HOUR
),
state AS ({state})
SELECT s.sensor_id, s.sensor_type, s.zone, s.manufacturer, s.model,
       avg(round(ev.battery_level, 2)) AS avg_battery, min(round(ev.battery_level, 2)) AS min_battery,
       avg(round(ev.signal_strength, 2)) AS avg_signal, max(ev.event_ts) AS last_heartbeat,
       (epoch_us({as_of}) - epoch_us(max(ev.event_ts))) / 60000000.0 AS minutes_since_last,
       count(ev.sensor_id) AS events_last_hour, s.is_active
FROM state s LEFT JOIN ev ON ev.sensor_id = s.sensor_id
GROUP BY ALL
"""

ANOMALY_SUMMARY_SQL = """
SELECT anomaly_type, severity, zone, count(*) AS total_count, count(*) FILTER (WHERE NOT is_resolved) AS open_count,
       max(detected_at) AS latest_occurrence
FROM anomalies WHERE detected_at >= {as_of} - INTERVAL 24 HOUR
GROUP BY ALL
"""

VESSEL_STATUS_SQL = """
SELECT v.vessel_id, v.vessel_name, v.flag_country, v.vessel_type, v.berth_location, v.arrival_time,
       v.departure_time, v.status, v.captain_name, CAST(v.gross_tonnage AS DOUBLE) AS gross_tonnage,
       count(c.container_id) AS container_count, count(c.container_id) FILTER (WHERE c.is_flagged) AS flagged_containers
FROM vessels v LEFT JOIN containers c ON c.vessel_id = v.vessel_id
GROUP BY ALL
"""

KPIS_SQL = """
SELECT (SELECT count(*) FROM containers) AS total_containers,
       (SELECT count(*) FROM anomalies WHERE NOT is_resolved) AS open_anomalies,
       (SELECT count(*) FROM sensors WHERE is_active) AS active_sensors,
       (SELECT count(*) FROM vessels) AS vessels_docked,
       (SELECT count(*) FROM containers WHERE is_flagged) AS flagged_containers
"""

SEVERITY_SUMMARY_SQL = """
SELECT severity, count(*) AS count, count(*) FILTER (WHERE is_resolved) AS resolved FROM anomalies GROUP BY severity
"""

CONTAINER_SUMMARY_SQL = """
SELECT count(*) AS total_containers, count(*) FILTER (WHERE is_flagged) AS flagged_containers FROM containers
"""
