"""Status classifications for the operations board: zone danger levels, battery
and signal colour bands, online verdicts and the open-anomaly feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystream.functions.numbering import with_position, with_position_small
from quaystream.functions.text import spaced_label
from quaystream.functions.timegrid import seconds_since, ts_lit


def zone_level(anomaly_count: Column) -> Column:
    return F.when(anomaly_count > 5, "danger").when(anomaly_count > 0, "warn").otherwise("ok")


def battery_band(avg_battery: Column) -> Column:
    return (F.when(avg_battery.isNull(), "unknown").when(avg_battery < 15, "red")
            .when(avg_battery < 35, "orange").otherwise("green"))


def signal_band(avg_signal: Column) -> Column:
    return (F.when(avg_signal.isNull(), "unknown").when(avg_signal > -65, "green")
            .when(avg_signal > -80, "yellow").otherwise("red"))


def online_status(is_active: Column, minutes_since_last: Column) -> Column:
    stale = F.coalesce(minutes_since_last > 5, F.lit(False))
    return F.when((is_active == F.lit(False)) | stale, "OFFLINE").otherwise("ONLINE")


def zone_health(zone_stats: DataFrame) -> DataFrame:
    """Each zone's last hour as ok, warn or danger, with a display label."""
    return zone_stats.select(
        "zone", "anomaly_count", zone_level(F.col("anomaly_count")).alias("level"),
        spaced_label(F.col("zone"), "?", empty_is_missing=False).alias("label"))


def battery_bands(health: DataFrame) -> DataFrame:
    return health.select("sensor_id", "avg_battery", battery_band(F.col("avg_battery")).alias("battery_band"))


def signal_bands(health: DataFrame) -> DataFrame:
    return health.select("sensor_id", F.col("avg_signal").alias("avg_signal_dbm"),
                         signal_band(F.col("avg_signal")).alias("signal_band"))


def sensor_online_status(health: DataFrame) -> DataFrame:
    return health.select("sensor_id", "is_active", "minutes_since_last",
                         online_status(F.col("is_active"), F.col("minutes_since_last")).alias("online_status"))


def stalest_first() -> list[Column]:
    return [F.col("minutes_since_last").desc_nulls_last(), F.col("sensor_id").asc()]


def sensor_health_ranked(health: DataFrame) -> DataFrame:
    """Sensor health, stalest first (never-heard sensors last), numbered."""
    rows = health.select(
        "sensor_id", "sensor_type", "zone", "manufacturer", "model", "avg_battery", "min_battery",
        F.col("avg_signal").alias("avg_signal_dbm"), "last_heartbeat", "minutes_since_last",
        "events_last_hour", "is_active")
    return with_position(rows, stalest_first())


def sensor_health_board(health: DataFrame) -> DataFrame:
    """The maintenance board: health figures with colour bands and online verdict, stalest first."""
    rows = health.select(
        "sensor_id", "sensor_type", "zone", "avg_battery", battery_band(F.col("avg_battery")).alias("battery_band"),
        F.col("avg_signal").alias("avg_signal_dbm"), signal_band(F.col("avg_signal")).alias("signal_band"),
        "minutes_since_last", "events_last_hour", "is_active",
        online_status(F.col("is_active"), F.col("minutes_since_last")).alias("online_status"))
    return with_position(rows, stalest_first())


def age_label(seconds: Column) -> Column:
    """'Ns ago' under a minute, 'Nm ago' under an hour, else 'Nh ago', rounded half up
    after the unit is chosen."""
    def n(x):
        return F.floor(x + F.lit(0.5)).cast("long").cast("string")
    return (F.when(seconds < 60, F.concat(n(seconds), F.lit("s ago")))
            .when(seconds < 3600, F.concat(n(seconds / 60), F.lit("m ago")))
            .otherwise(F.concat(n(seconds / 3600), F.lit("h ago"))))


def open_anomaly_feed(anomalies: DataFrame, as_of: _dt.datetime, size: int = 20) -> DataFrame:
    """The newest unresolved anomalies with a human age label."""
    order = [F.col("detected_at").desc(), F.col("id").asc()]
    top = anomalies.filter(~F.col("is_resolved")).select(
        "id", "anomaly_type", "severity", "sensor_id", "zone", "detected_at").orderBy(*order).limit(size)
    labelled = top.withColumn("age", age_label(seconds_since(ts_lit(as_of), F.col("detected_at"))))
    return with_position_small(labelled, order)


def open_anomaly_feed_by_zone(anomalies: DataFrame, as_of: _dt.datetime, per_zone: int = 20) -> DataFrame:
    """The newest unresolved anomalies of every zone, numbered from 1, with a human age label.

    The rank limit is applied before the shuffle too, so a busy zone sends only
    ``per_zone`` rows per task.
    """
    newest = Window.partitionBy("zone").orderBy(F.col("detected_at").desc(), F.col("id").asc())
    top = anomalies.filter(~F.col("is_resolved")).withColumn("position", F.row_number().over(newest)).filter(
        F.col("position") <= per_zone)
    return top.select("zone", "position", "id", "anomaly_type", "severity", "sensor_id", "detected_at",
                      age_label(seconds_since(ts_lit(as_of), F.col("detected_at"))).alias("age"))


# Reference SQL (DuckDB) of the zone feed without its age label.
ZONE_FEED_SQL = """
SELECT zone, row_number() OVER (PARTITION BY zone ORDER BY detected_at DESC, id) AS position, id, anomaly_type,
       severity, sensor_id, detected_at
FROM anomalies WHERE NOT is_resolved
QUALIFY position <= 20
"""

# Reference SQL (DuckDB) of the board classifications; {health} and {zone_stats}
# are the sensor-health and zone-statistics statements.
BATTERY_BANDS_SQL = """
SELECT sensor_id, avg_battery,
       CASE WHEN avg_battery IS NULL THEN 'unknown' WHEN avg_battery < 15 THEN 'red'
            WHEN avg_battery < 35 THEN 'orange' ELSE 'green' END AS battery_band
FROM ({health})
"""
SIGNAL_BANDS_SQL = """
SELECT sensor_id, avg_signal AS avg_signal_dbm,
       CASE WHEN avg_signal IS NULL THEN 'unknown' WHEN avg_signal > -65 THEN 'green'
            WHEN avg_signal > -80 THEN 'yellow' ELSE 'red' END AS signal_band
FROM ({health})
"""
SENSOR_ONLINE_STATUS_SQL = """
SELECT sensor_id, is_active, minutes_since_last,
       CASE WHEN is_active = false OR coalesce(minutes_since_last > 5, false) THEN 'OFFLINE' ELSE 'ONLINE' END
           AS online_status
FROM ({health})
"""
ZONE_HEALTH_SQL = """
SELECT zone, anomaly_count,
       CASE WHEN anomaly_count > 5 THEN 'danger' WHEN anomaly_count > 0 THEN 'warn' ELSE 'ok' END AS level,
       CASE WHEN zone IS NULL THEN '?' ELSE replace(zone, '_', ' ') END AS label
FROM ({zone_stats})
"""
