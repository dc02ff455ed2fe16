"""When sensor batteries will run low, from the straight line through their readings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystream.functions.timegrid import ts_lit
from quaystream.operators.events import PLACE

DAY = 86_400_000_000
#: 2026-01-01 in microseconds. Days are counted from there, so that their fractions keep more digits.
ORIGIN = 20_454 * DAY
#: Percentage points a day below which a battery counts as not draining.
LEAST_DRAIN = 0.01


def battery_forecast(telemetry: DataFrame, as_of: _dt.datetime, limit: float = 15.0) -> DataFrame:
    """Per sensor: points lost in a day, the line's level at ``as_of`` and the days left until ``limit``.

    The line has the least squared distance from all readings of the sensor. Readings
    of a single instant have no line; a battery that isn't draining has no days left
    to count.
    """
    day = (F.unix_micros("event_ts") - ORIGIN) / DAY
    levels = telemetry.filter("battery_level IS NOT NULL").select(
        *PLACE, "sensor_id", "battery_level", day.alias("day")).distinct()
    lines = levels.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.regr_slope("battery_level", "day").alias("slope"),
        F.avg("battery_level").alias("level"), F.avg("day").alias("middle"))
    since = (F.unix_micros(ts_lit(as_of)) - ORIGIN) / DAY - F.col("middle")
    known = lines.select(
        "sensor_id", "readings", (F.round(-F.col("slope"), 6) + 0.0).alias("drain_per_day"),
        (F.col("level") + F.col("slope") * since).alias("level_now"))
    return known.withColumn("days_left", F.when(
        F.col("drain_per_day") >= LEAST_DRAIN, (F.col("level_now") - limit) / F.col("drain_per_day")))


# Reference SQL (DuckDB) of the forecast for a level of 15 percent.
BATTERY_FORECAST_SQL = """
WITH r AS (
    SELECT DISTINCT msg_partition, msg_offset, sensor_id, battery_level AS y,
           (epoch_us(event_ts) - epoch_us({as_of})) / 86400e6 AS x
    FROM telemetry WHERE battery_level IS NOT NULL
), l AS (
    SELECT sensor_id, count(*) AS n, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS b, avg(y) AS y, avg(x) AS x
    FROM r GROUP BY sensor_id
)
SELECT sensor_id, n, round(-b, 6) + 0.0 AS drain, y - b * x AS level,
       CASE WHEN round(-b, 6) >= 0.01 THEN (y - b * x - 15) / round(-b, 6) END
FROM l
"""
