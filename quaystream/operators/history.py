"""Hourly history of the zone statistics, each hour as the board showed it then."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import ts_lit
from quaystream.operators import rules as RU
from quaystream.operators.events import arrival_key
from quaystream.operators.reports import mean, rounded

HOUR = 3_600_000_000


def zone_stats_history(sensors: DataFrame, containers: DataFrame, telemetry: DataFrame, as_of: _dt.datetime,
                       cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """The last-hour zone statistics at every whole hour up to ``as_of``, from what had arrived by then.

    Readings are first summed per sensor and range of hours in which they count,
    so a busy sensor leaves few rows. A sensor's zone at an hour comes from its
    last arrival before it. Zones stay listed while any sensor is in them.
    """
    arrived = F.ceil(F.unix_micros("msg_ts") / HOUR).cast("long")
    final = F.floor(F.unix_micros(ts_lit(as_of)) / HOUR).cast("long")
    start, end = telemetry.agg(F.min(arrived), F.max(final)).first()
    if start is None:  # no reading, no hour to show
        start, end = 1, 0

    lookback = cfg.stats_lookback_minutes * 60_000_000
    counted_to = F.least(F.floor((F.unix_micros("event_ts") + lookback) / HOUR).cast("long"), F.lit(end))
    events = RU.annotate_events(telemetry, containers, cfg).withColumns({"from": arrived, "to": counted_to})
    ranges = events.filter(F.col("from") <= F.col("to")).groupBy("sensor_id", "from", "to").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(rounded("temperature")).alias("t_sum"), F.count(rounded("temperature")).alias("t_n"),
        F.max(rounded("temperature")).alias("t_max"),
        F.sum(rounded("battery_level")).alias("b_sum"), F.count(rounded("battery_level")).alias("b_n"),
        F.count_if("is_anomaly").alias("flagged"))
    sums = ("n", "t_sum", "t_n", "b_sum", "b_n", "flagged")
    active = ranges.withColumn("hour", F.explode(F.sequence("from", "to"))).groupBy("sensor_id", "hour").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("t_max").alias("t_max"))

    # where each sensor is from an hour on; the stored sensor row holds before the first arrival
    moves = telemetry.groupBy("sensor_id", arrived.alias("hour")).agg(
        F.max_by(F.struct("zone"), arrival_key()).alias("at")).filter(F.col("hour") <= end)
    moves = moves.unionByName(sensors.select("sensor_id", F.lit(start - 1).cast("long").alias("hour"),
                                             F.struct("zone").alias("at")))
    by_hour = Window.partitionBy("sensor_id").orderBy("hour")
    stats = moves.join(active, ["sensor_id", "hour"], "full_outer").withColumn(
        "at", F.last("at", ignorenulls=True).over(by_hour)).filter("n > 0").groupBy("hour", "at.zone").agg(
        F.count(F.lit(1)).alias("active_sensors"), F.sum("n").alias("total_events_1h"),
        mean(F.sum("t_sum"), F.sum("t_n")).alias("avg_temperature"),
        F.max("t_max").cast("double").alias("max_temperature"),
        mean(F.sum("b_sum"), F.sum("b_n")).alias("avg_battery"), F.sum("flagged").alias("anomaly_count"))

    # sensors entering and leaving a zone, added up over the hours
    left = moves.withColumn("hour", F.lead("hour").over(by_hour)).filter("hour IS NOT NULL")
    flow = moves.withColumn("d", F.lit(1)).unionByName(left.withColumn("d", F.lit(-1))).groupBy(
        "at.zone", F.greatest("hour", F.lit(start)).alias("hour")).agg(F.sum("d").alias("d"))
    over_zone = Window.partitionBy("zone").orderBy("hour")
    spans = flow.select("zone", "hour", F.sum("d").over(over_zone).alias("inside"),
                        F.coalesce(F.lead("hour").over(over_zone) - 1, F.lit(end)).alias("until"))
    listed = spans.filter((F.col("inside") > 0) & (F.col("hour") <= F.col("until"))).select(
        "zone", F.explode(F.sequence("hour", "until")).alias("hour"))
    found = stats.select(F.col("hour").alias("_h"), F.col("zone").alias("_z"), *stats.columns[2:])
    joined = listed.join(found, (F.col("hour") == F.col("_h")) & F.col("zone").eqNullSafe(F.col("_z")), "left")
    return joined.fillna(0, ["active_sensors", "total_events_1h", "anomaly_count"]).select(
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), "zone", *stats.columns[2:])
