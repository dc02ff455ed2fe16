"""Anomalies of one sensor and fault that follow each other closely, as one incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaystream.config import SEVERITIES


def incidents(log: DataFrame, gap_hours: float = 6) -> DataFrame:
    """One row per incident: its span, anomalies, highest severity and how long it took to close.

    An anomaly belongs to the incident before it unless more than ``gap_hours`` lie
    between them. ``log`` has one row per anomaly, with ``is_resolved`` and
    ``resolved_at``. Anomalies without a time form an incident of their own.

    Anomalies in the same stretch of ``gap_hours`` are always together, so they are
    summed first, and only one row per stretch is put in order.
    """
    gap = round(gap_hours * 3_600_000_000)
    ranks = F.array(*map(F.lit, SEVERITIES))
    at = F.unix_micros("detected_at")
    sums = {"anomalies": F.sum, "open_anomalies": F.sum, "started_at": F.min, "last_at": F.max, "rank": F.max,
            "closed_at": F.max}
    stretches = log.groupBy("sensor_id", "anomaly_type", F.floor(at / max(gap, 1)).alias("stretch")).agg(
        F.count(F.lit(1)).alias("anomalies"), F.count_if(~F.col("is_resolved")).alias("open_anomalies"),
        F.min("detected_at").alias("started_at"), F.max("detected_at").alias("last_at"),
        F.max(F.array_position(ranks, F.col("severity"))).alias("rank"), F.max("resolved_at").alias("closed_at"))
    order = Window.partitionBy("sensor_id", "anomaly_type").orderBy("stretch")
    apart = F.unix_micros("started_at") - F.unix_micros(F.lag("last_at").over(order)) > gap
    found = (stretches.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("incident", F.sum("new").over(order))
             .groupBy("sensor_id", "anomaly_type", "incident").agg(*[f(c).alias(c) for c, f in sums.items()]))
    closed = F.when(F.col("open_anomalies") == 0, F.col("closed_at"))
    return found.withColumn("closed_at", closed).select(
        "sensor_id", "anomaly_type", "started_at", "last_at", "anomalies", "open_anomalies",
        F.get(ranks, F.col("rank").cast("int") - 1).alias("severity"), "closed_at",
        ((F.unix_micros("closed_at") - F.unix_micros("started_at")) / 60_000_000).alias("minutes_to_close"))
