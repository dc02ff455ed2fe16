"""Operator resolutions of anomalies and seeding of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _valid_by():
    return F.col("resolved_by").isNotNull() & F.length("resolved_by").between(1, 100)


def resolve_anomalies(anomalies: DataFrame, resolutions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the latest valid resolution request per anomaly.

    A request is valid when its id equals an anomaly id exactly and
    ``resolved_by`` has 1 to 100 characters (kept as given). The latest
    ``resolved_at`` wins, ties to the greatest ``resolved_by``; notes are
    discarded and container flags are untouched. Columns named in ``keep`` are
    carried along.
    """
    latest = resolutions.filter(_valid_by()).groupBy(F.col("anomaly_id").alias("id")).agg(
        F.max(F.struct("resolved_at", "resolved_by")).alias("_r"))
    j = anomalies.select("id", "is_resolved", "resolved_at", "resolved_by", *keep).join(latest, "id", "left")
    hit = F.col("_r").isNotNull()
    return j.select(
        "id",
        F.when(hit, F.lit(True)).otherwise(F.col("is_resolved")).alias("is_resolved"),
        F.when(hit, F.col("_r.resolved_at")).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(hit, F.col("_r.resolved_by")).otherwise(F.col("resolved_by")).alias("resolved_by"),
        *keep,
    )


def resolution_rejects(anomalies: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Requests that cannot be applied, with the reason: unknown_id or bad_resolved_by."""
    known = anomalies.select(F.col("id").alias("anomaly_id"), F.lit(True).alias("_known"))
    j = resolutions.join(known, "anomaly_id", "left")
    reason = F.when(F.col("_known").isNull(), "unknown_id").when(~_valid_by(), "bad_resolved_by")
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_known")


def seed_dimension(existing: DataFrame, seed: DataFrame, key: str, seed_order: str = "seed_order") -> DataFrame:
    """Existing rows unchanged, plus seed rows whose key is absent (first seed row per key)."""
    first = (seed.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(seed_order)))
             .filter(F.col("_rank") == 1).drop("_rank", seed_order))
    fresh = first.join(existing.select(key), key, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


# Reference SQL (DuckDB) of applying the latest valid resolution per anomaly.
RESOLVE_ANOMALIES_SQL = """
WITH valid AS (
    SELECT anomaly_id, max((resolved_at, resolved_by)) AS r FROM resolutions
    WHERE resolved_by IS NOT NULL AND length(resolved_by) BETWEEN 1 AND 100 GROUP BY anomaly_id
)
SELECT a.id,
       CASE WHEN v.anomaly_id IS NOT NULL THEN true ELSE a.is_resolved END AS is_resolved,
       CASE WHEN v.anomaly_id IS NOT NULL THEN v.r[1] ELSE a.resolved_at END AS resolved_at,
       CASE WHEN v.anomaly_id IS NOT NULL THEN v.r[2] ELSE a.resolved_by END AS resolved_by
FROM anomalies a LEFT JOIN valid v ON v.anomaly_id = a.id
"""
