"""Numbering the rows of an ordered result from 1.

``with_position`` is for results whose size grows with the data (one row per
sensor or container): rows are range-partitioned on the order, numbered inside
each partition, and shifted by the row counts of the earlier partitions. Only
one count per partition reaches a single task, so no task ever holds the whole
result. ``with_position_small`` is for results already cut by a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add an int column numbering rows 1..N in ``order`` (which must be total)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        # The ids depend on the range bounds, which are sampled per evaluation:
        # both branches below must read one materialisation of them.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    pid = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    counts = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
    out = (
        ranged.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")  # one row per partition: bounded by n
        .withColumn(name, (F.col("_off") + local + 1).cast("int"))
        .drop("_mid", "_pid", "_off")
    )
    return out.select(name, *[c for c in out.columns if c != name]).orderBy(*order)


def with_position_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number a result that a limit already bounds (at most a few thousand rows)."""
    out = df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out.select(name, *[c for c in df.columns]).orderBy(name)
