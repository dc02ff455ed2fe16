"""Following containers when their readings come in batches, in any order.

A reading is judged against the container's position just before it, so a
reading that arrives late, or in an earlier file than its predecessors, changes
what its successor shows. Each batch therefore stores its readings and walks
anew the (container, arrival slice) pairs that it touches, and for each the
container's next slice, whose first reading starts from the changed position.
The newest walk of a pair counts. Nothing depends on how readings are split into
batches, and the cost of a batch follows the slices it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import utc_date
from quaystream.operators import events as E
from quaystream.operators import rules as RU
from quaystream.sources import lake as L

PAIR = ["container_id", "slice"]
SLICE_SCHEMA = (
    "container_id string, slice long, day date, _last struct<zone:string,lat:double,lon:double,stored_lat:double,"
    "stored_lon:double,equipment_status:string,temperature:double,event_ts:timestamp>, _vessel string, "
    "_flagged boolean, batch long")


def _slice_day(cfg: TerminalConfig):
    """The day of a slice's start, so that a slice lies in one partition."""
    return utc_date(F.timestamp_seconds(F.col("slice") * cfg.sequence_slice_seconds))


def newest_slices(spark: SparkSession, lake: str, before: int | None = None,
                  batches: DataFrame | None = None) -> DataFrame:
    """The newest walk of every (container, slice), optionally of batches before one or of given ``batches``."""
    stored = L.read_tier(spark, lake, "slices", schema=SLICE_SCHEMA)
    if stored is None:
        return L.empty(spark, SLICE_SCHEMA)
    if before is not None:
        stored = stored.filter(F.col("batch") < before)
    if batches is not None:
        stored = stored.join(batches, "batch", "left_semi")
    return stored.join(stored.groupBy(*PAIR).agg(F.max("batch").alias("batch")), [*PAIR, "batch"], "left_semi")


def store_readings(readings: DataFrame, lake: str, batch_id: int, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write a batch's readings by arrival slice and read them back."""
    rows = readings.withColumn("slice", E.arrival_slice(cfg)).withColumn("day", _slice_day(cfg))
    return L.read_batch(L.write_rows(rows, lake, "readings", batch_id, ("day",)), lake, "readings", batch_id)


def walk_changed(new: DataFrame, batch_id: int, containers: DataFrame, lake: str, cfg: TerminalConfig = DEFAULT_CONFIG,
                 earlier: DataFrame | None = None) -> DataFrame:
    """All container readings of the slices that a batch's stored readings change, walked anew and with their hits.

    ``is_new`` marks the batch's own readings, ``revised`` the older ones that now follow
    another reading than before. Only committed ``earlier`` batches count, if given.
    """
    spark, own = new.sparkSession, F.col("batch") == batch_id
    stored = L.read_upto(new, lake, "readings", batch_id).filter(E.has_container())
    if earlier is not None:
        stored = stored.join(earlier.union(spark.range(batch_id, batch_id + 1).toDF("batch")), "batch", "left_semi")
    touched = new.filter(E.has_container()).select(*PAIR, "day").distinct()
    tails = E.slice_tails(stored.join(touched, [*PAIR, "day"], "left_semi")).withColumn("_new", F.lit(True))
    others = (newest_slices(spark, lake, batch_id, earlier)
              .join(touched.select("container_id").distinct(), "container_id", "left_semi")
              .join(touched, PAIR, "left_anti")
              .select(*PAIR, F.struct("_last.lat", "_last.lon").alias("tail"), F.lit(False).alias("_new")))
    in_order = Window.partitionBy("container_id").orderBy("slice")
    changed = tails.unionByName(others).withColumn("_carried", F.coalesce(F.lag("_new").over(in_order), F.lit(False)))
    carries = E.slice_carries(changed, containers).filter("_new OR _carried").withColumn("day", _slice_day(cfg))
    # joined on the day too, so that only the partitions of changed slices are read; the later steps
    # have the same keys, so that whole readings are shuffled once
    keys = (*PAIR, "day")
    rows = stored.join(carries.select(*keys, "_carried"), list(keys))
    after_new = F.lag(own).over(Window.partitionBy(*keys).orderBy(*E.ARRIVAL))
    rows = rows.withColumns({"is_new": own, "revised": ~own & F.coalesce(after_new, F.col("_carried"))})
    return RU.with_hits(E.walk_slices(rows.drop("batch", "_carried"), carries, cfg, keys), cfg)
