"""Merging the many small files that continuous ingestion leaves in the lake.

Every micro-batch writes files of its own, so a day of ten-second batches has
thousands per table. Compaction gathers the committed batches' rows by day (the
event table: by month) and rewrites only the partitions that gained rows since the
last one. Rows keep all their columns, the batch included, so reports as of an
earlier batch still work.

The merged files count from the moment the list of them is written, in one file
(see ``sources/lake``). A run that stops before that leaves files that nobody
reads; one that stops after it leaves replaced files that nobody reads.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.sources import lake as L
from quaystream.streaming import jobs as J

#: Size that a merged file should reach.
FILE_BYTES = 256 << 20
#: What rows are sorted by in merged files; a partition of several files is divided by time.
ORDER = {"bronze": "msg_ts", "silver": "msg_ts", "events": "event_timestamp", "anomalies": "detected_at"}
FORMATS = {"bronze": "json"}


def _file_counts(tables: list[DataFrame], part: str, file_bytes: int) -> DataFrame:
    """How many files each partition gets: as its size asks for, and never more than it has."""
    files = [t.groupBy(part, F.col("_file.file_path")).agg(F.first("_file.file_size").alias("size")) for t in tables]
    every = files[0] if len(files) == 1 else files[0].union(files[1])
    return every.groupBy(part).agg(F.least(F.count(F.lit(1)), F.ceil(F.sum("size") / file_bytes)).alias("_files"))


def _merge_tier(spark: SparkSession, lake: str, name: str, fresh: DataFrame, version: int,
                file_bytes: int) -> DataFrame:
    """Write anew the partitions of a table that ``fresh`` batches change; returns the table's part of the merge list."""
    part, fmt, none = L.MERGED_BY[name], FORMATS.get(name, "parquet"), L.empty(spark, "part date, generation long")
    schema = L.BRONZE_SCHEMA if name == "bronze" else None
    merges = L.merge_list(spark, lake)
    listed = none if merges is None else merges.filter(F.col("tier") == name).select("part", "generation")
    raw = L.read_tier(spark, lake, name, fmt, schema)
    if raw is None:
        return listed
    new = raw.withColumn("_file", F.col("_metadata")).join(fresh, "batch", "left_semi")
    tables, touched, counted = [new], new.select(part), fresh
    old = None if merges is None else L.read_tier(spark, lake, os.path.join("merged", name), fmt,
                                                  schema and f"{schema}, generation long")
    if old is not None:
        counted = fresh.union(L.held_batches(spark, lake, merges))
        old = old.withColumn("_file", F.col("_metadata")).join(
            listed.withColumnRenamed("part", part), [part, "generation"], "left_semi")
        again = merges.join(fresh, "batch", "left_semi")
        if not again.isEmpty():  # batches written again since: their old rows go from wherever they lie
            touched = touched.union(old.join(fresh, "batch", "left_semi").select(part))
        tables.append(old.join(touched.distinct(), part, "left_semi"))
    touched = touched.distinct().persist()
    try:
        time = F.coalesce(F.unix_micros(F.col(ORDER[name]).cast("timestamp")), F.lit(0))
        rows = L.stored_rows(spark, lake, name, fmt).join(counted, "batch", "left_semi").join(touched, part, "left_semi")
        spans = rows.groupBy(part).agg(F.min(time).alias("_from"), (F.max(time) - F.min(time) + 1).alias("_span"))
        stretch = F.floor((time - F.col("_from")) / F.col("_span") * F.col("_files"))
        out = (rows.withColumn("batch", F.col("batch").cast("long"))
               .join(spans.join(_file_counts(tables, part, file_bytes), part), part)
               .withColumn("_stretch", F.least(stretch, F.col("_files") - 1))
               .repartition(part, "_stretch").sortWithinPartitions(part, ORDER[name])
               .drop("_from", "_span", "_files", "_stretch"))
        L.write_merged(out, lake, name, version, fmt)
        now = touched.select(F.col(part).alias("part"), F.lit(version).cast("long").alias("generation"))
        return spark.createDataFrame(listed.join(now, "part", "left_anti").union(now).collect(), none.schema)
    finally:
        touched.unpersist()


def compact(spark: SparkSession, lake: str, file_bytes: int = FILE_BYTES) -> bool:
    """Merge what was committed since the last compaction; returns whether there was anything.

    Replaced files stay until :func:`remove_replaced`, for readers that are still at them.
    Like every job that writes to the lake, this may run between two micro-batches, not during one.
    """
    commits = L.commit_times(spark, lake)
    merges = L.merge_list(spark, lake)
    fresh = commits if merges is None else commits.join(merges.select("batch", "committed_at"),
                                                        ["batch", "committed_at"], "left_anti")
    fresh = fresh.select("batch")
    if fresh.isEmpty():
        return False
    version = 1 if merges is None else merges.first()["version"] + 1

    def merge(name: str) -> DataFrame:
        return _merge_tier(spark, lake, name, fresh, version, file_bytes).withColumn("tier", F.lit(name))

    # the tables don't depend on each other, and one alone rarely keeps a cluster busy
    with ThreadPoolExecutor(len(L.MERGED_BY)) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(merge), L.MERGED_BY))
    L.write_merge_list(parts, commits, lake, version)
    return True


def remove_replaced(spark: SparkSession, lake: str) -> list[str]:
    """Remove the files that merged ones have replaced, as far as this process wrote them; returns the
    folders removed. Those of other processes are never read again and can be removed by hand."""
    merges = L.merge_list(spark, lake)
    if merges is None:
        return []
    # a number per batch and one row per table and day: the lake's own bookkeeping, not its data
    held = {r.batch for r in L.held_batches(spark, lake, merges).collect()}
    listed = {(r.tier, r.generation) for r in merges.filter("tier IS NOT NULL").select("tier", "generation").distinct().collect()}
    removed = []
    for name in L.MERGED_BY:
        for folder in L.written_under(L.tier_path(lake, name)):
            if int(folder.rsplit("=", 1)[1]) in held:
                removed.append(folder)
        for folder in L.written_under(L.tier_path(lake, os.path.join("merged", name))):
            if (name, int(folder.rsplit("=", 1)[1])) not in listed:
                removed.append(folder)
    for folder in removed:
        L.remove_written(spark, folder)
    return removed


def lake_rows(spark: SparkSession, lake: str) -> DataFrame:
    """The topic place of every row in bronze, silver, the event table and the anomaly table."""
    batches, out = L.committed(spark, lake), None
    for name in L.MERGED_BY:
        if name in ("bronze", "silver"):
            rows = L.stored_rows(spark, lake, name, FORMATS.get(name, "parquet"))
            rows = None if rows is None else rows.join(batches, "batch", "left_semi")
        else:  # each record as last judged
            rows = L.current(spark, lake, name)
        if rows is None:
            continue
        kind = F.col("anomaly_type") if name == "anomalies" else F.lit(None).cast("string")
        rows = rows.select(F.lit(name).alias("tier"), "msg_partition", "msg_offset", kind.alias("anomaly_type"))
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return L.empty(spark, "tier string, msg_partition long, msg_offset long, anomaly_type string")
    return out


def compact_lake(spark: SparkSession, root: str, lake: str | None = None, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ingest what the topic holds, then merge the lake's files; returns the place of every stored row."""
    lake = lake or L.lake_root(spark, "compact_lake", root)
    J.start_ingest_stream(spark, root, lake, cfg=cfg).awaitTermination()
    compact(spark, lake)
    remove_replaced(spark, lake)
    return lake_rows(spark, lake)
