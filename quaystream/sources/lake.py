"""The terminal lake: bronze, silver and gold tiers, the event and anomaly
tables, the quarantine, state snapshots and the alert outbox.

Every writer is idempotent per batch: a batch's rows lie in a ``batch`` partition
of their own, divided by day or month inside it, and writing a batch again
replaces that partition whole. So a batch replayed after a failure, on another
day or with other input leaves nothing of its first attempt. State snapshots are written per batch and
become visible only once the batch's commit marker exists.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quaystream.functions.timegrid import ts_lit, utc_date

LAKE_ROOT_CONF = "spark.quaystream.lake.root"
# JSON tiers keep full microsecond precision (Spark's default keeps milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Given to readers, which would otherwise read all of bronze to infer it.
BRONZE_SCHEMA = ("msg_partition long, msg_offset long, msg_ts string, payload string, ingest_date date, batch long")
#: Partition folders that this process wrote.
written: set[str] = set()


def lake_root(spark: SparkSession, job: str, source: str) -> str:
    """Where a job that is not given a lake folder writes.

    That is a folder per job and input under the configured lake root, else
    under the cluster's shared checkpoint folder; rerunning the same job on the
    same input finds its own checkpoints and batches again. A local session with
    neither setting falls back to a fresh scratch folder.
    """
    base = spark.conf.get(LAKE_ROOT_CONF, None)
    if not base:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        base = os.path.join(shared, "quaystream-lake") if shared else None
    if base:
        from quaystream import __version__

        tag = hashlib.sha1(f"{__version__}:{source}".encode()).hexdigest()[:12]
        return os.path.join(base, f"{job}-{tag}")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"quaystream-{job}-")
    raise ValueError(f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder")


def tier_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                          options: dict | None = None) -> None:
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols).options(**(options or {})))
    if fmt == "json":
        writer.option("ignoreNullFields", "false").option("timeZone", "UTC").option(
            "timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    else:
        writer.parquet(path)


def _replace_partition(df: DataFrame, path: str, partition: str, value, inner: tuple[str, ...] = (),
                       fmt: str = "parquet", options: dict | None = None) -> None:
    """Write ``df`` as the whole content of one partition, whatever was there before."""
    writer = (df.drop(partition).write.mode("overwrite").option("partitionOverwriteMode", "static")
              .partitionBy(*inner).options(**(options or {})))
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false").option("timeZone", "UTC").option(
            "timestampFormat", JSON_TIMESTAMP_FORMAT)
    target = os.path.join(path, f"{partition}={value}")
    writer.format(fmt).save(target)
    written.add(target)


def empty(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """A table without rows. Unlike one made from an empty list, it starts no Python workers, and
    the optimizer leaves out what is joined with it."""
    fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).limit(0)


def read_tier(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """A stored tier, or None when nothing was written yet."""
    path = tier_path(root, name)
    try:
        reader = spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "json":
            return reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_batch(like: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """What one batch wrote to a tier; ``like`` is what was written and gives the columns,
    so that a batch without rows reads as an empty table."""
    return read_upto(like, root, name, batch_id).filter(F.col("batch") == batch_id)


def read_upto(like: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """What all batches up to ``batch_id`` wrote to a tier, in the layout of ``like``."""
    spark = like.sparkSession
    stored = read_tier(spark, root, name, schema=like.schema)
    if stored is None:
        return empty(spark, like.schema)
    return stored.filter(F.col("batch") <= batch_id)


def write_bronze(decoded: DataFrame, root: str, run_ts: _dt.datetime, batch_id: int) -> DataFrame:
    """Every decoded record (valid or not), by UTC processing date."""
    rows = decoded.filter(F.col("payload").isNotNull()).select(
        "msg_partition", "msg_offset", "msg_ts", utc_date(ts_lit(run_ts)).alias("ingest_date"), "payload",
        F.lit(batch_id).cast("long").alias("batch"))
    _replace_partition(rows, tier_path(root, "bronze"), "batch", batch_id, ("ingest_date",), fmt="json")
    return rows


SILVER_TYPED = ("event_id", "sensor_id", "event_ts", "zone", "container_id", "vessel_id", "battery_level",
                "signal_strength", "latitude", "longitude", "speed_kmh", "heading_degrees", "temperature",
                "humidity", "equipment_status", "load_percentage", "operating_hours")


def write_silver(screened: DataFrame, root: str, run_ts: _dt.datetime, batch_id: int) -> DataFrame:
    """The original text and typed fields of every schema-valid record, by UTC processing date."""
    rows = screened.filter(F.col("payload").isNotNull() & F.col("schema_reason").isNull()).select(
        "msg_partition", "msg_offset", "msg_ts", utc_date(ts_lit(run_ts)).alias("ingest_date"), "payload",
        *SILVER_TYPED, F.lit(batch_id).cast("long").alias("batch"))
    _replace_partition(rows, tier_path(root, "silver"), "batch", batch_id, ("ingest_date",))
    return rows


def write_quarantine(screened: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Rejected records with their stage and reason, by UTC arrival date."""
    rows = screened.filter(F.col("stage") != "accepted").select(
        "msg_partition", "msg_offset", "msg_ts", "msg_value", "stage", "reject_reason",
        utc_date(F.col("msg_ts")).alias("day"), F.lit(batch_id).cast("long").alias("batch"))
    _replace_partition(rows, tier_path(root, "quarantine"), "batch", batch_id, ("day",))
    return rows


def write_events(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Event-table rows (with ``is_anomaly``), partitioned by event month.

    Rows are range-partitioned on (month, event time), so a busy month is spread
    over many writers and each file holds one sorted stretch of time, which lets
    time-bounded reads skip row groups; container lookups use the bloom filters.
    """
    out = (rows.withColumn("processed_at", F.current_timestamp())
           .withColumn("batch", F.lit(batch_id).cast("long"))
           .repartitionByRange("event_month", "event_timestamp")
           .sortWithinPartitions("event_month", "event_timestamp"))
    # a bloom filter per row group lets one container's history skip the others' row groups
    # (Parquet writes it once a row group holds too many containers for a dictionary)
    _replace_partition(out, tier_path(root, "events"), "batch", batch_id, ("event_month",),
                          options={"parquet.bloom.filter.enabled#container_id": "true"})
    return out


def write_anomalies(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Anomaly rows as unresolved, partitioned by UTC detection date."""
    out = (rows.withColumn("is_resolved", F.lit(False))
           .withColumn("resolved_at", F.lit(None).cast("timestamp"))
           .withColumn("resolved_by", F.lit(None).cast("string"))
           .withColumn("created_at", F.current_timestamp())
           .withColumn("detected_date", utc_date(F.col("detected_at")))
           .withColumn("batch", F.lit(batch_id).cast("long")))
    _replace_partition(out, tier_path(root, "anomalies"), "batch", batch_id, ("detected_date",))
    return out


def write_gold(snapshot: DataFrame, root: str) -> DataFrame:
    """Append one gold document line under the snapshot's UTC date; rewriting the same
    snapshot time replaces its line."""
    out = (snapshot.withColumn("snapshot_date", utc_date(F.col("snapshot_ts")))
           .withColumn("snapshot", F.unix_micros("snapshot_ts")))
    _overwrite_partitions(out.coalesce(1), tier_path(root, "gold"), ["snapshot_date", "snapshot"], fmt="json")
    return out


def write_outbox(alerts: DataFrame, root: str, batch_id: int) -> DataFrame:
    out = alerts.withColumn("batch", F.lit(batch_id).cast("long"))
    _replace_partition(out, tier_path(root, "outbox"), "batch", batch_id)
    return out


def write_deliveries(report: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Delivery outcome of each outbox alert of a batch."""
    out = report.withColumn("batch", F.lit(batch_id).cast("long"))
    _replace_partition(out, tier_path(root, "deliveries"), "batch", batch_id)
    return out


def write_heartbeats(readings: DataFrame, root: str, batch_id: int) -> DataFrame:
    """When each sensor reported, by UTC arrival day."""
    out = readings.select("sensor_id", "event_ts", "msg_ts", "msg_partition", "msg_offset", "day",
                          F.lit(batch_id).cast("long").alias("batch"))
    _replace_partition(out, tier_path(root, "heartbeats"), "batch", batch_id, ("day",))
    return out


def write_silences(silences: DataFrame, root: str, batch_id: int) -> None:
    """Silences of the (sensor, slice) pairs a batch touched; the newest batch of a pair counts."""
    _replace_partition(silences, tier_path(root, "offline"), "batch", batch_id)


def write_rows(rows: DataFrame, root: str, name: str, batch_id: int, inner: tuple[str, ...] = ()) -> DataFrame:
    """Working rows of a stream, as that batch's whole part of tier ``name``."""
    out = rows.withColumn("batch", F.lit(batch_id).cast("long"))
    _replace_partition(out, tier_path(root, name), "batch", batch_id, inner)
    return out


# -- state --------------------------------------------------------------------
#
# Keyed state is stored as a base snapshot plus per-batch deltas. A batch writes
# only the keys it touched, so its cost follows the batch, not the fleet; every
# so many batches a new base is written (compaction). Readers take, per key, the
# row of the newest committed batch. A batch's commit marker records whether it
# wrote a base.

STATE_KEYS = {"sensors": "sensor_id", "containers": "container_id"}


def write_state(state: DataFrame | None, root: str, name: str, batch_id: int, full: bool) -> None:
    """Write ``state`` for ``batch_id``: a full base snapshot, or the delta of touched keys."""
    if state is None:
        return
    tier = f"state_{name}_base" if full else f"state_{name}_delta"
    _replace_partition(state, tier_path(root, tier), "batch", batch_id)


def commit_batch(spark: SparkSession, root: str, batch_id: int, base: bool = True, source: str = "") -> None:
    """Make a batch visible; ``source`` names what it was made from, such as a stream's own batch."""
    marker = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(base).alias("base"),
                                   F.lit(source).alias("source"), F.current_timestamp().alias("committed_at"))
    _replace_partition(marker.coalesce(1), tier_path(root, "commits"), "batch", batch_id)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    return read_tier(spark, root, "commits")


def last_commit(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed batch id (optionally strictly before ``before``)."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    if before is not None:
        commits = commits.filter(F.col("batch") < before)
    row = commits.agg(F.max("batch").alias("b")).first()
    return None if row is None or row["b"] is None else int(row["b"])


def committed(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The ids of the committed batches (up to one), as column ``batch``."""
    commits = _commits(spark, root)
    if commits is None:
        return empty(spark, "batch long")
    return (commits if upto is None else commits.filter(F.col("batch") <= upto)).select(F.col("batch").cast("long"))


#: Jobs that write batches of different kinds to one lake.
LANES = ("records", "sweep", "recovery", "resolutions")


def next_batch(spark: SparkSession, root: str, lane: str, source: str | None = None) -> int:
    """The id for a job's next batch: after all committed ones, unless ``source`` was committed before.

    Every lane has ids of its own. So what a job left behind when it stopped is either
    replaced by the same job or never committed.
    """
    commits = _commits(spark, root)
    last, same = (None, None) if commits is None else commits.agg(
        F.max("batch"), F.max(F.when(F.col("source") == F.lit(source), F.col("batch")))).first()
    if same is not None:
        return int(same)
    return (0 if last is None else (int(last) // len(LANES) + 1) * len(LANES)) + LANES.index(lane)


# -- merged files ---------------------------------------------------------------
#
# Compaction gathers the files of many batches into one set per day or month,
# under ``merged``, and then writes a list in a single file: which merged
# partitions count and which batches they hold. Until that file is there, readers
# use the batches' own files, and from then on the merged ones. A batch written
# again after that has a new commit time, so its own files count once more.

#: Tables that compaction merges, with the column that divides them.
MERGED_BY = {"bronze": "ingest_date", "silver": "ingest_date", "events": "event_month", "anomalies": "detected_date"}
MERGE_SCHEMA = "tier string, part date, generation long, batch long, committed_at timestamp, version long"


def merge_list(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest compaction's list, or None: a row per merged partition (tier, part and the
    generation of its files) and one per batch that these hold (batch, committed_at)."""
    lists = read_tier(spark, root, "merges", schema=MERGE_SCHEMA)
    newest = None if lists is None else lists.agg(F.max("version")).first()[0]
    return None if newest is None else lists.filter(F.col("version") == newest)


def held_batches(spark: SparkSession, root: str, merges: DataFrame, upto: int | None = None) -> DataFrame:
    """The batches (up to one) whose rows are read from merged files."""
    return merges.join(commit_times(spark, root, upto), ["batch", "committed_at"], "left_semi").select("batch")


def stored_rows(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None,
                upto: int | None = None) -> DataFrame | None:
    """Every row of a tier once, from merged files and from batches not merged yet; None when there is no tier.

    With ``upto``, rows of later batches may be missing, and those may be committed while the result is in use.
    """
    if name == "bronze":
        schema = schema or BRONZE_SCHEMA
    rows = read_tier(spark, root, name, fmt, schema)
    merges = merge_list(spark, root) if name in MERGED_BY else None
    if merges is None:
        return rows
    part, held = MERGED_BY[name], held_batches(spark, root, merges, upto)
    merged = read_tier(spark, root, os.path.join("merged", name), fmt, schema and f"{schema}, generation long")
    if merged is None:
        return rows if rows is None else rows.join(held, "batch", "left_anti")
    valid = merges.filter(F.col("tier") == name).select(F.col("part").alias(part), "generation")
    merged = merged.join(valid, [part, "generation"], "left_semi").join(held, "batch", "left_semi").drop("generation")
    return merged if rows is None else rows.join(held, "batch", "left_anti").unionByName(merged)


def commit_times(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The committed batches (up to one) and when each was committed last."""
    commits = _commits(spark, root)
    if commits is None:
        return empty(spark, "batch long, committed_at timestamp")
    return (commits if upto is None else commits.filter(F.col("batch") <= upto)).select(
        F.col("batch").cast("long"), "committed_at")


def write_merged(rows: DataFrame, root: str, name: str, version: int, fmt: str) -> None:
    """Write one compaction's files of a table; they count once its list is written."""
    options = {"parquet.bloom.filter.enabled#container_id": "true"} if name == "events" else None
    _replace_partition(rows, tier_path(root, os.path.join("merged", name)), "generation", version, (MERGED_BY[name],),
                       fmt, options)


def write_merge_list(parts: list[DataFrame], batches: DataFrame, root: str, version: int) -> None:
    """Make a compaction's files count in place of those of ``batches`` (batch, committed_at)."""
    rows = batches
    for part in parts:
        rows = rows.unionByName(part, allowMissingColumns=True)
    _replace_partition(rows.coalesce(1), tier_path(root, "merges"), "version", version)


def written_under(path: str) -> list[str]:
    """The partition folders directly under ``path`` that this process wrote."""
    return sorted(folder for folder in written if os.path.dirname(folder) == path)


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a partition folder that this process wrote."""
    if folder not in written:
        raise ValueError(f"not written by this process: {folder}")
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    written.discard(folder)


REVISION_SCHEMA = "msg_partition long, msg_offset long, batch long"


def current(spark: SparkSession, root: str, name: str, upto: int | None = None, schema=None,
            fmt: str = "parquet") -> DataFrame | None:
    """The rows of a tier as of committed batch ``upto`` (default: the newest), or None when there is no tier.

    A batch may revise records of earlier ones; what those stored about the record is left out.
    """
    rows = stored_rows(spark, root, name, fmt, schema, upto)
    if rows is None:
        return None
    batches = committed(spark, root, upto)
    rows = rows.join(batches, "batch", "left_semi")
    revisions = read_tier(spark, root, "revisions", schema=REVISION_SCHEMA)
    if revisions is None or "msg_partition" not in rows.columns:
        return rows
    newer = revisions.join(batches, "batch", "left_semi").select(
        F.col("msg_partition").alias("_p"), F.col("msg_offset").alias("_o"), F.col("batch").alias("_b"))
    return rows.join(newer, (F.col("msg_partition") == F.col("_p")) & (F.col("msg_offset") == F.col("_o"))
                     & (F.col("batch") < F.col("_b")), "left_anti")


def batches_since_base(spark: SparkSession, root: str, upto: int) -> int:
    """Committed delta batches after the newest base, up to ``upto``."""
    commits = _commits(spark, root).filter(F.col("batch") <= upto)
    b0 = commits.filter(F.col("base")).agg(F.max("batch")).first()[0]
    return 0 if b0 is None else commits.filter(F.col("batch") > b0).count()


def read_state(spark: SparkSession, root: str, name: str, upto: int) -> DataFrame:
    """State ``name`` as of committed batch ``upto``: the newest base and the deltas after it."""
    commits = _commits(spark, root).filter(F.col("batch") <= upto)
    b0 = commits.filter(F.col("base")).agg(F.max("batch")).first()[0]
    base = spark.read.parquet(tier_path(root, f"state_{name}_base")).filter(F.col("batch") == b0)
    deltas = read_tier(spark, root, f"state_{name}_delta")
    if deltas is None:
        return base.drop("batch")
    committed = commits.filter(F.col("batch") > b0).select("batch")
    # the committed batch ids after the base: at most the compaction interval
    recent = deltas.filter((F.col("batch") > b0) & (F.col("batch") <= upto)).join(
        F.broadcast(committed), "batch", "left_semi")
    rows = base.unionByName(recent.select(*base.columns))
    key = STATE_KEYS[name]
    cols = [c for c in base.columns if c not in (key, "batch")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_s"))
    return latest.select(key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def write_snapshot(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """A small table (one row per topic partition) written whole with each batch."""
    _replace_partition(df, tier_path(root, name), "batch", batch_id)


def read_snapshot(spark: SparkSession, root: str, name: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(tier_path(root, name)).filter(F.col("batch") == batch_id).drop("batch")


def publish_lake_day(spark: SparkSession, root: str, target: str, day: _dt.date) -> list[str]:
    """Copy one UTC day of the bronze, silver and gold tiers to ``target`` (any Hadoop
    URI), replacing that day there; tiers with nothing for the day are skipped.
    Returns the tiers published."""
    published = []
    for name, key, fmt in (("bronze", "ingest_date", "json"), ("silver", "ingest_date", "parquet"),
                           ("gold", "snapshot_date", "json")):
        tier = stored_rows(spark, root, name, fmt)
        if tier is None or key not in tier.columns:
            continue
        part = tier.filter(F.col(key) == F.lit(day))
        if part.isEmpty():
            continue
        inner = "batch" if "batch" in tier.columns else "snapshot"
        _replace_partition(part, tier_path(target, name), key, day.isoformat(), (inner,), fmt=fmt)
        published.append(name)
    return published
