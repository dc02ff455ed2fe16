"""Reading topic records as ``(value, msg_partition, msg_offset, ingest_ts)``.

A live topic is read with Spark's Kafka source from the earliest offset; stored
dumps of the topic are Parquet tables with the record's place and bytes. Batch
and stream reads of the same dump give the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ("value", "msg_partition", "msg_offset", "ingest_ts")

# Layout of a replayable JSON line (the bronze tier writes it): the record's place,
# arrival time and decoded text.
JSONL_RECORD_SCHEMA = "msg_partition long, msg_offset long, msg_ts timestamp, payload string"

#: Bytes of stored files that one micro-batch takes, at least one file.
BATCH_BYTES_CONF = "spark.quaystream.stream.batch.bytes"
BATCH_BYTES = 1 << 30


def stream_path(root: str, name: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder."""
    return os.path.join(root, "{" + f"{name}.parquet" + "}")


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream of its files (schema taken from the files).

    Every micro-batch has costs of its own, so a backlog is taken by size, however
    many files it lies in; ``max_files_per_trigger`` limits the files instead.
    """
    schema = spark.read.parquet(os.path.join(root, f"{name}.parquet")).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES)))
    return reader.parquet(stream_path(root, name))


def read_telemetry(spark: SparkSession, source: str, streaming: bool = False, fmt: str = "parquet",
                   kafka_options: dict | None = None) -> DataFrame:
    """Topic records, earliest first in batch mode.

    ``fmt="kafka"`` reads topic ``source`` through the Kafka source with
    ``kafka_options`` (bootstrap servers and so on); ``fmt="parquet"`` reads a
    stored dump ``<source>/messages.parquet``; ``fmt="jsonl"`` replays JSON-lines
    files under ``source`` (such as the bronze tier) whose lines carry the
    record's place, arrival time and text. Nothing is decoded or dropped.
    """
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        raw = (reader.format("kafka").options(**(kafka_options or {})).option("subscribe", source)
               .option("startingOffsets", "earliest").load())
        out = raw.select(F.col("value"), F.col("partition").cast("long").alias("msg_partition"),
                         F.col("offset").cast("long").alias("msg_offset"), F.col("timestamp").alias("ingest_ts"))
    elif fmt == "jsonl":
        reader = (spark.readStream if streaming else spark.read).schema(JSONL_RECORD_SCHEMA)
        raw = (reader.option("recursiveFileLookup", "true").option("timeZone", "UTC")
               .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(source))
        out = raw.select(F.encode("payload", "UTF-8").alias("value"), "msg_partition", "msg_offset",
                         F.col("msg_ts").alias("ingest_ts"))
    else:
        raw = (read_table_stream(spark, source, "messages") if streaming
               else spark.read.parquet(os.path.join(source, "messages.parquet")))
        out = raw.select(F.col("msg_value").alias("value"), "msg_partition", "msg_offset",
                         F.col("msg_ts").alias("ingest_ts"))
    if not streaming:
        out = out.orderBy("ingest_ts", "msg_partition", "msg_offset")
    return out


def as_messages(records: DataFrame) -> DataFrame:
    """Topic records in the stored message layout used by the screening operators."""
    return records.select("msg_partition", "msg_offset", F.col("ingest_ts").alias("msg_ts"),
                          F.lit(None).cast("string").alias("msg_key"), F.col("value").alias("msg_value"))
