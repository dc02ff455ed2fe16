"""Micro-batch jobs built on ``foreachBatch``.

Every stream has a start function that returns the running query, for services,
and a job that reads the input to its present end and returns the result.

Each micro-batch is handed to the same batch operators as the backfill, keyed
by Spark's batch id: writes replace what the same batch id wrote, state for
batch N is folded onto the newest snapshot committed before N, and a commit
marker is written last. A restart resumes from the checkpoint; a batch that was
running when the job stopped is replayed with the same id and rewrites the same
partitions, so no record is lost or applied twice. No watermark is used: late
records are kept.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import utc_date
from quaystream.operators import alerts as A
from quaystream.operators import offline as O
from quaystream.operators import reports as R
from quaystream.operators import state as ST
from quaystream.operators import validate as V
from quaystream.plans import batch as B
from quaystream.plans import ingest as I
from quaystream.sources import lake as L
from quaystream.sources.tables import read_table
from quaystream.sources.topic import as_messages, read_table_stream


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _checkpoint(lake: str, name: str) -> str:
    return os.path.join(lake, "_checkpoints", name)


def start(stream: DataFrame, name: str, lake: str, handler, trigger: dict | None = None) -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` over the stream; by default until the input available now is read."""
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", _checkpoint(lake, name))
            .trigger(**(trigger or {"availableNow": True})).start())


def start_ingest_stream(spark: SparkSession, root: str, lake: str, records: DataFrame | None = None,
                        max_files_per_trigger: int | None = None, cfg: TerminalConfig = DEFAULT_CONFIG,
                        trigger: dict | None = None, alerts: tuple | None = None) -> StreamingQuery:
    """Start ingesting the telemetry topic; returns the running query.

    ``records`` is a stream of topic records, such as ``read_telemetry(spark, topic, streaming=True,
    fmt="kafka", ...)``; without it the stored dump of the topic is followed. For a service, give a
    ``trigger`` such as ``{"processingTime": "10 seconds"}``. Other jobs may write to the lake between
    two micro-batches, not during one. ``alerts`` is the bot id, chat id and sender in place of the configured ones.
    """
    vessels, sensors, containers = (read_table(spark, root, t) for t in ("vessels", "sensors", "containers"))
    bot_id, chat_id, send = alerts or (*A.configured_ids(spark), A.configured_sender(spark))
    messages = read_table_stream(spark, root, "messages", max_files_per_trigger) if records is None else as_messages(records)

    def handle(batch: DataFrame, number: int) -> None:
        session, source = batch.sparkSession, f"stream {number}"
        I.ingest_records(session, batch, vessels, sensors, containers, lake, L.next_batch(session, lake, "records", source),
                         _now(), cfg, bot_id, chat_id, send, source)

    return start(messages, "ingest", lake, handle, trigger)


def ingest_stream(spark: SparkSession, root: str, lake: str | None = None, max_files_per_trigger: int | None = None,
                  cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ingest the topic dump to its present end; returns the accepted events of all batches."""
    lake = lake or L.lake_root(spark, "ingest_stream", root)
    start_ingest_stream(spark, root, lake, None, max_files_per_trigger, cfg).awaitTermination()
    return I.stored_events(spark, lake)


def start_lake_tier_stream(spark: SparkSession, root: str, lake: str, max_files_per_trigger: int | None = None,
                           cfg: TerminalConfig = DEFAULT_CONFIG, trigger: dict | None = None) -> StreamingQuery:
    """Start writing raw records to bronze, silver and the quarantine; returns the running query."""
    vessels = read_table(spark, root, "vessels")

    def handle(batch: DataFrame, batch_id: int) -> None:
        screened = V.screen_messages(batch, vessels, cfg).persist()
        try:
            run_ts = _now()
            L.write_bronze(screened, lake, run_ts, batch_id)
            L.write_silver(screened, lake, run_ts, batch_id)
            L.write_quarantine(screened, lake, batch_id)
        finally:
            screened.unpersist()

    return start(read_table_stream(spark, root, "messages", max_files_per_trigger), "lake_tiers", lake, handle, trigger)


def lake_tier_stream(spark: SparkSession, root: str, lake: str | None = None, max_files_per_trigger: int | None = None,
                     cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw records into bronze, silver and the quarantine as they arrive; returns silver's records."""
    lake = lake or L.lake_root(spark, "lake_tier_stream", root)
    start_lake_tier_stream(spark, root, lake, max_files_per_trigger, cfg).awaitTermination()
    return L.read_tier(spark, lake, "silver").select("msg_partition", "msg_offset", "payload")


def start_sensor_state_stream(spark: SparkSession, root: str, lake: str, max_files_per_trigger: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the sensor state current; returns the running query."""
    sensors = read_table(spark, root, "sensors")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prior, full = I.prior_table(session, lake, batch_id, "sensors", sensors)
        if not full:
            prior = prior.join(batch.select("sensor_id").distinct(), "sensor_id", "left_semi")
        new = ST.upsert_sensors(prior, ST.fold_sensor_readings(prior, batch), carry=("applied",))
        L.write_state(ST.with_audit_stamps(new, prior, "sensor_id", batch, _now()), lake, "sensors", batch_id, full)
        L.commit_batch(session, lake, batch_id, base=full)

    return start(read_table_stream(spark, root, "telemetry", max_files_per_trigger), "state_sensors", lake, handle,
                 trigger)


def sensor_state_stream(spark: SparkSession, root: str, lake: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Sensor state kept current as readings stream in; returns the newest committed state.

    Readings may come in any order and more than once: the latest arrival wins.
    """
    lake = lake or L.lake_root(spark, "sensor_state_stream", root)
    start_sensor_state_stream(spark, root, lake, max_files_per_trigger).awaitTermination()
    return L.read_state(spark, lake, "sensors", L.last_commit(spark, lake)).select(*ST.SENSOR_STATE_COLUMNS)


SILENCE_SCHEMA = ("sensor_id string, slice long, last_event_ts timestamp, detected_at timestamp, is_last boolean, "
                  "head_ts timestamp, latest_ts timestamp, batch long")


def start_offline_stream(spark: SparkSession, lake: str, root: str, max_files_per_trigger: int | None = None,
                         cfg: TerminalConfig = DEFAULT_CONFIG, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the silences of the reading stream; returns the running query.

    Each micro-batch stores its heartbeats, then works out anew the silences of
    the (sensor, arrival slice) pairs it touched, from all their heartbeats. So
    a reading may come any number of batches late, or twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # the day of the slice's start, so that a slice lies in one partition
        day = utc_date(F.timestamp_seconds(O.arrival_slice(cfg) * cfg.sequence_slice_seconds))
        beats = L.write_heartbeats(batch.withColumn("day", day), lake, batch_id)
        stored = L.read_tier(batch.sparkSession, lake, "heartbeats", schema=beats.schema)
        new = stored.filter(F.col("batch") == batch_id)
        first, last = new.agg(F.min("day"), F.max("day")).first()
        in_slice = stored.filter((F.col("batch") <= batch_id) & F.col("day").between(F.lit(first), F.lit(last))
                                 ).withColumn("slice", O.arrival_slice(cfg))
        touched = new.select("sensor_id", O.arrival_slice(cfg).alias("slice")).distinct()
        L.write_silences(O.slice_silences(in_slice.join(touched, ["sensor_id", "slice"], "left_semi"), cfg), lake,
                         batch_id)

    return start(read_table_stream(spark, root, "telemetry", max_files_per_trigger), "offline", lake, handle, trigger)


def stored_silences(spark: SparkSession, lake: str) -> DataFrame:
    """The silences known so far, as of the largest event time seen."""
    stored = L.read_tier(spark, lake, "offline", schema=SILENCE_SCHEMA)
    if stored is None:
        stored = L.empty(spark, SILENCE_SCHEMA)
    newest = stored.groupBy("sensor_id", "slice").agg(F.max("batch").alias("batch"))
    return O.join_slices(stored.join(newest, ["sensor_id", "slice", "batch"], "left_semi"))


def offline_stream(spark: SparkSession, root: str, lake: str | None = None, max_files_per_trigger: int | None = None,
                   cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silences over five minutes on the reading stream, read to its present end."""
    lake = lake or L.lake_root(spark, "offline_stream", root)
    start_offline_stream(spark, lake, root, max_files_per_trigger, cfg).awaitTermination()
    return stored_silences(spark, lake)


def start_gold_stream(spark: SparkSession, root: str, lake: str, archive: str | None = None,
                      cfg: TerminalConfig = DEFAULT_CONFIG, trigger: dict | None = None) -> StreamingQuery:
    """Start writing a gold document and publishing the day's tiers every ten seconds; returns the running query."""
    archive = archive or os.path.join(lake, "archive")
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, at = batch.sparkSession, _now()
        L.write_gold(B.gold_snapshot(session, root, at, cfg), lake)
        L.publish_lake_day(session, lake, archive, at.date())

    return start(ticks, "gold", lake, handle, trigger or {"processingTime": f"{cfg.gold_period_seconds} seconds"})


def gold_documents(spark: SparkSession, lake: str) -> DataFrame:
    """The stored gold documents; none before the first is written."""
    stored = L.read_tier(spark, lake, "gold", "json", schema=R.GOLD_JSON_SCHEMA)
    if stored is None:
        stored = L.empty(spark, R.GOLD_JSON_SCHEMA)
    return stored.select(F.col("snapshot_ts").cast("timestamp").alias("snapshot_ts"), "zone_statistics",
                         "anomalies_summary", "containers_summary")


def gold_stream(spark: SparkSession, root: str, lake: str | None = None, archive: str | None = None,
                cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """One turn of the gold stream: the document at this time, appended under its UTC date, and the day published."""
    lake = lake or L.lake_root(spark, "gold_stream", root)
    start_gold_stream(spark, root, lake, archive, cfg, {"availableNow": True}).awaitTermination()
    return gold_documents(spark, lake)
