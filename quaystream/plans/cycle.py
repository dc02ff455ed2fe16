"""The terminal's service on one lake: ingestion, offline sweeps, resolutions and recovery of rejects.

The anomaly log is the table of anomalies before any batch, the lake's current rule
hits and offline anomalies, and the resolutions stored for either. Each job adds a
batch of its own and commits it last, so a job that stops halfway changes nothing
that readers see, and running it again completes it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_AS_OF, DEFAULT_CONFIG, TerminalConfig
from quaystream.operators import alerts as A
from quaystream.operators import resolve as S
from quaystream.operators import validate as V
from quaystream.plans import ingest as I
from quaystream.plans import lake_jobs as LJ
from quaystream.sources import lake as L
from quaystream.sources.tables import read_table
from quaystream.streaming import jobs as J

RESOLVED_SCHEMA = "id string, resolved_at timestamp, resolved_by string, batch long"
LOG_COLUMNS = ("origin", "ref", "anomaly_type", "severity", "sensor_id", "zone", "detected_at", "is_resolved",
               "resolved_at", "resolved_by", "message")


def anomaly_log(spark: SparkSession, lake: str, before: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG,
                upto: int | None = None) -> DataFrame:
    """The whole anomaly log as of a committed batch; ``before`` is the log before any batch.

    ``origin`` and ``ref`` tell where a row comes from: a stored row and its id, a rule hit and its
    record's place in the topic, or an offline sweep and the sensor. ``message`` is the alert of a new row.
    """
    old = before.select("id", F.lit("stored").alias("origin"), F.col("id").alias("ref"), "anomaly_type", "severity",
                        "sensor_id", "zone", "detected_at", "is_resolved", "resolved_at", "resolved_by",
                        F.lit(None).cast("string").alias("message"))
    new = L.current(spark, lake, "anomalies", upto)
    if new is not None:
        swept = F.col("anomaly_type") == "SENSOR_OFFLINE"
        place = F.concat_ws(":", "msg_partition", "msg_offset")
        old = old.unionByName(new.select(
            F.col("anomaly_id").alias("id"), F.when(swept, "offline").otherwise("rule").alias("origin"),
            F.when(swept, F.col("sensor_id")).otherwise(place).alias("ref"), "anomaly_type", "severity", "sensor_id",
            "zone", "detected_at", "is_resolved", "resolved_at", "resolved_by", A.alert_text(cfg).alias("message")))
    requests = L.current(spark, lake, "resolved", upto, RESOLVED_SCHEMA)
    if requests is None:
        return old
    done = S.resolve_anomalies(old, requests.withColumnRenamed("id", "anomaly_id"))
    return old.drop("is_resolved", "resolved_at", "resolved_by").join(done, "id")


def resolve(spark: SparkSession, lake: str, before: DataFrame, requests: DataFrame,
            cfg: TerminalConfig = DEFAULT_CONFIG) -> None:
    """Store the resolutions that change the log; those that cannot be applied are kept with their reason."""
    batch_id = L.next_batch(spark, lake, "resolutions")
    log = anomaly_log(spark, lake, before, cfg).select("id", "is_resolved", "resolved_at", "resolved_by")
    now = S.resolve_anomalies(log, requests)
    changed = now.exceptAll(log).select("id", "resolved_at", "resolved_by")
    L.write_rows(changed, lake, "resolved", batch_id)
    L.write_snapshot(S.resolution_rejects(log, requests), lake, "resolution_rejects", batch_id)
    L.commit_batch(spark, lake, batch_id, base=False)


def terminal_cycle(spark: SparkSession, root: str, lake: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF,
                   cfg: TerminalConfig = DEFAULT_CONFIG, records: DataFrame | None = None,
                   bot_id: str | None = None, chat_id: str | None = None, send=None) -> DataFrame:
    """Ingest what the topic holds, sweep for silent sensors, apply the resolutions; returns the whole anomaly log.

    ``records`` may be a stream of a live topic; see :func:`quaystream.streaming.jobs.start_ingest_stream`.
    Alerts go to the configured bot and chat, or through ``send``. A second cycle on the same input changes nothing.
    """
    lake = lake or L.lake_root(spark, "terminal_cycle", root)
    own = A.configured_ids(spark)
    bot_id, chat_id = (given if given is not None else default for given, default in zip((bot_id, chat_id), own))
    send = send or A.configured_sender(spark)
    J.start_ingest_stream(spark, root, lake, records, cfg=cfg, alerts=(bot_id, chat_id, send)).awaitTermination()
    LJ.sweep(spark, lake, as_of, cfg, bot_id, chat_id, send)
    before = read_table(spark, root, "anomalies")
    resolve(spark, lake, before, read_table(spark, root, "resolutions"), cfg)
    return anomaly_log(spark, lake, before, cfg).select(*LOG_COLUMNS)


def quarantined(spark: SparkSession, lake: str) -> DataFrame:
    """The records that are in quarantine now, with their stage and reason."""
    return L.current(spark, lake, "quarantine")


def recover(spark: SparkSession, root: str, lake: str, vessels: DataFrame, run_ts: _dt.datetime,
            cfg: TerminalConfig = DEFAULT_CONFIG) -> None:
    """Ingest the quarantined readings whose vessel is among ``vessels`` now; they leave the quarantine."""
    batch_id = L.next_batch(spark, lake, "recovery")
    held = quarantined(spark, lake).filter(F.col("stage") == "check_vessel_refs").select(
        "msg_partition", "msg_offset", "msg_ts", F.lit(None).cast("string").alias("msg_key"), "msg_value")
    readings = V.accepted_readings(V.screen_messages(held, vessels, cfg))
    I.store_batch(spark, readings, read_table(spark, root, "sensors"), read_table(spark, root, "containers"), lake,
                  batch_id, cfg, run_ts=run_ts, recovered=True)


def recover_quarantine(spark: SparkSession, root: str, lake: str | None = None, run_ts: _dt.datetime = DEFAULT_AS_OF,
                       cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Register the vessels that readings were rejected for, then ingest those readings.

    The lake ends up as if the vessels had been known from the start. Returns its events, with
    ``recovered`` for those that were in quarantine. Without a lake of its own, the job ingests
    the topic first.
    """
    lake = lake or L.lake_root(spark, "recover_quarantine", root)
    if L.last_commit(spark, lake) is None:
        I.ingest_batch(spark, root, lake, run_ts=run_ts, cfg=cfg)
    LJ.seed_vessels(spark, root, lake=lake, run_ts=run_ts)
    recover(spark, root, lake, L.read_tier(spark, lake, "vessels"), run_ts, cfg)
    rejected = L.read_tier(spark, lake, "quarantine").select("msg_partition", "msg_offset").distinct().withColumn(
        "recovered", F.lit(True))
    return I.stored_events(spark, lake).join(rejected, ["msg_partition", "msg_offset"], "left").withColumn(
        "recovered", F.coalesce("recovered", F.lit(False)))
