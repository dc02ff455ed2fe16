"""Jobs that write lake tiers and tables, publish days, expose SQL views and
dispatch alerts. Each writes under its own lake folder (see
:func:`quaystream.sources.lake.lake_root`) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_AS_OF, DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.ids import stable_uuid
from quaystream.functions.timegrid import ts_lit
from quaystream.operators import alerts as A
from quaystream.operators import offline as K
from quaystream.operators import reports as R
from quaystream.operators import resolve as S
from quaystream.operators import rules as RU
from quaystream.operators import validate as V
from quaystream.operators.project import project_rows
from quaystream.plans import batch as B
from quaystream.plans import ingest as I
from quaystream.plans import stored_reports as SR
from quaystream.sources import lake as L
from quaystream.sources.tables import TABLES, read_table
from quaystream.sources.topic import read_telemetry as _read_records


def read_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The stored topic dump as ``(value, msg_partition, msg_offset, ingest_ts)``, earliest first."""
    return _read_records(spark, root, streaming=False)


def _screened(spark: SparkSession, root: str, job: str, lake: str | None, rows: DataFrame) -> DataFrame:
    """Screen the records once: store them as the stage sees them, and what it rejects in a quarantine of its own."""
    lake = os.path.join(lake or L.lake_root(spark, job, root), job)
    seen = L.read_batch(L.write_rows(rows, lake, "screened", 0), lake, "screened", 0)
    rejected = seen.withColumn("stage", F.lit(job)).filter(F.col("reject_reason").isNotNull())
    L.write_quarantine(rejected, lake, 0)
    return seen


def parse_payloads(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Every record decoded or rejected; rejects go to the quarantine."""
    rows = V.decode_records(read_table(spark, root, "messages")).select(
        *V.RECORD_COLUMNS, "payload", F.col("parse_reason").alias("reject_reason"))
    return _screened(spark, root, "parse_payloads", lake, rows).select(
        "msg_partition", "msg_offset", "msg_ts", "payload", "reject_reason")


def validate_payloads(spark: SparkSession, root: str, lake: str | None = None,
                      run_ts: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Decoded records against the reading schema; rejects go to the quarantine, valid text to silver."""
    lake = lake or L.lake_root(spark, "validate_payloads", root)
    typed = V.type_payloads(V.decode_records(read_table(spark, root, "messages"))).filter(F.col("payload").isNotNull())
    seen = _screened(spark, root, "validate_payloads", lake, typed.drop("_v").withColumn(
        "reject_reason", F.col("schema_reason")))
    L.write_silver(seen, os.path.join(lake, "validate_payloads"), run_ts, 0)
    return seen.select("msg_partition", "msg_offset", "reject_reason", *V.TYPED_COLUMNS)


def enforce_constraints(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG,
                        lake: str | None = None) -> DataFrame:
    """Valid readings against the event table's constraints; rejects go to the quarantine."""
    messages = read_table(spark, root, "messages")
    rows = V.enforce_constraints(messages, cfg, carry=V.RECORD_COLUMNS[2:])
    return _screened(spark, root, "enforce_constraints", lake, rows).select(
        "msg_partition", "msg_offset", "event_uuid", "reject_reason")


def check_vessel_refs(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG,
                      lake: str | None = None) -> DataFrame:
    """Readings whose container names an unknown vessel are rejected, into the quarantine."""
    rows = V.check_vessel_refs(read_table(spark, root, "messages"), read_table(spark, root, "vessels"), cfg,
                               carry=V.RECORD_COLUMNS[2:])
    return _screened(spark, root, "check_vessel_refs", lake, rows).select("msg_partition", "msg_offset", "reject_reason")


def sweep(spark: SparkSession, lake: str, as_of: _dt.datetime, cfg: TerminalConfig = DEFAULT_CONFIG,
          bot_id: str | None = None, chat_id: str | None = None, send=None) -> None:
    """Turn the stored sensors that are silent at ``as_of`` inactive, log an anomaly for each and send its alert.

    A sensor swept before stays inactive until it reports, so sweeping twice adds nothing.
    """
    batch_id = L.next_batch(spark, lake, "sweep")
    state = L.read_state(spark, lake, "sensors", L.last_commit(spark, lake))
    fired = K.offline_sweep(state, as_of, cfg)
    nothing = {"msg_partition": "long", "msg_offset": "long", "event_id": "string", "container_id": "string",
               "detected_value": "decimal(12,4)", "threshold_value": "decimal(12,4)", "raw_payload": "string"}
    anomalies = L.write_anomalies(fired.select(
        stable_uuid(F.lit("sweep"), F.col("sensor_id"), F.col("detected_at")).alias("anomaly_id"), *fired.columns,
        *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()]), lake, batch_id)
    silent = K.apply_sweep(state, as_of, cfg).join(fired.select("sensor_id"), "sensor_id", "left_semi")
    L.write_state(silent.withColumn("updated_at", ts_lit(as_of)), lake, "sensors", batch_id, full=False)
    L.commit_batch(spark, lake, batch_id, base=False)
    I.deliver_alerts(L.read_batch(anomalies, lake, "anomalies", batch_id), lake, batch_id, cfg, bot_id, chat_id, send)


def offline_sweep(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                  cfg: TerminalConfig = DEFAULT_CONFIG, lake: str | None = None) -> DataFrame:
    """One offline sweep over the stored sensor state; returns the anomalies it logged at ``as_of``.

    A lake without any state gets that of the stored readings first.
    """
    lake = lake or L.lake_root(spark, "offline_sweep", root)
    if L.last_commit(spark, lake) is None:
        sensors = B.sensor_state(spark, root).join(
            read_table(spark, root, "sensors").select("sensor_id", "created_at", "updated_at"), "sensor_id", "left")
        L.write_state(sensors, lake, "sensors", 0, full=True)
        L.write_state(read_table(spark, root, "containers"), lake, "containers", 0, full=True)
        L.commit_batch(spark, lake, 0)
    sweep(spark, lake, as_of, cfg)
    logged = L.current(spark, lake, "anomalies").filter(
        (F.col("anomaly_type") == "SENSOR_OFFLINE") & (F.col("detected_at") == F.lit(as_of)))
    return logged.select("sensor_id", "zone", "anomaly_type", "severity", "detected_at", "description")


def resolve_anomalies(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The anomaly log with resolutions applied; requests that can't be are stored with their reason."""
    lake = lake or L.lake_root(spark, "resolve_anomalies", root)
    anomalies, requests = read_table(spark, root, "anomalies"), read_table(spark, root, "resolutions")
    L.write_snapshot(S.resolution_rejects(anomalies, requests), lake, "resolution_rejects", 0)
    return S.resolve_anomalies(anomalies, requests)


VESSEL_COLUMNS = ("vessel_id", "vessel_name", "flag_country", "vessel_type", "imo_number", "berth_location",
                  "arrival_time", "departure_time", "status", "captain_name", "gross_tonnage")


def vessels_named_by(messages: DataFrame, vessels: DataFrame, run_ts: _dt.datetime,
                     cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """A seed row for each vessel that well-formed readings name, known or not."""
    rows = V.screen_messages(messages, vessels, cfg).filter(F.col("stage").isin("accepted", "check_vessel_refs"))
    given = {"vessel_name": F.col("vessel_id"), "vessel_type": F.lit("Container Ship"), "status": F.lit("DOCKED"),
             "created_at": F.lit(run_ts), "updated_at": F.lit(run_ts), "vessel_id": F.col("vessel_id")}
    return rows.filter(F.col("vessel_id") != "").select("vessel_id").distinct().select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in vessels.schema])


def seed_vessels(spark: SparkSession, root: str, seed: DataFrame | None = None, lake: str | None = None,
                 run_ts: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The vessel table with the seed vessels that it lacks, stored in the lake; existing vessels win."""
    lake = lake or L.lake_root(spark, "seed_vessels", root)
    vessels = read_table(spark, root, "vessels")
    if seed is None:
        seed = vessels_named_by(read_table(spark, root, "messages"), vessels, run_ts)
    if "seed_order" not in seed.columns:
        seed = seed.withColumn("seed_order", F.monotonically_increasing_id())
    stored = L.write_rows(S.seed_dimension(vessels, seed, "vessel_id"), lake, "vessels", 0)
    return L.read_batch(stored, lake, "vessels", 0).select(*VESSEL_COLUMNS)


def zone_stats_from_lake(spark: SparkSession, root: str, lake: str | None = None,
                         as_of: _dt.datetime = DEFAULT_AS_OF, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last-hour zone statistics from the stored events and committed sensor state of ``lake``;
    without one, the topic records are ingested into the job's own lake first."""
    if lake is None:
        lake = L.lake_root(spark, "zone_stats_from_lake", root)
        I.ingest_batch(spark, root, lake, cfg=cfg)
    return SR.live_zone_stats(spark, lake, as_of, cfg)


def quarantine_report(spark: SparkSession, root: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return V.quarantine_report(read_table(spark, root, "messages"), read_table(spark, root, "vessels"), cfg)


def write_bronze(spark: SparkSession, root: str, lake: str | None = None, run_ts: _dt.datetime = DEFAULT_AS_OF,
                 batch_id: int = 0) -> DataFrame:
    """Write every decoded record to bronze under the UTC processing date."""
    lake = lake or L.lake_root(spark, "write_bronze", root)
    L.write_bronze(V.decode_records(read_table(spark, root, "messages")), lake, run_ts, batch_id)
    return L.read_tier(spark, lake, "bronze", "json").select(
        "msg_partition", "msg_offset", F.col("ingest_date").cast("date").alias("ingest_date"), "payload")


def write_silver(spark: SparkSession, root: str, lake: str | None = None, run_ts: _dt.datetime = DEFAULT_AS_OF,
                 batch_id: int = 0) -> DataFrame:
    """Write the original text and typed fields of every schema-valid record to silver."""
    lake = lake or L.lake_root(spark, "write_silver", root)
    typed = V.type_payloads(V.decode_records(read_table(spark, root, "messages")))
    L.write_silver(typed, lake, run_ts, batch_id)
    return L.read_tier(spark, lake, "silver").select("msg_partition", "msg_offset", "ingest_date", "payload",
                                                     "sensor_id", "event_ts")


def write_events(spark: SparkSession, root: str, lake: str | None = None, batch_id: int = 0,
                 cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write projected, flagged readings to the month-partitioned event table."""
    lake = lake or L.lake_root(spark, "write_events", root)
    events = RU.annotate_events(read_table(spark, root, "telemetry"), read_table(spark, root, "containers"), cfg)
    L.write_events(project_rows(events, ("is_anomaly",)), lake, batch_id)
    return L.read_tier(spark, lake, "events").select("msg_partition", "msg_offset", "event_id", "sensor_id",
                                                     "event_timestamp", "event_month", "is_anomaly", "processed_at")


def write_anomalies(spark: SparkSession, root: str, lake: str | None = None, batch_id: int = 0,
                    cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write rule hits as unresolved anomalies, partitioned by detection date."""
    lake = lake or L.lake_root(spark, "write_anomalies", root)
    L.write_anomalies(RU.detect_anomalies(read_table(spark, root, "telemetry"),
                                          read_table(spark, root, "containers"), cfg), lake, batch_id)
    return L.read_tier(spark, lake, "anomalies").select("msg_partition", "msg_offset", "anomaly_type", "anomaly_id",
                                                        "is_resolved", "detected_at", "detected_date", "created_at")


def write_gold(spark: SparkSession, root: str, lake: str | None = None, as_of: _dt.datetime = DEFAULT_AS_OF,
               cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append the gold document at ``as_of`` as one JSON line under its UTC date."""
    lake = lake or L.lake_root(spark, "write_gold", root)
    L.write_gold(B.gold_snapshot(spark, root, as_of, cfg), lake)
    gold = L.read_tier(spark, lake, "gold", "json", schema=R.GOLD_JSON_SCHEMA)
    return gold.filter(F.col("snapshot") == F.lit(int(as_of.timestamp() * 1_000_000))).select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("snapshot_ts").cast("timestamp").alias("snapshot_ts"),
        "zone_statistics", "anomalies_summary", "containers_summary")


def publish_lake_day(spark: SparkSession, root: str, lake: str | None = None, archive: str | None = None,
                     run_ts: _dt.datetime = DEFAULT_AS_OF, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fill the day's bronze, silver and gold from the stored records, then copy that
    day to the archive, replacing it there. Returns the archived rows per tier."""
    lake = lake or L.lake_root(spark, "publish_lake_day", root)
    archive = archive or os.path.join(lake, "archive")
    typed = V.type_payloads(V.decode_records(read_table(spark, root, "messages")))
    L.write_bronze(typed, lake, run_ts, 0)
    L.write_silver(typed, lake, run_ts, 0)
    L.write_gold(B.gold_snapshot(spark, root, run_ts, cfg), lake)
    published = L.publish_lake_day(spark, lake, archive, run_ts.astimezone(_dt.timezone.utc).date())
    parts = []
    for name in published:
        fmt = "parquet" if name == "silver" else "json"
        parts.append(L.read_tier(spark, archive, name, fmt).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("tier"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VIEW_BUILDERS = {
    "v_live_sensor_stats": lambda spark, root, as_of, cfg: B.live_zone_stats(spark, root, as_of, cfg),
    "v_container_positions": lambda spark, root, as_of, cfg: B.container_positions(spark, root, as_of, cfg),
    "v_anomaly_summary": lambda spark, root, as_of, cfg: B.anomaly_summary(spark, root, as_of, cfg),
    "v_vessel_status": lambda spark, root, as_of, cfg: B.vessel_status(spark, root),
    "v_sensor_health": lambda spark, root, as_of, cfg: B.sensor_health(spark, root, as_of, cfg),
}


def register_views(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                   cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Register the tables and the five reporting views (evaluated at ``as_of``) as temp
    views for SQL clients; returns each view's name and row count."""
    for name in TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    for name, build in VIEW_BUILDERS.items():
        build(spark, root, as_of, cfg).createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in VIEW_BUILDERS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dispatch_alerts(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    bot_id: str | None = None, chat_id: str | None = None,
                    cfg: TerminalConfig = DEFAULT_CONFIG, lake: str | None = None, send=None) -> DataFrame:
    """Dispatch the readings' alert outbox to the chat bot service named by
    ``spark.quaystream.alerts.url`` (or with ``send``); ids default to
    ``spark.quaystream.alerts.bot_id`` and ``spark.quaystream.alerts.chat_id``.
    The alerts are sent once, by this call; the result reads the stored outcomes."""
    lake = lake or L.lake_root(spark, "dispatch_alerts", root)
    own = A.configured_ids(spark)
    bot_id, chat_id = (given if given is not None else default for given, default in zip((bot_id, chat_id), own))
    outbox = A.outbox_rows(B.anomaly_log(spark, root, as_of, cfg), bot_id or "", chat_id or "", cfg)
    report = L.write_deliveries(A.delivery_report(outbox, send or A.configured_sender(spark)), lake, 0)
    return L.read_batch(report, lake, "deliveries", 0).drop("batch")
