"""End-to-end ingestion: raw records to lake tiers, events, anomalies and state.

``ingest_records`` processes one batch of topic records and is shared by the
batch backfill and the streaming ingest (which calls it per micro-batch). A
batch is committed by a marker written after its event, anomaly and state
writes; alerts are written to the outbox only after the commit, so they leave
at least once. Every write replaces what the same batch id wrote before, so a
replayed batch adds nothing. Records may come in any order and more than once:
the stored tables end up as if one batch had held them all.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_AS_OF, DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import utc_date
from quaystream.operators import alerts as A
from quaystream.operators import rules as RU
from quaystream.operators import state as ST
from quaystream.operators import validate as V
from quaystream.operators.events import ARRIVAL, PLACE, arrival_key, has_container
from quaystream.operators.project import project_rows
from quaystream.plans import slices as SL
from quaystream.sources import lake as L
from quaystream.sources.tables import read_table

EVENT_RESULT = ("msg_partition", "msg_offset", "event_id", "sensor_id", "container_id", "event_timestamp",
                "is_anomaly")
EVENT_RESULT_SCHEMA = ("msg_partition long, msg_offset long, event_id string, sensor_id string, container_id string, "
                       "event_timestamp timestamp, is_anomaly boolean")

COMPACT_EVERY = 16


def prior_table(spark: SparkSession, lake: str, batch_id: int, name: str, table: DataFrame) -> tuple[DataFrame, bool]:
    """One state table before ``batch_id`` and whether this batch writes a full base.

    The state is the newest snapshot committed before the batch, else the
    stored ``table``. A base is written for the first batch and after
    ``COMPACT_EVERY`` delta batches; other batches write deltas.
    """
    last = L.last_commit(spark, lake, before=batch_id)
    if last is None:
        return table, True
    return L.read_state(spark, lake, name, last), L.batches_since_base(spark, lake, last) + 1 >= COMPACT_EVERY


def _write_sensors(spark: SparkSession, new: DataFrame, sensors: DataFrame, lake: str, batch_id: int,
                   run_ts: _dt.datetime) -> bool:
    """Fold a batch's readings into the sensor state; returns whether a full base was written."""
    prior, full = prior_table(spark, lake, batch_id, "sensors", sensors)
    if not full:
        prior = prior.join(new.select("sensor_id").distinct(), "sensor_id", "left_semi")
    state = ST.upsert_sensors(prior, ST.fold_sensor_readings(prior, new), carry=("applied",))
    L.write_state(ST.with_audit_stamps(state, prior, "sensor_id", new, run_ts), lake, "sensors", batch_id, full)
    return full


def _write_containers(spark: SparkSession, new: DataFrame, containers: DataFrame, lake: str, batch_id: int,
                      batches: DataFrame, run_ts: _dt.datetime) -> None:
    """The state of the containers a batch touches, put together from the newest walk of their slices."""
    before, full = prior_table(spark, lake, batch_id, "containers", containers)
    new = new.filter(has_container())
    seeds, slices = containers, SL.newest_slices(spark, lake, batches=batches)
    if not full:
        touched = new.select("container_id").distinct()
        seeds, slices, before = (t.join(touched, "container_id", "left_semi") for t in (seeds, slices, before))
    state = ST.upsert_containers(seeds, ST.join_slices(slices))
    L.write_state(ST.with_audit_stamps(state, before, "container_id", new, run_ts), lake, "containers", batch_id, full)


def deliver_alerts(anomalies: DataFrame, lake: str, batch_id: int, cfg: TerminalConfig = DEFAULT_CONFIG,
                   bot_id: str | None = None, chat_id: str | None = None, send=None) -> None:
    """Fill the outbox with a committed batch's anomalies and, with a sender, deliver it and record each outcome."""
    outbox = L.write_outbox(A.outbox_rows(anomalies, bot_id or "", chat_id or "", cfg), lake, batch_id)
    if send is not None:
        L.write_deliveries(A.delivery_report(L.read_batch(outbox, lake, "outbox", batch_id), send), lake, batch_id)


def store_batch(spark: SparkSession, readings: DataFrame, sensors: DataFrame, containers: DataFrame, lake: str,
                batch_id: int, cfg: TerminalConfig = DEFAULT_CONFIG, bot_id: str | None = None,
                chat_id: str | None = None, send=None, run_ts: _dt.datetime | None = None, source: str = "",
                recovered: bool = False) -> None:
    """Write events, anomalies and state of one batch of readings, commit, then send the alerts.

    ``sensors`` and ``containers`` are the tables before any batch. A reading takes its
    place in arrival order however late it comes: where it changes what an earlier
    batch found about the container's next reading, that reading's event and
    anomalies are written again and replace the old ones. So do ``recovered``
    readings for their place in the quarantine. Each alert leaves at least once,
    never before its batch commits, and again only if its text has changed.
    """
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    earlier = L.committed(spark, lake, batch_id - 1)
    new = SL.store_readings(readings, lake, batch_id, cfg)
    walked = SL.walk_changed(new, batch_id, containers, lake, cfg, earlier)
    loose = RU.with_hits(RU.unmoved(new.filter(~has_container()).drop("batch")), cfg).withColumns(
        {"is_new": F.lit(True), "revised": F.lit(False)})
    rows = walked.unionByName(loose).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        L.write_rows(ST.reduce_container_events(rows.filter(has_container()), "slice", "day"), lake, "slices", batch_id)
        replaced = F.col("revised") | (F.col("is_new") & F.lit(recovered))
        revisions = L.write_rows(rows.filter(replaced).select(*PLACE), lake, "revisions", batch_id)
        changed = rows.filter("is_new OR revised")
        L.write_events(project_rows(changed, ("is_anomaly",)), lake, batch_id)
        known = L.current(spark, lake, "anomalies", batch_id - 1)
        anomalies = L.write_anomalies(RU.anomaly_rows(changed, cfg), lake, batch_id)
        full = _write_sensors(spark, new, sensors, lake, batch_id, run_ts)
        own = spark.range(batch_id, batch_id + 1).toDF("batch")
        _write_containers(spark, new, containers, lake, batch_id, earlier.union(own), run_ts)
        L.commit_batch(spark, lake, batch_id, full, source)
    finally:
        rows.unpersist()
    alerts = L.read_batch(anomalies, lake, "anomalies", batch_id)
    if known is not None:  # only revised readings can have raised the same anomaly before
        told = known.join(L.read_batch(revisions, lake, "revisions", batch_id), list(PLACE), "left_semi")
        alerts = alerts.join(told, ["anomaly_id", "description"], "left_anti")
    deliver_alerts(alerts, lake, batch_id, cfg, bot_id, chat_id, send)


def _first_received(messages: DataFrame, lake: str, batch_id: int, earlier: DataFrame) -> DataFrame:
    """``messages`` without the records that an earlier batch received; notes the others as received."""
    rows = messages.select(*ARRIVAL, utc_date(F.col("msg_ts")).alias("day"), F.lit(batch_id).cast("long").alias("batch"))
    first, last = messages.agg(F.min("msg_ts"), F.max("msg_ts")).first()
    if first is not None and L.read_tier(messages.sparkSession, lake, "received") is not None:
        # a copy has its record's arrival time, so only that stretch of what was received is read
        known = L.read_upto(rows, lake, "received", batch_id - 1).filter(
            F.col("day").between(utc_date(F.lit(first)), utc_date(F.lit(last)))
            & F.col("msg_ts").between(F.lit(first), F.lit(last))).join(earlier, "batch", "left_semi").select(*PLACE)
        messages, rows = (t.join(known, list(PLACE), "left_anti") for t in (messages, rows))
    L.write_rows(rows, lake, "received", batch_id, ("day",))
    return messages


def ingest_records(spark: SparkSession, messages: DataFrame, vessels: DataFrame, sensors: DataFrame,
                   containers: DataFrame, lake: str, batch_id: int, run_ts: _dt.datetime,
                   cfg: TerminalConfig = DEFAULT_CONFIG, bot_id: str | None = None,
                   chat_id: str | None = None, send=None, source: str = "") -> None:
    """Screen one batch of raw records into the tiers and quarantine, then store its readings.

    Records that an earlier batch received are left out.
    """
    messages = _first_received(messages, lake, batch_id, L.committed(spark, lake, batch_id - 1))
    screened = V.screen_messages(messages, vessels, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        L.write_bronze(screened, lake, run_ts, batch_id)
        L.write_silver(screened, lake, run_ts, batch_id)
        L.write_quarantine(screened, lake, batch_id)
        store_batch(spark, V.accepted_readings(screened), sensors, containers, lake, batch_id, cfg, bot_id, chat_id,
                    send, run_ts, source)
    finally:
        screened.unpersist()


def stored_events(spark: SparkSession, lake: str) -> DataFrame:
    """The accepted records of all committed batches, each as last judged."""
    events = L.current(spark, lake, "events")
    if events is None:  # no record was ever accepted
        return L.empty(spark, EVENT_RESULT_SCHEMA)
    return events.select(*EVENT_RESULT)


def ingest_batch(spark: SparkSession, root: str, lake: str | None = None, batch_id: int = 0,
                 run_ts: _dt.datetime = DEFAULT_AS_OF, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ingest the stored backlog of topic records end to end; returns the accepted events."""
    lake = lake or L.lake_root(spark, "ingest_batch", root)
    bot_id, chat_id = A.configured_ids(spark)
    ingest_records(spark, read_table(spark, root, "messages"), read_table(spark, root, "vessels"),
                   read_table(spark, root, "sensors"), read_table(spark, root, "containers"), lake, batch_id,
                   run_ts, cfg, bot_id, chat_id, A.configured_sender(spark))
    return stored_events(spark, lake)


def rebuild_from_silver(spark: SparkSession, root: str, lake: str | None = None, batch_id: int = 0,
                        run_ts: _dt.datetime = DEFAULT_AS_OF, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild events, anomalies and state from stored silver readings (all accepted)."""
    lake = lake or L.lake_root(spark, "rebuild_from_silver", root)
    store_batch(spark, read_table(spark, root, "telemetry"), read_table(spark, root, "sensors"),
                read_table(spark, root, "containers"), lake, batch_id, cfg, run_ts=run_ts)
    return stored_events(spark, lake)


# -- daily backfill --------------------------------------------------------------

def daily_container_states(containers: DataFrame, telemetry: DataFrame,
                           cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Container state at the end of each UTC arrival day, for containers touched that day.

    Folding day by day equals one fold over everything, so the days are not
    processed one after another: readings are walked once, reduced per
    (container, day), and the carried values (last known vessel, flag) run
    over each container's days in a window of one row per day.
    """
    ev = RU.container_events(telemetry, containers, cfg).withColumn("day", utc_date(F.col("msg_ts")))
    last = F.struct(
        F.col("zone"), F.round("latitude", 7).alias("lat"), F.round("longitude", 7).alias("lon"),
        F.col("stored_lat"), F.col("stored_lon"), F.col("equipment_status"),
        F.round("temperature", 2).alias("temperature"), F.col("event_ts"))
    daily = ev.groupBy("container_id", "day").agg(
        F.max_by(last, arrival_key()).alias("_last"),
        F.max_by("vessel_id", F.when(F.col("vessel_id").isNotNull(), arrival_key())).alias("_day_vessel"),
        F.bool_or("is_anomaly").alias("_day_flag"))
    upto = Window.partitionBy("container_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumns({
        "_vessel": F.last("_day_vessel", ignorenulls=True).over(upto),
        "_flagged": F.bool_or("_day_flag").over(upto),
    })
    states = ST.upsert_containers(containers, running.select("container_id", "day", "_last", "_vessel", "_flagged"),
                                  carry=("day",))
    return states.filter(F.col("day").isNotNull()).select("day", *ST.CONTAINER_STATE_COLUMNS)


def daily_sensor_states(sensors: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Sensor state at the end of each UTC arrival day, for sensors that reported that day."""
    daily = telemetry.groupBy("sensor_id", utc_date(F.col("msg_ts")).alias("day")).agg(
        F.max_by(F.struct("zone", "event_ts"), arrival_key()).alias("_last"))
    return ST.upsert_sensors(sensors, daily.select("sensor_id", "_last", "day"), carry=("day",))


def daily_state_backfill(spark: SparkSession, root: str, lake: str | None = None,
                         cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per arrival day and touched container, its state at the end of the day; the
    container and sensor snapshots are written partitioned by day."""
    lake = lake or L.lake_root(spark, "daily_state_backfill", root)
    containers, telemetry = read_table(spark, root, "containers"), read_table(spark, root, "telemetry")
    per_day = daily_container_states(containers, telemetry, cfg)
    L._overwrite_partitions(per_day, L.tier_path(lake, "daily_containers"), ["day"])
    sensors_daily = daily_sensor_states(read_table(spark, root, "sensors"), telemetry)
    L._overwrite_partitions(sensors_daily.filter(F.col("day").isNotNull()),
                            L.tier_path(lake, "daily_sensors"), ["day"])
    return spark.read.parquet(L.tier_path(lake, "daily_containers")).select("day", *ST.CONTAINER_STATE_COLUMNS)
