"""Streams that follow each container: its state, unexpected movements and alerts.

Readings may come in any order and more than once; see :mod:`quaystream.plans.slices`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.operators import alerts as A
from quaystream.operators import events as E
from quaystream.operators import rules as RU
from quaystream.operators import state as ST
from quaystream.plans import ingest as I
from quaystream.plans.slices import PAIR, newest_slices, store_readings, walk_changed
from quaystream.sources import lake as L
from quaystream.sources.tables import read_table
from quaystream.sources.topic import read_table_stream
from quaystream.streaming.jobs import _now, start


def walk_touched(batch: DataFrame, batch_id: int, containers: DataFrame, lake: str,
                 cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store a micro-batch's container readings; returns all readings of the slices it changes, walked anew."""
    new = store_readings(batch.filter(E.has_container()), lake, batch_id, cfg)
    return walk_changed(new, batch_id, containers, lake, cfg).drop("is_new", "revised")


def _follow(spark: SparkSession, root: str, lake: str, name: str, max_files_per_trigger: int | None, cfg: TerminalConfig,
            trigger: dict | None, then: Callable[[DataFrame, DataFrame, int], None]) -> StreamingQuery:
    """Per micro-batch, walk the changed slices, do ``then(batch, walked, batch_id)`` and store the slices."""
    containers = read_table(spark, root, "containers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        walked = walk_touched(batch, batch_id, containers, lake, cfg).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            L.write_rows(ST.reduce_container_events(walked, "slice", "day"), lake, "slices", batch_id)
            then(batch, walked, batch_id)
        finally:
            walked.unpersist()

    return start(read_table_stream(spark, root, "telemetry", max_files_per_trigger), name, lake, handle, trigger)


def start_container_state_stream(spark: SparkSession, root: str, lake: str, max_files_per_trigger: int | None = None,
                                 cfg: TerminalConfig = DEFAULT_CONFIG, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the container state current; returns the running query."""
    containers = read_table(spark, root, "containers")

    def store(batch: DataFrame, walked: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before, full = I.prior_table(session, lake, batch_id, "containers", containers)
        seeds, slices = containers, newest_slices(session, lake, before=batch_id + 1)
        if not full:
            touched = walked.select("container_id").distinct()
            seeds, slices, before = (t.join(touched, "container_id", "left_semi") for t in (seeds, slices, before))
        new = ST.upsert_containers(seeds, ST.join_slices(slices))
        L.write_state(ST.with_audit_stamps(new, before, "container_id", batch.filter(E.has_container()), _now()),
                      lake, "containers", batch_id, full)
        L.commit_batch(session, lake, batch_id, base=full)

    return _follow(spark, root, lake, "state_containers", max_files_per_trigger, cfg, trigger, store)


def container_state_stream(spark: SparkSession, root: str, lake: str | None = None, max_files_per_trigger: int | None = None,
                           cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Container state kept current as readings stream in; returns the newest committed state."""
    lake = lake or L.lake_root(spark, "container_state_stream", root)
    start_container_state_stream(spark, root, lake, max_files_per_trigger, cfg).awaitTermination()
    return L.read_state(spark, lake, "containers", L.last_commit(spark, lake)).select(*ST.CONTAINER_STATE_COLUMNS)


def start_movement_stream(spark: SparkSession, root: str, lake: str, max_files_per_trigger: int | None = None,
                          cfg: TerminalConfig = DEFAULT_CONFIG, trigger: dict | None = None) -> StreamingQuery:
    """Start storing unexpected movements; returns the running query."""
    distance = RU.rule_hits(cfg)["UNEXPECTED_MOVEMENT"][1]

    def store(batch: DataFrame, walked: DataFrame, batch_id: int) -> None:
        L.write_rows(walked.filter("moved").select(*E.PLACE, "event_id", *PAIR, distance.alias("distance_m")), lake,
                     "movement", batch_id)

    return _follow(spark, root, lake, "movement", max_files_per_trigger, cfg, trigger, store)


def movement_stream(spark: SparkSession, root: str, lake: str | None = None, max_files_per_trigger: int | None = None,
                    cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unexpected movements on the reading stream; returns all firing readings."""
    lake = lake or L.lake_root(spark, "movement_stream", root)
    start_movement_stream(spark, root, lake, max_files_per_trigger, cfg).awaitTermination()
    hits = L.read_tier(spark, lake, "movement", schema="msg_partition long, msg_offset long, event_id string, "
                                                       "container_id string, slice long, distance_m double, batch long")
    return hits.join(newest_slices(spark, lake), [*PAIR, "batch"], "left_semi").select(
        *E.PLACE, "event_id", "container_id", "distance_m")


def _alert_rows(hits: DataFrame) -> DataFrame:
    return hits.select(*E.PLACE, "sensor_id", "anomaly_type", A.rule_alert_text(
        F.col("anomaly_type"), F.col("severity"), F.col("sensor_id"), F.col("zone"),
        F.col("description")).alias("message"))


def start_alert_stream(spark: SparkSession, root: str, lake: str, max_files_per_trigger: int | None = None,
                       cfg: TerminalConfig = DEFAULT_CONFIG, trigger: dict | None = None, bot_id: str | None = None,
                       chat_id: str | None = None, send=None) -> StreamingQuery:
    """Start sending the alerts of rule hits; returns the running query.

    After a batch commits, its alerts go to the outbox and, with a sender, to
    the chat bot service. An alert already in the outbox isn't sent again,
    unless its text changed because an older reading came in.
    """
    own = A.configured_ids(spark)
    bot, chat = (given if given is not None else default or "" for given, default in zip((bot_id, chat_id), own))
    send = send or A.configured_sender(spark)

    def store(batch: DataFrame, walked: DataFrame, batch_id: int) -> None:
        loose = RU.with_hits(RU.unmoved(batch.filter(~E.has_container() & RU.reading_rules_fire(cfg))), cfg)
        hits = RU.anomaly_rows(walked, cfg, ("slice",)).unionByName(
            RU.anomaly_rows(loose.withColumn("slice", E.arrival_slice(cfg)), cfg, ("slice",)))
        anomalies = L.write_anomalies(hits, lake, batch_id)
        L.commit_batch(batch.sparkSession, lake, batch_id)
        alerts = _alert_rows(L.read_batch(anomalies, lake, "anomalies", batch_id)).withColumns(
            {"bot_id": F.lit(bot), "chat_id": F.lit(chat), "batch": F.lit(batch_id).cast("long")})
        earlier = L.read_upto(alerts, lake, "outbox", batch_id - 1)
        outbox = L.write_outbox(alerts.join(earlier, [*E.PLACE, "anomaly_type", "message"], "left_anti"), lake, batch_id)
        if send is not None:
            L.write_deliveries(A.delivery_report(L.read_batch(outbox, lake, "outbox", batch_id), send), lake, batch_id)

    return _follow(spark, root, lake, "alerts", max_files_per_trigger, cfg, trigger, store)


def alert_stream(spark: SparkSession, root: str, lake: str | None = None, max_files_per_trigger: int | None = None,
                 cfg: TerminalConfig = DEFAULT_CONFIG, bot_id: str | None = None, chat_id: str | None = None,
                 send=None) -> DataFrame:
    """Rule-hit alerts from the reading stream; returns the alerts that hold after all batches."""
    lake = lake or L.lake_root(spark, "alert_stream", root)
    start_alert_stream(spark, root, lake, max_files_per_trigger, cfg, None, bot_id, chat_id, send).awaitTermination()
    stored = L.read_tier(spark, lake, "anomalies")
    if stored is None:
        return L.empty(spark, "msg_partition long, msg_offset long, sensor_id string, anomaly_type string, "
                                         "message string")
    current = stored.filter(E.has_container()).join(newest_slices(spark, lake), [*PAIR, "batch"], "left_semi")
    loose = stored.filter(~E.has_container()).dropDuplicates(["anomaly_id"])
    return _alert_rows(current.unionByName(loose.select(*current.columns)))
