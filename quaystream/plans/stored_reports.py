"""Reports over the stored lake instead of the raw readings.

Ingestion (batch or streaming) keeps the event table, flagged and partitioned
by event month, and commits state snapshots. The operations board reads those:
a last-hour report touches only the event-month partitions that can hold the
hour (partition pruning), and files sorted by event time let Parquet skip row
groups inside them, so its cost follows the hour's traffic, not the history.
Only committed batches are read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_AS_OF, DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import ts_lit
from quaystream.operators import lookups as Q
from quaystream.operators import offline as K
from quaystream.operators import reports as R
from quaystream.sources import lake as L


def committed_state(spark: SparkSession, lake: str, name: str, upto: int | None = None) -> DataFrame:
    """``sensors`` or ``containers`` as of a committed batch (default: the newest)."""
    last = L.last_commit(spark, lake) if upto is None else upto
    if last is None:
        raise ValueError(f"no committed batch under {lake}")
    return L.read_state(spark, lake, name, last)


def stored_events(spark: SparkSession, lake: str, since: _dt.datetime, upto: int | None = None) -> DataFrame:
    """Event-table rows with ``event_timestamp >= since`` as of a committed batch, in reading layout."""
    if since.tzinfo is None:
        since = since.replace(tzinfo=_dt.timezone.utc)
    first_month = since.astimezone(_dt.timezone.utc).date().replace(day=1)
    recent = L.current(spark, lake, "events", upto).filter(
        (F.col("event_month") >= F.lit(first_month)) & (F.col("event_timestamp") >= ts_lit(since)))
    return recent.select(
        "msg_partition", "msg_offset", "sensor_id", F.col("event_timestamp").alias("event_ts"),
        F.col("temperature_celsius").cast("double").alias("temperature"),
        F.col("battery_level").cast("double").alias("battery_level"),
        F.col("signal_strength").cast("double").alias("signal_strength"), "is_anomaly")


def container_history(spark: SparkSession, lake: str, container_id: str, limit: int = 50) -> DataFrame:
    """The latest stored events of one container, newest event time first.

    The id filter reaches the Parquet scan, where row-group statistics and the
    event table's bloom filters skip the row groups of other containers.
    """
    Q.check_limit(limit, 500)
    events = L.current(spark, lake, "events").filter(F.col("container_id") == F.lit(container_id))
    order = [F.col("event_timestamp").desc(), F.col("msg_partition").desc(), F.col("msg_offset").desc()]
    top = events.orderBy(*order).limit(limit).select(
        "event_id", "sensor_id", "zone",
        *[F.col(c).cast("double").alias(c) for c in ("temperature_celsius", "humidity", "latitude", "longitude",
                                                      "speed_kmh", "battery_level")],
        "equipment_status", "is_anomaly", "event_timestamp", "msg_partition", "msg_offset")
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *[c for c in top.columns if c not in ("msg_partition", "msg_offset")]) \
        .orderBy("position")


def _lookback(as_of: _dt.datetime, cfg: TerminalConfig) -> _dt.datetime:
    return as_of - _dt.timedelta(minutes=cfg.stats_lookback_minutes)


def live_zone_stats(spark: SparkSession, lake: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    cfg: TerminalConfig = DEFAULT_CONFIG, upto: int | None = None) -> DataFrame:
    """Last-hour zone statistics from the event table and the committed sensor state."""
    return R.live_zone_stats(committed_state(spark, lake, "sensors", upto),
                             stored_events(spark, lake, _lookback(as_of, cfg), upto), as_of, cfg)


def sensor_health(spark: SparkSession, lake: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                  cfg: TerminalConfig = DEFAULT_CONFIG, upto: int | None = None) -> DataFrame:
    """Per-sensor last-hour health from the event table and the committed sensor state."""
    return R.sensor_health(committed_state(spark, lake, "sensors", upto),
                           stored_events(spark, lake, _lookback(as_of, cfg), upto), as_of, cfg)


def container_positions(spark: SparkSession, lake: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                        cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    return Q.container_positions(committed_state(spark, lake, "containers"), as_of, cfg)


def sensors_as_read(spark: SparkSession, lake: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Committed sensor state with sensors silent past the limit shown inactive."""
    return K.apply_sweep(committed_state(spark, lake, "sensors"), as_of, cfg)
