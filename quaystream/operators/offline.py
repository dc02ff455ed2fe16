"""Sensor silence: the periodic offline sweep and its replay over history.

The live sweep runs every minute and turns active sensors silent for more than
five minutes inactive, raising one SENSOR_OFFLINE anomaly each; the next
reading re-activates the sensor. Replayed over a history, a reading opens a
silence when the first sweep strictly after ``t + 5 min`` (on the epoch-aligned
minute grid) comes before the sensor's next reading in arrival order.

The next reading is a ``lead`` per sensor. A single crane sensor can carry a
large share of the traffic, so the lead runs per (sensor, arrival slice) and
the last reading of a slice takes the first reading of the sensor's next
non-empty slice from a small per-slice table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.ids import stable_uuid
from quaystream.functions.text import none_text
from quaystream.functions.timegrid import next_sweep_tick, ts_lit
from quaystream.operators.events import ARRIVAL, arrival_key, arrival_slice


def offline_description(sensor_id: Column, zone: Column, cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    return F.concat(F.lit("Sensor "), sensor_id, F.lit(" in zone "), none_text(zone),
                    F.lit(f" has not reported for over {cfg.offline_minutes} minutes."))


def offline_sweep(state: DataFrame, as_of: _dt.datetime, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """One sweep at ``as_of``: an offline anomaly per active sensor silent for too long.

    ``last_seen`` must be strictly older than ``as_of - 5 min``; a null or
    future ``last_seen`` never fires.
    """
    at = ts_lit(as_of)
    cutoff = at - F.expr(f"INTERVAL {cfg.offline_minutes} MINUTES")
    stale = state.filter(F.col("is_active") & (F.col("last_seen") < cutoff))
    return stale.select(
        "sensor_id", "zone", F.lit("SENSOR_OFFLINE").alias("anomaly_type"), F.lit("HIGH").alias("severity"),
        at.alias("detected_at"), offline_description(F.col("sensor_id"), F.col("zone"), cfg).alias("description"))


def apply_sweep(state: DataFrame, as_of: _dt.datetime, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sensor state after the sweep: the fired sensors become inactive."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {cfg.offline_minutes} MINUTES")
    fired = F.coalesce(F.col("is_active") & (F.col("last_seen") < cutoff), F.lit(False))
    return state.withColumn("is_active", F.when(fired, F.lit(False)).otherwise(F.col("is_active")))


def with_next_reading(telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each reading's place, sensor, zone and time, with the time of the sensor's next one (``next_ts``)."""
    rows = telemetry.select("sensor_id", "zone", "event_ts", *ARRIVAL).withColumn("_slice", arrival_slice(cfg))
    w = Window.partitionBy("sensor_id", "_slice").orderBy(*[F.col(c) for c in ARRIVAL])
    rows = rows.withColumn("next_ts", F.lead("event_ts").over(w)).withColumn(
        "_last_in_slice", F.lead(F.lit(1)).over(w).isNull())
    heads = rows.groupBy("sensor_id", "_slice").agg(F.min_by("event_ts", arrival_key()).alias("_head"))
    carries = heads.select(
        "sensor_id", "_slice",
        F.lead("_head").over(Window.partitionBy("sensor_id").orderBy("_slice")).alias("_carry"))
    # only a slice's last reading needs the carried value
    lasts = rows.filter(F.col("_last_in_slice")).join(carries, ["sensor_id", "_slice"], "left").withColumn(
        "next_ts", F.col("_carry"))
    return lasts.drop("_carry").unionByName(rows.filter(~F.col("_last_in_slice"))).drop("_slice", "_last_in_slice")


def _tick(cfg: TerminalConfig) -> Column:
    return next_sweep_tick(F.col("event_ts"), cfg.offline_minutes, cfg.sweep_seconds)


def opens_silence(as_of: _dt.datetime, cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    """Whether a sweep up to ``as_of`` comes before the sensor's next reading."""
    return (_tick(cfg) <= ts_lit(as_of)) & (F.col("next_ts").isNull() | (F.col("next_ts") > _tick(cfg)))


def silence_openings(telemetry: DataFrame, as_of: _dt.datetime, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings that open a silence, with the sweep tick that catches it.

    Returns the opening reading's topic place, ``sensor_id``, ``zone``,
    ``last_event_ts`` and ``detected_at`` (the tick). Crash-replay copies sit
    next to each other in arrival order, so only the last copy can open a silence.
    """
    return with_next_reading(telemetry, cfg).filter(opens_silence(as_of, cfg)).select(
        "msg_partition", "msg_offset", "sensor_id", "zone", F.col("event_ts").alias("last_event_ts"),
        _tick(cfg).alias("detected_at"))


def offline_episodes(telemetry: DataFrame, as_of: _dt.datetime, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """One offline anomaly per silence longer than the limit over the whole history."""
    opened = silence_openings(telemetry, as_of, cfg)
    return opened.select("sensor_id", "last_event_ts", "detected_at", "zone",
                         offline_description(F.col("sensor_id"), F.col("zone"), cfg).alias("description"))


def slice_silences(readings: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silences opened inside each (sensor, arrival slice), for keeping them up to date.

    A slice's last reading is always returned (``is_last``), since only the
    sensor's next slice can tell whether it opened a silence. That row also
    carries the slice's first and largest event time.
    """
    rows = readings.withColumn("slice", arrival_slice(cfg))
    w = Window.partitionBy("sensor_id", "slice").orderBy(*[F.col(c) for c in ARRIVAL])
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = rows.withColumns({
        "_next": F.lead("event_ts").over(w),
        "head_ts": F.first("event_ts").over(so_far),
        "latest_ts": F.max("event_ts").over(so_far),
        "detected_at": next_sweep_tick(F.col("event_ts"), cfg.offline_minutes, cfg.sweep_seconds),
    }).withColumn("is_last", F.col("_next").isNull())
    return marked.filter(F.col("is_last") | (F.col("_next") > F.col("detected_at"))).select(
        "sensor_id", "slice", F.col("event_ts").alias("last_event_ts"), "detected_at", "is_last", "head_ts",
        "latest_ts")


def join_slices(slices: DataFrame) -> DataFrame:
    """The silences of whole histories from those of their slices, as of the largest event time."""
    latest = slices.agg(F.max(F.unix_micros("latest_ts"))).first()[0]
    following = F.lead("head_ts").over(Window.partitionBy("sensor_id").orderBy("slice"))
    lasts = slices.filter("is_last").withColumn("_next", following).filter(
        F.col("_next").isNull() | (F.col("_next") > F.col("detected_at"))).drop("_next")
    return lasts.unionByName(slices.filter("NOT is_last")).filter(
        F.unix_micros("detected_at") <= F.lit(latest)).select("sensor_id", "last_event_ts", "detected_at")


def offline_anomaly_id() -> Column:
    """Stable id of an offline anomaly: one per opening reading."""
    return stable_uuid(F.lit("offline"), F.col("msg_partition"), F.col("msg_offset"), F.col("sensor_id"))


# Reference SQL (DuckDB) of the offline-episode replay on the one-minute sweep grid.
OFFLINE_EPISODES_SQL = """
WITH ev AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_ts) AS copy_no
        FROM telemetry) WHERE copy_no = 1
),
ticks AS (
    SELECT sensor_id, zone, event_ts,
           make_timestamp(((epoch_us(event_ts) + 300000000) // 60000000 + 1) * 60000000) AS tick,
           lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY msg_ts, msg_partition, msg_offset) AS next_ts
    FROM ev
)
SELECT sensor_id, event_ts AS last_event_ts, tick AS detected_at, zone,
       'Sensor ' || sensor_id || ' in zone ' || coalesce(zone, 'None') || ' has not reported for over 5 minutes.'
           AS description
FROM ticks
WHERE tick <= {as_of} AND (next_ts IS NULL OR next_ts > tick)
"""
