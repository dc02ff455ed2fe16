"""Event identity, arrival order and the per-container position walk.

A telemetry record is identified by its topic place ``(msg_partition, msg_offset)``;
crash replays store the same record twice as identical rows, while producer
retries are distinct records. State follows arrival order
``(msg_ts, msg_partition, msg_offset)``.

The position walk compares each container reading with the position the
container held just before it, i.e. the previous reading's coordinates in
arrival order (or the stored container row for its first reading). That is a
``lag`` per container. A single container can carry a large share of all
readings, so the lag is not computed over one window per container: each
container's history is cut into arrival-time slices, the lag runs per
(container, slice), and the first row of a slice takes the last position of
the container's previous slice from a small per-slice table. No task sorts
more than one slice of one container.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.geo import haversine_m

PLACE = ("msg_partition", "msg_offset")
ARRIVAL = ("msg_ts", "msg_partition", "msg_offset")


def arrival_key() -> Column:
    """A struct that orders records by arrival."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def arrival_slice(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    """Index of the arrival-time slice holding a record."""
    return F.floor(F.unix_micros("msg_ts") / F.lit(cfg.sequence_slice_seconds * 1_000_000)).cast("long")


def has_container(col: Column | None = None) -> Column:
    c = F.col("container_id") if col is None else col
    return c.isNotNull() & (c != "")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic place. Copies of a record are identical, so any survivor is the record.

    Keyed on the place, so columns that later steps do not use are pruned from
    the scan. A caller that needs only a few columns can instead project them
    (with the place) and call ``distinct()``, which runs as a hash aggregate.
    """
    return df.dropDuplicates(list(PLACE))


def event_slice(cfg: TerminalConfig = DEFAULT_CONFIG) -> Column:
    """Index of the event-time slice holding a reading."""
    return F.floor(F.unix_micros("event_ts") / F.lit(cfg.sequence_slice_seconds * 1_000_000)).cast("long")


def with_next_time(rows: DataFrame, key: str, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """``rows`` with ``next_ts``: when the key's next reading was, by event time and then arrival.

    The last reading of each key has none. One key can have a large share of all
    readings, so the next one is looked up inside an event-time slice, and the last
    reading of a slice takes the start of the next from a table with one row per slice.
    """
    rows = rows.withColumn("_slice", event_slice(cfg))
    starts = rows.groupBy(key, "_slice").agg(F.min("event_ts").alias("_start")).select(
        key, "_slice", F.lead("_start").over(Window.partitionBy(key).orderBy("_slice")).alias("_next_slice"))
    inside = Window.partitionBy(key, "_slice").orderBy("event_ts", *ARRIVAL)
    return (rows.withColumn("next_ts", F.lead("event_ts").over(inside)).join(starts, [key, "_slice"])
            .withColumn("next_ts", F.coalesce("next_ts", "_next_slice")).drop("_slice", "_next_slice"))


def _round7(c: Column) -> Column:
    return F.round(c, 7)


def _position() -> Column:
    return F.struct(_round7(F.col("latitude")).alias("lat"), _round7(F.col("longitude")).alias("lon"))


def sliced(telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings with a container and the arrival slice they belong to."""
    return telemetry.filter(has_container()).withColumn("slice", arrival_slice(cfg))


def slice_tails(rows: DataFrame) -> DataFrame:
    """The position that each (container, slice) leaves behind."""
    return rows.groupBy("container_id", "slice").agg(F.max_by(_position(), arrival_key()).alias("tail"))


def slice_carries(tails: DataFrame, containers: DataFrame) -> DataFrame:
    """The position carried into each slice: the previous slice's tail, else the stored container row's."""
    seeds = containers.select(
        "container_id",
        F.struct(F.col("current_lat").cast("double").alias("lat"),
                 F.col("current_lon").cast("double").alias("lon")).alias("_seed"))
    before = F.lag("tail").over(Window.partitionBy("container_id").orderBy("slice"))
    return (tails.withColumn("_before", before).join(seeds, "container_id", "left")
            .withColumn("carry", F.when(F.col("_before").isNull(), F.col("_seed")).otherwise(F.col("_before")))
            .drop("_before", "_seed", "tail"))


def walk_slices(rows: DataFrame, carries: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG,
                keys: tuple[str, ...] = ("container_id", "slice")) -> DataFrame:
    """Walk whole slices, each from the position carried into it; see :func:`walk_containers`.

    ``keys`` name a slice. Rows that are already divided by them are not moved again.
    """
    w = Window.partitionBy(*keys).orderBy(*ARRIVAL)
    prev = F.lag(F.struct(F.col("msg_partition").alias("p"), F.col("msg_offset").alias("o"),
                          _position().alias("pos"))).over(w)
    walked = (
        rows.withColumn("_prev", prev)
        .withColumn("_first", F.row_number().over(w) == 1)
        # a crash replay sits right after its original; the replay is dropped here,
        # and the record after it sees the same position either way
        .filter(F.col("_prev").isNull()
                | (F.col("_prev.p") != F.col("msg_partition"))
                | (F.col("_prev.o") != F.col("msg_offset")))
    )
    stored = F.when(F.col("_first"), F.col("carry")).otherwise(F.col("_prev.pos"))
    joined = walked.join(carries.select(*keys, "carry"), list(keys), "left").withColumn("_stored", stored)
    s_lat, s_lon = F.col("_stored.lat"), F.col("_stored.lon")
    usable = (
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & s_lat.isNotNull() & s_lon.isNotNull() & (s_lat != 0) & (s_lon != 0)
    )
    dist = haversine_m(s_lat, s_lon, F.col("latitude"), F.col("longitude"), cfg.earth_radius_m)
    return (
        joined.withColumn("stored_lat", s_lat)
        .withColumn("stored_lon", s_lon)
        .withColumn("distance_m", F.when(usable, dist))
        .withColumn("moved", F.coalesce(F.col("distance_m") > F.lit(cfg.movement_limit_m), F.lit(False)))
        .drop("_prev", "_first", "carry", "_stored")
    )


def walk_containers(telemetry: DataFrame, containers: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct container readings with the position stored before each of them.

    Returns the readings with a non-empty ``container_id`` (one row per record),
    plus ``stored_lat``/``stored_lon`` (the container's position just before the
    reading, seeded from ``containers``), ``distance_m`` (haversine to the
    reading, when both pairs are usable) and ``moved`` (the movement rule fired).
    """
    rows = sliced(telemetry, cfg)
    return walk_slices(rows, slice_carries(slice_tails(rows), containers), cfg).drop("slice")
