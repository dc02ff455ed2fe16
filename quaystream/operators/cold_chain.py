"""Stretches in which a refrigerated container was too warm.

Excursions are numbered along each container's readings. A busy container's
history is cut into event-time slices: readings are counted inside a slice, and a
table with one row per slice carries the number of excursions before it and
whether the one at its start had already begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.operators.events import ARRIVAL, distinct_records, event_slice, has_container
from quaystream.operators.project import sensor_type_of


def cold_chain_excursions(telemetry: DataFrame, limit: float = 8.0, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per unbroken run of readings above ``limit`` °C, with its duration and peak.

    Only temperature sensors count, whichever of them sent a reading. A run ends with
    the container's next reading; one that is still going on has no end, and lasts
    until its latest reading.
    """
    sent = has_container() & F.col("temperature").isNotNull() & (sensor_type_of(F.col("sensor_id")) == "TEMPERATURE")
    rows = distinct_records(telemetry.filter(sent).select(*ARRIVAL, "container_id", "event_ts", "temperature"))
    order = ["event_ts", *ARRIVAL]
    inside = Window.partitionBy("container_id", "slice").orderBy(*order)
    rows = rows.withColumns({"slice": event_slice(cfg), "warm": F.col("temperature") > limit})
    begins = F.col("warm") & ~F.coalesce(F.lag("warm").over(inside), F.lit(False))
    rows = rows.withColumn("begins", begins.cast("int"))

    slices = rows.groupBy("container_id", "slice").agg(
        F.sum("begins").alias("begun"), F.min_by("warm", F.struct(*order)).alias("first"),
        F.max_by("warm", F.struct(*order)).alias("last"))
    by_slice = Window.partitionBy("container_id").orderBy("slice")
    goes_on = (F.col("first") & F.coalesce(F.lag("last").over(by_slice), F.lit(False))).cast("int")
    carried = slices.withColumn("goes_on", goes_on).select(
        "container_id", "slice", (F.sum(F.col("begun") - F.col("goes_on")).over(by_slice) - F.col("begun")).alias("before"))

    # readings within the limit keep the number of the excursion before them, and the first of them ends it
    numbered = rows.withColumn("inside", F.sum("begins").over(inside)).join(carried, ["container_id", "slice"]).withColumn(
        "excursion", (F.col("before") + F.col("inside")).cast("int"))
    warm_ts, cool_ts = F.when(F.col("warm"), F.col("event_ts")), F.when(~F.col("warm"), F.col("event_ts"))
    found = numbered.filter("excursion > 0").groupBy("container_id", "excursion").agg(
        F.min(warm_ts).alias("started_at"), F.min(cool_ts).alias("ended_at"), F.max(warm_ts).alias("_last"),
        F.count_if("warm").alias("readings"), F.max(F.when(F.col("warm"), F.col("temperature"))).alias("peak_temperature"))
    minutes = (F.unix_micros(F.coalesce("ended_at", "_last")) - F.unix_micros("started_at")) / 60_000_000
    return found.select("container_id", "excursion", "started_at", "ended_at", minutes.alias("minutes"), "readings",
                        "peak_temperature")


# Reference SQL (DuckDB) of the excursions above 8 °C.
COLD_CHAIN_EXCURSIONS_SQL = """
WITH r AS (
    SELECT DISTINCT msg_ts, msg_partition, msg_offset, container_id, event_ts, temperature,
           temperature > 8 AS warm
    FROM telemetry
    WHERE container_id <> '' AND temperature IS NOT NULL AND contains(sensor_id, 'TEMP')
      AND NOT contains(sensor_id, 'GPS')
), o AS (
    SELECT *, row_number() OVER w AS n, lead(event_ts) OVER w AS next_ts,
           row_number() OVER w - row_number() OVER (
               PARTITION BY container_id, warm ORDER BY event_ts, msg_ts, msg_partition, msg_offset) AS run
    FROM r WINDOW w AS (PARTITION BY container_id ORDER BY event_ts, msg_ts, msg_partition, msg_offset)
), g AS (
    SELECT container_id, min(n) AS n, min(event_ts) AS started_at, arg_max(coalesce(next_ts, 'infinity'), n) AS ended_at,
           max(event_ts) AS last_ts, count(*) AS readings, max(temperature) AS peak
    FROM o WHERE warm GROUP BY container_id, run
)
SELECT container_id, row_number() OVER (PARTITION BY container_id ORDER BY n), started_at,
       CASE WHEN isfinite(ended_at) THEN ended_at END,
       (epoch_us(CASE WHEN isfinite(ended_at) THEN ended_at ELSE last_ts END) - epoch_us(started_at)) / 6e7, readings, peak
FROM g
"""
