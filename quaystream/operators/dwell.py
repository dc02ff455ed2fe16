"""How long containers stay in each zone.

The time from a reading to the container's next one belongs to the zone of the
earlier reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.operators.events import ARRIVAL, distinct_records, has_container, with_next_time


def container_dwell(telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per container and zone: readings, seconds until the next reading, and first and last time there."""
    rows = distinct_records(telemetry.filter(has_container()).select(*ARRIVAL, "container_id", "zone", "event_ts"))
    spent = F.unix_micros(F.coalesce("next_ts", "event_ts")) - F.unix_micros("event_ts")
    return with_next_time(rows, "container_id", cfg).groupBy("container_id", "zone").agg(
        F.count(F.lit(1)).alias("readings"), (F.sum(spent) / 1_000_000).alias("dwell_seconds"),
        F.min("event_ts").alias("first_reading"), F.max("event_ts").alias("last_reading"))


# Reference SQL (DuckDB) of the time per container and zone.
CONTAINER_DWELL_SQL = """
WITH r AS (
    SELECT DISTINCT msg_ts, msg_partition, msg_offset, container_id, zone, event_ts FROM telemetry
    WHERE container_id <> ''
), n AS (
    SELECT *, coalesce(lead(event_ts) OVER (PARTITION BY container_id
                       ORDER BY event_ts, msg_ts, msg_partition, msg_offset), event_ts) AS until FROM r
)
SELECT container_id, zone, count(*), sum(epoch_us(until) - epoch_us(event_ts)) / 1000000.0, min(event_ts), max(event_ts)
FROM n GROUP BY ALL
"""
