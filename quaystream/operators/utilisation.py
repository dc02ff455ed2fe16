"""How much of each hour the cranes work.

The time from a status report to the sensor's next one counts with the earlier
status, and is shared out over the hours it spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.operators.events import ARRIVAL, distinct_records, with_next_time

HOUR = 3_600_000_000


def crane_utilisation(sensors: DataFrame, telemetry: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per crane sensor and UTC hour: seconds between status reports, those spent ACTIVE, and their share.

    A crane sensor is one whose location names a crane.
    """
    cranes = sensors.filter(F.lower("location_name").contains("crane")).select("sensor_id")
    reports = telemetry.filter("equipment_status IS NOT NULL").select(*ARRIVAL, "sensor_id", "event_ts",
                                                                      "equipment_status")
    rows = with_next_time(distinct_records(reports.join(cranes, "sensor_id", "left_semi")), "sensor_id", cfg)
    spans = rows.filter("next_ts > event_ts").select(
        "sensor_id", (F.col("equipment_status") == "ACTIVE").alias("active"),
        F.unix_micros("event_ts").alias("start"), F.unix_micros("next_ts").alias("end"))
    hours = spans.withColumn("hour", F.explode(F.sequence(
        F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))))
    inside = F.least("end", (F.col("hour") + 1) * HOUR) - F.greatest("start", F.col("hour") * HOUR)
    return hours.groupBy("sensor_id", "hour").agg(
        F.sum(inside).alias("observed"), F.sum(F.when(F.col("active"), inside).otherwise(0)).alias("active")).select(
        "sensor_id", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"),
        (F.col("observed") / 1_000_000).alias("observed_seconds"),
        (F.col("active") / 1_000_000).alias("active_seconds"),
        (F.col("active") / F.col("observed")).alias("active_share"))


# Reference SQL (DuckDB) of the cranes' hours.
CRANE_UTILISATION_SQL = """
WITH r AS (
    SELECT DISTINCT msg_ts, msg_partition, msg_offset, sensor_id, event_ts, equipment_status FROM telemetry
    WHERE equipment_status IS NOT NULL
      AND sensor_id IN (SELECT sensor_id FROM sensors WHERE location_name ILIKE '%crane%')
), n AS (
    SELECT sensor_id, equipment_status = 'ACTIVE' AS active, event_ts AS a, lead(event_ts) OVER (
        PARTITION BY sensor_id ORDER BY event_ts, msg_ts, msg_partition, msg_offset) AS b FROM r
), h AS (
    SELECT sensor_id, active, a, b, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS hour
    FROM n WHERE b > a
), s AS (
    SELECT sensor_id, hour, active,
           epoch_us(least(b, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour)) AS t FROM h WHERE hour < b
)
SELECT sensor_id, hour, sum(t) / 1e6, coalesce(sum(t) FILTER (active), 0) / 1e6,
       coalesce(sum(t) FILTER (active), 0) / sum(t)
FROM s GROUP BY ALL
"""
