"""Shaping readings into event-table rows and deriving sensor types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystream.config import SENSOR_TYPE_MARKERS
from quaystream.functions.timegrid import utc_month
from quaystream.operators.events import distinct_records

# Stored precision of each measure in the event table: (column, precision, scale).
EVENT_DECIMALS = (
    ("temperature_celsius", "temperature", 5, 2),
    ("humidity", "humidity", 5, 2),
    ("latitude", "latitude", 10, 7),
    ("longitude", "longitude", 10, 7),
    ("speed_kmh", "speed_kmh", 7, 2),
    ("heading_degrees", "heading_degrees", 6, 2),
    ("battery_level", "battery_level", 5, 2),
    ("signal_strength", "signal_strength", 7, 2),
    ("load_percentage", "load_percentage", 5, 2),
)


def sensor_type_of(sensor_id: Column) -> Column:
    """Type from the first matching case-sensitive id substring; COMBINED otherwise."""
    out = None
    for marker, kind in SENSOR_TYPE_MARKERS:
        cond = sensor_id.contains(marker)
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out.otherwise(F.lit("COMBINED"))


def classify_sensors(telemetry: DataFrame) -> DataFrame:
    """One row per distinct reporting sensor id with its derived type."""
    return telemetry.select("sensor_id").distinct().select("sensor_id", sensor_type_of(F.col("sensor_id")).alias("sensor_type"))


def stored_decimal(col: Column, precision: int, scale: int) -> Column:
    """A double at stored precision: rounded half away from zero from its shortest text;
    null when it does not fit."""
    return col.try_cast(f"decimal({precision},{scale})")


def project_rows(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Event-table columns of distinct readings (no de-duplication here); ``extra``
    columns such as ``is_anomaly`` are carried along."""
    return events.select(
        "msg_partition", "msg_offset", "event_id", "sensor_id", "container_id", "vessel_id",
        stored_decimal(F.col("temperature"), 5, 2).alias("temperature_celsius"),
        stored_decimal(F.col("humidity"), 5, 2).alias("humidity"),
        "zone", "equipment_status",
        stored_decimal(F.col("latitude"), 10, 7).alias("latitude"),
        stored_decimal(F.col("longitude"), 10, 7).alias("longitude"),
        stored_decimal(F.col("speed_kmh"), 7, 2).alias("speed_kmh"),
        stored_decimal(F.col("heading_degrees"), 6, 2).alias("heading_degrees"),
        stored_decimal(F.col("battery_level"), 5, 2).alias("battery_level"),
        stored_decimal(F.col("signal_strength"), 7, 2).alias("signal_strength"),
        stored_decimal(F.col("load_percentage"), 5, 2).alias("load_percentage"),
        F.col("payload").alias("raw_payload"),
        F.col("event_ts").alias("event_timestamp"),
        utc_month(F.col("event_ts")).alias("event_month"),
        *extra,
    )


def project_events(telemetry: DataFrame) -> DataFrame:
    """One event-table row per distinct reading, at stored precision, keeping the raw payload."""
    return project_rows(distinct_records(telemetry))


# Reference SQL (DuckDB) of the sensor classification.
CLASSIFY_SENSORS_SQL = """
SELECT DISTINCT sensor_id,
       CASE WHEN contains(sensor_id, 'GPS') THEN 'GPS'
            WHEN contains(sensor_id, 'TEMP') THEN 'TEMPERATURE'
            WHEN contains(sensor_id, 'MOV') THEN 'MOVEMENT'
            WHEN contains(sensor_id, 'EQP') THEN 'EQUIPMENT_STATUS'
            ELSE 'COMBINED' END AS sensor_type
FROM telemetry
"""
