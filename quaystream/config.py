"""Rule thresholds and fixed vocabularies of the terminal telemetry pipeline.

Every operator takes a :class:`TerminalConfig` so a deployment can tune the
thresholds without touching code; the defaults are the terminal's operating rules.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The ten terminal zones, in their enum order.
ZONES = (
    "QUAY_A", "QUAY_B", "QUAY_C", "YARD_NORTH", "YARD_SOUTH",
    "GATE_ENTRY", "GATE_EXIT", "WAREHOUSE_1", "WAREHOUSE_2", "MAINTENANCE_AREA",
)

# Equipment status values a reading may report.
EQUIPMENT_STATUSES = ("ACTIVE", "IDLE", "MAINTENANCE", "OFFLINE", "ERROR")

# Sensor families, derived from the sensor id.
SENSOR_TYPES = ("GPS", "TEMPERATURE", "MOVEMENT", "EQUIPMENT_STATUS", "COMBINED")

# Id substrings tested in this order to derive a sensor's type; anything else is COMBINED.
SENSOR_TYPE_MARKERS = (("GPS", "GPS"), ("TEMP", "TEMPERATURE"), ("MOV", "MOVEMENT"), ("EQP", "EQUIPMENT_STATUS"))

ANOMALY_TYPES = (
    "HIGH_TEMPERATURE", "INACTIVE_CONTAINER", "INVALID_GPS", "EQUIPMENT_ERROR",
    "SENSOR_OFFLINE", "UNEXPECTED_MOVEMENT", "LOW_BATTERY", "SPEED_VIOLATION",
)
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
VESSEL_STATUSES = ("DOCKED", "LOADING", "UNLOADING", "DEPARTING", "ANCHORED")

# Default report time of the batch queries: the end of the recorded traffic.
DEFAULT_AS_OF = _dt.datetime(2026, 6, 2, 0, 0, 0, tzinfo=_dt.timezone.utc)


@dataclass(frozen=True)
class TerminalConfig:
    """Thresholds of the anomaly rules, look-back windows and layout knobs."""

    high_temperature: float = 85.0
    lat_min: float = 33.0
    lat_max: float = 34.5
    lon_min: float = -8.5
    lon_max: float = -7.0
    speed_limit_kmh: float = 25.0
    speed_limited_zones: tuple = ("YARD_NORTH", "YARD_SOUTH", "WAREHOUSE_1", "WAREHOUSE_2", "GATE_ENTRY", "GATE_EXIT")
    low_battery: float = 15.0
    offline_minutes: int = 5
    sweep_seconds: int = 60
    movement_limit_m: float = 200.0
    earth_radius_m: float = 6_371_000.0
    stats_lookback_minutes: int = 60
    positions_lookback_minutes: int = 15
    summary_lookback_hours: int = 24
    gold_period_seconds: int = 10
    # Width of the arrival-time slices that split one key's history into
    # independently sorted pieces; bounds the rows one task sorts for a hot key.
    sequence_slice_seconds: int = 3600
    max_sensor_id_len: int = 50
    max_ref_id_len: int = 20
    zones: tuple = field(default=ZONES)
    statuses: tuple = field(default=EQUIPMENT_STATUSES)


DEFAULT_CONFIG = TerminalConfig()
