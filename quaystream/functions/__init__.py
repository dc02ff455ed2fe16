"""Column-level helpers used inside the operators; all are native Spark expressions."""

from quaystream.functions.geo import haversine_m
from quaystream.functions.ids import canonical_uuid, stable_uuid
from quaystream.functions.numbering import with_position, with_position_small
from quaystream.functions.text import none_text, one_decimal, py_float_text, spaced_label
from quaystream.functions.timegrid import (
    minutes_since, next_sweep_tick, seconds_since, ts_lit, utc_date, utc_month,
)

__all__ = [
    "canonical_uuid", "haversine_m", "minutes_since", "next_sweep_tick", "none_text",
    "one_decimal", "py_float_text", "seconds_since", "spaced_label", "stable_uuid",
    "ts_lit", "utc_date", "utc_month", "with_position", "with_position_small",
]
