"""Plain-Python models of the pipeline's rules, used as brute-force oracles.

They process one record at a time, in arrival order, exactly as the terminal's
rules are written, so the distributed operators can be compared with them on
small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import uuid

ZONES = {"QUAY_A", "QUAY_B", "QUAY_C", "YARD_NORTH", "YARD_SOUTH", "GATE_ENTRY", "GATE_EXIT",
         "WAREHOUSE_1", "WAREHOUSE_2", "MAINTENANCE_AREA"}
STATUSES = {"ACTIVE", "IDLE", "MAINTENANCE", "OFFLINE", "ERROR"}
STRING_FIELDS = ("event_id", "sensor_id", "zone", "container_id", "vessel_id", "equipment_status")
NUMBER_FIELDS = ("battery_level", "signal_strength", "latitude", "longitude", "speed_kmh", "heading_degrees",
                 "temperature", "humidity", "load_percentage", "operating_hours")
DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EPOCH_TEXT = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
ISO_TEXT = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[Tt ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?"
                      r"([Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")
UUID_RE = re.compile(r"^(?:\{([0-9a-fA-F]{32}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})\}"
                     r"|urn:uuid:([0-9a-fA-F]{32}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})"
                     r"|([0-9a-fA-F]{32}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}))$")
UTC = dt.timezone.utc


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def parse(value: bytes):
    """(payload text, parsed object, reject reason)."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "not_utf8"
    try:
        obj = json.loads(text, object_pairs_hook=_no_dup, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None, None, "not_json"
    return text, obj, None


def _number(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        v = float(x)
    elif isinstance(x, str) and DECIMAL_TEXT.match(x):
        v = float(x)
    else:
        return None
    return v if math.isfinite(v) else None


def _epoch(v: float) -> dt.datetime:
    micros = round(v * 1000.0) if abs(v) > 2e10 else round(v * 1_000_000.0)
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)


def _timestamp(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return _epoch(float(x))
    if not isinstance(x, str):
        return None
    if EPOCH_TEXT.match(x):
        return _epoch(float(x))
    m = ISO_TEXT.match(x)
    if not m:
        return None
    y, mo, d, hh, mm, ss, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0),
                           int((frac or "0").ljust(6, "0")[:6]), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone not in ("Z", "z"):
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        base = base - sign * offset
    return base


def validate(obj):
    """(reject reason, typed fields)."""
    if not isinstance(obj, dict):
        return "not_object", None
    if any(k not in obj for k in ("event_id", "sensor_id", "timestamp")):
        return "missing_field", None
    typed = {}
    for k in STRING_FIELDS:
        x = obj.get(k)
        if k in ("event_id", "sensor_id") and not isinstance(x, str):
            return "bad_type", None
        if x is not None and not isinstance(x, str):
            return "bad_type", None
        typed[k] = x
    for k in NUMBER_FIELDS:
        x = obj.get(k)
        if x is None:
            typed[k] = None
            continue
        v = _number(x)
        if v is None:
            return "bad_type", None
        typed[k] = v
    ts = _timestamp(obj.get("timestamp"))
    if ts is None:
        return "bad_type", None
    typed["event_ts"] = ts
    return None, typed


def canonical_uuid(text):
    m = UUID_RE.match(text or "")
    if not m:
        return None
    body = next(g for g in m.groups() if g)
    return str(uuid.UUID(body.replace("-", "")))


def _round_half_up(x: float, scale: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def constraints(t) -> str | None:
    if canonical_uuid(t["event_id"]) is None:
        return "bad_event_id"
    if t["zone"] is not None and t["zone"] not in ZONES:
        return "bad_zone"
    if t["equipment_status"] is not None and t["equipment_status"] not in STATUSES:
        return "bad_status"
    if len(t["sensor_id"]) > 50 or len(t["container_id"] or "") > 20 or len(t["vessel_id"] or "") > 20:
        return "too_long"
    limits = (("temperature", 2, 1000), ("humidity", 2, 1000), ("battery_level", 2, 1000),
              ("load_percentage", 2, 1000), ("latitude", 7, 1000), ("longitude", 7, 1000),
              ("speed_kmh", 2, 100000), ("signal_strength", 2, 100000), ("heading_degrees", 2, 10000))
    for k, scale, limit in limits:
        if t[k] is not None and abs(_round_half_up(t[k], scale)) >= limit:
            return "overflow"
    return None


def screen(value: bytes, vessels: set):
    """(stage, reason, payload, typed) of one raw record, first rejecting stage wins."""
    text, obj, reason = parse(value)
    if reason:
        return "parse_payloads", reason, None, None
    reason, typed = validate(obj)
    if reason:
        return "validate_payloads", reason, text, None
    reason = constraints(typed)
    if reason:
        return "enforce_constraints", reason, text, typed
    if typed["container_id"] and typed["vessel_id"] is not None and typed["vessel_id"] not in vessels:
        return "check_vessel_refs", "unknown_vessel", text, typed
    return "accepted", None, text, typed


def haversine_m(lat1, lon1, lat2, lon2, r=6_371_000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return r * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def walk(events, seeds):
    """Movement rule one reading at a time. ``events`` are dicts in arrival order; ``seeds``
    maps container id to its stored (lat, lon). Returns {place: distance} of firing readings
    and the final stored pair per container."""
    stored = dict(seeds)
    fired = {}
    for e in events:
        c = e["container_id"]
        if not c:
            continue
        lat, lon = e["latitude"], e["longitude"]
        s = stored.get(c)
        if lat is not None and lon is not None and s and s[0] and s[1]:
            d = haversine_m(s[0], s[1], lat, lon)
            if d > 200:
                fired[(e["msg_partition"], e["msg_offset"])] = d
        stored[c] = (None if lat is None else _round_half_up(lat, 7), None if lon is None else _round_half_up(lon, 7))
    return fired, stored
