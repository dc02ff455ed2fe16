"""Screening raw topic records: decoding, schema typing, table constraints and
vessel references.

Every record is either accepted or rejected by exactly one stage, the first
that refuses it, with a reason:

* ``parse_payloads``: ``not_utf8``; ``not_json`` for anything but one strict
  JSON value (bare NaN/Infinity, repeated keys and trailing text included);
* ``validate_payloads``: ``not_object``, ``missing_field`` or ``bad_type``;
* ``enforce_constraints``: ``bad_event_id``, ``bad_zone``, ``bad_status``,
  ``too_long`` or ``overflow``;
* ``check_vessel_refs``: ``unknown_vessel``.

Decoding uses Spark's variant type, so typing a payload is a set of native
expressions over the whole batch; nothing is parsed row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.ids import canonical_uuid
from quaystream.functions.timegrid import utc_date
from quaystream.operators.events import has_container

STRING_FIELDS = ("event_id", "sensor_id", "zone", "container_id", "vessel_id", "equipment_status")
NUMBER_FIELDS = ("battery_level", "signal_strength", "latitude", "longitude", "speed_kmh", "heading_degrees",
                 "temperature", "humidity", "load_percentage", "operating_hours")
REQUIRED_FIELDS = ("event_id", "sensor_id", "timestamp")
TYPED_COLUMNS = ("event_id", "sensor_id", "event_ts", "zone", "container_id", "vessel_id", "battery_level",
                 "signal_strength", "latitude", "longitude", "speed_kmh", "heading_degrees", "temperature",
                 "humidity", "equipment_status", "load_percentage", "operating_hours")

# (field, stored precision, stored scale) of the measures the event table keeps.
STORED_MEASURES = (
    ("temperature", 5, 2), ("humidity", 5, 2), ("battery_level", 5, 2), ("load_percentage", 5, 2),
    ("latitude", 10, 7), ("longitude", 10, 7), ("speed_kmh", 7, 2), ("signal_strength", 7, 2),
    ("heading_degrees", 6, 2),
)

STAGES = ("parse_payloads", "validate_payloads", "enforce_constraints", "check_vessel_refs")

_JSON_WS = "^[ \\t\\n\\r]+"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_EPOCH_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# date, hours and minutes, seconds, offset
_ISO_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[Tt ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?"
             r"([Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$")
_FULL_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"
_MS_THRESHOLD = 2e10
_TIMESTAMP_MICROS = (-62_135_596_800_000_000.0, 253_402_300_799_000_000.0)


def computed_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns that later filters must read, not recompute.

    The optimizer substitutes a projected expression into every filter and
    projection that uses it, which would parse a payload once per use. Columns
    produced by a generator are plain inputs to everything above it, so the
    expressions are evaluated exactly once per row.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


#: A stored topic record, as the quarantine keeps it.
RECORD_COLUMNS = ("msg_partition", "msg_offset", "msg_ts", "msg_value")


def decode_records(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (decoded text or null), ``parse_reason`` and the parsed variant ``_v``.

    Spark's JSON parser already refuses NaN, Infinity and repeated keys; it
    stops after the first value, so the text is also parsed inside an array
    with a trailing sentinel element and as an object's only value. Text after
    the value may close one of the two early, but not both.
    """
    text = F.col("msg_value").cast("string")
    d = computed_once(messages, {
        "_text": text,
        "_utf8": F.is_valid_utf8(text),
        "_v": F.try_parse_json(text),
        "_boxed": F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))),
        "_keyed": F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))),
    })
    sentinel_ok = ((F.try_variant_get(F.col("_boxed"), "$[1]", "int") == 0)
                   & F.expr("try_variant_get(_boxed, '$[2]')").isNull())
    strict = F.col("_v").isNotNull() & F.col("_keyed").isNotNull() & F.coalesce(sentinel_ok, F.lit(False))
    d = d.withColumn("parse_reason", F.when(~F.col("_utf8"), F.lit("not_utf8")).when(~strict, F.lit("not_json")))
    ok = F.col("parse_reason").isNull()
    return (d.withColumns({"payload": F.when(ok, F.col("_text")), "_v": F.when(ok, F.col("_v"))})
            .drop("_text", "_utf8", "_boxed", "_keyed"))


def _get(name: str, kind: str | None = None) -> Column:
    if kind is None:
        return F.expr(f"try_variant_get(_v, '$.{name}')")
    return F.expr(f"try_variant_get(_v, '$.{name}', '{kind}')")


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def _epoch(x: Column) -> Column:
    """Epoch seconds, or milliseconds above 2e10, to a timestamp; null outside the years 1 to 9999."""
    micros = F.when(F.abs(x) > F.lit(_MS_THRESHOLD), x * F.lit(1000.0)).otherwise(x * F.lit(1_000_000.0))
    return F.timestamp_micros(F.when(micros.between(*_TIMESTAMP_MICROS), F.round(micros)).try_cast("long"))


_JSON_NUMBER = r"^-?[0-9]"
_QUOTED = r'^".*"$'


def _unquote(j: Column) -> Column:
    """The string inside a JSON string literal (escapes left as written)."""
    return F.regexp_extract(j, r'^"(.*)"$', 1)


def _number(name: str) -> Column:
    """A number field's value from its plain text: numbers, decimal strings, booleans (but not the word in quotes)."""
    text = F.col(f"_j_{name}")
    return (F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
            .when(text.isin("true", "false") & (text == F.to_json(_get(name))), (text == "true").cast("double")))


def _timestamp_from_json(j: Column, text: Column) -> Column:
    """The timestamp field's value from its JSON text and the text inside its quotes: epoch numbers or
    numeric strings (milliseconds above 2e10), or ISO-8601 text where no offset means UTC."""
    part = lambda k, default: F.coalesce(F.nullif(F.regexp_extract(text, _ISO_TEXT, k), F.lit("")), F.lit(default))
    iso = F.concat(part(1, ""), F.lit("T"), part(2, "00:00"), part(3, ":00"), F.upper(part(4, "Z")))
    return (F.when(text.rlike(_FULL_ISO_TEXT), text.try_cast("timestamp"))  # most readings: nothing to fill in
            .when(text.rlike(_EPOCH_TEXT) | (j.rlike(_JSON_NUMBER)), _epoch(text.try_cast("double")))
            .when(text.rlike(_ISO_TEXT), iso.try_cast("timestamp")))


def _string_from_json(name: str) -> Column:
    """A string field's value: its JSON text without the quotes, unless that has escapes."""
    j = F.col(f"_j_{name}")
    return F.when(j.contains("\\"), _get(name, "string")).when(j != "null", F.substring(j, F.lit(2), F.length(j) - 2))


def type_payloads(decoded: DataFrame) -> DataFrame:
    """Add ``schema_reason`` and the seventeen typed fields (null unless valid) to decoded records.

    Each known field is taken once as its JSON text (null when the key is
    absent, ``null`` for a JSON null), and its type check and typed value are
    small expressions over that text. Number fields are taken as plain text, null
    in both cases, which costs less.
    """
    texts = {f"_j_{n}": F.to_json(_get(n)) for n in (*STRING_FIELDS, "timestamp")}
    d = computed_once(decoded, texts | {f"_j_{n}": _get(n, "string") for n in NUMBER_FIELDS})
    j = F.col("_j_timestamp")
    d = computed_once(d, {"_j_text": F.when(j.rlike(_QUOTED), _unquote(j)).when(j.rlike(_JSON_NUMBER), j)})
    values = {f"_x_{n}": _number(n) for n in NUMBER_FIELDS}
    values["_x_timestamp"] = _timestamp_from_json(j, F.col("_j_text"))
    d = computed_once(d, values)

    def absent_or_null(n: str) -> Column:
        j = F.col(f"_j_{n}")
        return j.isNull() | (j == "null")

    checks = []
    for n in STRING_FIELDS:
        is_text = F.col(f"_j_{n}").startswith('"')
        checks.append(is_text if n in REQUIRED_FIELDS else (absent_or_null(n) | is_text))
    for n in NUMBER_FIELDS:
        checks.append(F.col(f"_j_{n}").isNull() | _finite(F.col(f"_x_{n}")))
    checks.append(F.col("_x_timestamp").isNotNull())
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & F.coalesce(c, F.lit(False))
    missing = F.col("_j_event_id").isNull() | F.col("_j_sensor_id").isNull() | F.col("_j_timestamp").isNull()
    is_object = F.substring(F.regexp_replace(F.col("payload"), _JSON_WS, ""), 1, 1) == "{"
    reason = (F.when(~is_object, F.lit("not_object"))
              .when(missing, F.lit("missing_field"))
              .when(~F.coalesce(all_ok, F.lit(False)), F.lit("bad_type")))
    d = computed_once(d, {"schema_reason": F.when(F.col("payload").isNotNull(), reason)})
    valid = F.col("payload").isNotNull() & F.col("schema_reason").isNull()
    typed = {n: F.when(valid, _string_from_json(n)) for n in STRING_FIELDS}
    typed.update({n: F.when(valid & _finite(F.col(f"_x_{n}")), F.col(f"_x_{n}")) for n in NUMBER_FIELDS})
    typed["event_ts"] = F.when(valid, F.col("_x_timestamp"))
    d = d.withColumns(typed)
    return d.drop(*[c for c in d.columns if c.startswith(("_j_", "_x_"))])


def constraint_reason(cfg: TerminalConfig = DEFAULT_CONFIG, uuid: Column | None = None) -> Column:
    """First event-table constraint a typed reading breaks, else null; ``uuid`` is its canonical id, if at hand."""
    uuid = canonical_uuid(F.col("event_id")) if uuid is None else uuid
    overflow = None
    for name, precision, scale in STORED_MEASURES:
        limit = 10 ** (precision - scale)
        hit = F.coalesce(F.abs(F.round(F.col(name), scale)) >= F.lit(float(limit)), F.lit(False))
        overflow = hit if overflow is None else (overflow | hit)
    too_long = (
        F.coalesce(F.length("sensor_id") > cfg.max_sensor_id_len, F.lit(False))
        | F.coalesce(F.length("container_id") > cfg.max_ref_id_len, F.lit(False))
        | F.coalesce(F.length("vessel_id") > cfg.max_ref_id_len, F.lit(False))
    )
    return (
        F.when(uuid.isNull(), F.lit("bad_event_id"))
        .when(F.col("zone").isNotNull() & ~F.col("zone").isin(*cfg.zones), F.lit("bad_zone"))
        .when(F.col("equipment_status").isNotNull() & ~F.col("equipment_status").isin(*cfg.statuses),
              F.lit("bad_status"))
        .when(too_long, F.lit("too_long"))
        .when(overflow, F.lit("overflow"))
    )


def screen_messages(messages: DataFrame, vessels: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every record with ``stage`` (the rejecting stage, or ``accepted``), ``reject_reason``,
    the decoded ``payload``, the typed fields and ``event_uuid`` (canonical id of accepted ones)."""
    typed = computed_once(type_payloads(decode_records(messages)), {"_uuid": canonical_uuid(F.col("event_id"))})
    typed = computed_once(typed, {"constraint_reason": F.when(
        F.col("payload").isNotNull() & F.col("schema_reason").isNull(), constraint_reason(cfg, F.col("_uuid")))})
    known = vessels.select(F.col("vessel_id").alias("_known_vessel")).distinct()
    # vessels is a small dimension table: the adaptive planner broadcasts it after measuring it
    j = typed.join(known, typed["vessel_id"] == known["_known_vessel"], "left")
    passed_constraints = (F.col("payload").isNotNull() & F.col("schema_reason").isNull()
                          & F.col("constraint_reason").isNull())
    unknown_vessel = has_container() & F.col("vessel_id").isNotNull() & F.col("_known_vessel").isNull()
    vessel_reason = F.when(passed_constraints & F.coalesce(unknown_vessel, F.lit(False)), F.lit("unknown_vessel"))
    stage = (F.when(F.col("parse_reason").isNotNull(), F.lit("parse_payloads"))
             .when(F.col("schema_reason").isNotNull(), F.lit("validate_payloads"))
             .when(F.col("constraint_reason").isNotNull(), F.lit("enforce_constraints"))
             .when(F.col("vessel_reason").isNotNull(), F.lit("check_vessel_refs"))
             .otherwise(F.lit("accepted")))
    reason = F.coalesce(F.col("parse_reason"), F.col("schema_reason"), F.col("constraint_reason"),
                        F.col("vessel_reason"))
    return (j.withColumn("vessel_reason", vessel_reason)
            .withColumn("stage", stage).withColumn("reject_reason", reason)
            .withColumn("event_uuid", F.when(passed_constraints, F.col("_uuid")))
            .drop("_known_vessel", "_v", "_uuid"))


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Each record decoded as UTF-8 JSON, or rejected with not_utf8 / not_json."""
    d = decode_records(messages)
    return d.select("msg_partition", "msg_offset", "msg_ts", "payload", F.col("parse_reason").alias("reject_reason"))


def validate_payloads(messages: DataFrame) -> DataFrame:
    """Decoded records checked against the reading schema, with their typed fields."""
    t = type_payloads(decode_records(messages)).filter(F.col("payload").isNotNull())
    return t.select("msg_partition", "msg_offset", F.col("schema_reason").alias("reject_reason"), *TYPED_COLUMNS)


def enforce_constraints(messages: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Schema-valid records checked against the event table's constraints; ``carry`` passes extra columns through."""
    t = type_payloads(decode_records(messages))
    t = t.filter(F.col("payload").isNotNull() & F.col("schema_reason").isNull())
    t = t.withColumn("reject_reason", constraint_reason(cfg))
    return t.select("msg_partition", "msg_offset",
                    F.when(F.col("reject_reason").isNull(), canonical_uuid(F.col("event_id"))).alias("event_uuid"),
                    "reject_reason", *carry)


def check_vessel_refs(messages: DataFrame, vessels: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Constraint-passing records, rejected when they name a container with an unknown vessel; ``carry``
    passes extra columns through."""
    s = screen_messages(messages, vessels, cfg)
    s = s.filter(F.col("stage").isin("accepted", "check_vessel_refs"))
    return s.select("msg_partition", "msg_offset", F.col("vessel_reason").alias("reject_reason"), *carry)


def quarantine_report(messages: DataFrame, vessels: DataFrame, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Records per UTC day of arrival, stage and reason; accepted ones under stage 'accepted'."""
    s = screen_messages(messages, vessels, cfg)
    return s.groupBy(utc_date(F.col("msg_ts")).alias("day"), "stage", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected"))


def accepted_readings(screened: DataFrame) -> DataFrame:
    """Accepted records shaped like stored telemetry, with the event id in canonical form."""
    a = screened.filter(F.col("stage") == "accepted")
    return a.select("msg_partition", "msg_offset", "msg_ts", F.col("event_uuid").alias("event_id"), "sensor_id",
                    "event_ts", "zone", "container_id", "vessel_id", "battery_level", "signal_strength", "latitude",
                    "longitude", "speed_kmh", "heading_degrees", "temperature", "humidity", "equipment_status",
                    "load_percentage", "operating_hours", "payload")
