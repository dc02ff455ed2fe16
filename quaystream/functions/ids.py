"""Event-id parsing and deterministic ids for derived rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX32 = "[0-9a-fA-F]{32}"
_HEX_DASHED = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_UUID_BODY = f"(?:{_HEX32}|{_HEX_DASHED})"
# Accepted spellings: bare, in braces, or after the urn:uuid: prefix.
UUID_PATTERN = rf"^(?:\{{({_UUID_BODY})\}}|urn:uuid:({_UUID_BODY})|({_UUID_BODY}))\z"
#: The spelling that needs no change.
CANONICAL = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _dashed(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        hex32.substr(1, 8), hex32.substr(9, 4), hex32.substr(13, 4), hex32.substr(17, 4), hex32.substr(21, 12),
    )


def canonical_uuid(col: Column) -> Column:
    """Lower-case hyphenated UUID text, or null when ``col`` is not a UUID spelling."""
    body = F.coalesce(
        F.nullif(F.regexp_extract(col, UUID_PATTERN, 1), F.lit("")),
        F.nullif(F.regexp_extract(col, UUID_PATTERN, 2), F.lit("")),
        F.nullif(F.regexp_extract(col, UUID_PATTERN, 3), F.lit("")),
    )
    hex32 = F.lower(F.regexp_replace(body, "-", ""))
    return F.when(col.rlike(CANONICAL), col).when(col.rlike(UUID_PATTERN), _dashed(hex32))


def stable_uuid(*parts: Column) -> Column:
    """A name-based (version 3 layout) UUID from the md5 of the parts.

    Equal inputs give equal ids on every run, so rewrites of derived rows are
    idempotent; nulls are encoded distinctly from empty strings.
    """
    encoded = [F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]
    h = F.md5(F.concat_ws("\u001f", *encoded))
    variant = F.lower(F.hex(F.conv(h.substr(17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    hex32 = F.concat(h.substr(1, 12), F.lit("3"), h.substr(14, 3), variant, h.substr(18, 15))
    return _dashed(hex32)
