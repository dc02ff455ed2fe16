"""Text rendering of numbers and labels for descriptions and alerts.

Descriptions print numbers the way operators read them in the chat alerts:
the shortest decimal text that reads back to the same double, with at least
one decimal ("85.0", "85.004"), switching to exponent notation only below
1e-4 or from 1e16 on ("1e-05", "1e+16").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def py_float_text(x: Column) -> Column:
    """Shortest round-trip text of a double with at least one decimal.

    Spark's cast gives the JVM's shortest text, which switches to ``d.dddEn``
    outside [1e-3, 1e7). Inside [1e-4, 1e16) that text is laid out plainly
    through an exact decimal; beyond it the exponent is written ``e+NN``/``e-NN``.
    The JVM's text is shortest for readings (magnitudes below 1e15 with up to 15
    significant digits); some larger or 16-17 digit values print with more
    digits than necessary, though they still read back to the same double.
    """
    s = x.cast("string")
    mag = F.abs(x)
    plain = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,21)").cast("string"), "0+$", ""), r"\.$", ".0")
    mantissa = F.regexp_replace(F.substring_index(s, "E", 1), r"\.0$", "")
    exp = F.substring_index(s, "E", -1).cast("int")
    sci = F.concat(mantissa, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string")))
                   .otherwise(F.abs(exp).cast("string")))
    return (
        F.when(~s.contains("E"), F.when(s == "NaN", F.lit("nan")).when(s == "Infinity", F.lit("inf"))
               .when(s == "-Infinity", F.lit("-inf")).otherwise(s))
        .when((mag >= F.lit(1e-4)) & (mag < F.lit(1e16)), plain)
        .otherwise(sci)
    )


def one_decimal(x: Column) -> Column:
    """Fixed one-decimal text, rounded half to even from the exact binary value (14.35 -> 14.3)."""
    return F.call_function("format_number", x, F.lit("0.0"))


def spaced_label(col: Column, fallback: str, empty_is_missing: bool = True) -> Column:
    """An enum value with underscores shown as spaces, or ``fallback`` when missing."""
    missing = col.isNull() | (col == "") if empty_is_missing else col.isNull()
    return F.when(missing, F.lit(fallback)).otherwise(F.translate(col, "_", " "))


def none_text(col: Column) -> Column:
    """A string value, or the word None where it is null (as interpolated text prints it)."""
    return F.coalesce(col, F.lit("None"))
