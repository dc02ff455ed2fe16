"""Column helpers: number text, ids, the sweep grid and distributed numbering."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from quaystream.functions import (
    canonical_uuid, next_sweep_tick, one_decimal, py_float_text, stable_uuid, with_position,
)


def test_py_float_text_matches_python_repr(spark):
    rng = random.Random(7)
    # readings carry at most a dozen significant digits; values needing 16-17 digits are out of scope
    values = [85.0, 85.004, 1e-4, 1.5e-5, 1e16, 1.2345e20, -7.6, 33.7, 1e7, 123456789.125, 0.001,
              -0.0, 2.0e-3, 99999999.99, 1e14 + 0.5, 1e-300, 1.5e300, 3.5e-7]
    values += [round(rng.uniform(-1000, 1000), rng.randint(0, 9)) for _ in range(400)]
    values += [round(rng.uniform(0, 200), 2) for _ in range(300)]
    values += [float(f"{10 ** rng.uniform(-8, 15):.12g}") for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", py_float_text(F.col("x")).alias("t")).collect()
    bad = [(r["x"], r["t"], repr(r["x"])) for r in got if r["t"] != repr(r["x"])]
    assert not bad, bad[:10]


def test_one_decimal_rounds_the_binary_value(spark):
    values = [round(i * 0.01, 2) for i in range(0, 1500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", one_decimal(F.col("x")).alias("t")).collect()
    bad = [(r["x"], r["t"]) for r in got if r["t"] != f"{r['x']:.1f}"]
    assert not bad, bad[:10]


def test_uuid_spellings(spark):
    u = "6ba7b810-9dad-11d1-80b4-00c04fd430c8"
    cases = {u: u, u.upper(): u, "{" + u + "}": u, "urn:uuid:" + u: u, u.replace("-", ""): u,
             "abc": None, u[:-1]: None, "{" + u: None, u + " ": None, "6ba7b8109dad-11d1-80b4-00c04fd430c8": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", canonical_uuid(F.col("s"))).collect()}
    assert got == cases


def test_stable_uuid_is_a_uuid_and_repeatable(spark):
    df = spark.range(1000).select(stable_uuid(F.lit("rule"), F.col("id"), F.lit("X")).alias("u"))
    ids = [r[0] for r in df.collect()]
    assert len(set(ids)) == 1000
    assert all(str(uuid.UUID(i)) == i for i in ids)
    assert ids == [r[0] for r in df.collect()]


def test_sweep_tick_is_strictly_after_the_limit(spark):
    t = [dt.datetime(2026, 6, 1, 12, 0, 0), dt.datetime(2026, 6, 1, 12, 0, 0, 1), dt.datetime(2026, 6, 1, 11, 54, 59)]
    df = spark.createDataFrame([(x,) for x in t], "t timestamp")
    got = [r[0] for r in df.select(next_sweep_tick(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 6, 1, 12, 6), dt.datetime(2026, 6, 1, 12, 6), dt.datetime(2026, 6, 1, 12, 0)]


def test_with_position_numbers_a_total_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1.0, 2.0, 3.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v double")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    got = [(r["position"], r["k"]) for r in with_position(df, order, num_partitions=7).collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]
