"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector with its own random hyperplanes, concatenates the
bits and sorts the vectors by them: near vectors agree in most bits and tend to
stand close together. Every vector is compared with a bounded number of
neighbours, and the verified pairs of all passes are united to components.

The passes settle dense groups cheaply, but a pair can miss each other in all of
them, the more so the larger its label is and the more its vectors point one way.
So the vectors of a label are then compared in full, block by block, for links
between components. That work grows with the square of a label's size; no task
holds more than two blocks.

Counting a vector's links must not depend on who stood near whom, so links are
counted inside the components exactly. Vectors within half the allowed angle of
their component's first member are certainly linked to each other, and are
counted, not compared; only the others are compared with the whole component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.llm.components import components
from quaystream.llm.storage import stored
from quaystream.sources.tables import read_table

HASH_BITS = 62
#: Numbers in the vectors of one block of the full comparison.
BLOCK_VALUES = 4 << 20
#: Vectors of either block whose cosines are computed at once.
TILE = 2048


def _cosine(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _signatures(units: DataFrame, number: int) -> DataFrame:
    """``units`` with the bits of the pass's random hyperplanes as one number that sorts like their text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros(batch.num_rows, np.int64)
            vectors = batch.column("unit").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                planes = np.random.default_rng([number, size]).standard_normal((size, HASH_BITS))
                positive = np.array([vectors[k] for k in at]) @ planes > 0
                bits[at] = positive @ (1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits)], [*batch.schema.names, "bits"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in units.schema)
    return units.mapInArrow(sign, f"{kinds}, bits long")


def _neighbours(signed: DataFrame, threshold: float, window: int) -> DataFrame:
    """Verified pairs among vectors at most ``window`` places apart in the order of the bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: list[dict] = []
        for batch in batches:
            rows = tail + batch.select(["id", "kind", "unit"]).to_pylist()
            pairs = []
            for k in range(len(tail), len(rows)):
                near = [r for r in rows[max(0, k - window):k] if r["kind"] == rows[k]["kind"]]
                if near:
                    cosines = np.array([r["unit"] for r in near]) @ np.array(rows[k]["unit"])
                    pairs += [(rows[k]["id"], near[j]["id"]) for j in np.flatnonzero(cosines >= threshold)]
            tail = rows[-window:]
            yield pa.RecordBatch.from_arrays([pa.array([p[c] for p in pairs], pa.int64()) for c in (0, 1)], ["a", "b"])

    return (signed.repartitionByRange("kind", "bits", "id").sortWithinPartitions("kind", "bits", "id")
            .mapInArrow(compare, "a long, b long"))


def _links_between(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Every two components of ``groups`` that a link joins; a vector without one is its own component."""

    def compare(cell: pa.Table) -> pa.Table:
        units = np.concatenate([c.flatten().to_numpy() for c in cell["unit"].chunks]).reshape(cell.num_rows, -1)
        component, block, i, j = (cell[c].to_numpy() for c in ("component", "block", "i", "j"))
        sides = [(units[at], component[at]) for at in (block == i, block == j)]
        found = [np.zeros((0, 2), np.int64)]
        for m in range(0, len(sides[0][0]), TILE):
            for n in range(m if i[0] == j[0] else 0, len(sides[1][0]), TILE):
                (x, a), (y, b) = ((v[k:k + TILE], c[k:k + TILE]) for (v, c), k in zip(sides, (m, n)))
                p, q = np.nonzero(x @ y.T >= threshold)
                apart = a[p] != b[q]
                if apart.any():
                    found.append(np.unique(np.stack([a[p[apart]], b[q[apart]]], axis=1), axis=0))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    blocks = points.groupBy("kind").agg(F.ceil(F.sum(F.size("unit")) / BLOCK_VALUES).cast("int").alias("blocks"))
    cells = (points.join(groups, "id", "left").join(blocks, "kind")
             .select("kind", "unit", F.coalesce("component", "id").alias("component"),
                     F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))
    return cells.groupBy("kind", "i", "j").applyInArrow(compare, "a long, b long")


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                  threshold: float = 0.93, passes: int = 16, window: int = 12) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``; keys are whole numbers.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``threshold``. ``n_links`` counts a vector's direct
    links, ``component_id`` is the smallest key reachable, and ``kept`` marks the
    vector that has it. Equal vectors are compared once. A vector that is null,
    empty or zero, or holds a null or a component that isn't finite, and one with a
    null label or key has no links and is its own component. Repeated rows are
    links of each other. An empty table gives an empty result. ``passes`` and
    ``window`` change the running time, not the result.
    """
    values = F.col(vector).cast("array<double>")
    length = F.sqrt(_cosine(values, values))
    usable = (F.col(key).isNotNull() & F.col(label).isNotNull()
              & F.coalesce(F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce((length > 0) & (length < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.when(usable, F.struct(
        F.struct(F.col(label), F.size(values)).alias("kind"),
        F.transform(values, lambda x: x / length).alias("unit"))).alias("point"))
    points = stored(rows.filter("point is not null").groupBy("point").agg(
        F.min("key").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "copies", "point.*"))
    pairs = None
    for number in range(passes):
        found = _neighbours(stored(_signatures(points.select("id", "kind", "unit"), number)), threshold, window)
        pairs = found if pairs is None else pairs.union(found)
    near = stored(components(pairs).withColumnRenamed("node", "id"))
    links = near.select("id", "component").union(_links_between(points.select("id", "kind", "unit"), near, threshold))
    groups = stored(components(links, "id", "component").withColumnRenamed("node", "id"))

    members = stored(points.join(groups, "id"))
    pivots = stored(members.filter("id = component").select("component", F.col("unit").alias("pivot")))
    half = math.cos(math.acos(threshold) / 2) + 1e-9 if threshold > 0 else 2.0
    placed = stored(members.join(pivots, "component").withColumn("core", _cosine(F.col("unit"), F.col("pivot")) >= half)
                    .select("id", "copies", "unit", "component", "core"))
    cores = placed.filter("core").groupBy("component").agg(F.sum("copies").alias("near"))
    others = placed.filter("not core").select("component", F.col("id").alias("id2"), F.col("copies").alias("copies2"),
                                              F.col("unit").alias("unit2"))
    compared = (placed.join(others, "component").filter("id <> id2")
                .filter(_cosine(F.col("unit"), F.col("unit2")) >= threshold))
    outer = compared.groupBy("id").agg(F.sum("copies2").alias("outer"))
    inner = compared.filter("core").groupBy(F.col("id2").alias("id")).agg(F.sum("copies").alias("inner"))
    counts = (placed.select("id", "component", "core", "copies").join(cores, "component", "left")
              .join(outer, "id", "left").join(inner, "id", "left").select(
                  "id", "component", (F.when(F.col("core"), F.col("near")).otherwise(
                      F.col("copies") + F.coalesce("inner", F.lit(0))) + F.coalesce("outer", F.lit(0)) - 1).alias("n")))
    result = stored(points.select("id", "copies", F.struct("kind", "unit").alias("point")).join(counts, "id", "left")
                    .select("point", F.coalesce("n", F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")))
    return rows.join(result, "point", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "key") == F.col("key"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups and link counts of all embeddings."""
    return vector_groups(read_table(spark, root, "embeddings"))
