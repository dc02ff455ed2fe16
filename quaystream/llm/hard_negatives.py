"""Hard negatives for contrastive training, by an angular triangle filter.

An anchor's positives are its best-scoring rows of the same label. Its hard
negatives are rows of other labels that score below a positive, but not far below.

Rows are stored in windows of one label, ordered by the reference direction nearest
to them and their angle to it. A window knows the least and greatest angle between
its rows and every reference direction. An anchor's own angles then bound its angle
to all rows of the window, by the triangle inequality on the sphere, and so, with
the norms, their scores. Only windows whose bounds overlap the scores still wanted
are scored, in whole numbers.

The search sets a stated set of anchors against all rows, in cells of bounded size.
Every cell returns the few best rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystream.llm.storage import stored
from quaystream.sources.tables import read_table

REFERENCES = 16
WINDOW_ROWS = 256
#: Windows, and anchors, of one cell.
CELL_WINDOWS, CELL_ANCHORS = 32, 8192
#: Added to computed angles, so that rounding never narrows a bound.
SLACK = 1e-6
_FAR = 1 << 62
_NOTHING = pa.table({name: pa.array([], pa.int64()) for name in ("anchor", "tag", "found", "score")})


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each row to each reference direction; a zero vector has none, and gets 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (vectors / np.where(norms > 0, norms, 1)) @ references.T
    return np.arccos(np.clip(np.where(norms > 0, cosines, 1), -1, 1))


def score_bounds(near: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: float,
                 most: float) -> tuple[np.ndarray, np.ndarray]:
    """Between which whole numbers each anchor's score with any row of a window lies.

    ``near`` and ``norms`` are the anchors' angles to the references and their norms;
    the window's rows have angles from ``low`` to ``high`` and norms from ``least`` to ``most``.
    """
    smallest = np.maximum(low - near, near - high).max(axis=1) - SLACK
    largest = np.minimum(near + high, 2 * np.pi - near - low).min(axis=1) + SLACK
    top, bottom = np.cos(np.clip(smallest, 0, np.pi)), np.cos(np.clip(largest, 0, np.pi))
    upper = norms * np.where(top > 0, top * most, top * least)
    lower = norms * np.where(bottom > 0, bottom * least, bottom * most)
    margin = 1 + SLACK * norms * most
    return np.floor(lower - margin), np.ceil(upper + margin)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors of whole numbers as rows; those shorter than ``width`` end in zeros."""
    rows = np.zeros((len(column), width))
    for k, v in enumerate(column):
        rows[k, :len(v)] = v.values.to_numpy(zero_copy_only=False)
    return rows


def _windows(rows: DataFrame, references: np.ndarray, kind: str) -> DataFrame:
    """All rows in windows of one label, with the bounds of their angles and norms."""
    width = references.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = angles(_matrix(batch.column("vector"), width), references)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.argmin(axis=1).astype(np.int32)), pa.array(near.min(axis=1))],
                ["key", "label", "vector", "nearest", "angle"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_pylist()
            start = 0
            while start < len(labels):
                end = start + 1
                while end < min(len(labels), start + WINDOW_ROWS) and labels[end] == labels[start]:
                    end += 1
                part = batch.slice(start, end - start)
                vectors = _matrix(part.column("vector"), width)
                near, norms = angles(vectors, references), np.linalg.norm(vectors, axis=1)
                single = np.abs(vectors).max(initial=0) < 1 << 24  # such whole numbers fit a float
                yield pa.RecordBatch.from_arrays(
                    [part.column("label").slice(0, 1), pa.array([part.column("key").to_numpy().tobytes()]),
                     pa.array([vectors.astype("<f4" if single else "<f8").tobytes()]), pa.array([near.min(axis=0)]),
                     pa.array([near.max(axis=0)]), pa.array([norms.min()]), pa.array([norms.max()])],
                    ["label", "keys", "vectors", "low", "high", "least", "most"])
                start = end

    order = ["label", "nearest", "angle", "key"]
    return (rows.mapInArrow(place, f"key long, label {kind}, vector array<double>, nearest int, angle double")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(pack, f"label {kind}, keys binary, vectors binary, low array<double>, high array<double>, "
                              "least double, most double"))


def _first(want: np.ndarray, score: np.ndarray, key: np.ndarray, count: int) -> np.ndarray:
    """Which rows are among the first ``count`` of their want: higher scores first, ties by smaller key."""
    order = np.lexsort((key, -score, want))
    ranked = want[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < count]


def _search(anchors: DataFrame, windows: DataFrame, references: np.ndarray, same: bool, count: int) -> DataFrame:
    """(anchor, tag, found, score): for every want of every anchor, the best ``count`` rows of all windows.

    ``anchors`` has ``key``, ``label``, ``vector`` and ``wants``: ranges of scores from ``low`` to ``high``, each
    with a ``tag``. With ``same``, rows of the anchor's label are searched, else those of all other labels.
    """
    width = references.shape[1]

    def search(anchors: pa.Table, windows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not windows.num_rows:
            return _NOTHING
        vectors, keys = _matrix(anchors["vector"], width), anchors["key"].to_numpy()
        labels = np.array(anchors["label"].to_pylist(), object)
        norms, near = np.linalg.norm(vectors, axis=1), angles(vectors, references)
        wants = anchors["wants"].combine_chunks()
        of = np.repeat(np.arange(len(keys)), wants.value_lengths().to_numpy())
        tags, lows, highs = (wants.flatten().field(k).to_numpy() for k in range(3))
        starts = np.searchsorted(of, np.arange(len(keys)))
        floors = lows.astype(np.float64)
        best = np.zeros((3, 0), np.int64)  # want, score, key
        for window in windows.to_pylist():
            lower, upper = score_bounds(near, norms, np.array(window["low"]), np.array(window["high"]), window["least"],
                                        window["most"])
            open_ = ((labels == window["label"]) == same) & (upper >= np.minimum.reduceat(floors, starts)) & (
                lower <= np.maximum.reduceat(highs, starts))
            if not open_.any():
                continue
            found = np.frombuffer(window["keys"], np.int64)
            data = np.frombuffer(window["vectors"], f"<f{len(window['vectors']) // (width * len(found))}")
            scores = vectors[open_] @ data.reshape(-1, width).astype(np.float64).T
            asked = np.flatnonzero(open_[of])
            mine = scores[(np.cumsum(open_) - 1)[of[asked]]]
            p, q = np.nonzero((mine >= floors[asked, None]) & (mine <= highs[asked, None])
                              & (keys[of[asked], None] != found))
            best = np.concatenate([best, np.stack([asked[p], np.rint(mine[p, q]).astype(np.int64), found[q]])], axis=1)
            best = best[:, _first(*best, count)]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(of)) == count)
            last = np.searchsorted(best[0], full, side="right") - 1
            floors[full] = best[1][last]
        return pa.table({"anchor": keys[of[best[0]]], "tag": tags[best[0]], "found": best[2], "score": best[1]})

    sizes = windows.agg(F.count(F.lit(1))).first()[0], anchors.agg(F.count(F.lit(1))).first()[0]
    across, down = (max(1, -(-n // most)) for n, most in zip(sizes, (CELL_WINDOWS, CELL_ANCHORS)))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("down", part("key", down)).withColumn("across", every(across))
    right = windows.withColumn("across", part("keys", across)).withColumn("down", every(down))
    found = left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(
        search, "anchor long, tag long, found long, score long")
    order = Window.partitionBy("anchor", "tag").orderBy(F.col("score").desc(), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: str, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: float = 256.0, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of all anchors.

    ``anchors`` is a SQL condition on the key. Components become ``floor(scale * x)``, and the score of two rows is the inner product
    of these whole numbers (exact below 2**53). Higher scores come first, ties by smaller key. For each of an
    anchor's first ``positives`` other rows of its label, these are the first ``negatives`` rows of other labels
    that score from ``least_percent`` to ``most_percent`` of the positive.

    Rows with a null key or label, or a vector that is null or holds a null or a component that isn't finite,
    take no part. Of rows with one key, the one with the smallest label and vector counts. A shorter vector is as if
    it ended in zeros. Equal vectors are rows of their own. An empty table gives an empty result, and other columns
    are ignored.
    """
    kind = rows.schema[label].dataType.simpleString()
    values = F.col(vector).cast("array<double>")
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(
        F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    whole = F.transform(values, lambda x: F.floor(x * scale).cast("double"))
    known = stored(rows.filter(usable).groupBy(F.col(key).cast("long").alias("key")).agg(
        F.min(F.struct(F.col(label).alias("label"), whole.alias("vector"))).alias("row")).select("key", "row.*"))
    width = known.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = known.orderBy(F.xxhash64("key"), "key").limit(REFERENCES).select("vector").toArrow()["vector"]
    references = np.concatenate([_matrix(sample, width), np.eye(1, width)])
    references = references[np.linalg.norm(references, axis=1) > 0]
    references /= np.linalg.norm(references, axis=1, keepdims=True)

    windows = stored(_windows(known, references, kind))
    chosen = stored(known.withColumnRenamed("key", key).filter(anchors).withColumnRenamed(key, "key"))
    want = lambda tag, low, high: F.struct(tag.alias("tag"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    all_scores = F.array(want(F.lit(0).cast("long"), F.lit(-_FAR), F.lit(_FAR)))
    best = stored(_search(chosen.withColumn("wants", all_scores), windows, references, True, positives).select(
        "anchor", F.col("found").alias("positive"), "score"))
    hundredths = lambda percent: F.col("score") * percent
    ranges = best.groupBy(F.col("anchor").alias("key")).agg(F.collect_list(want(
        F.col("positive"), F.ceil(hundredths(least_percent) / 100), F.floor(hundredths(most_percent) / 100))).alias("wants"))
    found = _search(chosen.join(ranges, "key"), windows, references, False, negatives)
    return found.join(best.select("anchor", F.col("positive").alias("tag"), F.col("score").alias("positive_score")),
                      ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank",
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh has a changed label, to give near rows of other labels."""
    rows = read_table(spark, root, "embeddings")
    changed = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", changed), "vec_id % 50 = 0")
