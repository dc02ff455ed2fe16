"""Packing documents into full training sequences along a space-filling curve.

Each document's token counts are hashed down to a point in a few dimensions.
The Hilbert curve visits near points one after the other, so documents sorted by
their place on it have similar neighbours, and sequences cut from that order mix
related documents. Since the documents follow each other without a gap, every
sequence but the last is full.

Tokens are computed once and stored with the document's curve key. Only keys and
lengths are sorted, in ranges; a running total inside each range and one total
per range give every document its place in the whole stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystream.llm.byte_tokens import byte_tokens
from quaystream.llm.storage import stored
from quaystream.llm.texts import portions
from quaystream.sources.tables import read_table

DIMENSIONS, BITS = 4, 15


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points (one row per dimension, ``bits`` bits each).

    Undoes the curve's rotations from the coarsest cell to the finest, after J. Skilling,
    "Programming the Hilbert curve" (2004), for all points at once.
    """
    x = points.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            inverted = (axis >> level & 1).astype(bool)
            swap = np.where(inverted, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(inverted, below, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def _signs(n: int) -> np.ndarray:
    """A fixed random sign per token id and dimension."""
    h = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    return np.stack([1 - 2 * (h >> np.uint64(40 + d) & np.uint64(1)).astype(np.int8) for d in range(DIMENSIONS)])


def curve_keys(token_lists: list[np.ndarray], vocabulary: int) -> np.ndarray:
    """The curve place of each document, from its mean projected token."""
    signs = _signs(vocabulary)
    means = np.array([[axis[ids].mean() for axis in signs] for ids in token_lists]).reshape(-1, DIMENSIONS)
    cells = ((np.tanh(4 * means) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
    return hilbert_keys(cells.T)


def _tokens(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(vocabulary)
        width = np.uint16 if len(tokens.pieces) <= 1 << 16 else np.uint32
        for part in portions(batches, "_text"):
            ids = [np.array([*tokens.encode(t or "", added=True), end_id], width)
                   for t in part.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array([len(i) for i in ids], pa.int64()), pa.array(curve_keys(ids, len(tokens.pieces))),
                 pa.array(np.full(len(ids), width().itemsize, np.int32))],
                ["id", "ids", "n", "curve", "width"])

    return docs.mapInArrow(encode, f"id {kind}, ids binary, n long, curve long, width int")


def _places(lengths: DataFrame) -> DataFrame:
    """(row, start): where each document begins in the stream ordered by curve place."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column("n").to_numpy()
            ends = before + np.cumsum(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.full(len(n), part, np.int32)), pa.array(ends - n), batch.column("n")],
                ["row", "part", "before", "n"])
            before = int(ends[-1]) if len(n) else before

    ranges = stored(lengths.repartitionByRange("curve", "row").sortWithinPartitions("curve", "row")
                    .select("row", "n").mapInArrow(total, "row long, part int, before long, n long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("part").agg(F.sum("n").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("offset"))
    return ranges.join(F.broadcast(offsets), "part").select(  # one row per range
        "row", (F.col("offset") + F.col("before")).alias("start"))


def pack(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", length: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens: (key, start, ids, doc_tokens, sequence_id, offset).

    ``vocabulary`` is a byte-level vocabulary file of the ``tokenizers`` library, whose ids these are.
    ``ids`` are the piece's token ids as unsigned 32-bit little-endian numbers,
    ``start`` its place in its document, whose ``doc_tokens`` include the closing
    ``end_id``; ``offset`` is its place in the sequence. A document longer than the
    room left continues in the next sequence, and only the last sequence may be
    short. Null and empty texts are a closing token alone; repeated rows and null
    keys are documents of their own; an empty table gives an empty result, and
    other columns are ignored.
    """
    tokens = stored(_tokens(docs.select(F.col(key).alias("id"), F.col(text).alias("_text")), vocabulary, end_id)
                    .withColumn("row", F.monotonically_increasing_id()), compression="zstd")
    placed = tokens.join(stored(_places(tokens.select("row", "curve", "n"))), "row").select(
        "id", "ids", "width", F.col("start").alias("at"))
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in portions(batches, "ids"):
            rows, starts, pieces, totals, places = [], [], [], [], []
            for k, (data, width, at) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("ids", "width", "at")))):
                ids = np.frombuffer(data, f"<u{width}").astype("<u4")
                edges = [0, *range(length - at % length, len(ids), length), len(ids)]
                for a, b in zip(edges, edges[1:]):
                    rows.append(k)
                    starts.append(a)
                    pieces.append(ids[a:b].tobytes())
                    totals.append(len(ids))
                    places.append(at + a)
            place = np.array(places, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int32())), pa.array(starts, pa.int64()),
                 pa.array(pieces, pa.binary()), pa.array(totals, pa.int64()), pa.array(place // length),
                 pa.array(place % length)], names)

    return placed.mapInArrow(cut, f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, "
                                  "offset long").withColumnRenamed("id", key)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_table(docs: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pack(docs, default_vocabulary()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return piece_table(read_table(spark, root, "documents"))
