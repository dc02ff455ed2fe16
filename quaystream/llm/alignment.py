"""Aligning the tokens of two tokenizers over a corpus.

Tokens of both tokenizers cover the same bytes. Wherever a token of each ends at
the same byte, the text can be cut; between two such places lies a group: the
smallest runs of tokens that spell the same bytes.

A very long document is cut into byte ranges that different tasks align. A range
yields a fragment: an open prefix up to its first common end, closed groups, and an
open suffix. Neighbouring fragments compose into one, since a suffix and the prefix
after it make up exactly one group, and it does not matter which neighbours are
composed first. So fragments are put together in rounds, many documents at once. A
document of ordinary length is one fragment.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.llm.byte_tokens import ByteTokens, byte_tokens
from quaystream.llm.storage import stored
from quaystream.llm.texts import portions
from quaystream.sources.tables import read_table

#: Characters of a byte range, and how far from its ends a place to cut is looked for.
RANGE, REACH = 200_000, 2_000
#: Fragments composed by one task in a round.
FAN = 16
_BEFORE_WORD = re.compile(r"(?<=\S) ")
_NONE = np.zeros(0, np.int32)


class PieceTokens:
    """Encodes texts by a ``sentencepiece`` model; ``pieces`` holds the bytes of every id, ``lengths`` their numbers."""

    def __init__(self, model: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model)
        names = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece spans two words, so long texts cannot be cut between words")
        self.pieces = [bytes([int(name[3:5], 16)]) if self._model.is_byte(k) else name.replace("▁", " ").encode()
                       for k, name in enumerate(names)]
        self.lengths = np.array([len(piece) for piece in self.pieces])

    def encode(self, text: str) -> list[int]:
        """The ids of a text that begins with a space, which the model adds itself."""
        return self._model.encode(text[1:], num_threads=1)


@functools.lru_cache(maxsize=2)
def piece_tokens(model: str) -> PieceTokens:
    return PieceTokens(model)


@dataclass
class Fragment:
    """The alignment of a byte range.

    ``head`` and ``tail`` are the open token ids of both tokenizers, ``groups`` the
    closed ones as text and ``links`` the pairs of tokens that end together, as
    ``a * size + b``. A range without a common end is all ``head`` and not ``cut``.
    """

    cut: bool
    head: tuple[np.ndarray, np.ndarray]
    groups: bytes
    links: np.ndarray
    tail: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray  # tokens of each tokenizer
    sound: bool = True  # both tokenizers spell the text


def _decimal_digits(limit: int) -> np.ndarray:
    """For each number below ``limit`` its digits and a comma, right-aligned after zero bytes."""
    return np.array([f"{k},".rjust(len(str(limit)) + 1, "\0").encode() for k in range(limit)]).view(np.uint8).reshape(
        limit, -1)


_DIGITS = _decimal_digits(1 << 16)


def groups_text(ids: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray]) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2;``: ``ends`` holds the number of tokens before each group's end."""
    (a, b), (a_ends, b_ends) = ids, ends
    # where the runs of a and b end when they take turns, and which tokens are a's
    runs = np.stack([np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)], axis=1).ravel()
    from_a = np.repeat(np.tile([True, False], len(a_ends)), runs)
    tokens = np.empty(len(from_a), np.int32)
    tokens[from_a], tokens[~from_a] = a, b
    letters = _DIGITS[tokens]
    last = np.cumsum(runs) - 1
    letters[last[::2], -1], letters[last[1::2], -1] = ord("|"), ord(";")
    return letters[letters > 0].tobytes()


def fragment(a: np.ndarray, a_bytes: np.ndarray, b: np.ndarray, b_bytes: np.ndarray, size: int) -> Fragment:
    """Align the tokens of one byte range, given the byte at which each ends; ``size`` is b's vocabulary size."""
    common, i, j = np.intersect1d(a_bytes, b_bytes, assume_unique=True, return_indices=True)
    counts = np.array([len(a), len(b)])
    if not len(common):
        return Fragment(False, (a, b), b"", _NONE, (_NONE, _NONE), counts)
    ends, at = (i + 1, j + 1), (i[0] + 1, j[0] + 1)
    inner = [(ids[at[k]:ends[k][-1]], ends[k][1:] - at[k]) for k, ids in enumerate((a, b))]
    text = groups_text(*zip(*inner)) if len(common) > 1 else b""
    links = (a[i[1:]].astype(np.int64) * size + b[j[1:]]).astype(np.int32)
    return Fragment(True, (a[:at[0]], b[:at[1]]), text, links, (a[ends[0][-1]:], b[ends[1][-1]:]), counts)


def _together(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([x[0], y[0]]), np.concatenate([x[1], y[1]])


def _closed(group: tuple[np.ndarray, np.ndarray], size: int) -> tuple[bytes, np.ndarray]:
    a, b = group
    link = np.array([int(a[-1]) * size + int(b[-1])], np.int32)
    return groups_text(group, (np.array([len(a)]), np.array([len(b)]))), link


def compose(parts: list[Fragment], size: int) -> Fragment:
    """One fragment from neighbouring ones, in order."""
    head, tail, texts, links, cut = (_NONE, _NONE), (_NONE, _NONE), [], [], False
    for part in parts:
        if not cut:
            head = _together(head, part.head)
        elif part.cut:
            text, link = _closed(_together(tail, part.head), size)
            texts.append(text)
            links.append(link)
        else:
            tail = _together(tail, part.head)
        if part.cut:
            texts.append(part.groups)
            links.append(part.links)
            cut, tail = True, part.tail
    return Fragment(cut, head, b"".join(texts), np.concatenate([_NONE, *links]), tail,
                    np.sum([p.counts for p in parts], axis=0), all(p.sound for p in parts))


def whole(part: Fragment, size: int) -> tuple[int, int, bytes, np.ndarray]:
    """Numbers of tokens, groups and links of a fragment that covers its document."""
    if not part.cut or not part.sound or len(part.tail[0]) or len(part.tail[1]):
        return 0, 0, b"", _NONE
    text, link = _closed(part.head, size)
    return int(part.counts[0]), int(part.counts[1]), (text + part.groups)[:-1], np.concatenate([link, part.links])


def ranges(text: str, size: int, reach: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a text that begins with a space: (characters around the range, its start and end in them).

    Ranges have about ``size`` characters, wherever those end. The characters around
    a range begin and end between two words, where both tokenizers start afresh. A
    range goes on until words part within ``reach`` characters on both sides of its end.
    """
    start, before, at = 0, 0, size
    while True:
        cuts = [m.start() for m in _BEFORE_WORD.finditer(text, max(1, at - reach), at + reach)] if at < len(text) else []
        left, right = [c for c in cuts if c <= at], [c for c in cuts if c >= at]
        if at >= len(text) or (left and right):
            end = min(at, len(text))
            around = text[before:right[0] if at < len(text) else end]
            low = len(text[before:start].encode())
            yield around, low, low + len(text[start:end].encode())
            if at >= len(text):
                return
            start, before = end, left[-1]
        at += size


def _align_range(text: str, low: int, high: int, first: ByteTokens, second: PieceTokens) -> Fragment:
    sides = []
    for tokens in (first, second):
        ids = tokens.encode(text)
        if b"".join(map(tokens.pieces.__getitem__, ids)) != text.encode():
            return Fragment(False, (_NONE, _NONE), b"", _NONE, (_NONE, _NONE), np.zeros(2, np.int64), False)
        ids = np.array(ids, np.int32)
        ends = np.cumsum(tokens.lengths[ids])
        inside = slice(*np.searchsorted(ends, [low, high], side="right"))
        sides += [ids[inside], ends[inside]]
    return fragment(*sides, len(second.pieces))


_RESULT = "n_a long, n_b long, n_groups long, groups binary, links array<int>"
_OPEN = ("cut boolean, head_a array<int>, head_b array<int>, groups binary, links array<int>, tail_a array<int>, "
         "tail_b array<int>, n_a long, n_b long, sound boolean")


def _rows(results: list[tuple[int, int, bytes, np.ndarray]]) -> list[pa.Array]:
    a, b, groups, links = zip(*results)
    return [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([len(k) for k in links], pa.int64()),
            pa.array(groups, pa.binary()), pa.array(links, pa.list_(pa.int32()))]


def _frozen(parts: list[Fragment]) -> list[pa.Array]:
    ids = pa.list_(pa.int32())
    return [pa.array([p.cut for p in parts]), *(pa.array([p.head[k] for p in parts], ids) for k in (0, 1)),
            pa.array([p.groups for p in parts], pa.binary()), pa.array([p.links for p in parts], ids),
            *(pa.array([p.tail[k] for p in parts], ids) for k in (0, 1)),
            *(pa.array([int(p.counts[k]) for p in parts], pa.int64()) for k in (0, 1)), pa.array([p.sound for p in parts])]


def _thawed(table: pa.Table) -> list[Fragment]:
    column = lambda name: [v.values.to_numpy() if isinstance(v, pa.ListScalar) else v.as_py() for v in table[name]]
    fields = (column(n) for n in ("cut", "head_a", "head_b", "groups", "links", "tail_a", "tail_b", "n_a", "n_b", "sound"))
    return [Fragment(cut, (ha, hb), groups, links, (ta, tb), np.array([a, b]), sound)
            for cut, ha, hb, groups, links, ta, tb, a, b, sound in zip(*fields)]


def _align_long(long: DataFrame, kind: str, vocabulary: str, model: str, size: int) -> DataFrame:
    """Alignment of the documents that are cut into ranges."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                for n, (text, low, high) in enumerate(ranges(" " + batch.column("_text")[k].as_py(), size, REACH)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_key").slice(k, 1), batch.column("row").slice(k, 1), pa.array([n], pa.int64()),
                         pa.array([text]), pa.array([low], pa.int64()), pa.array([high], pa.int64())],
                        ["_key", "row", "at", "text", "low", "high"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokens(vocabulary), piece_tokens(model)
        for batch in portions(batches, "text"):
            parts = [_align_range(t, low, high, first, second) for t, low, high in zip(
                *(batch.column(c).to_pylist() for c in ("text", "low", "high")))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("_key", "row", "at")), *_frozen(parts)], names)

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        part = compose(_thawed(group), len(piece_tokens(model).pieces))
        return pa.table([*(group[c].slice(0, 1).combine_chunks() for c in ("_key", "row", "next")), *_frozen([part])], names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [whole(p, len(piece_tokens(model).pieces)) for p in _thawed(pa.Table.from_batches([batch]))]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column("_key"), *_rows(parts)],
                                                 ["_key", "n_a", "n_b", "n_groups", "groups", "links"])

    layout = f"_key {kind}, row long, at long, {_OPEN}"
    names = [part.split()[0] for part in layout.split(", ")]
    # written once: a range must keep its document's row number if an executor is lost
    pieces = stored(long.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        cut, f"_key {kind}, row long, at long, text string, low long, high long"))
    most = pieces.agg(F.max("at")).first()[0]
    parts = pieces.repartition("row", "at").mapInArrow(align, layout)
    for _ in range(math.ceil(math.log((most or 0) + 1, FAN) - 1e-9)):
        parts = (parts.withColumn("next", F.floor(F.col("at") / FAN)).groupBy("row", "next").applyInArrow(join, layout))
    return parts.mapInArrow(finish, f"_key {kind}, {_RESULT}")


def align(docs: DataFrame, vocabulary: str, model: str, key: str = "doc_id", text: str = "text",
          size: int = RANGE) -> DataFrame:
    """The token groups of every document: (key, n_a, n_b, n_groups, groups, links).

    ``vocabulary`` is a byte-level vocabulary file (a), ``model`` a ``sentencepiece``
    model (b); both encode the text with a space before it. ``groups`` lists the ids of each group
    as ``a1,a2|b1;a3|b2,b3`` (ids below 65,536), and ``links`` the pairs of tokens that end at the same byte, one per
    group, as ``a * (ids of b) + b``. Null and empty texts, and texts that a tokenizer changes, have no
    tokens. Texts over ``size`` characters are cut into ranges; a stretch without a space stays in one.
    Every row is a document, repeated rows and null keys too; other columns are ignored, and an empty
    table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def align_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokens(vocabulary), piece_tokens(model)
        for part in portions(batches, "_text", 1 << 20):
            results = []
            for body in part.column("_text").to_pylist():
                body = " " + (body or "")
                found = _align_range(body, 0, len(body.encode()), first, second) if len(body) > 1 else compose([], 1)
                results.append(whole(found, len(second.pieces)))
            yield pa.RecordBatch.from_arrays([part.column("_key"), *_rows(results)],
                                             ["_key", "n_a", "n_b", "n_groups", "groups", "links"])

    is_long = F.coalesce(F.length("_text") > size, F.lit(False))
    short = rows.filter(~is_long).mapInArrow(align_short, f"_key {kind}, {_RESULT}")
    return short.union(_align_long(rows.filter(is_long), kind, vocabulary, model, size)).withColumnRenamed("_key", key)


def link_counts(aligned: DataFrame, size: int) -> DataFrame:
    """(link, n, best): how often each pair of ids is linked in the corpus, and whether no other a is linked to its b more often.

    One token of a linked pair is the end of the other, so there are fewer pairs than the
    vocabularies have bytes, however large the corpus is.
    """
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("b", F.col("link") % size))
    return counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b").select(
        "link", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, the links that are the best of their b, and ``count_sum``, the sum of all links' counts."""
    table = counts.orderBy("link").toArrow()  # bounded by the vocabularies
    known, n, best = (table[c].to_numpy() for c in ("link", "n", "best"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            edges = links.offsets.to_numpy() - links.offsets[0].as_py()
            at = np.searchsorted(known, links.flatten().to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[at], dtype=np.int64)])[edges]) for v in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)],
                                             [*batch.schema.names, "n_best", "count_sum"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(add, f"{kinds}, n_best long, count_sum long")


def alignment_summary(docs: DataFrame, vocabulary: str, model: str, size: int = RANGE) -> DataFrame:
    """Per document the numbers of tokens, groups and links, how usual its links are, and a digest of its groups."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(align(docs, vocabulary, model, size=size).select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), digest, "links"),
        compression="zstd")
    return score_links(aligned, link_counts(aligned, len(piece_tokens(model).pieces))).drop("links")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """The alignment summary of all documents, between the two tokenizers in the folder ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_summary(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
