"""Repeated passages, found with suffix order and longest-previous-factor tests.

A byte goes if it lies in a string of ``length`` bytes that also starts
elsewhere in the corpus. No task could sort all suffixes, so the positions are
first dealt to groups that hold every copy of a string:

1. Each string of ``length`` bytes is represented by its smallest hashed k-gram
   (the leftmost of equal ones). Equal strings choose the same gram, and
   neighbouring positions mostly share one, so a text becomes a short list of
   runs of positions. Grams that occur once in the corpus end there.
2. Runs whose whole stretch of text is equal are counted, not compared.
3. What is left are different stretches around the same gram. They are put into
   suffix order, cut off at ``length`` bytes and with ties in document order.
   There the previous smaller position of a suffix is its neighbour whenever its
   longest previous factor reaches ``length``, and the next position tells the
   same of later copies.
4. Grams with very many different stretches (the edge of a passage that a large
   part of the corpus quotes) are dealt further first. Their stretches are cut into
   ranges by distance from the gram; all strings of a range share its core, so the
   hash of the core parts them again. Steps 2 and 3 then apply to these smaller
   groups. The narrowest range is one position, whose core is the whole string, so
   every group ends up small enough for one task or equal.

Passages can be measured in words instead: then each word is replaced by a hash of
WORD_BYTES bytes, and the same search runs on the hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.llm.storage import stored
from quaystream.llm.texts import one_by_one, portions
from quaystream.sources.tables import read_table

GRAM = 64
#: Different stretches up to which a group is compared by a single task.
GROUP_LIMIT = 500
#: Bytes of text whose suffixes are sorted at once.
SORT_BYTES = 1 << 20
WORD_BYTES = 8
#: Chinese and Japanese characters, written without spaces, count as a word each.
_SINGLE = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U000323af"
_WORD = re.compile(rf"[{_SINGLE}]|[^\s{_SINGLE}]+")
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _ODD[0]
    x ^= x >> np.uint64(29)
    x += b
    x *= _ODD[1]
    x ^= x >> np.uint64(32)
    return x


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one number each."""
    return np.ndarray((len(data) - 7,), np.uint64, data, 0, (1,)).copy()


def _hashes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM bytes and of the ``length`` bytes from every position on."""
    h, size, gram = _words(data), 8, None
    while size * 2 <= length:
        h = _mix(h[:-size], h[size:])
        size *= 2
        if size == GRAM:
            gram = h
    return gram, _mix(h[: len(data) - length + 1], h[length - size:])


def runs_of(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of positions represented by the same gram: (gram, hash of the stretch, first position,
    positions, distance from the first position to the gram)."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32))
    gram, whole = _hashes(data, length)
    low = gram & np.uint64(0xFFFFFFFF00000000) | np.arange(len(gram), dtype=np.uint64)
    window, size = length - GRAM + 1, 1
    while size * 2 <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[: len(low) - (window - size)], low[window - size:])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    last = np.concatenate((first[1:], [len(place)])) - 1
    stretch = _mix(whole[first], whole[last]) + (last - first).astype(np.uint64)
    return (gram[place[first]].view(np.int64), stretch.view(np.int64), first, (last - first + 1).astype(np.int32),
            (place[first] - first).astype(np.int32))


def narrower(data: bytes, group: int, lead: int, length: int, width: int) -> tuple[np.ndarray, ...]:
    """A stretch cut into ranges of up to ``width`` positions by their distance from the gram, which lies
    ``lead`` bytes behind the first: (group, hash of the range's stretch, first position, positions).

    Equal strings of a group lie in the same range and share the bytes common to all its strings."""
    whole, core = _hashes(data, length)[1], _hashes(data, length - width + 1)[1]
    cell = (lead - np.arange(len(whole))) // width
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    last = np.concatenate((first[1:], [len(whole)])) - 1
    key = _mix(core[lead - cell[first] * width], np.uint64(group & (1 << 64) - 1) + cell[first].astype(np.uint64))
    stretch = _mix(whole[first], whole[last]) + (last - first).astype(np.uint64)
    return key.view(np.int64), stretch.view(np.int64), first, (last - first + 1).astype(np.int32)


def suffix_matches(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every position with ``length`` bytes left in its piece: its index in the joined
    pieces, and whether an earlier and whether a later position starts the same string."""
    data = b"".join(pieces) + b"\0" * 8
    rank, size = _words(data).byteswap(), 8
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    while size * 2 <= length:
        rank = np.unique(rank[:-size] * len(data) + rank[size:], return_inverse=True)[1].astype(np.int64)
        size *= 2
    ends = np.cumsum([len(p) for p in pieces])
    at = np.concatenate([np.arange(e - len(p), e - length + 1) for p, e in zip(pieces, ends)])
    key = rank[at] * len(data) + rank[at + length - size]
    order = np.argsort(key, kind="stable")  # positions ascend, so ties stay in document order
    same = key[order][1:] == key[order][:-1]
    earlier, later = np.zeros(len(at), bool), np.zeros(len(at), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return at, earlier, later


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of true flags."""
    edge = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _text_bytes(column: pa.Array) -> list[bytes]:
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def _runs(docs: DataFrame, length: int, hashed: bool) -> DataFrame:
    read = _word_hashes if hashed else _text_bytes

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            for k, data in enumerate(read(batch.column("text"))):
                runs = runs_of(data, length)
                if len(runs[0]):
                    doc = batch.column("doc").take(pa.array(np.full(len(runs[0]), k)))
                    yield pa.RecordBatch.from_arrays([doc, *map(pa.array, runs)],
                                                     ["doc", "gram", "stretch", "first", "n", "lead"])

    doc_type = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc {doc_type}, gram long, stretch long, first long, n int, lead int")


def _cut(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted stretches."""
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("gram", "first", "n", "lead", "hot")).alias("cuts"))
    return docs.join(lists, "doc").select("doc", F.col("text").cast("binary").alias("data"), F.explode("cuts").alias("c")).select(
        "doc", "c.gram", "c.first", "c.lead", "c.hot",
        F.expr(f"substring(data, int(c.first) + 1, c.n + {length - 1})").alias("piece"))


def _compare(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Ranges of repeated positions among the stretches of each gram."""

    def settle(rows: list[dict]) -> list[dict]:
        at, earlier, later = suffix_matches([r["piece"] for r in rows], length)
        hit = earlier if keep_first else earlier | later
        out, start = [], 0
        for r in rows:
            n = len(r["piece"]) - length + 1
            for a, b in zip(*_ranges(hit[start:start + n])):
                out.append({"doc": r["doc"], "a": r["first"] + int(a), "b": r["first"] + int(b)})
            start += n
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, schema, place = [], 0, None, None
        for batch in batches:
            schema = pa.schema([("doc", batch.schema.field("doc").type), ("a", pa.int64()), ("b", pa.int64())])
            for row in (r for part in portions([batch], "piece") for r in part.to_pylist()):
                if place == (place := (row["gram"], row["doc"], row["first"])):
                    continue  # a repeated row of the table, not another place
                if size >= SORT_BYTES and row["gram"] != held[-1]["gram"]:
                    yield pa.RecordBatch.from_pylist(settle(held), schema)
                    held, size = [], 0
                held.append(row)
                size += len(row["piece"])
        if held:
            yield pa.RecordBatch.from_pylist(settle(held), schema)

    doc_type = pieces.schema["doc"].dataType.simpleString()
    return (pieces.filter("not hot").repartition("gram").sortWithinPartitions("gram", "doc", "first")
            .mapInArrow(compare, f"doc {doc_type}, a long, b long"))


def _narrowed(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """The stretches of groups too large for one task, as runs of smaller groups with their bytes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions([whole], "piece")):
            docs, parts, leads, cuts = [], [], [], []
            for k, row in enumerate(batch.select(["gram", "first", "lead", "piece"]).to_pylist()):
                gram, stretch, first, n = narrower(row["piece"], row["gram"], row["lead"], length, width)
                docs.append(np.full(len(gram), k))
                parts.append((gram, stretch, row["first"] + first, n))
                leads.append((row["lead"] - first).astype(np.int32))
                cuts += [row["piece"][a:a + m + length - 1] for a, m in zip(first.tolist(), n.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(np.concatenate(docs))), *(pa.array(np.concatenate(c)) for c in zip(*parts)),
                 pa.array(np.concatenate(leads)), pa.array(cuts, pa.binary())],
                ["doc", "gram", "stretch", "first", "n", "lead", "piece"])

    doc_type = pieces.schema["doc"].dataType.simpleString()
    # a repeated row of the table is not another place
    return pieces.dropDuplicates(["doc", "gram", "first"]).mapInArrow(
        split, f"doc {doc_type}, gram long, stretch long, first long, n int, lead int, piece binary")


def _sorted_out(runs: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Ranges of positions in equal stretches, and one run of each stretch that shares its gram with others."""
    kinds = stored(runs.groupBy("gram", "stretch").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "first", "n", "lead")).alias("earliest")))
    grams = stored(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1"))
    several = kinds.join(grams, "gram").select("gram", "earliest.*", (F.col("kinds") > GROUP_LIMIT).alias("hot"))
    equal = runs.join(kinds.filter("times > 1"), ["gram", "stretch"])
    if keep_first:
        equal = equal.filter(F.struct("doc", "first", "n", "lead") != F.col("earliest"))
    return equal.select("doc", F.col("first").alias("a"), (F.col("first") + F.col("n") - 1).alias("b")), several


def repeated_starts(docs: DataFrame, length: int, keep_first: bool, hashed: bool = False) -> DataFrame:
    """(doc, starts): for each document with repeats, ranges of positions where a repeated string starts.

    With ``hashed``, positions and ``length`` count in the hashes of the words instead of the text."""
    hits, several = _sorted_out(stored(_runs(docs, length, hashed)), keep_first)
    pieces, width = stored(_cut(_hashed_words(docs) if hashed else docs, several, length)), length
    hits = hits.union(_compare(pieces, length, keep_first))
    while width > 1 and not (large := pieces.filter("hot")).isEmpty():  # three or four times at most
        width = max(1, width // 8)
        runs = stored(_narrowed(large, length, width))
        equal, several = _sorted_out(runs, keep_first)
        pieces = stored(runs.select("doc", "gram", "first", "lead", "piece").join(
            several.select("doc", "gram", "first", "hot"), ["doc", "gram", "first"]))
        hits = hits.union(equal).union(_compare(pieces, length, keep_first))
    return hits.groupBy("doc").agg(F.collect_list(F.struct("a", "b")).alias("starts"))


def removed_spans(starts: list[dict], length: int) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes as (from, to), ``to`` excluded."""
    spans: list[tuple[int, int]] = []
    for a, b in sorted((s["a"], s["b"] + length) for s in starts or ()):
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
        else:
            spans.append((a, b))
    return spans


@lru_cache(1 << 15)
def _word_hash(word: str) -> bytes:
    return blake2b(word.encode("utf-8", "surrogateescape"), digest_size=WORD_BYTES).digest()


def _word_hashes(column: pa.Array) -> list[bytes]:
    """The hashes of each text's words, one after the other."""
    texts = ((data or b"").decode("utf-8", "surrogateescape") for data in one_by_one(column.cast(pa.binary())))
    return [b"".join(map(_word_hash, _WORD.findall(t))) for t in texts]


def _hashed_words(docs: DataFrame) -> DataFrame:
    """``docs`` with the hashes of its words in place of the text."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(_word_hashes(batch.column("text")), pa.binary())], ["doc", "text"])

    return docs.mapInArrow(convert, f"doc {docs.schema['doc'].dataType.simpleString()}, text binary")


def removed_word_spans(data: bytes, starts: list[dict], words: int) -> list[tuple[int, int]]:
    """The same for starts among hashed words, as bytes of the text; a word goes with the space after it."""
    whole = [{"a": -(-s["a"] // WORD_BYTES), "b": s["b"] // WORD_BYTES} for s in starts or ()]
    spans = removed_spans([s for s in whole if s["a"] <= s["b"]], words)
    if not spans:
        return []
    text = data.decode("utf-8", "surrogateescape")
    edges = [0, *[m.start() for m in _WORD.finditer(text)][1:], len(text)]
    return [tuple(len(text[:edges[k]].encode("utf-8", "surrogateescape")) for k in span) for span in spans]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400,
                   keep_first: bool = True, as_bytes: bool = False, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out, and ``removed``: the cut (from, to) byte ranges of its text.

    A byte is cut if a string of ``length`` bytes over it also starts elsewhere,
    in this or another document; with ``keep_first`` only if it starts earlier,
    in the order of ``key`` and place, so that the first copy stays. A passage may
    begin or end inside a character: the rest of that character goes too, unless
    ``as_bytes`` asks for the exact remaining UTF-8 bytes in a binary column.

    Null texts count as empty. Rows that repeat both key and text are one
    document when deciding which copy is first; without ``keep_first`` they are
    copies of each other. Null keys come first. Other columns are kept, but for
    one named ``removed``. ``length`` must be at least 128.

    With ``words``, strings of that many words (at least 16) are looked for instead,
    however long they are and whatever white space parts them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "_text"):
            kept, spans = [], []
            for data, starts in zip(_text_bytes(batch.column("_text")), batch.column("starts").to_pylist()):
                gone = removed_word_spans(data, starts, words) if words else removed_spans(starts, length)
                edges = [0, *(e for span in gone for e in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"from": a, "to": b} for a, b in gone])
            others = [c for c in batch.schema.names if c not in ("_text", "starts")]
            left = pa.array(kept, pa.binary()) if as_bytes else pa.array(
                [data.decode("utf-8", "ignore") for data in kept], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), left,
                 pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                [*others, text, "removed"])

    body = F.coalesce(F.col(text), F.lit(""))
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(body).alias("print"))
    texts = docs.select(doc.alias("doc"), body.alias("text"))
    starts = stored(repeated_starts(texts, words * WORD_BYTES if words else length, keep_first, hashed=bool(words)))
    others = [c for c in docs.columns if c not in (text, "removed")]
    joined = docs.select(*others, body.alias("_text"), doc.alias("_doc")).join(
        starts.withColumnRenamed("doc", "_doc"), "_doc", "left").drop("_doc")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name in others)
    return joined.mapInArrow(cut, f"{kinds}, `{text}` {'binary' if as_bytes else 'string'}, removed array<struct<from: long, to: long>>")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what goes when every copy of a repeated 400-byte string is cut."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = remove_repeats(docs, keep_first=False, as_bytes=True)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"])
    return cut.select("doc_id", (F.octet_length("text") + gone).cast("long").alias("n_bytes"),
                      gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("text", 256).alias("kept_sha256"))
