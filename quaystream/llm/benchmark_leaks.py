"""Benchmark passages in training text, found with spaced seeds.

A seed is a fixed mask over consecutive words: the hash of the words it selects
ignores the others, so a copy with a replaced word still shares the seeds whose
gap falls on it. Documents are joined to the benchmark on equal seeds. Each hit
fixes how the two texts line up, and the best stretch of that alignment decides:
it must hold ``min_words`` equal words, with at most one replaced word for every
four equal ones. An item too short for the masks has one seed over all its words,
so it is found where it stands whole.

Documents are scanned once. A Bloom filter of fixed size over the benchmark's
seeds, built from at most ``FILTER_WORDS`` rows, lets nearly all positions go
before anything is shuffled; whatever it lets through by chance finds no partner
in the join.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.llm.storage import stored
from quaystream.llm.texts import one_by_one, portions
from quaystream.sources.tables import read_table

#: Seven words each; a 1 selects the word.
MASKS = ("1101101011", "111001111", "1011101101")
SHORTEST = min(map(len, MASKS))
FILTER_BITS = 24
FILTER_WORDS = 1 << FILTER_BITS - 6
#: Runs of letters and digits; Chinese and Japanese characters, written without spaces, are a word each.
_WORD = re.compile(rb"[0-9a-z\x80-\xe2\xea-\xff]+|[\xe3-\xe9][\x80-\xbf]{2}")
#: The punctuation of those scripts.
_MARKS = re.compile("[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]")
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def word_hashes(text: str | None) -> np.ndarray:
    """One 32-bit hash per word; case and everything but letters and digits are ignored."""
    text = (text or "").lower()
    if not text.isascii():
        text = _MARKS.sub(" ", text)
    words = _WORD.findall(text.encode("utf-8", "surrogatepass"))
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def seeds(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """(position, seed) of every mask at every position where it fits."""
    wide = words.astype(np.uint64)
    places, found = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n > 0:
            h = np.full(n, int(mask, 2), np.uint64)
            for offset, bit in enumerate(mask):
                if bit == "1":
                    h = (h ^ wide[offset:offset + n]) * _ODD[0]
                    h ^= h >> np.uint64(31)
            places.append(np.arange(n, dtype=np.int32))
            found.append((h * _ODD[1]).view(np.int64))
    return np.concatenate(places), np.concatenate(found)


def item_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of a benchmark item: of all its words at once if no mask fits."""
    return seeds(words, MASKS if len(words) >= SHORTEST else ("1" * len(words),) if len(words) else ())


def text_seeds(words: np.ndarray, short: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of a document; whole items of the lengths in ``short`` count where they first stand."""
    place, seed = seeds(words)
    for length in short:
        at, whole = seeds(words, ("1" * length,))
        whole, first = np.unique(whole, return_index=True)
        place, seed = np.concatenate([place, at[first]]), np.concatenate([seed, whole])
    return place, seed


def _probes(seed):
    """The two places of a seed in the filter (works on columns)."""
    return F.shiftrightunsigned(seed, 64 - FILTER_BITS), seed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))


def _seed_filter(index: DataFrame) -> np.ndarray:
    """The filter's bits in words of 64; at most FILTER_WORDS rows reach the driver."""
    bits = index.select(F.explode(F.array(*_probes(F.col("seed")))).alias("bit"))
    rows = bits.groupBy(F.shiftright("bit", 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).collect()
    out = np.zeros(FILTER_WORDS, np.int64)
    for word, mask in rows:
        out[word] = mask
    return out.view(np.uint64)


def _scan(table: DataFrame, keep: np.ndarray | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """Word hashes and seeds per item or, with a filter, per text, where only what passes it remains."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "_text"):
            rows, words, places, found = [], [], [], []
            for k, text in enumerate(one_by_one(batch.column("_text"))):
                own = word_hashes(text)
                place, seed = item_seeds(own) if keep is None else text_seeds(own, short)
                if keep is not None:
                    bits = seed.view(np.uint64)
                    passed = np.ones(len(seed), bool)
                    for bit in (bits >> np.uint64(64 - FILTER_BITS), bits & np.uint64((1 << FILTER_BITS) - 1)):
                        passed &= (keep[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))
                                   & np.uint64(1)).astype(bool)
                    place, seed = place[passed], seed[passed]
                if len(seed):
                    rows.append(k)
                    words.append(own.tobytes())
                    places.append(place)
                    found.append(seed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int32())), pa.array(words, pa.binary()),
                 pa.array(places, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.int64()))],
                ["id", "words", "places", "seeds"])

    kind = table.schema["id"].dataType.simpleString()
    return table.mapInArrow(scan, f"id {kind}, words binary, places array<int>, seeds array<long>")


def best_stretch(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Of item word i beside text word i + shift: (first item word, length, equal words) of the
    stretch with the most equal words less four times the unequal ones."""
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    same = item[low:high] == text[low + shift:high + shift]
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -4))))
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    start = int(np.argmin(total[:end + 1]))
    return low + start, end - start, int(same[start:end].sum())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", min_words: int = 12) -> DataFrame:
    """(key, item, first_word, words, equal_words): one row per document and benchmark item it quotes.

    ``first_word`` and ``words`` give the longest quoted stretch in words of the
    document. Of an item shorter than ``min_words``, at least four in five words
    must be there, and all of them if it has fewer than ``SHORTEST``, down to
    items of a single word. A text without any word, null or empty, quotes nothing
    and is never quoted. Texts of any length are read whole. Rows that share a document key (null too) are one document;
    items that share an id are one item. Other columns are ignored, and an empty
    table on either side gives an empty result.
    """
    items = stored(_scan(benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("_text")))
                   .withColumn("row", F.monotonically_increasing_id()))
    index = items.select(F.col("row").alias("item_row"), F.explode(F.arrays_zip("places", "seeds")).alias("s")).select(
        "item_row", F.col("s.places").alias("item_place"), F.col("s.seeds").alias("seed"))
    lengths = items.select((F.length("words") / 4).cast("int").alias("n")).filter(F.col("n") < SHORTEST).distinct()
    short = tuple(sorted(r.n for r in lengths.collect()))
    suspects = stored(_scan(docs.select(F.col(key).alias("id"), F.col(text).alias("_text")), _seed_filter(index), short)
                      .withColumn("row", F.monotonically_increasing_id()))
    places = suspects.select("row", F.explode(F.arrays_zip("places", "seeds")).alias("s")).select(
        "row", F.col("s.places").alias("place"), F.col("s.seeds").alias("seed"))
    hits = stored(places.join(index, "seed").select(
        "row", "item_row", (F.col("place") - F.col("item_place")).alias("shift")).distinct())

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, found = [], []
            for k, (words, item_words, shift) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("words", "item_words", "shift")))):
                own = np.frombuffer(item_words, np.uint32)
                start, length, equal = best_stretch(np.frombuffer(words, np.uint32), own, shift)
                needed = len(own) if len(own) < SHORTEST else min(min_words, 0.8 * len(own))
                if equal >= needed:
                    kept.append(k)
                    found.append((start + shift, length, equal))
            at = pa.array(kept, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("item").take(at),
                 *(pa.array([f[c] for f in found], pa.int32()) for c in range(3))],
                ["id", "item", "first_word", "words", "equal_words"])

    pairs = (hits.join(suspects.select("row", "id", "words"), "row")
             .join(items.select(F.col("row").alias("item_row"), F.col("id").alias("item"),
                                F.col("words").alias("item_words")), "item_row")
             .select("id", "item", "words", "item_words", "shift"))
    kinds = [pairs.schema[c].dataType.simpleString() for c in ("id", "item")]
    found = pairs.mapInArrow(verify, f"id {kinds[0]}, item {kinds[1]}, first_word int, words int, equal_words int")
    best = found.groupBy("id", "item").agg(
        F.max(F.struct("equal_words", -F.col("first_word"), "words", "first_word")).alias("best"))
    return best.select(F.col("id").alias(key), F.col("item").alias(item), "best.first_word", "best.words",
                       "best.equal_words")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               min_words: int = 12, telling: int = 5) -> DataFrame:
    """``docs`` without those that quote the benchmark; rows with a null key are kept.

    A quote of fewer than ``telling`` words, such as an item that is just "yes", is
    ordinary language and costs no document.
    """
    # stored, so that the planner knows its size and moves it, not the texts, where it is small
    quoting = stored(benchmark_leaks(docs, benchmark, key, text, min_words=min_words)
                     .filter(F.col("equal_words") >= telling).select(key).distinct())
    return docs.join(quoting, key, "left_anti")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and the quoted stretch."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
