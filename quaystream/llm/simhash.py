"""SimHash near-duplicates, found by deletion-variant signatures.

A document's fingerprint has a bit set where more than half of its word
shingles' 64-bit hashes have it. Two fingerprints that differ in at most
``max_bits`` bits, cut into more than ``max_bits / 2`` segments, agree in some
segment up to one bit. So every segment is indexed once per bit with that bit
blanked out: such a pair meets in at least one equal variant, and the join
verifies the whole distance. That needs about half the segments of an index on
equal segments, and each is about twice as long and so far more selective.

Only distinct fingerprints are compared. Those that differ inside one aligned
run of ``max_bits`` bits are certain links and need no comparison: they are
merged first, so that a large family of near copies, whose members mostly
differ in a few undecided bits, is not compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.llm.components import components
from quaystream.llm.storage import Stored, stored
from quaystream.llm.texts import one_by_one
from quaystream.sources.tables import read_table

BITS = 64
HASH_SEED = 42
_BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one text: ASCII letters lower-cased, words cut at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(first), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], HASH_SEED)
                           for s, e in zip(first[k:k + _BLOCK], last[k:k + _BLOCK])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(first)).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with a long column ``fingerprint`` in place of its text."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t, shingle_words) for t in one_by_one(texts)], pa.int64())

    return docs.withColumn("fingerprint", simhash(F.col(text).cast("string"))).drop(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, length) of the fewest segments of which one differs by at most one bit."""
    n = max_bits // 2 + 1
    edges = [round(k * BITS / n) for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _variants(fp: Column, max_bits: int) -> Column:
    """One key per bit: the segment around it without that bit, tagged with the bit's place."""
    keys = []
    for start, length in _segments(max_bits):
        for bit in range(start, start + length):
            mask = ((1 << length) - 1 << start) & ~(1 << bit)
            keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"),
                                 fp.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask)).alias("rest")))
    return F.array(*keys)


def _meets_first(x: Column, bit: Column, max_bits: int) -> Column:
    """Whether ``bit`` names the first variant that fingerprints with difference ``x`` share,
    so that a pair sharing several variants comes out of the join once."""
    first = F.lit(False)
    for start, length in reversed(_segments(max_bits)):
        mask = (1 << length) - 1 << start
        part = x.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask))
        here = bit.between(start, start + length - 1) & ((part != 0) | (bit == start))
        first = F.when(F.bit_count(part) <= 1, here).otherwise(first)
    return first


def _certain_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that differ only inside one aligned run of ``max_bits`` bits."""
    keys = []
    for start in range(0, BITS, max_bits):
        mask = ~((1 << max_bits) - 1 << start) & (1 << BITS) - 1
        keys.append(F.struct(F.lit(start).cast("byte").alias("bit"),
                             F.col("fp").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask)).alias("rest")))
    runs = values.select("fp", F.explode(F.array(*keys)).alias("key"))
    return (runs.groupBy("key").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("all"))
            .filter(F.size("all") > 1)  # at most 2 ** max_bits values fit one key
            .select("a", F.explode("all").alias("b")).filter("a <> b"))


def linked_fingerprints(values: DataFrame, max_bits: int) -> DataFrame:
    """(node, component) of distinct fingerprints ``fp`` under links of at most ``max_bits`` bits."""
    certain = Stored(_certain_links(values, max_bits)) if max_bits else None
    merged = values.withColumn("family", F.col("fp"))
    if certain:
        families = stored(components(certain.df))
        certain.drop()
        merged = values.join(families, F.col("fp") == F.col("node"), "left").select(
            "fp", F.coalesce("component", "fp").alias("family"))
    index = merged.select("fp", "family", F.explode(_variants(F.col("fp"), max_bits)).alias("key")).select(
        "fp", "family", "key.bit", "key.rest")
    other = index.select(F.col("fp").alias("fp2"), F.col("family").alias("family2"), "bit", "rest")
    difference = F.col("fp").bitwiseXOR(F.col("fp2"))
    links = (index.join(other, ["bit", "rest"])
             .filter(F.col("family") < F.col("family2"))
             .filter((F.bit_count(difference) <= max_bits) & _meets_first(difference, F.col("bit"), max_bits))
             .select(F.col("family").alias("a"), F.col("family2").alias("b")).distinct())
    joined = components(links)
    return merged.join(joined, F.col("family") == F.col("node"), "left").select(
        F.col("fp").alias("node"), F.coalesce("component", "family").alias("component"))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                   max_bits: int = 4) -> DataFrame:
    """(key, fingerprint long, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key among all documents reachable over links
    of at most ``max_bits`` differing bits. A null or blank text has fingerprint
    zero and links like any other; rows with a null key keep their fingerprint and
    get the component of the others; repeated rows are kept. An empty table gives
    an empty result, and other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs.select(F.col(key), F.col(text).alias("_text")), "_text", shingle_words))
    values = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(key).alias("_first"))
    values = stored(values)
    groups = values.join(linked_fingerprints(values.select("fp"), max_bits), F.col("fp") == F.col("node"))
    firsts = groups.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = stored(groups.join(firsts, "component").select("fp", "component_id"))
    return (prints.join(named, F.col("fingerprint") == F.col("fp"))
            .select(key, "fingerprint", "component_id"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Rows with a null key cannot be told apart and are kept; so are repeated rows of the kept key.
    """
    groups = simhash_groups(docs, key, text, shingle_words, max_bits)
    # stored, so that the planner knows its size and moves it, not the texts, where it is small
    later = stored(groups.filter(F.col(key) != F.col("component_id")).select(key).distinct())
    return docs.join(later, key, "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
