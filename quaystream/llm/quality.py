"""Quality rules: repetition and symbol counts, and a likelihood ratio of n-grams.

A corpus holds far more text than anybody can label. What good text looks like is
learned from the documents that people trusted: every text is cut into byte
n-grams, each hashed to a bucket, and a bucket's weight is the logarithm of how
much more often the trusted documents use it than the whole corpus does. A
document's score is the mean weight of its n-grams, so long and short ones are
judged alike.

Weights are whole millionths. Their sums do not depend on the order of addition,
so equal texts always get the same verdict, in any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.llm.storage import stored
from quaystream.llm.texts import as_bytes, joined, portions
from quaystream.sources.tables import read_table

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MILLION = 1_000_000
#: Keys are marked in two to this power words of 64 bits.
MARK_BITS = 20


@dataclass(frozen=True)
class QualityModel:
    """A weight in millionths per n-gram bucket, and the least mean weight of a document to keep."""

    weights: np.ndarray
    gram: int
    threshold: int


def gram_buckets(data: np.ndarray, gram: int, buckets: int) -> np.ndarray:
    """The bucket of the ``gram`` bytes that begin at each place; ``buckets`` is a power of two."""
    h = np.zeros(max(0, len(data) - gram + 1), np.uint64)
    for k in range(gram):
        h = (h + data[k:k + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return (h & np.uint64(buckets - 1)).astype(np.int64)


def _gram_totals(values: np.ndarray, edges: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the sum of ``values`` over its n-grams and their number."""
    sums = np.concatenate([[0], np.cumsum(values)])
    number = np.maximum(np.diff(edges) - gram + 1, 0)
    first = np.minimum(edges[:-1], len(values))
    return sums[np.minimum(first + number, len(values))] - sums[first], number


def _gram_counts(docs: DataFrame, text: str, gram: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; every task sends one row per bucket it saw."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for part in portions(batches, text):
            data, edges = joined(as_bytes(part.column(text)))
            # a gram that runs into the next text belongs to none
            whole = np.ones(max(0, len(data) - gram + 1), bool)
            for k in range(1, gram):
                inner = edges[1:-1] - k
                whole[inner[(inner >= 0) & (inner < len(whole))]] = False
            seen += np.bincount(gram_buckets(data, gram, buckets)[whole], minlength=buckets)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["bucket", "n"])

    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, total = rows.toArrow(), np.zeros(buckets, np.int64)  # at most one row per bucket
    total[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return total


def weigh(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """The log-likelihood ratio of each bucket, in millionths.

    A bucket's count in the trusted texts is set against the count expected there
    if they were like the corpus. One is added to both, so a rare bucket says little.
    """
    expected = corpus * (trusted.sum() / max(1, corpus.sum()))
    return np.rint(MILLION * np.log((trusted + 1) / (expected + 1))).astype(np.int64)


def best_threshold(scores: np.ndarray, good: np.ndarray, loss: float, rows: np.ndarray | int = 1) -> int:
    """The threshold with the least cost: the share of bad rows kept and ``loss`` times that of good rows lost.

    ``rows`` tells how many rows each score stands for. The threshold lies halfway between the two neighbouring scores. Without rows of both
    kinds nothing is rejected.
    """
    if good.all() or not good.any():
        return int(np.iinfo(np.int64).min)
    order = np.argsort(scores, kind="stable")
    scores, n_good, n_bad = scores[order], (good * rows)[order], (~good * rows)[order]
    lost = np.concatenate([[0], np.cumsum(n_good)]) / n_good.sum()
    kept = 1 - np.concatenate([[0], np.cumsum(n_bad)]) / n_bad.sum()
    possible = np.concatenate([[True], scores[1:] > scores[:-1], [True]])
    at = int(np.argmin(np.where(possible, loss * lost + kept, np.inf)))
    around = [scores[0] - 1, *scores, scores[-1] + 2][at:at + 2]
    return int(around[0] + around[1] + 1) // 2


def _scores(data: np.ndarray, edges: np.ndarray, model: QualityModel) -> np.ndarray:
    weights = model.weights[gram_buckets(data, model.gram, len(model.weights))]
    total, number = _gram_totals(weights, edges, model.gram)
    return total // np.maximum(number, 1)


def likely_matches(docs: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is in ``keys``, and a few others.

    One bit per hash of a key tells, and all the bits go to every task. So a join that
    follows moves the texts of its matches, not those of the whole corpus.
    """
    hashed = F.xxhash64(F.col(key).cast("string"))
    word, bit = F.shiftrightunsigned(hashed, 64 - MARK_BITS).alias("_word"), hashed.bitwiseAND(F.lit(63)).cast("int")
    marks = keys.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    return (docs.select("*", word).join(F.broadcast(marks), "_word")  # a row per 64 bits, however many keys there are
            .filter(F.getbit("_marks", bit) == 1).select(*docs.columns))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        gram: int = 4, buckets: int = 1 << 18, loss: float = 10.0) -> QualityModel:
    """Learn n-gram weights and the threshold from documents labelled 1 (trusted) or 0.

    Every labelled row is used; a hash of ``key`` parts them in halves. Trusted rows of
    one half give the weights, against the n-grams of all of ``docs``; the other half
    sets the threshold, where losing a trusted text counts ``loss`` times as much as
    keeping a bad one. Rows with another label or a
    null key are left out, and of repeated keys the smaller label counts. Without
    labels of both kinds no document is rejected.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(
        (F.min(label) == 1).alias("_good"))
    known, texts = stored(known), docs.select(key, text)
    weighs = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(2)) == 0
    good = known.filter("_good").filter(weighs)
    corpus = _gram_counts(docs, text, gram, buckets)
    trusted = _gram_counts(likely_matches(texts, good, key).join(good.select(key), key), text, gram, buckets)
    model = QualityModel(weigh(trusted, corpus), gram, 0)
    others = known.filter(~weighs)
    # judged first, so that the join moves scores and no texts
    judged = judge(likely_matches(texts, others, key), model, key, text).filter("NOT base_failed").join(others, key)
    millionths = F.rint(F.col("score") * MILLION).cast("long").alias("score")
    counts = judged.groupBy("_good", millionths).count().toArrow()  # at most two rows per millionth of a score
    threshold = best_threshold(*(counts[c].to_numpy() for c in ("score", "_good")), loss, counts["count"].to_numpy())
    return QualityModel(model.weights, gram, threshold)


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """How many words lie in a run of ``window`` words that the list has twice or more."""
    number = len(words) - window + 1
    if number < 2:
        return 0
    index: dict[bytes, int] = {}
    ranks = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    counts, length = np.bincount(ranks), 1
    while length < window:  # runs of one length, named by number, in pairs make those of up to twice that length
        step = min(length, window - length)
        pairs = ranks[:-step] * (len(words) + 1) + ranks[step:]
        names, ranks, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(names) == len(pairs):
            return 0
        length += step
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[ranks] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _class_sums(data: np.ndarray, edges: np.ndarray, members: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(members[data])])[edges])


def judge(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text", min_words: int = 20,
          max_repeated_percent: int = 30) -> DataFrame:
    """Counts and verdict of every row: (key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, kept).

    Words are parted by ASCII white space. ``base_failed`` marks texts of fewer than
    ``min_words`` words and those with over ``max_repeated_percent`` of their words
    in repeated runs of eight; the others are kept if their ``score`` reaches the
    model's threshold. Null and empty texts have no words. Rows are judged one by
    one, so repeated rows and null keys need no care; other columns are ignored, and
    an empty table gives an empty result. A long text is read whole, by itself.
    """
    kind = docs.schema[key].dataType.simpleString()
    code = np.arange(256)
    word_chars = ((code & 0xC0) != 0x80) & ~np.isin(code, list(SPACES))
    symbols = np.isin(code, list(SYMBOLS))

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "_text"):
            texts = as_bytes(part.column("_text"))
            data, edges = joined(texts)
            counts = []
            for t in texts:
                words = t.split()
                counts.append((len(words), repeated_lines(t), repeated_words(words)))
            n_words, lines, repeats = np.array(counts, np.int64).reshape(-1, 3).T
            failed = (n_words < min_words) | (100 * repeats > max_repeated_percent * n_words)
            score = _scores(data, edges, model)
            columns = [n_words, _class_sums(data, edges, word_chars), _class_sums(data, edges, symbols), lines, repeats,
                       failed, score / MILLION, ~failed & (score >= model.threshold)]
            yield pa.RecordBatch.from_arrays([part.column("_key"), *map(pa.array, columns)], names)

    names = ["_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        rules, f"_key {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, score double, kept boolean").withColumnRenamed("_key", key)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts and verdict of every document, learned from the corpus's own labels."""
    docs = read_table(spark, root, "documents")
    return judge(docs, fit(docs, read_table(spark, root, "labels")))
