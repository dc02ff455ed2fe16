"""Toxicity by a weighted finite-state grammar over clauses.

A first transducer turns each word into a class (insult, threat, target, negation,
reporting verb or nothing) and a weight. Context transducers read the classes of a
clause and mark the words on which a report, a negation or a target bears. Composed,
they give every insult and threat its kind: reported ("he said ... idiot"), negated
("not an idiot"), a threat to somebody, an insult aimed at somebody or a plain one.
A document's score weighs the summed word weights of each kind.

Function words and threats are listed below. Insults, whole words or word
beginnings, are learned from labelled documents and weigh as much as they tell
toxic documents from clean ones, in which they may occur too. The weights of the five
kinds are learned as well, starting from values that already state what they mean.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.llm.storage import stored
from quaystream.llm.texts import one_by_one, portions
from quaystream.sources.tables import read_table

#: Word classes in English, German, French and Spanish.
TARGETS = ("you your yours he him his she her they them their those these "
           "du dich dir dein ihr euch sie er tu toi te ton vous il elle ils eux tú ti usted ustedes él ella ellos")
THREATS = ("kill hurt destroy beat punch burn shoot stab strangle "
           "töten umbringen schlagen verletzen tuer frapper détruire brûler matar golpear destruir quemar")
NEGATIONS = "not no never nobody without isn aren wasn don nicht kein keine nie pas jamais sans nunca sin"
REPORTING = ("said says saying told claimed wrote quoted called according "
             "sagte sagt schrieb laut dit écrit selon dijo dice escribió según")

#: Kinds of insults and threats, and the weight each starts from.
KINDS = (("reported", 0.5), ("negated", 0.5), ("threat", 4.0), ("aimed", 4.0), ("plain", 3.0))
#: For how many words a class bears on those beside it (R reporting verb, N negation, Y target):
#: a report to the end of its clause, the others nearby.
REACH = {"R": math.inf, "N": 3, "Y": 4}
#: How many times as frequent in toxic documents a word must be to count as an insult, and to weigh 1.
LEAST_RATIO, FULL_RATIO = 8.0, 50.0
START_BIAS = -3.0
_TOKEN = re.compile(r"\w+|[.!?;\n]")
_ENDS = frozenset(".!?;\n")
_PREFIXES = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the learned insults (words, and word beginnings), of the bias and of the five kinds."""

    words: dict[str, float]
    beginnings: dict[str, float]
    weights: tuple[float, ...]


class _Classes(dict):
    """Word to class letter (I insult, T threat, x other); remembers the words it has classified."""

    LIMIT = 50_000

    def __init__(self, words: dict[str, float], beginnings: dict[str, float]):
        super().__init__()
        self.words, self.beginnings = words, beginnings
        self.fixed = {w: letter for letter, group in
                      (("R", REPORTING), ("Y", TARGETS), ("N", NEGATIONS), ("T", THREATS)) for w in group.split()}
        self.fixed |= dict.fromkeys(_ENDS, " ")

    def __missing__(self, word: str) -> str:
        if len(self) > self.LIMIT:
            self.clear()
        self[word] = letter = self.fixed.get(word) or ("I" if self.weight(word) else "x")
        return letter

    def weight(self, word: str) -> float:
        """How much an insult weighs; 0 for other words."""
        return max(self.words.get(word, 0.0), *(self.beginnings.get(word[:n], 0.0) for n in _PREFIXES))


def _under(letters: str, mark: str) -> list[bool]:
    """One context transducer: for each word, whether one of class ``mark`` before it bears on it."""
    out, left = [], 0
    for letter in letters:
        out.append(left > 0)
        left = REACH[mark] if letter == mark else left - 1
    return out


def _kinds_of(letters: str) -> Iterator[tuple[int, int]]:
    """The composed transducers on one clause: (place, number of its kind) of each insult and threat."""
    reported, negated, target = (_under(letters, mark) for mark in "RNY")
    targeted = [a or b for a, b in zip(target, reversed(_under(letters[::-1], "Y")))]
    for k, letter in enumerate(letters):
        if letter in "IT":
            if reported[k] or negated[k]:
                yield k, 0 if reported[k] else 1
            elif targeted[k]:
                yield k, 2 if letter == "T" else 3
            elif letter == "I":
                yield k, 4


def clause_kinds(text: str | None, classes: _Classes) -> list[float]:
    """The summed word weights of each kind in a text, on a logarithmic scale."""
    found = [0.0] * len(KINDS)
    tokens = _TOKEN.findall((text or "").lower())
    letters = "".join(map(classes.__getitem__, tokens))
    if "I" in letters or "T" in letters:
        start = 0
        for clause in letters.split(" "):
            if "I" in clause or "T" in clause:
                for k, kind in _kinds_of(clause):
                    found[kind] += classes.weight(tokens[start + k]) if clause[k] == "I" else 1.0
            start += len(clause) + 1
    return [math.log1p(n) for n in found]


def _terms(text: str | None) -> set[str]:
    words = set(_TOKEN.findall((text or "").lower())) - _ENDS
    return words | {w[:n] + "*" for w in words for n in _PREFIXES if len(w) > n}


def _independent(docs: DataFrame, terms: set[str], least: int) -> set[str]:
    """The terms seen in at least ``least`` different surroundings and in mostly different ones.

    A rare word of one toxic text that has many copies is not evidence; its neighbours never change.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "_text"):
            seen = []
            for body in one_by_one(batch.column("_text")):
                words = ["", *_TOKEN.findall((body or "").lower()), ""]
                for before, word, after in zip(words, words[1:], words[2:]):
                    for term in (word, *(word[:n] + "*" for n in _PREFIXES if len(word) > n)):
                        if term in terms:
                            seen.append((term, f"{before} {after}"))
            yield pa.RecordBatch.from_arrays([pa.array([s[k] for s in seen], pa.string()) for k in (0, 1)],
                                             ["term", "around"])

    places = docs.mapInArrow(look, "term string, around string").groupBy("term", "around").count()
    found = places.groupBy("term").agg(F.count(F.lit(1)).alias("kinds"), F.sum("count").alias("all"))
    return {r.term for r in found.filter((F.col("kinds") >= least) & (2 * F.col("kinds") > F.col("all"))).collect()}


def _association(hits: Column, others: Column, toxic: int, clean: int):
    """The log-likelihood ratio of a term's documents against the labels' shares."""
    n, share = hits + others, toxic / (toxic + clean)
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    return 2 * (part(hits, n * share) + part(others, n * (1 - share)))


def _fit_weights(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, pulled towards the starting weights."""
    start = np.array([START_BIAS, *(w for _, w in KINDS)])
    x, w = np.column_stack([np.ones(len(rows)), rows]), start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + (w - start)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        sample: int = 20_000, min_association: float = 25.0) -> ToxicityModel:
    """Learn insults and weights from rows with a label of 0 or 1.

    About ``sample`` rows, chosen by a hash of ``key``, are used if there are
    more; rows without a label are left out. With too few rows to learn from, the
    starting weights remain and nothing counts as an insult.
    """
    rows = labelled.filter(F.col(label).isin(0, 1))
    share = sample / max(1, rows.select(label).count())
    chosen = stored(rows.filter(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) < share * (1 << 20))
                    .select(F.col(text).alias("_text"), F.col(label).cast("int").alias("_label")))
    sizes = {r[0]: r[1] for r in chosen.groupBy("_label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "_text"):
            hits, others = Counter(), Counter()
            for body, mark in zip(one_by_one(batch.column("_text")), batch.column("_label").to_pylist()):
                (hits if mark else others).update(_terms(body))
            terms = list(hits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms + list(others), pa.string()),
                 pa.array([*(hits[t] for t in terms), *[0] * len(others)], pa.int64()),
                 pa.array([*[0] * len(terms), *others.values()], pa.int64())], ["term", "hits", "others"])

    weights: dict[str, float] = {}
    if toxic and clean:
        terms = chosen.mapInArrow(count, "term string, hits long, others long").groupBy("term").agg(
            F.sum("hits").alias("hits"), F.sum("others").alias("others"))
        ratio = (F.col("hits") + 0.5) / (toxic + 1) / ((F.col("others") + 0.5) / (clean + 1))
        strong = terms.withColumn("ratio", ratio).filter(
            (F.col("ratio") > LEAST_RATIO)
            & (_association(F.col("hits"), F.col("others"), toxic, clean) > min_association))
        found = {r.term: r.ratio for r in strong.select("term", "ratio").collect()}  # bounded by the sample
        weights = {t: math.log(found[t]) / math.log(FULL_RATIO)
                   for t in _independent(chosen.filter("_label = 1"), set(found), least=5)}
    model = ToxicityModel({t: w for t, w in weights.items() if not t.endswith("*")},
                          {t[:-1]: w for t, w in weights.items() if t.endswith("*")},
                          (START_BIAS, *(w for _, w in KINDS)))
    if not weights:
        return model
    kinds = np.array([[*r._kinds, r._label] for r in _kinds(chosen, "_text", model).select("_kinds", "_label").collect()])
    return ToxicityModel(model.words, model.beginnings, _fit_weights(kinds[:, :-1], kinds[:, -1]))


def _kinds(docs: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    @F.arrow_udf("array<double>")
    def kinds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classes = _Classes(model.words, model.beginnings)
        for texts in batches:
            yield pa.array([clause_kinds(t, classes) for t in one_by_one(texts)], pa.list_(pa.float64()))

    return docs.withColumn("_kinds", kinds(F.col(text)))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; a null or empty text scores as one without any match.

    Every row is scored by itself, so repeated rows and null keys need no care, and
    texts of any length are read whole. A column named like ``column`` is replaced,
    and an empty table stays empty.
    """
    total = F.lit(model.weights[0])
    for k, weight in enumerate(model.weights[1:]):
        total = total + F.col("_kinds")[k] * weight
    return _kinds(docs, text, model).withColumn(column, 1 / (1 + F.exp(-total))).drop("_kinds")


def held_out(key: str = "doc_id"):
    """Every fifth document, by a checksum of its key: never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of a corpus: learned from its labelled documents that are not held out."""
    known = labels.filter(~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return fit(docs.select("doc_id", "text").join(known, "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The score of every document, with a mark on those held out of learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_on_tables(docs, read_table(spark, root, "labels"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
