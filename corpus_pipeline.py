"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before it
kept, and returns a DataFrame; all but the last keep the columns of the
documents table. ``run`` writes every stage's result once, as Parquet in the
shared scratch folder, and hands the files to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.llm import benchmark_leaks, packing, repeats, simhash, toxicity
from quaystream.llm.storage import stored
from quaystream.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the corpus's own labels, does not reject."""
    model = toxicity.fit_on_tables(docs, read_table(spark, root, "labels"))
    return toxicity.score(docs, model, column="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of over 50 words that an earlier document, or they themselves, already have.

    Documents that lose their whole text go; those without a cut stay as they are.
    """
    cut = repeats.remove_repeats(docs, keep_first=True, words=51)
    left = cut.filter((F.size("removed") == 0) | (F.length("text") > 0))
    length = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """What remains, cut into full token sequences."""
    return packing.piece_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of the whole documents table."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
