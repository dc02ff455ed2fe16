"""Allowing and blocking URLs by pattern rules, looked up by their rarest literal word.

Running every rule's regular expression on every URL does not scale with the
rules. Each rule names words that a matching URL must contain; it is indexed
under the one that the fewest URLs have, the words of a URL fetch the rules
indexed there, and only their expressions run.
"""

from __future__ import annotations

import re
import string
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystream.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path; ``words`` must all occur there as whole words.

    A rule without words is tried on every URL. Higher ``rank`` wins, then the longer name.
    """

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int = 0


def host_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains, and paths that start with ``path``."""
    words = re.findall(r"[a-z0-9]+", host) + re.findall(r"[a-z0-9]+(?=/)", path)
    return Rule(host + path, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(words), verdict, rank=1)


#: What no host rule decides: kinds of pages without prose of their own.
PAGE_RULES = (
    Rule("casino", r"(?i)(?:^|[./-])casino(?:[./-]|$)", ("casino",), "block"),
    Rule("login", r"(?i)/login(?:[/.]|$)", ("login",), "block"),
    Rule("cart", r"(?i)/cart(?:[/.]|$)", ("cart",), "block"),
)
_SCHEMA = "name string, pattern string, words array<string>, verdict string, rank int"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path); both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, the deciding ``rule`` (null if none), its ``rank`` and the ``verdict``.

    Null, empty and malformed URLs have no host and get the default unless a rule
    without words fits; repeated rows are judged each; an empty table stays empty.
    Columns that already have one of the added names are replaced.
    """
    spark = pages.sparkSession
    added = ("host", "path", "rule", "rank", "verdict")
    host, path = url_parts(F.col(url))
    site = pages.select(*(c for c in pages.columns if c not in added or c == url), host.alias("host"),
                        path.alias("path")).withColumn("_row", F.monotonically_increasing_id())
    words = F.array_distinct(F.concat(F.split(F.lower(F.concat("host", "path")), r"[^\p{Alnum}]+"),
                                      F.array(F.lit(""))))
    table = spark.createDataFrame([astuple(r) for r in rules], _SCHEMA)
    choices = table.select("name", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(
        F.array(F.lit("")))).alias("word"))
    seen = site.select(F.explode(words).alias("word")).join(choices.select("word").distinct(), "word").groupBy(
        "word").count()
    rarest = choices.join(seen, "word", "left").groupBy("name").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word")).alias("key"))
    index = table.join(rarest, "name").select(
        F.col("key.word").alias("word"), "pattern", F.struct("rank", F.length("name").alias("n"), "name", "verdict")
        .alias("best"))
    fits = (site.select("_row", "host", "path", F.explode(words).alias("word")).join(index, "word")
            .filter(F.regexp_like(F.concat("host", "path"), F.col("pattern"))).groupBy("_row").agg(F.max("best").alias("best")))
    return site.join(fits, "_row", "left").select(
        *(c for c in site.columns if c != "_row"), F.col("best.name").alias("rule"), F.col("best.rank").alias("rank"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


#: Language sections of the example hosts that are wanted or not.
SECTION_RULES = (
    host_rule("com", "/", "allow"),
    host_rule("example.com", "/en/", "block"),
    host_rule("www.example.com", "/en/", "allow"),
    host_rule("net", "/es/", "block"),
    host_rule("net", "/fr/", "block"),
)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL under the section rules, then the page rules."""
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), [*SECTION_RULES, *PAGE_RULES])
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict")
