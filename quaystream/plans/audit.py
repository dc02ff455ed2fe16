"""Reconciling the stored lake with the topic: what was lost, stored twice or never received.

Screening the topic again tells in which tables each record belongs. Its topic
place then brings together what is due and what is stored, in one grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystream.config import DEFAULT_CONFIG, TerminalConfig
from quaystream.functions.timegrid import utc_date
from quaystream.operators import validate as V
from quaystream.operators.events import PLACE
from quaystream.plans import compaction as C
from quaystream.plans import cycle
from quaystream.plans import ingest as I
from quaystream.sources import lake as L
from quaystream.sources.tables import read_table

AUDITED = ("bronze", "silver", "events", "quarantine")
#: Offsets of a topic partition that one task puts in order.
OFFSETS = 1 << 20


def audited_records(spark: SparkSession, lake: str, messages: DataFrame, vessels: DataFrame,
                    cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per record of the topic: how often each table holds it, and the tables that lack it or repeat it.

    A reading rejected for its vessel may have been recovered since, so it is due in
    the quarantine or in the event table.
    """
    decoded = F.col("payload").isNotNull()
    due = V.screen_messages(messages, vessels, cfg).select(
        *PLACE, utc_date(F.col("msg_ts")).alias("day"), decoded.alias("decoded"),
        (decoded & F.col("schema_reason").isNull()).alias("valid"), "stage")
    held = C.lake_rows(spark, lake).filter(F.col("tier").isin(*AUDITED)).select(*PLACE, "tier")
    rejected = cycle.quarantined(spark, lake)
    if rejected is not None:
        held = held.unionByName(rejected.select(*PLACE, F.lit("quarantine").alias("tier")))
    records = due.unionByName(held, allowMissingColumns=True).groupBy(*PLACE).agg(
        *[F.max(c).alias(c) for c in ("day", "decoded", "valid", "stage")],
        *[F.count_if(F.col("tier") == t).alias(t) for t in AUDITED]).filter("day IS NOT NULL")
    lacks = {
        "bronze": F.col("decoded") & (F.col("bronze") == 0),
        "silver": F.col("valid") & (F.col("silver") == 0),
        "events": (F.col("stage") == "accepted") & (F.col("events") == 0),
        "quarantine": (F.col("stage") != "accepted") & (F.col("quarantine") == 0)
                      & ((F.col("stage") != "check_vessel_refs") | (F.col("events") == 0)),
    }
    tables = lambda faults: F.array_compact(F.array(*[F.when(fault, t) for t, fault in faults.items()]))
    return records.select(*PLACE, "day", *AUDITED, tables(lacks).alias("lost"),
                          tables({t: F.col(t) > 1 for t in AUDITED}).alias("repeated"))


def _missing_before(records: DataFrame, messages: DataFrame) -> DataFrame:
    """``records`` of the topic's ``messages`` with the number of offsets between each and its partition's next lower one.

    A busy partition is put in order in pieces of ``OFFSETS``; the end of one is carried to the next.
    The ends are taken from the topic itself, so that its records are screened once.
    """
    piece = F.floor(F.col("msg_offset") / OFFSETS)
    rows = records.withColumn("_piece", piece)
    ends = messages.filter("msg_ts IS NOT NULL").withColumn("_piece", piece).groupBy("msg_partition", "_piece").agg(
        F.max("msg_offset").alias("_end")).select(
        "msg_partition", "_piece", F.lag("_end").over(Window.partitionBy("msg_partition").orderBy("_piece")).alias("_end"))
    before = F.lag("msg_offset").over(Window.partitionBy("msg_partition", "_piece").orderBy("msg_offset"))
    return (rows.withColumn("_before", before).join(ends, ["msg_partition", "_piece"])
            .withColumn("missing", F.coalesce(F.col("msg_offset") - F.coalesce("_before", "_end") - 1, F.lit(0)))
            .drop("_piece", "_before", "_end"))


def lake_faults(spark: SparkSession, root: str, lake: str | None = None, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every lost or repeated record with its topic place and the table at fault."""
    rows = audited_records(spark, _audited_lake(spark, root, lake, cfg), read_table(spark, root, "messages"),
                           read_table(spark, root, "vessels"), cfg)
    found = [rows.select(*PLACE, "day", F.lit(fault).alias("fault"), F.explode(fault).alias("lake_table"))
             for fault in ("lost", "repeated")]
    return found[0].unionByName(found[1])


def lake_audit(spark: SparkSession, root: str, lake: str | None = None, cfg: TerminalConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per topic partition and arrival day: records received, stored in each table, lost and repeated.

    ``missing_offsets`` counts those that the topic skips before a record of the day.
    The lake is only read; without one, the topic is ingested into the job's own first.
    :func:`lake_faults` lists the records behind the figures.
    """
    messages = read_table(spark, root, "messages")
    rows = audited_records(spark, _audited_lake(spark, root, lake, cfg), messages, read_table(spark, root, "vessels"), cfg)
    return _missing_before(rows, messages).groupBy("msg_partition", "day").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(F.col("bronze") > 0).alias("bronze"),
        F.count_if(F.col("silver") > 0).alias("silver"), F.count_if(F.col("events") > 0).alias("events"),
        F.count_if(F.col("quarantine") > 0).alias("quarantined"), F.count_if(F.size("lost") > 0).alias("lost"),
        F.count_if(F.size("repeated") > 0).alias("repeated"), F.sum("missing").alias("missing_offsets"))


def _audited_lake(spark: SparkSession, root: str, lake: str | None, cfg: TerminalConfig) -> str:
    if lake is None:
        lake = L.lake_root(spark, "lake_audit", root)
        if L.last_commit(spark, lake) is None:
            I.ingest_batch(spark, root, lake, cfg=cfg)
    return lake
