"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, and a document belongs to the first
point clockwise of its key's hash. A shard takes no more than its share of the
documents; those that find it full continue clockwise to the next shard with
room. So the shards are balanced whatever the hashes do, while another set of
documents or one more shard moves few of the others.

The ring is divided into ``CELLS`` equal cells. Only the number of documents in
each cell reaches the driver, which settles where each cell's documents go;
everything that grows with the data is DataFrame work.
"""

from __future__ import annotations

import bisect

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystream.sources.tables import read_table

CELL_BITS = 16
CELLS = 1 << CELL_BITS


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") >> 64 - CELL_BITS, shard)
                  for shard in range(shards) for node in range(virtual_nodes))


def settle(counts: dict[int, int], shards: int, virtual_nodes: int, slack: float) -> list[tuple]:
    """Where the documents of each cell go: (cell, first rank, rank after the last, shard, slot of the first).

    Without slack the shards' shares differ by one document at most.
    """
    points, total = ring_points(shards, virtual_nodes), sum(counts.values())
    room = [int((1 + slack) * total / shards) + 1 if slack else total // shards + (s < total % shards)
            for s in range(shards)]
    taken, onward = [0] * shards, list(range(len(points)))

    def open_point(at: int) -> int:
        """The first point at or after ``at`` whose shard has room."""
        seen = []
        while room[points[at][1]] == taken[points[at][1]]:
            seen.append(at)
            at = (onward[at] if onward[at] != at else at + 1) % len(points)
        for point in seen:
            onward[point] = at
        return at

    cells = [cell for cell, _ in points]
    plan = []
    for cell in sorted(counts):
        rank, point = 0, bisect.bisect_left(cells, cell) % len(points)
        while rank < counts[cell]:
            point = open_point(point)
            shard = points[point][1]
            here = min(counts[cell] - rank, room[shard] - taken[shard])
            plan.append((cell, rank, rank + here, shard, taken[shard]))
            taken[shard] += here
            rank += here
    return plan


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", virtual_nodes: int = 128,
                  slack: float = 0.0) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``slack`` is how far above the mean a shard may be filled, as a share of it;
    at 0 the shards' row counts differ by at most one. Repeated rows and equal
    keys take a slot each; null keys share one place on the ring and spread from
    there as shards fill up. An empty table gives an empty result. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    place = F.xxhash64(F.col(key).cast("string"))
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")
    counts = {r[0]: r[1] for r in docs.groupBy(cell).count().collect()}  # at most CELLS rows
    plan = spark.createDataFrame(settle(counts, shards, virtual_nodes, slack),
                                 "_cell int, _from long, _to long, shard int, _slot long")
    ranked = docs.select(*columns, cell.alias("_cell"), place.alias("_place")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("_place", *columns)) - F.lit(1))
    return (ranked.join(plan, "_cell").filter("_rank >= _from and _rank < _to")
            .select(*columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
