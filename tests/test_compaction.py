"""Merging the lake's files: the same rows, fewer files, and nothing lost when it stops halfway."""

from __future__ import annotations

import os
import shutil
import threading

import pytest
from pyspark.sql import functions as F

from quaystream.plans import compaction as C
from quaystream.plans import ingest as I
from quaystream.sources import lake as L
from quaystream.sources.tables import TABLES, read_table
from quaystream.streaming import jobs as J


def contents(spark, lake):
    """All columns of all rows that readers see, per table."""
    out = {}
    for name in L.MERGED_BY:
        rows = L.stored_rows(spark, lake, name, C.FORMATS.get(name, "parquet")).join(
            L.committed(spark, lake), "batch", "left_semi")
        out[name] = sorted(map(str, rows.select(*sorted(rows.columns)).collect()))
    return out


def files(spark, lake, name):
    """Data files per day or month, whoever reads them."""
    count: dict = {}
    for top in (name, os.path.join("merged", name)):
        for folder, _, names in os.walk(os.path.join(lake, top)):
            data = [n for n in names if n.startswith("part-")]
            if data:
                day = os.path.basename(folder)
                count[day] = count.get(day, 0) + len(data)
    return count


@pytest.fixture
def pieces(spark, odd_dir, scratch_dir):
    """A folder with all tables but the topic, and the topic in three parts."""
    root = os.path.join(scratch_dir, "tables")
    os.mkdir(root)
    for name in TABLES:
        if name != "messages":
            shutil.copy(f"{odd_dir}/{name}.parquet", f"{root}/{name}.parquet")
    records = read_table(spark, odd_dir, "messages").withColumn("k", F.col("msg_offset") % 3)
    return root, [records.filter(F.col("k") == k).drop("k").coalesce(1) for k in range(3)]


@pytest.fixture(scope="module")
def whole(spark, odd_dir, tmp_path_factory):
    """The lake of one batch."""
    lake = str(tmp_path_factory.mktemp("whole"))
    I.ingest_batch(spark, odd_dir, lake)
    return lake


def test_compaction_changes_no_row(spark, pieces, whole, scratch_dir, monkeypatch):
    root, parts = pieces
    lake = os.path.join(scratch_dir, "lake")
    for part in parts[:2]:
        part.write.mode("append").parquet(f"{root}/messages.parquet")
    J.start_ingest_stream(spark, root, lake).awaitTermination()
    before, had = contents(spark, lake), {n: files(spark, lake, n) for n in L.MERGED_BY}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # stopped before the merged files count
        patch.setattr(L, "write_merge_list", stop)
        with pytest.raises(RuntimeError):
            C.compact(spark, lake)
    assert contents(spark, lake) == before
    assert C.remove_replaced(spark, lake) == []
    assert C.compact(spark, lake)
    assert contents(spark, lake) == before  # stopped before the replaced files went
    assert C.remove_replaced(spark, lake)
    assert contents(spark, lake) == before
    for name in L.MERGED_BY:
        now = files(spark, lake, name)
        assert now.keys() == had[name].keys() and all(now[d] <= had[name][d] for d in now)
        assert sum(now.values()) < sum(had[name].values())
    assert not C.compact(spark, lake) and contents(spark, lake) == before

    for part in parts[2:]:
        part.write.mode("append").parquet(f"{root}/messages.parquet")
    result = C.compact_lake(spark, root, lake)
    assert sorted(map(str, result.collect())) == sorted(map(str, C.lake_rows(spark, whole).collect()))
    assert result.count() == result.distinct().count()


def test_batch_written_again_after_compaction(spark, odd_dir, whole):
    C.compact(spark, whole)
    messages = read_table(spark, odd_dir, "messages").filter("msg_offset % 2 = 0")
    tables = [read_table(spark, odd_dir, t) for t in ("vessels", "sensors", "containers")]
    I.ingest_records(spark, messages, *tables, whole, 0, I.DEFAULT_AS_OF)
    again = contents(spark, whole)
    assert again["bronze"] and C.lake_rows(spark, whole).filter("msg_offset % 2 = 1").count() == 0
    C.compact(spark, whole)
    C.remove_replaced(spark, whole)
    assert contents(spark, whole) == again


def test_a_backlog_in_many_files_is_ingested_at_once(spark, pieces, scratch_dir):
    from quaystream.sources.topic import BATCH_BYTES, BATCH_BYTES_CONF

    root, parts = pieces
    for part in parts:
        part.write.mode("append").parquet(f"{root}/messages.parquet")
    whole = os.path.join(scratch_dir, "whole")
    I.ingest_batch(spark, root, whole)
    before, lake = spark.conf.get(BATCH_BYTES_CONF), os.path.join(scratch_dir, "lake")
    try:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
        stored = C.compact_lake(spark, root, lake)
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)
    assert L.committed(spark, lake).count() == 1
    assert sorted(map(str, stored.collect())) == sorted(map(str, C.lake_rows(spark, whole).collect()))


def test_tables_are_merged_at_the_same_time(spark, odd_dir, scratch_dir, monkeypatch):
    lake, merge = os.path.join(scratch_dir, "lake"), C._merge_tier
    I.ingest_batch(spark, odd_dir, lake)
    before, all_there = contents(spark, lake), threading.Barrier(len(L.MERGED_BY), timeout=60)

    def meet(*args):
        all_there.wait()  # fails if a table waits for another's end
        return merge(*args)

    monkeypatch.setattr(C, "_merge_tier", meet)
    assert C.compact(spark, lake) and contents(spark, lake) == before


def test_a_table_without_rows_needs_no_python(spark):
    none = L.empty(spark, "batch long, day date")
    assert none.dtypes == [("batch", "bigint"), ("day", "date")] and none.count() == 0
    assert "ExistingRDD" not in none._jdf.queryExecution().toString()
