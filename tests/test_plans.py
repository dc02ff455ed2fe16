"""Physical plans: no Python evaluation in batch queries, no single-task exchanges in
the queries over all readings, and filters and column pruning that reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from quaystream.plans import batch as B
from quaystream.plans import lake_jobs as LJ


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


OVER_ALL_READINGS = ["detect_anomalies", "flag_events", "live_zone_stats", "sensor_health", "container_state",
                     "sensor_state", "offline_episodes", "container_history_all", "anomaly_log", "project_events"]


@pytest.mark.parametrize("name", OVER_ALL_READINGS)
def test_no_python_and_no_single_task(spark, small_dir, name):
    text = plan(getattr(B, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text, python_node
    assert "SinglePartition" not in text


def test_screening_has_no_python(spark, small_dir):
    text = plan(LJ.quarantine_report(spark, small_dir))
    assert "EvalPython" not in text and "InPandas" not in text


def test_container_lookup_pushes_the_id_to_the_scan(spark, small_dir):
    text = plan(B.container_history(spark, small_dir, container_id="KXJU0000307"))
    assert "PushedFilters: [IsNotNull(container_id), EqualTo(container_id,KXJU0000307)" in text


def test_rule_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(B.high_temperature(spark, small_dir))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "payload" not in scan and "humidity" not in scan
    assert "PushedFilters: [IsNotNull(temperature), GreaterThan(temperature,85.0)]" in text
    assert "SortAggregate" not in text


def test_walk_partitions_by_container_and_slice(spark, small_dir):
    text = plan(B.unexpected_movement(spark, small_dir))
    assert re.search(r"hashpartitioning\(container_id#\d+, slice#", text)
