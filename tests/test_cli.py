"""The command line finds every job and runs one."""

from __future__ import annotations

import os

from quaystream.__main__ import jobs, main


def test_jobs_are_found():
    names = jobs()
    for expected in ("live_zone_stats", "ingest_batch", "ingest_stream", "movement_stream", "quarantine_report",
                     "write_gold", "container_history"):
        assert expected in names
    assert "anomaly_log_rows" not in names


def test_run_one_job_to_parquet(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "kpis")
    assert main(["kpis", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
