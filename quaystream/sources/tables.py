"""Reading the terminal's stored tables.

Each table is one Parquet dataset under a root folder (``<root>/<name>.parquet``);
the schema comes from the files, and callers select only the columns they use
so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("messages", "telemetry", "sensors", "containers", "vessels", "anomalies", "resolutions")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))

