"""Intermediate tables that outlive an executor.

Iterative jobs and jobs that read an intermediate result twice write it once,
as Parquet, under the shared folder named by ``spark.checkpoint.dir`` and go on
from the files: the lineage ends there, and losing an executor costs a reread.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_local_roots: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables; only a local session may do without the setting."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared:
        return shared
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="quaystream-llm-")
    return _local_roots[app]


class Stored:
    """One written intermediate table: ``df`` reads it, ``drop`` removes it early."""

    def __init__(self, df: DataFrame, **options: str):
        self._spark = df.sparkSession
        self._path = os.path.join(scratch_root(self._spark), f"llm-{uuid.uuid4().hex}")
        df.write.options(**options).parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)
        atexit.register(self._clean)

    def _clean(self) -> None:
        try:
            self.drop()
        except Exception:  # the session has already stopped: the cluster's own clean-up takes the folder
            pass

    def drop(self) -> None:
        target = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        target.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        atexit.unregister(self._clean)


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame over the files (removed when the program ends)."""
    return Stored(df, **options).df
