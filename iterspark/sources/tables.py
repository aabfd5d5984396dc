"""Access to the input tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task combines, about: it holds one entry for each in memory.
ROWS_PER_TASK = 500_000


def table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    With ``spread``, a scan that yields fewer partitions than the cluster has
    task slots (a table stored as a few large row groups) is spread evenly
    over the slots before any parsing, so the per-line work runs in parallel.
    A large table already scans in many splits and is returned unchanged.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            df = df.repartition(slots)
    return df


def dealt(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` with those of equal ``keys`` in one task, and a bounded number of keys in each.

    The number of tasks follows ``n_rows``.  Bytes say little: line numbers, ids and load
    times compress so well that tasks of a usual size hold very many rows.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
    return rows.repartition(tasks, *keys)
