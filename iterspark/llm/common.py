"""Pieces that the corpus operators share: words, staged tables, numbering of rows.

A word is a maximal run of characters other than space, TAB, LF, VT, FF and CR;
``bytes.split()`` in Python tasks and ``words`` in DataFrame expressions agree on that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from iterspark.session import scratch_path

SPACES = " \t\n\x0b\f\r"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in inner lambdas."""
    return F.transform(F.array(value), body)[0]


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage, survives lost executors, and lets later joins shuffle
    (and split skewed partitions) afresh.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``staged`` for tables that nothing reads after the block; they are removed when it ends.

    Whatever is derived from them must have been staged elsewhere by then.
    """
    paths = []

    def kept(df: DataFrame, name: str) -> DataFrame:
        paths.append(scratch_path(spark, name))
        df.write.parquet(paths[-1])
        return spark.read.schema(df.schema).parquet(paths[-1])

    yield kept
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(
    rows: DataFrame, by: list[str], order: list[str], n_rows: int, facts: DataFrame | None = None
) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... without gaps within each group of the ``by`` columns.

    No group comes together in one task: each is dealt into about sqrt(n_rows)
    hash blocks, blocks are numbered on their own and shifted by the rows of the
    blocks before them.  ``facts`` (one row per group, keyed by ``by``) are
    joined to the blocks, not to the rows.  The ``by`` columns must not be null;
    equal rows get their numbers in any order.
    """
    blocks = max(1, int(n_rows**0.5))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    starts = rows.groupBy(*by, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if facts is not None:
        starts = starts.join(facts, by)
    within = Window.partitionBy(*by, "_block").orderBy(*order)
    return (
        rows.withColumn("_row", F.row_number().over(within))
        .join(starts, [*by, "_block"])
        .withColumn("position", F.col("_start") + F.col("_row") - 1)
        .drop("_block", "_start", "_row")
    )
