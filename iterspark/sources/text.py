"""Raw text files as line tables: ``file, line_no, line``.

The jobs of this library take line tables (the lines of text files with
their file name and 0-based line number).  Two readers build them from files:

* ``read_line_files`` gives line numbers.  Files are split at LF only (a CR before it
  stays part of the line, as in the stored tables) and large ones are read by
  several tasks.
* ``read_text_files`` is a single scan without line numbers: ``file, line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from iterspark.session import stored


def read_line_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file, line_no, line`` for every line of every file under ``paths``.

    A task reads one or more pieces of files and knows a line's place in its piece
    only.  The lines of each piece are counted, and the counts of the pieces before
    it in the same file added.  Lines are stored with their places first, so that a
    task repeated after a failure cannot number them anew.  A final LF ends the last
    line rather than starting an empty one.
    """
    lines = stored(
        spark.read.text(paths, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        ),
        "numbered-lines",
    )
    pieces = lines.groupBy("file", "piece").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("file", "piece", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["file", "piece"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain text files as ``file, line`` rows, one per line (a splittable scan)."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def with_load_time(lines: DataFrame, loaded_at) -> DataFrame:
    """Link lines with the time they were loaded (a TIMESTAMP_NTZ column expression)."""
    return lines.select("file", "line_no", "line", loaded_at.cast("timestamp_ntz").alias("loaded_at"))
