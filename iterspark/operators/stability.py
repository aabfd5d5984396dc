"""Agreement of two clusterings of the same points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def co_assignment(assigned: DataFrame, left: str, right: str) -> DataFrame:
    """Per point: ``file, line_no, cid_left, cid_right, matched, stable``.

    ``assigned`` holds ``set_name, file, line_no, cid``.  Each left cluster is
    matched to the right cluster sharing most of its points (lower id on a
    tie): a contingency table of at most k x k cells.
    """
    a = assigned.where(F.col("set_name") == left).select("file", "line_no", F.col("cid").alias("cid_left"))
    b = assigned.where(F.col("set_name") == right).select("file", "line_no", F.col("cid").alias("cid_right"))
    pairs = a.join(b, ["file", "line_no"])
    table = pairs.groupBy("cid_left", "cid_right").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cid_left").orderBy(F.desc("n"), F.asc("cid_right"))
    match = (
        table.withColumn("r", F.row_number().over(w))
        .where("r = 1")
        .select("cid_left", F.col("cid_right").alias("matched"))
    )
    return pairs.join(F.broadcast(match), "cid_left").select(
        "file", "line_no", "cid_left", "cid_right", "matched", (F.col("cid_right") == F.col("matched")).alias("stable")
    )
