"""Dense point lines and initial centroid files.

A point line holds ``dim`` decimal numbers separated by single blanks.  Empty
fields at the end are dropped (a trailing blank is fine); an empty field
anywhere else stays a field and fails the number check.  Lines with the wrong
number of fields are rejected for ``width`` (tested first), lines with a
field that is not a finite decimal number for ``bad_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iterspark.functions.parsing import is_finite_decimal, split_drop_trailing_empty
from iterspark.functions.vectors import array_sum

DIM = 58  # width of a point of the clustering tables

VALID = 0
WIDTH = 1
BAD_NUMBER = 2


def classify_vector(line: Column, dim: int = DIM) -> tuple[Column, Column]:
    """``(kind, v)`` of one line; ``v`` is a double array, null unless VALID."""
    fields = split_drop_trailing_empty(line, " ")
    numbers_ok = F.forall(fields, is_finite_decimal)
    kind = (
        F.when(F.size(fields) != F.lit(dim), F.lit(WIDTH))
        .when(numbers_ok, F.lit(VALID))
        .otherwise(F.lit(BAD_NUMBER))
    )
    v = F.when(kind == F.lit(VALID), F.transform(fields, lambda x: x.cast("double")))
    return kind, v


def dense_vectors(point_lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Valid points: ``file, line_no, v array<double>, v_sum``.

    Repeated vectors on different lines stay separate points.
    """
    kind, v = classify_vector(F.col("line"), dim)
    return (
        point_lines.select("file", "line_no", kind.alias("kind"), v.alias("v"))
        .where(F.col("kind") == F.lit(VALID))
        .select("file", "line_no", "v", array_sum(F.col("v")).alias("v_sum"))
    )


def point_rejects(point_lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Rejected point lines: ``file, line_no, reason, line``."""
    kind, _ = classify_vector(F.col("line"), dim)
    return (
        point_lines.select("file", "line_no", "line", kind.alias("kind"))
        .where(F.col("kind") != F.lit(VALID))
        .select(
            "file",
            "line_no",
            F.when(F.col("kind") == F.lit(WIDTH), F.lit("width")).otherwise(F.lit("bad_number")).alias("reason"),
            "line",
        )
    )


def centroid_vectors(centroid_lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Initial centroids: ``set_name, cid, c array<double>``; cid is the line number.

    A line that fails the point rules is an error: the whole set is unusable.
    """
    kind, v = classify_vector(F.col("line"), dim)
    checked = F.when(kind == F.lit(VALID), v).otherwise(
        F.raise_error(F.concat(F.lit("invalid centroid line in set "), F.col("set_name")))
    )
    return centroid_lines.select("set_name", F.col("line_no").cast("int").alias("cid"), checked.alias("c"))


def centroid_line(centroid: Sequence[float]) -> str:
    """A centroid as a line: decimal numbers, each followed by a blank, that read back to the same values."""
    return "".join(np.format_float_positional(x, trim="0") + " " for x in centroid)


def initial_centroids(centroid_lines: DataFrame, dim: int = DIM) -> DataFrame:
    """One row per set, cluster and dimension: ``set_name, cid, j, x``."""
    return centroid_vectors(centroid_lines, dim).select(
        "set_name", "cid", F.posexplode("c").alias("j", "x")
    ).select("set_name", "cid", F.col("j").cast("int").alias("j"), "x")
