"""Vector distance expressions.

Two forms: over array columns (higher-order functions, any width) and over a
point held as one column per dimension against a centroid given as numbers
(plain arithmetic, compiled by whole-stage code generation).  Both sum the
per-dimension terms left to right, dimension 0 first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("l1", "l2")


def l1_distance(a: Column, b: Column) -> Column:
    """Manhattan distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda acc, t: acc + t)


def l2_distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length double arrays (not squared)."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, t: acc + t))


def array_distance(a: Column, b: Column, metric: str) -> Column:
    _check_metric(metric)
    return l1_distance(a, b) if metric == "l1" else l2_distance(a, b)


def array_sum(a: Column) -> Column:
    """Sum of a double array, left to right."""
    return F.aggregate(a, F.lit(0.0), lambda acc, t: acc + t)


def wide_distance(cols: Sequence[Column], centre: Sequence[float | Column], metric: str) -> Column:
    """Distance of a point stored as one column per dimension to a centre.

    The centre's coordinates are numbers or columns (for example the columns
    of a broadcast one-row centroid table, which keeps the generated code the
    same from one round to the next).
    """
    _check_metric(metric)
    if len(cols) != len(centre):
        raise ValueError("point and centre differ in width")
    total = None
    for x, c in zip(cols, centre):
        d = x - (c if isinstance(c, Column) else F.lit(float(c)))
        term = F.abs(d) if metric == "l1" else d * d
        total = term if total is None else total + term
    return total if metric == "l1" else F.sqrt(total)


def _check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
