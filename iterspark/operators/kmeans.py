"""Lloyd's k-means with Manhattan (L1) or Euclidean (L2) distance.

One round, for every centroid set at once:

* assign: each point goes to the centroid of least distance, the lower cluster
  id on an exact tie; the distance is summed dimension by dimension, left to
  right;
* cost: the sum of the assigned distances, measured before the update (for
  L2 the distances are not squared);
* update: each centroid becomes the arithmetic mean of its members (also under
  L1); a cluster without members keeps its centroid (``empty="keep"``), or,
  with ``empty="compact"``, the means of the non-empty clusters in increasing
  id become centroids 0..m-1 and the rest keep their previous values.

Execution: points are held as one double column per dimension and cached.
Each round is one Spark stage over the points plus one small aggregate: a
vectorised kernel (``mapInPandas``, NumPy over Arrow batches) computes every
point's distance to the k centroids of each set (summing dimension by
dimension, left to right, as the definition reads), picks the nearest, and
emits per-partition partial sums (members, cost and d coordinate sums per
cluster); Spark then adds the partials per ``(set_name, cid)``.  Points are
never shuffled; only k rows per set and partition move, and the k rows per
set that reach the driver form the next centroids (k x d numbers, bounded by
the centroid file, never by the points).

The same computation written as a built-in expression needs k x d
arithmetic terms per set; Spark compiles such a stage in seconds every round
while the kernel runs in milliseconds, which is why the kernel is used here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.functions.vectors import METRICS

ROUNDS = 20
EMPTY_POLICIES = ("keep", "compact")
# Most centroid numbers shipped to every task (sets x k x d).
MAX_CENTROID_NUMBERS = 2_000_000

Centres = dict[str, list[list[float]]]


@dataclass
class RoundStats:
    """One round of one set: per-cluster members, cost and coordinate sums."""

    set_name: str
    t: int
    n: dict[int, int]
    cost: dict[int, float]
    sums: dict[int, list[float]]

    @property
    def total_cost(self) -> float:
        return sum((self.cost[c] for c in sorted(self.cost)), 0.0)


@dataclass
class KMeansResult:
    rounds: list[RoundStats] = field(default_factory=list)
    centres: Centres = field(default_factory=dict)  # after the last update


def x_cols(dim: int) -> list[str]:
    return [f"x{j}" for j in range(dim)]


def wide_points(points: DataFrame, dim: int) -> DataFrame:
    """``file, line_no, x0..x{dim-1}`` from ``file, line_no, v``."""
    return points.select("file", "line_no", *[F.col("v").getItem(j).alias(f"x{j}") for j in range(dim)])


def collect_centres(centroids: DataFrame) -> Centres:
    """Centroid sets ``set_name, cid, c`` as driver lists (k x d numbers per set).

    Cluster ids must be 0..k-1 within each set.
    """
    out: dict[str, dict[int, list[float]]] = {}
    for r in centroids.select("set_name", "cid", "c").collect():
        out.setdefault(r["set_name"], {})[int(r["cid"])] = [float(x) for x in r["c"]]
    result: Centres = {}
    for name, by_id in out.items():
        if sorted(by_id) != list(range(len(by_id))):
            raise ValueError(f"cluster ids of set {name} are not 0..k-1")
        result[name] = [by_id[i] for i in range(len(by_id))]
    return result


def _check(centres: Centres, dim: int, metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    numbers = sum(len(cs) * dim for cs in centres.values())
    if numbers > MAX_CENTROID_NUMBERS:
        raise ValueError(f"{numbers} centroid numbers exceed the bound for centroids held by every task")
    for name, cs in centres.items():
        for c in cs:
            if len(c) != dim:
                raise ValueError(f"a centroid of set {name} has width {len(c)}, expected {dim}")


def _kernels(centres: Centres, metric: str, dim: int):
    """Per-batch functions for the tasks, closed over the centroid arrays.

    They are nested so that tasks need only NumPy and pandas, not this
    package: the closures travel by value.
    """
    arrays = {name: np.asarray(cs, dtype="float64") for name, cs in centres.items()}
    cols = [f"x{j}" for j in range(dim)]
    l1 = metric == "l1"

    def distance_matrix(x, c):
        # (points x k) distances, summed over dimensions left to right.
        acc = np.zeros((x.shape[0], c.shape[0]))
        for j in range(x.shape[1]):
            d = x[:, j : j + 1] - c[:, j]
            acc += np.abs(d) if l1 else d * d
        return acc if l1 else np.sqrt(acc)

    def nearest(x, c):
        # argmin takes the first minimum: the lowest id wins an exact tie.
        dm = distance_matrix(x, c)
        cid = dm.argmin(axis=1)
        return cid, dm[np.arange(len(cid)), cid]

    def assign_batches(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            for name in sorted(arrays):
                cid, dist = nearest(x, arrays[name])
                yield pd.DataFrame(
                    {"set_name": name, "file": pdf["file"], "line_no": pdf["line_no"],
                     "cid": cid.astype("int32"), "dist": dist}
                )

    def distance_batches(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            for name in sorted(arrays):
                dm = distance_matrix(x, arrays[name])
                k = dm.shape[1]
                yield pd.DataFrame(
                    {"set_name": name, "file": np.repeat(pdf["file"].to_numpy(), k),
                     "line_no": np.repeat(pdf["line_no"].to_numpy(), k),
                     "cid": np.tile(np.arange(k, dtype="int32"), len(pdf)), "dist": dm.reshape(-1)}
                )

    def partial_batches(batches):
        acc = {name: (np.zeros(len(c), "int64"), np.zeros(len(c)), np.zeros((len(c), dim)))
               for name, c in arrays.items()}
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            for name, c in arrays.items():
                cid, dist = nearest(x, c)
                n, cost, sums = acc[name]
                n += np.bincount(cid, minlength=len(c))
                cost += np.bincount(cid, weights=dist, minlength=len(c))
                np.add.at(sums, cid, x)
        for name in sorted(acc):
            n, cost, sums = acc[name]
            out = pd.DataFrame(sums, columns=[f"s{j}" for j in range(dim)])
            out.insert(0, "cost", cost)
            out.insert(0, "n", n)
            out.insert(0, "cid", np.arange(len(n), dtype="int32"))
            out.insert(0, "set_name", name)
            yield out[out["n"] > 0]

    return assign_batches, distance_batches, partial_batches


_POINT_SCHEMA = "set_name string, file string, line_no bigint, cid int, dist double"


def assign(wide: DataFrame, centres: Centres, metric: str, dim: int) -> DataFrame:
    """``set_name, file, line_no, cid, dist`` for every point and set."""
    _check(centres, dim, metric)
    return wide.mapInPandas(_kernels(centres, metric, dim)[0], _POINT_SCHEMA)


def distances(wide: DataFrame, centres: Centres, metric: str, dim: int) -> DataFrame:
    """``set_name, file, line_no, cid, dist`` for every point, set and centroid."""
    _check(centres, dim, metric)
    return wide.mapInPandas(_kernels(centres, metric, dim)[1], _POINT_SCHEMA)


def cluster_partials(wide: DataFrame, centres: Centres, metric: str, dim: int) -> DataFrame:
    """Per partition, set and cluster with members: ``n``, ``cost``, sums ``s0..``."""
    _check(centres, dim, metric)
    schema = "set_name string, cid int, n bigint, cost double, " + ", ".join(f"s{j} double" for j in range(dim))
    return wide.mapInPandas(_kernels(centres, metric, dim)[2], schema)


def cluster_stats(wide: DataFrame, centres: Centres, metric: str, dim: int) -> DataFrame:
    """Per ``set_name, cid`` with members: ``n``, ``cost`` and coordinate sums ``s0..``."""
    return cluster_partials(wide, centres, metric, dim).groupBy("set_name", "cid").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dim)]
    )


def run_round(wide: DataFrame, centres: Centres, metric: str, dim: int, t: int) -> dict[str, RoundStats]:
    """Assign and aggregate one round; brings back at most k rows per set."""
    rows = cluster_stats(wide, centres, metric, dim).collect()
    out = {name: RoundStats(name, t, {}, {}, {}) for name in centres}
    for r in rows:
        st = out[r["set_name"]]
        cid = int(r["cid"])
        st.n[cid] = int(r["n"])
        st.cost[cid] = float(r["cost"])
        st.sums[cid] = [float(r[f"s{j}"]) for j in range(dim)]
    return out


def update(old: Sequence[Sequence[float]], st: RoundStats, empty: str = "keep") -> list[list[float]]:
    """Next centroids of one set from a round's sums."""
    if empty not in EMPTY_POLICIES:
        raise ValueError(f"empty must be one of {EMPTY_POLICIES}")
    means = {cid: [s / st.n[cid] for s in st.sums[cid]] for cid in sorted(st.n) if st.n[cid] > 0}
    if empty == "keep":
        return [means.get(cid, list(old[cid])) for cid in range(len(old))]
    packed = [means[cid] for cid in sorted(means)]
    return packed + [list(old[cid]) for cid in range(len(packed), len(old))]


def kmeans(
    wide: DataFrame,
    centres: Centres,
    dim: int,
    metric: str = "l1",
    rounds: int = ROUNDS,
    empty: str = "keep",
    first_round: int = 1,
    on_round=None,
) -> KMeansResult:
    """Run ``rounds`` rounds for every set; ``on_round(t, stats, next_centres)`` sees each."""
    result = KMeansResult(centres={k: [list(c) for c in v] for k, v in centres.items()})
    for t in range(first_round, first_round + rounds):
        stats = run_round(wide, result.centres, metric, dim, t)
        nxt = {name: update(result.centres[name], stats[name], empty) for name in result.centres}
        result.rounds.extend(stats[name] for name in sorted(stats))
        if on_round is not None:
            on_round(t, stats, nxt)
        result.centres = nxt
    return result


def centres_frame(spark: SparkSession, centres: Mapping[str, Sequence[Sequence[float]]]) -> DataFrame:
    """``set_name, cid, j, x`` rows of driver-held centroids (k x d per set)."""
    rows = [
        (name, cid, j, float(x))
        for name in sorted(centres)
        for cid, c in enumerate(centres[name])
        for j, x in enumerate(c)
    ]
    return spark.createDataFrame(rows, "set_name string, cid int, j int, x double")


def curve_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    """``set_name, iter, cost`` per round."""
    rows = [(st.set_name, st.t, st.total_cost) for st in result.rounds]
    return spark.createDataFrame(rows, "set_name string, iter int, cost double")


def history_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    """``set_name, iter, cid, n, cost`` for clusters with members."""
    rows = [
        (st.set_name, st.t, cid, st.n[cid], st.cost[cid])
        for st in result.rounds
        for cid in sorted(st.n)
        if st.n[cid] > 0
    ]
    return spark.createDataFrame(rows, "set_name string, iter int, cid int, n bigint, cost double")
