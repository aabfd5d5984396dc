"""Named k-means queries over ``point_lines`` and ``centroid_lines``.

Functions of ``(spark, base_dir)`` returning DataFrames; SQL constants
(DuckDB dialect, unrolled rounds) state the same results for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from iterspark.functions.vectors import array_distance
from iterspark.operators import kmeans as KM
from iterspark.plans.jobs import dense_vectors_job, final_centroid_lines, kmeans_job
from iterspark.session import scratch_path
from iterspark.sources import points as P
from iterspark.sources.tables import table

# Point lines: split at single blanks, trailing empty fields dropped.
POINT_FIELDS_SQL = """
SELECT file, line_no, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
FROM point_lines
"""

_NUMBER = "'[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'"

POINT_CLASSIFIED_SQL = f"""
SELECT file, line_no, line, f,
  CASE
    WHEN len(f) <> 58 THEN 'width'
    WHEN len(list_filter(f, lambda x: NOT regexp_full_match(x, {_NUMBER}))) = 0 THEN 'valid'
    ELSE 'bad_number'
  END AS kind
FROM ({POINT_FIELDS_SQL})
"""

DENSE_VECTORS_SQL = f"""
SELECT file, line_no, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS v,
       list_reduce(list_transform(f, lambda x: CAST(x AS DOUBLE)), lambda a, b: a + b) AS v_sum
FROM ({POINT_CLASSIFIED_SQL}) WHERE kind = 'valid'
"""

POINT_REJECTS_SQL = f"""
SELECT file, line_no, kind AS reason, line FROM ({POINT_CLASSIFIED_SQL}) WHERE kind <> 'valid'
"""

INITIAL_CENTROIDS_SQL = """
SELECT set_name, CAST(line_no AS INTEGER) AS cid, CAST(j - 1 AS INTEGER) AS j, CAST(f[j] AS DOUBLE) AS x
FROM (
  SELECT set_name, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM centroid_lines
), range(1, 59) AS t(j)
"""

_DIST = {
    "l1": "list_reduce(list_transform(range(1, 59), lambda j: abs(p.v[j] - c.c[j])), lambda a, b: a + b)",
    "l2": "sqrt(list_reduce(list_transform(range(1, 59), lambda j: (p.v[j] - c.c[j]) * (p.v[j] - c.c[j])), lambda a, b: a + b))",
}


def _kmeans_sql(metric: str, rounds: int, final: str) -> str:
    """Unrolled k-means rounds: c0 initial centroids, a<t> assignment, k<t> cost, c<t> update."""
    ctes = [
        f"pts AS ({DENSE_VECTORS_SQL})",
        "c0 AS (SELECT set_name, CAST(line_no AS INTEGER) AS cid, "
        "list_transform(string_split(regexp_replace(line, ' +$', ''), ' '), lambda x: CAST(x AS DOUBLE)) AS c "
        "FROM centroid_lines)",
        f"d0 AS (SELECT c.set_name, p.file, p.line_no, c.cid, {_DIST[metric]} AS dist FROM pts p, c0 c)",
    ]
    for t in range(1, rounds + 1):
        ctes.append(
            f"a{t} AS MATERIALIZED (SELECT set_name, file, line_no, first(cid ORDER BY dist, cid) AS cid, "
            f"min(dist) AS dist FROM (SELECT c.set_name, p.file, p.line_no, c.cid, {_DIST[metric]} AS dist "
            f"FROM pts p, c{t - 1} c) GROUP BY set_name, file, line_no)"
        )
        ctes.append(
            f"k{t} AS (SELECT set_name, CAST({t} AS INTEGER) AS iter, cid, count(*) AS n, sum(dist) AS cost "
            f"FROM a{t} GROUP BY set_name, cid)"
        )
        ctes.append(
            f"c{t} AS MATERIALIZED (SELECT o.set_name, o.cid, coalesce(m.c, o.c) AS c FROM c{t - 1} o LEFT JOIN ("
            f"SELECT set_name, cid, list(x ORDER BY j) AS c FROM (SELECT a.set_name, a.cid, r.j, avg(p.v[r.j]) AS x "
            f"FROM a{t} a JOIN pts p ON a.file = p.file AND a.line_no = p.line_no, range(1, 59) AS r(j) "
            f"GROUP BY a.set_name, a.cid, r.j) GROUP BY set_name, cid) m "
            f"ON o.set_name = m.set_name AND o.cid = m.cid)"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + final.format(last=rounds)


_CURVE = " UNION ALL ".join(
    "SELECT set_name, iter, sum(cost) AS cost FROM k{t} GROUP BY set_name, iter".replace("{t}", str(t))
    for t in range(1, 21)
)

KMEANS_L1_SQL = _kmeans_sql("l1", 20, _CURVE)

# One run of 40 rounds; a run that goes on from written centroids must give its second half.
KMEANS_CONTINUE_L1_SQL = _kmeans_sql(
    "l1",
    40,
    " UNION ALL ".join(f"SELECT set_name, iter, sum(cost) AS cost FROM k{t} GROUP BY set_name, iter" for t in range(21, 41)),
)

# A set of its own for the first 1, 2, ... 10 centroids of each set.
KMEANS_CHOOSE_K_SQL = _kmeans_sql(
    "l1",
    20,
    "SELECT split_part(set_name, '/', 1) AS set_name, CAST(split_part(set_name, '/', 2) AS INTEGER) AS k, sum(cost) AS cost "
    "FROM k{last} GROUP BY ALL",
).replace(
    "FROM centroid_lines",
    "FROM (SELECT set_name || '/' || k AS set_name, line_no, line FROM centroid_lines, range(1, 11) AS r(k) WHERE line_no < k)",
)

KMEANS_L2_SQL = _kmeans_sql("l2", 20, _CURVE)

KMEANS_COST_REDUCTION_SQL = _kmeans_sql(
    "l1",
    20,
    "SELECT set_name, iter, 100 * (first_value(cost) OVER (PARTITION BY set_name ORDER BY iter) - cost) "
    "/ first_value(cost) OVER (PARTITION BY set_name ORDER BY iter) AS reduction_pct FROM (" + _CURVE + ")",
)

KMEANS_CLUSTER_HISTORY_L1_SQL = _kmeans_sql(
    "l1", 20, " UNION ALL ".join(f"SELECT set_name, iter, cid, n, cost FROM k{t}" for t in range(1, 21))
)

_CENTROID_ROWS = (
    "SELECT set_name, cid, CAST(r.j - 1 AS INTEGER) AS j, c[r.j] AS x FROM c{last}, range(1, 59) AS r(j)"
)

KMEANS_CENTROIDS_L1_SQL = _kmeans_sql("l1", 20, _CENTROID_ROWS)

KMEANS_CENTROIDS_L2_SQL = _kmeans_sql("l2", 20, _CENTROID_ROWS)

KMEANS_UPDATE_L1_SQL = _kmeans_sql("l1", 1, _CENTROID_ROWS)

KMEANS_ASSIGN_L1_SQL = _kmeans_sql("l1", 1, "SELECT set_name, file, line_no, cid, dist FROM a1")

KMEANS_ASSIGN_L2_SQL = _kmeans_sql("l2", 1, "SELECT set_name, file, line_no, cid, dist FROM a1")

KMEANS_DISTANCES_L1_SQL = _kmeans_sql("l1", 0, "SELECT set_name, file, line_no, cid, dist FROM d0")

KMEANS_CLUSTER_COSTS_SQL = _kmeans_sql("l1", 1, "SELECT set_name, cid, cost FROM k1")

KMEANS_CLUSTER_SIZES_SQL = _kmeans_sql(
    "l1",
    1,
    "SELECT c0.set_name, c0.cid, coalesce(k1.n, 0) AS n FROM c0 LEFT JOIN k1 "
    "ON c0.set_name = k1.set_name AND c0.cid = k1.cid",
)

KMEANS_FINAL_ASSIGNMENT_L1_SQL = _kmeans_sql(
    "l1",
    20,
    "SELECT set_name, file, line_no, first(cid ORDER BY dist, cid) AS cid, min(dist) AS dist FROM ("
    "SELECT c.set_name, p.file, p.line_no, c.cid, " + _DIST["l1"] + " AS dist FROM pts p, c{last} c) "
    "GROUP BY set_name, file, line_no",
)

VECTOR_L1_DISTANCE_SQL = _kmeans_sql(
    "l1", 0, "SELECT file, line_no, dist FROM d0 WHERE set_name = 'c1' AND cid = 0"
)

VECTOR_L2_DISTANCE_SQL = _kmeans_sql(
    "l2", 0, "SELECT file, line_no, dist FROM d0 WHERE set_name = 'c1' AND cid = 0"
)


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.dense_vectors(table(spark, base_dir, "point_lines"))


def _wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return KM.wide_points(_points(spark, base_dir), P.DIM).cache()


def _centres(spark: SparkSession, base_dir: str) -> KM.Centres:
    return KM.collect_centres(P.centroid_vectors(table(spark, base_dir, "centroid_lines", spread=False)))


def _run(spark: SparkSession, base_dir: str, metric: str, rounds: int = KM.ROUNDS, empty: str = "keep"):
    return KM.kmeans(_wide(spark, base_dir), _centres(spark, base_dir), P.DIM, metric, rounds, empty)


def dense_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid 58-wide point vectors with their sum; rejected lines go to quarantine.

    Writes both tables in a fresh folder below the checkpoint folder.
    """
    out = scratch_path(spark, "dense-vectors")
    return dense_vectors_job(table(spark, base_dir, "point_lines"), out)


def point_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point lines that are not valid 58-wide vectors, with the reason."""
    return P.point_rejects(table(spark, base_dir, "point_lines"))


def initial_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The initial centroid files, one value per set, cluster and dimension."""
    return P.initial_centroids(table(spark, base_dir, "centroid_lines", spread=False))


def _distance_to_first(spark: SparkSession, base_dir: str, metric: str) -> DataFrame:
    centre = F.array(*[F.lit(x) for x in _centres(spark, base_dir)["c1"][0]])
    return _points(spark, base_dir).select("file", "line_no", array_distance(F.col("v"), centre, metric).alias("dist"))


def vector_l1_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manhattan distance of every point to centroid 0 of set c1."""
    return _distance_to_first(spark, base_dir, "l1")


def vector_l2_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Euclidean distance of every point to centroid 0 of set c1."""
    return _distance_to_first(spark, base_dir, "l2")


def kmeans_distances_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manhattan distance of every point to every initial centroid of every set."""
    return KM.distances(_wide(spark, base_dir), _centres(spark, base_dir), "l1", P.DIM)


def kmeans_assign_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-round nearest initial centroid under Manhattan distance."""
    return KM.assign(_wide(spark, base_dir), _centres(spark, base_dir), "l1", P.DIM)


def kmeans_assign_l2(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-round nearest initial centroid under Euclidean distance."""
    return KM.assign(_wide(spark, base_dir), _centres(spark, base_dir), "l2", P.DIM)


def kmeans_cluster_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """First Manhattan round: summed member distance of each non-empty cluster."""
    assigned = kmeans_assign_l1(spark, base_dir)
    return assigned.groupBy("set_name", "cid").agg(F.sum("dist").alias("cost"))


def kmeans_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First Manhattan round: members of every cluster, 0 for an empty one."""
    centres = _centres(spark, base_dir)
    ids = spark.createDataFrame(
        [(name, cid) for name in sorted(centres) for cid in range(len(centres[name]))], "set_name string, cid int"
    )
    sizes = kmeans_assign_l1(spark, base_dir).groupBy("set_name", "cid").agg(F.count(F.lit(1)).alias("n"))
    return ids.join(sizes, ["set_name", "cid"], "left").select(
        "set_name", "cid", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def kmeans_update_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids after the first Manhattan update."""
    return KM.centres_frame(spark, _run(spark, base_dir, "l1", rounds=1).centres)


def _job(spark: SparkSession, base_dir: str, metric: str) -> DataFrame:
    out = scratch_path(spark, f"kmeans-{metric}")
    result = kmeans_job(table(spark, base_dir, "point_lines"), table(spark, base_dir, "centroid_lines", spread=False), out, metric)
    return result.curve.select("set_name", "iter", "cost")


def kmeans_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole Manhattan k-means job, 20 rounds per initial set: the cost curve.

    Runs with quarantine, per-round centroids and cluster costs, restart state
    and ``iter,cost`` output in a fresh folder below the checkpoint folder.
    """
    return _job(spark, base_dir, "l1")


def kmeans_l2(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole Euclidean k-means job: the cost curve (unsquared distances)."""
    return _job(spark, base_dir, "l2")


def kmeans_continue_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds 21 to 40 of the Manhattan k-means, run from the centroid lines that the first 20 rounds wrote."""
    points = table(spark, base_dir, "point_lines")
    first = scratch_path(spark, "kmeans-first")
    done = kmeans_job(points, table(spark, base_dir, "centroid_lines", spread=False), first, "l1")
    lines = final_centroid_lines(spark, first, done.set_names)
    more = kmeans_job(points, lines, scratch_path(spark, "kmeans-more"), "l1", after=KM.ROUNDS)
    return more.curve.select("set_name", "iter", "cost")


def kmeans_choose_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of round 20 of the Manhattan k-means from the first 1, 2, ... centroids of each set.

    All runs share each pass over the points.
    """
    centres = _centres(spark, base_dir)
    runs = {f"{name}/{k}": cs[:k] for name, cs in centres.items() for k in range(1, len(cs) + 1)}
    last = KM.kmeans(_wide(spark, base_dir), runs, P.DIM, "l1").rounds[-len(runs) :]
    rows = [(*st.set_name.rsplit("/", 1), st.total_cost) for st in last]
    return spark.createDataFrame([(name, int(k), cost) for name, k, cost in rows], "set_name string, k int, cost double")


def kmeans_cluster_history_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Manhattan round: size and cost of every non-empty cluster."""
    return KM.history_frame(spark, _run(spark, base_dir, "l1"))


def kmeans_centroids_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids after 20 Manhattan updates."""
    return KM.centres_frame(spark, _run(spark, base_dir, "l1").centres)


def kmeans_centroids_l2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids after 20 Euclidean updates."""
    return KM.centres_frame(spark, _run(spark, base_dir, "l2").centres)


def kmeans_final_assignment_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point assigned to the final Manhattan centroids."""
    result = _run(spark, base_dir, "l1")
    return KM.assign(_wide(spark, base_dir), result.centres, "l1", P.DIM)


def kmeans_cost_reduction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Manhattan round: percent cost reduction against round 1."""
    curve = KM.curve_frame(spark, _run(spark, base_dir, "l1"))
    first = curve.where(F.col("iter") == 1).select("set_name", F.col("cost").alias("c1"))
    return curve.join(first, "set_name").select(
        "set_name", "iter", (F.lit(100.0) * (F.col("c1") - F.col("cost")) / F.col("c1")).alias("reduction_pct")
    )


def kmeans_compact_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manhattan cost curve with empty clusters compacted (later ids move down)."""
    return KM.curve_frame(spark, _run(spark, base_dir, "l1", empty="compact"))


def kmeans_restart_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point: final clusters from c1 and c2, and whether they agree.

    Cluster ids of two runs are unrelated, so each c1 cluster is matched to
    the c2 cluster that holds most of its points (lower id on a tie); a point
    is stable when its c2 cluster is the match of its c1 cluster.
    """
    from iterspark.operators.stability import co_assignment

    result = _run(spark, base_dir, "l1")
    final = KM.assign(_wide(spark, base_dir), result.centres, "l1", P.DIM)
    return co_assignment(final, "c1", "c2")


def curve_shape(curve: DataFrame) -> DataFrame:
    """Per set whether the cost of ``curve(set_name, iter, cost)`` falls every round, and where it rises.

    A change of at most 1e-9 of the cost before it is rounding and counts as neither.
    """
    before = F.lag("cost").over(Window.partitionBy("set_name").orderBy("iter"))
    steps = curve.withColumn("before", before).where("before is not null")
    change, least = F.col("cost") - F.col("before"), 1e-9 * F.col("before")
    return steps.groupBy("set_name").agg(
        F.min(change < -least).alias("always_falls"),
        F.sort_array(F.collect_list(F.when(change > least, F.col("iter").cast("int")))).alias("rising_rounds"),
    )


def kmeans_curve_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape of the cost curves of both whole k-means jobs."""
    shape = lambda curve, metric: curve_shape(curve).select("set_name", F.lit(metric).alias("metric"), "always_falls", "rising_rounds")
    return shape(kmeans_l1(spark, base_dir), "l1").union(shape(kmeans_l2(spark, base_dir), "l2"))
