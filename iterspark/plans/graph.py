"""Named queries over the link-graph table ``edge_lines``.

Each query is a function of ``(spark, base_dir)`` that reads the tables of
``base_dir`` and returns a DataFrame.  SQL constants (DuckDB dialect,
raw tables registered as views under their names) state the same results
independently; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.operators import graph as G
from iterspark.operators import pagerank as PR
from iterspark.plans.jobs import pagerank_job
from iterspark.session import scratch_path, stored
from iterspark.sources import edges as E
from iterspark.sources.tables import table

# Latest copy per (file, line_no), one trailing CR removed, parsed at TAB.
EDGE_PARTS_SQL = """
SELECT file, line_no, line, l, string_split(l, chr(9)) AS p
FROM (
  SELECT file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM (SELECT file, line_no, arg_max(line, loaded_at) AS line FROM edge_lines GROUP BY file, line_no)
)
WHERE l <> '' AND NOT starts_with(l, '#')
"""

EDGE_LIST_SQL = f"""
SELECT file, line_no, CAST(p[1] AS BIGINT) AS src, CAST(p[2] AS BIGINT) AS dst
FROM ({EDGE_PARTS_SQL})
WHERE len(p) >= 2
  AND regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[2], '[0-9]+') AND try_cast(p[2] AS BIGINT) IS NOT NULL
"""

EDGE_REJECTS_SQL = f"""
SELECT file, line_no,
       CASE WHEN len(p) < 2 THEN 'field_count' ELSE 'bad_number' END AS reason,
       line
FROM ({EDGE_PARTS_SQL})
WHERE NOT (len(p) >= 2
  AND regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[2], '[0-9]+') AND try_cast(p[2] AS BIGINT) IS NOT NULL)
"""


NODE_SET_SQL = f"""
SELECT src AS id FROM ({EDGE_LIST_SQL}) UNION SELECT dst FROM ({EDGE_LIST_SQL})
"""

OUT_DEGREE_SQL = f"SELECT src AS id, count(*) AS degree FROM ({EDGE_LIST_SQL}) GROUP BY src"

IN_DEGREE_SQL = f"SELECT dst AS id, count(*) AS degree FROM ({EDGE_LIST_SQL}) GROUP BY dst"

SOURCE_ONLY_NODES_SQL = f"""
SELECT DISTINCT src AS id FROM ({EDGE_LIST_SQL}) WHERE src NOT IN (SELECT dst FROM ({EDGE_LIST_SQL}))
"""

DEAD_END_NODES_SQL = f"""
SELECT DISTINCT dst AS id FROM ({EDGE_LIST_SQL}) WHERE dst NOT IN (SELECT src FROM ({EDGE_LIST_SQL}))
"""

OUT_ADJACENCY_SQL = f"""
SELECT src AS id, count(*) AS degree, list_sort(list(dst)) AS dsts FROM ({EDGE_LIST_SQL}) GROUP BY src
"""

IN_ADJACENCY_SQL = f"""
SELECT dst AS id, count(*) AS degree, list_sort(list(src)) AS srcs FROM ({EDGE_LIST_SQL}) GROUP BY dst
"""

ADJACENCY_EXPLODE_SQL = f"""
SELECT e.dst, e.src, d.degree AS out_degree
FROM ({EDGE_LIST_SQL}) e JOIN ({OUT_DEGREE_SQL}) d ON e.src = d.id
"""

REVERSE_ADJACENCY_SQL = f"SELECT src, dst FROM ({EDGE_LIST_SQL})"

EDGE_WEIGHTS_SQL = f"""
SELECT p.src, p.dst, p.n, p.n / d.degree AS w
FROM (SELECT src, dst, count(*) AS n FROM ({EDGE_LIST_SQL}) GROUP BY src, dst) p
JOIN ({OUT_DEGREE_SQL}) d ON p.src = d.id
"""

PARALLEL_EDGES_SQL = f"""
SELECT src, dst, count(*) AS n FROM ({EDGE_LIST_SQL}) GROUP BY src, dst HAVING count(*) >= 2
"""

GRAPH_SUMMARY_SQL = f"""
SELECT
  (SELECT count(*) FROM ({EDGE_LIST_SQL})) AS n_edges,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM ({EDGE_LIST_SQL}))) AS n_distinct_edges,
  (SELECT count(*) FROM ({NODE_SET_SQL})) AS n_nodes,
  (SELECT count(*) FROM ({SOURCE_ONLY_NODES_SQL})) AS n_source_only,
  (SELECT count(*) FROM ({DEAD_END_NODES_SQL})) AS n_dead_ends,
  (SELECT count(*) FROM ({EDGE_LIST_SQL}) WHERE src = dst) AS n_self_loops,
  (SELECT max(degree) FROM ({IN_DEGREE_SQL})) AS max_in_degree,
  (SELECT max(degree) FROM ({OUT_DEGREE_SQL})) AS max_out_degree
"""

IN_DEGREE_DISTRIBUTION_SQL = f"""
SELECT coalesce(d.degree, 0) AS degree, count(*) AS n_nodes
FROM ({NODE_SET_SQL}) v LEFT JOIN ({IN_DEGREE_SQL}) d ON v.id = d.id
GROUP BY 1
"""

TOP_IN_DEGREE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS pos, id, degree
FROM ({IN_DEGREE_SQL}) ORDER BY degree DESC, id LIMIT 10
"""

REPEATED_EDGE_LOADS_SQL = """
SELECT f.file, f.n_loads, c.max_copies, f.first_loaded_at, f.last_loaded_at
FROM (SELECT file, count(DISTINCT loaded_at) AS n_loads, min(loaded_at) AS first_loaded_at,
             max(loaded_at) AS last_loaded_at FROM edge_lines GROUP BY file) f
JOIN (SELECT file, max(n) AS max_copies
      FROM (SELECT file, line_no, count(*) AS n FROM edge_lines GROUP BY file, line_no)
      GROUP BY file HAVING max(n) > 1) c ON f.file = c.file
"""


def _pagerank_sql(rounds: int, teleport: bool, final: str) -> str:
    """Unrolled rounds of the rank update as a chain of CTEs (r0 .. r<rounds>)."""
    ctes = [
        f"e AS ({EDGE_LIST_SQL})",
        f"v AS ({NODE_SET_SQL})",
        "nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v)",
        "deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)",
        "ew AS (SELECT e.src, e.dst, 1.0::DOUBLE / deg.d AS w FROM e JOIN deg ON e.src = deg.src)",
        (
            "r0 AS (SELECT id, 1.0 / (SELECT n FROM nn) AS rank FROM v)"
            if teleport
            else "r0 AS (SELECT src AS id, 1.0 / (SELECT n FROM nn) AS rank FROM deg)"
        ),
    ]
    for t in range(1, rounds + 1):
        if teleport:
            ctes.append(
                f"c{t} AS (SELECT v.id, 0.8 * coalesce(m.s, 0.0) + 0.2 / (SELECT n FROM nn) AS c FROM v "
                f"LEFT JOIN (SELECT ew.dst AS id, sum(ew.w * r.rank) AS s FROM ew JOIN r{t - 1} r "
                f"ON ew.src = r.id GROUP BY ew.dst) m ON v.id = m.id)"
            )
        else:
            ctes.append(
                f"c{t} AS (SELECT ew.dst AS id, 0.8 * sum(ew.w * coalesce(r.rank, 0.0)) "
                f"+ 0.2 / (SELECT n FROM nn) AS c FROM ew LEFT JOIN r{t - 1} r ON ew.src = r.id GROUP BY ew.dst)"
            )
        ctes.append(f"s{t} AS (SELECT {t} AS iter, sum(c) AS s FROM c{t})")
        ctes.append(
            f"r{t} AS MATERIALIZED (SELECT id, c + (1 - (SELECT s FROM s{t})) / (SELECT n FROM nn) AS rank FROM c{t})"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + final.format(last=f"r{rounds}", rounds=rounds)


_ALL_RANKS = "SELECT v.id, coalesce({last}.rank, 0.0) AS rank FROM v LEFT JOIN {last} ON v.id = {last}.id"

PAGERANK_ALL_SQL = _pagerank_sql(20, False, _ALL_RANKS)

PAGERANK_TELEPORT_SQL = _pagerank_sql(20, True, _ALL_RANKS)

PAGERANK_TOP10_SQL = _pagerank_sql(
    20,
    False,
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS pos, id, rank "
    "FROM ({all}) ORDER BY rank DESC, id LIMIT 10".replace("{all}", _ALL_RANKS),
)

PAGERANK_STEP_SQL = _pagerank_sql(1, False, _ALL_RANKS)

PAGERANK_INIT_SQL = _pagerank_sql(0, False, "SELECT id, rank FROM r0")

PAGERANK_CONTRIBUTIONS_SQL = _pagerank_sql(1, False, "SELECT id, c FROM c1")

PAGERANK_LEAK_SQL = _pagerank_sql(1, False, "SELECT s, 1 - s AS leak FROM s1")

PAGERANK_LEAK_CURVE_SQL = _pagerank_sql(
    20,
    False,
    "SELECT CAST(iter AS INTEGER) AS iter, s, 1 - s AS leak FROM ("
    + " UNION ALL ".join(f"SELECT * FROM s{t}" for t in range(1, 21))
    + ")",
)


# Ranks over the rows that were loaded a week or more before the last load, and over all rows.
PAGERANK_WEEK_CHANGE_SQL = """
SELECT id, b.rank AS rank_before, a.rank AS rank_after
FROM ({before}) b FULL JOIN ({after}) a USING (id)
""".format(
    before=PAGERANK_ALL_SQL.replace(
        "FROM edge_lines",
        "FROM (SELECT * FROM edge_lines WHERE loaded_at <= (SELECT max(loaded_at) FROM edge_lines) - INTERVAL 168 HOUR)",
    ),
    after=PAGERANK_ALL_SQL,
)


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.edge_list(table(spark, base_dir, "edge_lines"))


def _edge_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _edges(spark, base_dir).select("src", "dst")


def edge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean edge per valid link line: ``file, line_no, src, dst``."""
    return _edges(spark, base_dir)


def edge_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link lines that are neither comments, blank, nor valid edges, with the reason."""
    return E.edge_rejects(table(spark, base_dir, "edge_lines"))


def repeated_edge_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link files delivered more than once: loads, copies, first and last load time."""
    return E.repeated_loads(table(spark, base_dir, "edge_lines"))


def node_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node id of the link graph."""
    return G.node_set(_edge_pairs(spark, base_dir))


def source_only_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes that link out but receive nothing."""
    return G.source_only_nodes(_edge_pairs(spark, base_dir))


def dead_end_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes that receive links but link nowhere."""
    return G.dead_end_nodes(_edge_pairs(spark, base_dir))


def out_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-degree per source, parallel edges counted."""
    return G.out_degree(_edge_pairs(spark, base_dir))


def in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-degree per destination, parallel edges counted."""
    return G.in_degree(_edge_pairs(spark, base_dir))


def out_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-adjacency list per source, destinations ascending."""
    return G.out_adjacency(_edge_pairs(spark, base_dir))


def in_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-adjacency list per destination, sources ascending."""
    return G.in_adjacency(_edge_pairs(spark, base_dir))


def adjacency_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each edge with its source's out-degree, as sent in one rank round."""
    return G.adjacency_explode(_edge_pairs(spark, base_dir))


def reverse_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges recovered by exploding the in-adjacency lists (built in bounded chunks)."""
    return G.reverse_adjacency(G.in_adjacency_chunks(_edge_pairs(spark, base_dir)))


def edge_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transition weight of each distinct edge."""
    return G.edge_weights(_edge_pairs(spark, base_dir))


def parallel_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node pairs linked by more than one line."""
    return G.parallel_edges(_edge_pairs(spark, base_dir))


def graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the link graph."""
    return G.graph_summary(_edge_pairs(spark, base_dir))


def in_degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of nodes per in-degree value, zero included."""
    return G.in_degree_distribution(_edge_pairs(spark, base_dir))


def top_in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nodes with most incoming links."""
    return G.top_in_degree(_edge_pairs(spark, base_dir), 10)


def approx_distinct_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated node count (HyperLogLog++, about 0.5% standard error)."""
    from iterspark.operators.sketches import approx_distinct_nodes as approx

    return approx(_edge_pairs(spark, base_dir))


def approx_in_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate in-degree quantiles 0.5, 0.9, 0.99, 0.999."""
    from iterspark.operators.sketches import degree_quantiles

    return degree_quantiles(G.in_degree(_edge_pairs(spark, base_dir)), [0.5, 0.9, 0.99, 0.999])


def _graph(spark: SparkSession, base_dir: str) -> PR.RankGraph:
    return PR.prepare_graph(_edge_pairs(spark, base_dir))


def pagerank_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starting ranks: 1/N for every source node."""
    return PR.initial_ranks(_graph(spark, base_dir))


def pagerank_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-round contributions per destination, before the leak share."""
    g = _graph(spark, base_dir)
    return PR.contributions(g, PR.initial_ranks(g))


def pagerank_leak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contribution sum s and leaked mass 1 - s of the first round."""
    g = _graph(spark, base_dir)
    c = PR.contributions(g, PR.initial_ranks(g))
    return c.agg(F.sum("c").alias("s")).select("s", (F.lit(1.0) - F.col("s")).alias("leak"))


def pagerank_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks of all nodes after exactly one round."""
    g = _graph(spark, base_dir)
    h = PR.run_rounds(g, rounds=1)
    return PR.all_ranks(g, h.last.ranks())


def pagerank_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole PageRank job (20 rounds, damping 0.8): ranks of all nodes.

    Runs with quarantine, per-round restart state and ``id<TAB>rank`` output
    in a fresh folder below the checkpoint folder.
    """
    lines = table(spark, base_dir, "edge_lines")
    return pagerank_job(lines, scratch_path(spark, "pagerank-all")).ranks


def pagerank_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole PageRank job delivering the ten best-ranked nodes, lower id first on equal rank."""
    lines = table(spark, base_dir, "edge_lines")
    return pagerank_job(lines, scratch_path(spark, "pagerank-top10"), top=10, write_all=False).top


def pagerank_teleport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Textbook variant: every node starts at 1/N and gets the teleport and leak shares."""
    g = _graph(spark, base_dir)
    h = PR.run_rounds(g, rounds=PR.ROUNDS, source_rank="teleport")
    return PR.all_ranks(g, h.last.ranks(), "teleport")


def pagerank_leak_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per round of the 20-round run: contribution sum s and leaked mass 1 - s."""
    g = _graph(spark, base_dir)
    h = PR.run_rounds(g, rounds=PR.ROUNDS)
    rows = [(r.t, r.s, 1.0 - r.s) for r in h.rounds]
    return spark.createDataFrame(rows, "iter int, s double, leak double")


def pagerank_until_converged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds until the largest rank change is below 1e-6 (at most 100)."""
    g = _graph(spark, base_dir)
    h = PR.run_rounds(g, rounds=100, epsilon=1e-6)
    return PR.all_ranks(g, h.last.ranks()).withColumn("rounds", F.lit(h.last.t).cast("int"))


def pagerank_week_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node's rank a week before the last load and now; null where it was no node.

    The link lines are parsed once; both graphs are cut from the same edge versions.
    """
    lines = table(spark, base_dir, "edge_lines")
    versions = stored(E.edge_versions(lines), "edge-versions")
    last = lines.agg(F.max("loaded_at").alias("last")).first()["last"]
    now = F.lit(last).cast("timestamp_ntz")
    before, after = (
        PR.pagerank(E.edges_at(versions, moment)).withColumnRenamed("rank", name)
        for name, moment in (("rank_before", now - F.expr("INTERVAL 168 HOURS")), ("rank_after", now))
    )
    return before.join(after, "id", "full")
