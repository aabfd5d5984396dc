"""Link-graph building blocks over an edge table ``(src, dst)`` (a bag).

Every operator is a DataFrame-to-DataFrame function on built-in joins and
aggregates.  Degree counts are hash aggregates with map-side combining, so a
hub that receives a large share of all edges costs one partial row per map
task, not one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterspark.operators.topk import top_k
from iterspark.session import stored
from iterspark.sources.tables import dealt

#: A node with more than this share of all rows is a hub; there are at most 1 / HUB_SHARE of them.
HUB_SHARE = 0.001


def hub_salts(sizes: DataFrame, size: str) -> DataFrame:
    """``id, n_salts``: hubs of ``sizes(id, <size>)`` and into how many parts their rows are dealt."""
    one = F.lit(0).alias("_one")
    total = sizes.agg((F.sum(size) * HUB_SHARE).alias("_limit")).select("_limit", one)
    return sizes.select("id", size, one).join(F.broadcast(total), "_one").where(F.col(size) > F.col("_limit")).select(
        "id", F.ceil(F.col(size) / F.col("_limit")).cast("int").alias("n_salts")
    )


def join_per_node(rows: DataFrame, facts: DataFrame, salts: DataFrame, spread_by: str, n_rows: int | None = None) -> DataFrame:
    """``rows(id, ...)`` joined to ``facts`` (one row per id) with no hub's rows in one task.

    Rows of a hub are dealt over ``salt`` values by the hash of ``spread_by``
    and its facts are repeated once per value.  ``salts`` is bounded (see
    ``hub_salts``), so it may be broadcast.  The result is partitioned by
    ``id, salt``.  With ``n_rows``, the number of ``rows``, the number of tasks follows
    it, so that none sorts more rows in a larger table.
    """
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted = rows.join(F.broadcast(salts), "id", "left").withColumn("salt", F.pmod(F.xxhash64(spread_by), n_salts).cast("int")).drop("n_salts")
    repeated = facts.join(F.broadcast(salts), "id", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1))).drop("n_salts")
    if n_rows is not None:
        salted, repeated = (dealt(side, n_rows, "id", "salt") for side in (salted, repeated))
    return salted.join(repeated, ["id", "salt"])


def node_set(edges: DataFrame) -> DataFrame:
    """Every id seen as src or dst: ``id``."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ids.distinct()


def out_degree(edges: DataFrame) -> DataFrame:
    """``id, degree`` per source; parallel edges and self-loops count each time."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``id, degree`` per destination; parallel edges and self-loops count each time."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def source_only_nodes(edges: DataFrame) -> DataFrame:
    """Ids that are a src and never a dst (an anti join)."""
    srcs = edges.select(F.col("src").alias("id")).distinct()
    dsts = edges.select(F.col("dst").alias("id")).distinct()
    return srcs.join(dsts, "id", "left_anti")


def dead_end_nodes(edges: DataFrame) -> DataFrame:
    """Ids that are a dst and never a src (an anti join)."""
    srcs = edges.select(F.col("src").alias("id")).distinct()
    dsts = edges.select(F.col("dst").alias("id")).distinct()
    return dsts.join(srcs, "id", "left_anti")


def node_roles(edges: DataFrame) -> DataFrame:
    """Per node of the graph: ``id, out_degree, in_degree`` (0 where absent).

    One aggregate over the edges seen from both ends; it gives the node set,
    both degrees, the source-only nodes and the dead ends in a single shuffle.
    """
    ends = edges.select(
        F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")
    ).unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("id").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")
    )


def _counted(edges: DataFrame) -> tuple[DataFrame, int]:
    """``src, dst`` stored, so that lines are parsed once, and how many edges there are."""
    edges = stored(edges.select("src", "dst"), "edge-pairs")
    return edges, edges.count()


def _adjacency_chunks(edges: DataFrame, node: str, other: str, out: str, max_len: int) -> DataFrame:
    """``id, chunk, degree, <out>``: each node's neighbours in sorted, bounded chunks.

    A node of degree d is split into ``ceil(d / max_len)`` chunks by a hash
    of the neighbour (equal neighbours stay together), so each list is built
    by its own task and holds about ``max_len`` elements; a node holding a
    large share of all edges becomes many bounded rows.  ``degree`` is the
    node's degree on every chunk row.
    """
    edges, n_edges = _counted(edges)
    deg = edges.groupBy(F.col(node).alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    n_chunks = F.ceil(F.col("degree") / F.lit(max_len)).cast("int")
    ends = edges.select(F.col(node).alias("id"), F.col(other).alias("nb"))
    salted = join_per_node(ends, deg, hub_salts(deg, "degree"), "nb", n_edges).select(
        "id", "degree", "nb", F.pmod(F.xxhash64("nb"), n_chunks).alias("chunk")
    )
    return dealt(salted, n_edges, "id", "chunk").groupBy("id", "chunk").agg(
        F.first("degree").alias("degree"), F.sort_array(F.collect_list("nb")).alias(out)
    )


def _merge_chunks(chunks: DataFrame, out: str) -> DataFrame:
    # Only the final merge of a node's sorted chunks meets in one task, which
    # a one-row-per-node output requires.
    return chunks.groupBy("id").agg(
        F.first("degree").alias("degree"), F.array_sort(F.flatten(F.collect_list(out))).alias(out)
    )


def out_adjacency_chunks(edges: DataFrame, max_len: int = 100_000) -> DataFrame:
    """``id, chunk, degree, dsts``: each source's destinations in sorted, bounded chunks."""
    return _adjacency_chunks(edges, "src", "dst", "dsts", max_len)


def out_adjacency(edges: DataFrame, max_len: int = 100_000) -> DataFrame:
    """``id, degree, dsts`` per source, destinations ascending, repeats kept."""
    return _merge_chunks(out_adjacency_chunks(edges, max_len), "dsts")


def in_adjacency_chunks(edges: DataFrame, max_len: int = 100_000) -> DataFrame:
    """``id, chunk, degree, srcs``: each destination's sources in sorted, bounded chunks."""
    return _adjacency_chunks(edges, "dst", "src", "srcs", max_len)


def in_adjacency(edges: DataFrame, max_len: int = 100_000) -> DataFrame:
    """``id, degree, srcs`` per destination, sources ascending, repeats kept."""
    return _merge_chunks(in_adjacency_chunks(edges, max_len), "srcs")


def reverse_adjacency(in_adj: DataFrame) -> DataFrame:
    """Edges recovered from in-adjacency rows (whole lists or chunks): ``src, dst`` (a bag)."""
    return in_adj.select(F.explode("srcs").alias("src"), F.col("id").alias("dst"))


def adjacency_explode(edges: DataFrame) -> DataFrame:
    """Out-edge messages ``dst, src, out_degree``: each edge with its source's degree."""
    edges, n_edges = _counted(edges)
    deg = out_degree(edges)
    messages = join_per_node(edges.select(F.col("src").alias("id"), "dst"), deg, hub_salts(deg, "degree"), "dst", n_edges)
    return messages.select("dst", F.col("id").alias("src"), F.col("degree").alias("out_degree"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Per distinct pair: ``src, dst, n`` parallel edges and ``w = n / out-degree(src)``.

    Pairs are first combined (map-side partial counts), then joined with the
    out-degree derived from the pair table itself, so the edge bag is read once.
    """
    pairs = edges.groupBy(F.col("src").alias("id"), "dst").agg(F.count(F.lit(1)).alias("n"))
    deg = pairs.groupBy("id").agg(F.sum("n").alias("d"))
    weighted = join_per_node(pairs, deg, hub_salts(deg, "d"), "dst")
    return weighted.select(F.col("id").alias("src"), "dst", "n", (F.col("n") / F.col("d")).alias("w"))


def parallel_edges(edges: DataFrame) -> DataFrame:
    """Pairs on two or more lines: ``src, dst, n``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def graph_summary(edges: DataFrame) -> DataFrame:
    """One-row profile: edges, distinct edges, nodes, source-only, dead ends, loops, max degrees."""
    roles = node_roles(edges)
    node_stats = roles.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.sum(F.when(F.col("in_degree") == 0, 1).otherwise(0)).cast("bigint").alias("n_source_only"),
        F.sum(F.when(F.col("out_degree") == 0, 1).otherwise(0)).cast("bigint").alias("n_dead_ends"),
        F.max("in_degree").alias("max_in_degree"),
        F.max("out_degree").alias("max_out_degree"),
    )
    pair_stats = (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_edges"),
            F.count(F.lit(1)).alias("n_distinct_edges"),
            F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("n_self_loops"),
        )
    )
    # Both sides are one-row aggregates, put side by side.
    one = F.lit(0).alias("_one")
    return pair_stats.select("*", one).join(F.broadcast(node_stats.select("*", one)), "_one").select(
        "n_edges",
        "n_distinct_edges",
        "n_nodes",
        F.coalesce("n_source_only", F.lit(0)).cast("bigint").alias("n_source_only"),
        F.coalesce("n_dead_ends", F.lit(0)).cast("bigint").alias("n_dead_ends"),
        "n_self_loops",
        "max_in_degree",
        "max_out_degree",
    )


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """``degree, n_nodes``: how many nodes have each in-degree, 0 included."""
    return node_roles(edges).groupBy(F.col("in_degree").alias("degree")).agg(
        F.count(F.lit(1)).alias("n_nodes")
    )


def top_in_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """``pos, id, degree``: the k destinations with most in-edges, lower id on ties."""
    return top_k(in_degree(edges), k, [F.desc("degree"), F.asc("id")]).select("pos", "id", "degree")
