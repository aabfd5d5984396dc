"""Mix sources to target weights by entropy balancing.

Each source gets a share of all words by weight, at most ``MOST_COPIES`` times
what it has.  Within a source the document rates stay as close to 1 as possible
in relative entropy while their words add up to the target: the solution is an
exponential tilt, rate = exp(tilt * size), whose dual is solved by Newton steps
over (source, size) counts.  Rates are then rounded into whole copies so that a
source misses its target by less than one small document.  Built-in column
functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from iterspark.llm.common import numbered, read, staged, words

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Newton steps end once every source is this close to its target; rounding settles the rest.
TOLERANCE = 1e-3
MOST_STEPS = 60


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of the text (null: 0)."""
    return docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))


def targets(cells: DataFrame) -> DataFrame:
    """Per source of ``cells(source, size, n)``: ``source_no, source_size, target``.

    Targets share all words by weight.  A source stops at MOST_COPIES times its
    size and the excess goes to the others by weight until none is above: that
    is target = min(limit, level * weight), with the level read off the sources
    in order of limit / weight.
    """
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sources = (
        sources.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.get(weights, (F.col("source_no") - 1) % len(WEIGHTS)))
        .withColumn("limit", F.col("source_size") * float(MOST_COPIES))
    )
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    whole = Window.partitionBy()
    sources = sources.withColumns(
        {
            "full": F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"),
            "open": F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)),
            "all": F.sum("source_size").over(whole),
        }
    ).withColumn("level", (F.col("all") - F.col("full")) / F.col("open"))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit") * (1 + 1e-12), F.col("level"))
    return sources.withColumn("level", F.max(fits).over(whole)).select(
        "source", "source_no", "source_size",
        F.least("limit", F.col("level") * F.col("weight")).alias("target"),
    )


def tilts(cells: DataFrame, goals: DataFrame) -> DataFrame:
    """Per source the tilt at which its documents' rates meet the target: ``source_no, tilt, unit``.

    Newton steps on the dual, kept inside a bracket that each step narrows; a
    step that leaves it halves the bracket instead.  Only one number per round,
    the largest relative miss, reaches the driver.
    """
    known = goals.select("source_no", "source_size", "target")
    sizes = cells.where("size > 0").join(known, "source_no")
    start = sizes.groupBy("source_no").agg(
        F.first("target").alias("target"),
        F.first("source_size").alias("source_size"),
        # Sizes are measured in units of the word-weighted mean size.
        (F.sum(F.col("n") * F.col("size") * F.col("size").cast("double")) / F.first("source_size")).alias("unit"),
        F.min("size").alias("least"),
    )
    rate, widest = F.col("target") / F.col("source_size"), F.log(F.lit(float(MOST_COPIES)))
    state = start.select(
        "source_no", "target", "unit",
        F.least(F.lit(0.0), F.log(rate) * F.col("unit") / F.col("least")).alias("low"),
        F.greatest(F.lit(0.0), widest * F.col("unit") / F.col("least")).alias("high"),
        F.when(rate >= MOST_COPIES * (1 - 1e-9), widest * F.col("unit") / F.col("least")).otherwise(0.0).alias("tilt"),
    )
    state = staged(state, "mix-tilts")
    sizes = cells.where("size > 0").select("source_no", "size", "n")
    for _ in range(MOST_STEPS):
        power = F.col("tilt") * F.col("size") / F.col("unit")
        taken = F.col("n") * F.col("size") * F.exp(F.least(power, widest))
        sums = (
            sizes.join(state, "source_no")
            .groupBy("source_no")
            .agg(
                *[F.first(c).alias(c) for c in ("target", "unit", "low", "high", "tilt")],
                F.sum(taken).alias("taken"),
                F.sum(F.when(power < widest, taken * F.col("size") / F.col("unit")).otherwise(0.0)).alias("slope"),
            )
        )
        miss = F.col("taken") - F.col("target")
        step = F.col("tilt") - F.try_divide(miss, F.col("slope"))
        near = F.abs(miss) <= TOLERANCE * F.col("target")
        narrowed = sums.withColumns(
            {
                "miss": F.abs(miss) / F.col("target"),
                "low": F.when(miss < 0, F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(miss > 0, F.col("tilt")).otherwise(F.col("high")),
            }
        )
        state = staged(
            narrowed.select(
                "source_no", "target", "unit", "low", "high", "miss",
                F.when(near, F.col("tilt"))
                .when((step > F.col("low")) & (step < F.col("high")), step)
                .otherwise((F.col("low") + F.col("high")) / 2)
                .alias("tilt"),
            ),
            "mix-tilts",
        )
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.select("source_no", "tilt", "unit")


def copies_per_cell(cells: DataFrame, goals: DataFrame) -> DataFrame:
    """Round rates into whole copies: ``source_no, size, n, copies`` with ``copies`` for all n documents.

    Going through a source's sizes, copies follow the running sum of the rates;
    what the words then miss is added or taken at the smallest sizes.
    """
    widest = F.log(F.lit(float(MOST_COPIES)))
    rated = (
        cells.join(goals.select("source_no", "target"), "source_no")
        .join(tilts(cells, goals), "source_no", "left")
        .withColumn("due", F.col("n") * F.exp(F.least(widest, F.coalesce(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(0.0)))))
    )
    down = Window.partitionBy("source_no").orderBy(F.desc("size"))
    up = Window.partitionBy("source_no").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    running = F.sum("due").over(down.rowsBetween(Window.unboundedPreceding, 0))
    rounded = rated.withColumn("run", F.round(running)).withColumn(
        "copies",
        F.least(F.col("run") - F.coalesce(F.lag("run").over(down), F.lit(0.0)), F.col("n") * F.lit(float(MOST_COPIES))).cast("long"),
    )
    short = rounded.withColumn(
        "short", F.round(F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("source_no"))).cast("long")
    ).withColumn("room", F.when(F.col("short") > 0, F.col("n") * MOST_COPIES - F.col("copies")).otherwise(F.col("copies")))
    left = F.abs("short") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(up), F.lit(0))
    change = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least("room", F.expr("_left div greatest(size, 1)")))).otherwise(0)
    return short.withColumn("_left", F.greatest(left, F.lit(0))).select(
        "source_no", "size", "n", (F.col("copies") + F.signum("short").cast("long") * change).alias("copies")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """Per document ``row, size, source_size, target, copies, taken`` (``taken``: copies * size).

    ``docs`` has ``doc_id, source, text`` and ``row``, whatever the caller wants
    back.  Documents without words keep one copy.  Repeated rows are documents of
    their own.  The outcome depends only on the rows, so reruns agree.
    """
    rows = sized(docs).select("row", "doc_id", "source", "size")
    named = staged(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-cells")
    goals = staged(targets(named), "mix-targets")
    known = goals.select(F.col("source").alias("known_source"), "source_no")
    same_source = F.col("source").eqNullSafe(F.col("known_source"))
    cells = named.join(known, same_source).select("source_no", "size", "n")
    dealt = copies_per_cell(cells, goals).join(goals.drop("source"), "source_no")
    dealt = staged(dealt.withColumnRenamed("copies", "cell_copies"), "mix-copies")
    n_rows = dealt.agg(F.sum("n")).first()[0] or 0
    keyed = rows.join(known, same_source).select("row", "doc_id", "source_no", "size")
    copies = F.expr("cell_copies div n + if(position < cell_copies % n, 1, 0)")
    return (
        numbered(keyed, ["source_no", "size"], ["doc_id"], n_rows, dealt)
        .select("row", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read(spark, base_dir, "documents").select("doc_id", "source", "text")
    rows = mixed(docs.withColumn("row", F.col("doc_id")))
    return rows.select(F.col("row").alias("doc_id"), "size", "source_size", "target", "taken")


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; those it leaves out are gone."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    taken = mixed(docs.select("doc_id", "source", "text", row.alias("row")))
    return taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
