"""Link-list lines: de-duplicate deliveries, parse, validate, quarantine.

Input rows are ``(file, line_no, line, loaded_at)``: the lines of TAB-separated
edge files as loaded.  A file may be delivered again later (same line numbers,
later ``loaded_at``) or twice at the same time (exact copies).  Per
``(file, line_no)`` the copy with the latest ``loaded_at`` is the one that
counts.

Each line is classified on the map side, before any shuffle, into a small
integer kind plus the two ids, so that the de-duplicating aggregate shuffles
fixed-width columns only and runs as a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from iterspark.functions.parsing import UNSIGNED_DIGITS, is_unsigned_long, split_keep_empty, strip_one_cr
from iterspark.sources.tables import dealt

# Line kinds.
EDGE = 0
SKIPPED = 1  # empty after CR removal, or a '#' comment
FIELD_COUNT = 2  # fewer than two TAB-separated fields
BAD_NUMBER = 3  # field 0 or 1 not plain ASCII digits within 64 bits

REJECT_REASONS = {FIELD_COUNT: "field_count", BAD_NUMBER: "bad_number"}


def classify_line(line: Column) -> tuple[Column, Column, Column]:
    """``(kind, src, dst)`` of one raw line as column expressions; ids are null unless EDGE.

    Convenient inside other expressions; ``classify_rows`` computes the same
    with every intermediate value evaluated once per row.
    """
    text = strip_one_cr(line)
    parts = split_keep_empty(text, "\t")
    f0, f1 = parts.getItem(0), parts.getItem(1)
    ok = is_unsigned_long(f0) & is_unsigned_long(f1)
    kind = (
        F.when((text == "") | text.startswith("#"), F.lit(SKIPPED))
        .when(F.size(parts) < 2, F.lit(FIELD_COUNT))
        .when(ok, F.lit(EDGE))
        .otherwise(F.lit(BAD_NUMBER))
    )
    is_edge = kind == F.lit(EDGE)
    src = F.when(is_edge, f0.try_cast("bigint"))
    dst = F.when(is_edge, f1.try_cast("bigint"))
    return kind, src, dst


def classify_rows(lines: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``kind, src, dst`` for every raw row.

    Written as stacked projections: the line without its CR, its fields and
    their numeric values are each computed once, and the optimizer keeps the
    stages apart because their outputs are used several times.
    """
    text = lines.select(*keep, strip_one_cr(F.col("line")).alias("_t"))
    parts = text.select(*keep, "_t", split_keep_empty(F.col("_t"), "\t").alias("_p"))
    fields = parts.select(
        *keep,
        "_t",
        F.size("_p").alias("_n"),
        F.get(F.col("_p"), 0).alias("_f0"),
        F.get(F.col("_p"), 1).alias("_f1"),
    )
    digits = fields.select(
        *keep,
        "_t",
        "_n",
        F.when(F.col("_f0").rlike(UNSIGNED_DIGITS), F.col("_f0").try_cast("bigint")).alias("_i0"),
        F.when(F.col("_f1").rlike(UNSIGNED_DIGITS), F.col("_f1").try_cast("bigint")).alias("_i1"),
    )
    kind = (
        F.when((F.col("_t") == "") | F.col("_t").startswith("#"), F.lit(SKIPPED))
        .when(F.col("_n") < 2, F.lit(FIELD_COUNT))
        .when(F.col("_i0").isNotNull() & F.col("_i1").isNotNull(), F.lit(EDGE))
        .otherwise(F.lit(BAD_NUMBER))
    )
    kinds = digits.select(*keep, kind.alias("kind"), "_i0", "_i1")
    is_edge = F.col("kind") == F.lit(EDGE)
    return kinds.select(
        *keep, "kind", F.when(is_edge, F.col("_i0")).alias("src"), F.when(is_edge, F.col("_i1")).alias("dst")
    )


def classify(lines: DataFrame) -> DataFrame:
    """Every raw row with its kind and ids (no de-duplication)."""
    return classify_rows(lines, ["file", "line_no", "loaded_at"])


def latest_copies(lines: DataFrame) -> DataFrame:
    """One row per ``(file, line_no)``: the latest copy's kind and ids.

    Also gives the first and last ``loaded_at`` of the line.  Copies loaded at
    the same time are identical, so the three ``max_by`` values always come
    from one copy.  Fixed-width values keep the aggregate a hash aggregate.
    Few lines have copies, so rows are dealt by line before they are combined:
    a task that reads millions of lines need not hold them all.
    """
    ts = F.col("loaded_at")
    return (
        dealt(classify(lines), lines.count(), "file", "line_no")
        .groupBy("file", "line_no")
        .agg(
            F.max_by("kind", ts).alias("kind"),
            F.max_by("src", ts).alias("src"),
            F.max_by("dst", ts).alias("dst"),
            F.min(ts).alias("first_loaded_at"),
            F.max(ts).alias("last_loaded_at"),
        )
    )


def edge_versions(lines: DataFrame) -> DataFrame:
    """Every valid edge with the time in which it counted: ``src, dst, since, until``.

    A line counts from when it was loaded until the same line of its file is loaded
    again (``until`` is null where that never happened), so one parse gives the edge
    list of any moment; see ``edges_at``.
    """
    following = F.lead("loaded_at").over(Window.partitionBy("file", "line_no").orderBy("loaded_at"))
    loads = classify(lines).withColumn("until", following)
    # Of copies loaded at the same time the last one counts, the others end when they begin.
    counted = (F.col("kind") == F.lit(EDGE)) & (F.col("until").isNull() | (F.col("until") > F.col("loaded_at")))
    return loads.where(counted).select("src", "dst", F.col("loaded_at").alias("since"), "until")


def edges_at(versions: DataFrame, moment: Column) -> DataFrame:
    """``src, dst`` of the edge list as it stood at ``moment``, loads at that time included."""
    return versions.where((F.col("since") <= moment) & (F.col("until").isNull() | (F.col("until") > moment))).select("src", "dst")


def edge_list(lines: DataFrame) -> DataFrame:
    """Clean edges, one per valid line: ``file, line_no, src, dst``.

    Parallel edges and self-loops are kept; re-delivered files count once.
    """
    return (
        latest_copies(lines)
        .where(F.col("kind") == F.lit(EDGE))
        .select("file", "line_no", "src", "dst")
    )


def edge_rejects(lines: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Quarantined lines: ``file, line_no, reason, line`` (line as stored).

    Only rejected rows travel with their text: the latest-copy table is
    filtered to rejects and joined with the raw rows that parse as rejects.
    """
    latest = latest if latest is not None else latest_copies(lines)
    bad = latest.where(F.col("kind").isin(FIELD_COUNT, BAD_NUMBER)).select(
        "file", "line_no", F.col("last_loaded_at").alias("loaded_at"), "kind"
    )
    raw_bad = (
        classify_rows(lines, ["file", "line_no", "loaded_at", "line"])
        .where(F.col("kind").isin(FIELD_COUNT, BAD_NUMBER))
        .select("file", "line_no", "loaded_at", "line")
    )
    reason = F.when(F.col("kind") == F.lit(FIELD_COUNT), F.lit("field_count")).otherwise(F.lit("bad_number"))
    return (
        bad.join(raw_bad, ["file", "line_no", "loaded_at"])
        .select("file", "line_no", reason.alias("reason"), "line")
        .dropDuplicates(["file", "line_no"])
    )


def repeated_loads(lines: DataFrame) -> DataFrame:
    """Files in which some line number occurs on more than one row.

    ``n_loads`` distinct load times, ``max_copies`` greatest number of rows
    sharing one line number, first and last load time of the file.
    """
    per_line = lines.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_file = lines.groupBy("file").agg(
        F.countDistinct("loaded_at").alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    copies = per_line.groupBy("file").agg(F.max("copies").alias("max_copies")).where("max_copies > 1")
    return copies.join(per_file, "file").select(
        "file", "n_loads", "max_copies", "first_loaded_at", "last_loaded_at"
    )
