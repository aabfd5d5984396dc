"""Structured Streaming counts: word counts and node in-degrees kept current.

Both jobs read their raw line table as a file stream and finish with
``Trigger.AvailableNow`` (everything present is consumed, in micro-batches
bounded by ``max_files_per_trigger``), so the same code serves a scheduled
catch-up run and a continuous one.  Progress and operator state live in the
query's checkpoint folder; each micro-batch writes its output to its own
batch folder through ``foreachBatch`` (overwrite by batch id), so a batch
replayed after a failure replaces its earlier attempt and nothing is counted
twice.

* Word count: a streaming aggregation in update mode.  The running count of
  every word lives in the state store; a micro-batch emits only the words it
  changed, with their new totals.  The table is the latest total per word.
* In-degree: a streaming aggregation keeps the latest copy of every
  ``(file, line_no)``, so a re-delivered file is not counted again.  Each
  micro-batch writes the lines it changed; the table counts valid lines per
  destination, and invalid ones are the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterspark.functions.text import tokens
from iterspark.sources import edges as E
from iterspark.streaming.batches import read_batches, write_batch


@dataclass
class StreamJob:
    """Where a streaming job keeps its checkpoint and outputs."""

    spark: SparkSession
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"


def _file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A stream over the Parquet file or folder of Parquet files at ``path``.

    New files that appear in a folder are picked up by later runs; files
    already consumed are remembered in the checkpoint and never read again.
    """
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Spark streams a single file only where a pattern names it; this one matches just ``path``.
    path = path.rstrip("/")
    return stream.parquet(f"{path[:-1]}[{path[-1]}]")


def _run_available(df: DataFrame, job: StreamJob, sink, output_mode: str) -> None:
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", job.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")


# -- word count -------------------------------------------------------------------


def run_word_count_stream(
    spark: SparkSession,
    path: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> StreamJob:
    """Consume every text line file now at ``path``; resume from ``root``."""
    job = StreamJob(spark, root)
    words = _file_stream(spark, path, max_files_per_trigger).select(
        F.explode(tokens(F.col("line"))).alias("word")
    )
    running = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, job.root, "updates", batch_id)

    _run_available(running, job, sink, "update")
    return job


def word_count_table(job: StreamJob) -> DataFrame:
    """``word, cnt``: the latest running total of every word."""
    updates = read_batches(job.spark, job.root, "updates", "word string, cnt bigint")
    return updates.groupBy("word").agg(F.max_by("cnt", "batch").alias("cnt"))


# -- in-degree ----------------------------------------------------------------------


def run_in_degree_stream(
    spark: SparkSession,
    path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    redelivery_window: str | None = None,
) -> StreamJob:
    """Consume every link line file now at ``path``; resume from ``root``.

    The latest copy of a line by load time counts, in whatever order files
    arrive; its ids are kept in the state store per ``(file, line_no)``.  With
    ``redelivery_window``, such as ``"30 days"``, the state keeps a line only
    that long past the newest load time seen and its first copy counts
    (``dropDuplicatesWithinWatermark``): for sources that deliver files again
    unchanged and within a bounded time.
    """
    job = StreamJob(spark, root)
    raw = _file_stream(spark, path, max_files_per_trigger)
    if redelivery_window:
        # Watermarks need a zoned timestamp; the load time is a wall-clock value.
        raw = (
            raw.withColumn("_event_time", F.col("loaded_at").cast("timestamp"))
            .withWatermark("_event_time", redelivery_window)
            .dropDuplicatesWithinWatermark(["file", "line_no"])
            .drop("_event_time")
        )
    rejected = F.col("kind").isin(E.FIELD_COUNT, E.BAD_NUMBER)
    lines = E.classify_rows(raw, ["file", "line_no", "loaded_at", "line"]).select(
        "file", "line_no", F.struct("loaded_at", "kind", "dst", F.when(rejected, F.col("line")).alias("line")).alias("copy")
    )
    if not redelivery_window:
        lines = lines.groupBy("file", "line_no").agg(F.max("copy").alias("copy"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("file", "line_no", "copy.*"), job.root, "lines", batch_id)

    _run_available(lines, job, sink, "append" if redelivery_window else "update")
    return job


def _current_lines(job: StreamJob) -> DataFrame:
    """``file, line_no, copy``: what each line last turned out to be."""
    schema = "file string, line_no bigint, loaded_at timestamp_ntz, kind int, dst bigint, line string"
    copy = F.struct("loaded_at", "kind", "dst", "line")
    return read_batches(job.spark, job.root, "lines", schema).groupBy("file", "line_no").agg(F.max(copy).alias("copy"))


def in_degree_table(job: StreamJob) -> DataFrame:
    """``id, degree``: edges into each destination."""
    edges = _current_lines(job).where(F.col("copy.kind") == F.lit(E.EDGE))
    return edges.groupBy(F.col("copy.dst").alias("id")).agg(F.count("*").alias("degree"))


def quarantined_lines(job: StreamJob) -> DataFrame:
    """Invalid link lines seen by the in-degree stream."""
    reason = F.when(F.col("copy.kind") == F.lit(E.FIELD_COUNT), F.lit("field_count")).otherwise(F.lit("bad_number"))
    bad = _current_lines(job).where(F.col("copy.kind").isin(E.FIELD_COUNT, E.BAD_NUMBER))
    return bad.select("file", "line_no", "copy.loaded_at", reason.alias("reason"), "copy.line")
