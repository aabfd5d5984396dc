"""Session helpers: a local session for development and the checkpoint folder.

Iterative jobs cut their lineage with reliable checkpoints.  The folder comes
from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
only a local-mode session without one gets a private temporary folder, so that
tests and laptop runs work out of the box.  On a cluster the setting must name
a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "iterspark") -> SparkSession:
    """A local-mode session tuned for small inputs (tests, examples)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up for ``DataFrame.checkpoint``.

    Order: the ``spark.checkpoint.dir`` setting, then a folder already given to
    ``setCheckpointDir``.  A local-mode session with neither gets a fresh
    temporary folder; any other master raises, because executors on other
    machines cannot read a folder local to the driver.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="iterspark-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "iterative jobs need a shared checkpoint folder: set spark.checkpoint.dir"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def truncate(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    The checkpoint keeps the output partitioning of the plan, so a rank table
    hash-partitioned by node id stays co-partitioned with the cached edges.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder, and read from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_joins(df: DataFrame, name: str, keys: list[str], partitions: int) -> DataFrame:
    """``df`` written once in ``partitions`` buckets by ``keys``, each sorted by them.

    Joins and aggregates on the keys read it as it lies: without a shuffle, and merge
    joins without a sort.  Only a catalog can describe buckets, so the table is entered
    there for the moment in which it is opened; the files stay in the checkpoint folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    entry = path.rsplit("/", 1)[-1].replace("-", "_")
    # Each bucket has one file here, so its rows are in order; Spark relies on that only if told to.
    spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
    dealt = df.repartition(partitions, *keys).write.bucketBy(partitions, *keys).sortBy(*keys)
    dealt.format("parquet").option("path", path).saveAsTable(entry)
    opened = spark.table(entry).select("*")
    spark.sql(f"DROP TABLE {entry}")
    return opened
