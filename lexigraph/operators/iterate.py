"""Helpers for iterative jobs: a shared scratch folder, lineage cutting and global numbering.

Iterative graph jobs (PageRank, propagation, traversal) feed each round's
state into the next.  Left alone, the logical plan grows every round and a
lost executor would recompute from the very first input.  ``materialize``
writes the state as Parquet to the shared folder named by the session's
``spark.checkpoint.dir`` and reads it back, so every round starts from a short
plan with fresh size statistics and survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexigraph-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("iterative jobs need spark.checkpoint.dir set to a folder shared by all executors")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for this run's intermediate data."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "state") -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, cutting its lineage."""
    return materialize_with(df, name)[0]


def materialize_with(df: DataFrame, name: str = "state", **metrics: Column) -> tuple[DataFrame, dict]:
    """``materialize`` that also returns aggregate ``metrics`` observed while writing.

    Loops use this to learn, for example, how many labels changed in a round
    without running a second job over the round's output.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    observation = None
    if metrics:
        observation = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        df = df.observe(observation, *[expr.alias(key) for key, expr in metrics.items()])
    df.write.mode("errorifexists").parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    back.scratch_folder = path
    return back, (observation.get if observation is not None else {})


def discard(*states: DataFrame) -> None:
    """Delete what ``materialize`` wrote for ``states``, once nothing reads it any more.

    DataFrames that didn't come straight from ``materialize`` are left alone.
    """
    for state in states:
        folder = state.__dict__.pop("scratch_folder", None)
        if folder:
            spark = state.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_LOW_BITS = (1 << 33) - 1


def _range_sorted(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partition and sort ``df`` on ``order_cols``, tagging each row's split and local position.

    ``monotonically_increasing_id`` puts the split index in its upper bits and
    the row's position within the split in the lower 33 bits, so after the
    sort it yields ``_part`` and a 1-based ``_local`` without another shuffle.

    The range boundaries come from a sample whose seed depends on the
    execution, so two separate executions could split the rows differently.
    The tagged rows are therefore written once and every later use reads the
    same assignment.
    """
    mid = F.monotonically_increasing_id()
    tagged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", mid)
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_mid")
    )
    return materialize(tagged, "ranged")


def number_rows(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Number rows 1..n in the global order of the unique key ``order_cols``.

    One range shuffle sorts the rows; a table of per-split row counts (one row
    per split, so bounded by the partition count) is broadcast to turn local
    positions into global ones.  No task ever holds all rows.
    """
    ranged = _range_sorted(df, order_cols)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def number_within(
    df: DataFrame, group_cols: list[str], order_cols: list[str], name: str
) -> DataFrame:
    """Number rows 1..n inside each group, in the order of ``order_cols``.

    Unlike a window partitioned by the group, a very large group is spread
    over several range partitions: each numbers its slice, and the slices'
    sizes per group (a table of about one row per group and split) give the
    offsets.
    """
    keys = group_cols + order_cols
    ranged = _range_sorted(df, keys)
    slices = ranged.groupBy("_part", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ranged.join(slices.select("_part", *group_cols, "_first", "_offset"), ["_part", *group_cols])
        .withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
        .drop("_part", "_local", "_first", "_offset")
    )


def spread(df: DataFrame) -> DataFrame:
    """Give a DataFrame at least as many partitions as the cluster has cores.

    Small inputs stored as one file (or one row group) are read as a single
    split; tokenizing or parsing them would then run in one task.  Large inputs
    already have many splits and pass through without a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
