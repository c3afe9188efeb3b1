"""Starting streaming queries and reading back what they wrote.

Results go to files in shared storage, never to driver memory:

* ``snapshots``: in complete mode each micro-batch holds the whole result
  table; ``foreachBatch`` writes it to ``<out>/batch=<id>`` (overwriting, so a
  replayed batch after a failure writes the same folder again).
  ``latest_snapshot`` reads the newest one.
* ``upserts``: in update mode each micro-batch holds only the rows whose
  values changed; they are merged by key into the table of the batch before,
  so a key never appears twice.  ``latest_snapshot`` reads the newest table.
* ``append``: append mode with a watermark writes each finished window once
  through the Parquet file sink, which is exactly-once by itself.

Every query has its own name and checkpoint folder, so a stopped query
resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, trigger: str | None):
    """``None`` processes what is available and stops; otherwise a processing-time interval like '10 seconds'."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def snapshots(
    df: DataFrame,
    out: str,
    checkpoint: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start a complete-mode query writing each micro-batch's full table as a Parquet snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch) if transform else batch
        result.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = df.writeStream.queryName(name).outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(write), trigger).start()


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest table written by ``snapshots`` or ``upserts`` (without its batch column)."""
    every = spark.read.parquet(out)
    newest = every.agg(F.max("batch")).first()[0]
    return every.where(F.col("batch") == F.lit(newest)).drop("batch")


def all_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """Every snapshot written by ``snapshots``, with its ``batch`` id."""
    return spark.read.parquet(out)


def upserts(df: DataFrame, keys: list[str], out: str, checkpoint: str, name: str, trigger: str | None = None) -> StreamingQuery:
    """Start an update-mode query that merges each micro-batch's changed rows into a table by ``keys``.

    Every batch writes the merged table to ``<out>/batch=<id>``: the changed rows, and of the batch
    before it the rows whose keys didn't change.  A replayed batch merges into the same older table
    again.  Of the tables written since the start, only the last two are kept.
    """
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = spark._jvm.org.apache.hadoop.fs.Path(out)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []
        older = [int(n.removeprefix("batch=")) for n in names if n.startswith("batch=") and int(n.removeprefix("batch=")) < batch_id]
        table = batch
        if older:
            table = spark.read.parquet(f"{out}/batch={max(older)}").join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        table.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        written.append(batch_id)
        while len(written) > 2:
            files.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{out}/batch={written.pop(0)}"), True)

    writer = df.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(merge), trigger).start()


def append_files(df: DataFrame, out: str, checkpoint: str, name: str, trigger: str | None = None) -> StreamingQuery:
    """Start an append-mode query writing finished rows as Parquet files."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def console(df: DataFrame, name: str, checkpoint: str, rows: int = 20, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Start a complete-mode query printing the first ``rows`` rows of each trigger, untruncated."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode("complete")
        .format("console")
        .option("numRows", rows)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def printed_snapshots(df: DataFrame, out: str, checkpoint: str, name: str, transform: Callable[[DataFrame], DataFrame], trigger: str | None = "10 seconds") -> StreamingQuery:
    """Start a complete-mode query that prints ``transform`` of the whole table at each trigger, untruncated.

    What is printed is also written like ``snapshots``, so that others can read the latest print.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch={batch_id}"
        transform(batch).write.mode("overwrite").parquet(path)
        shown = batch.sparkSession.read.parquet(path)
        print(f"{name}, batch {batch_id}", flush=True)
        shown.orderBy(*shown.columns[:1]).show(shown.count(), truncate=False)

    writer = df.writeStream.queryName(name).outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(show), trigger).start()


def run_until_stopped(query: StreamingQuery, request: str, poll: float = 1.0) -> None:
    """Keep a query running until a file named ``request`` exists, then stop it and leave the file there.

    The file may lie on any file system that Spark reads.  A batch cut short by the stop is done again,
    with the same input, when the query is next started on its checkpoint.  A failure of the query is raised.
    """
    spark = SparkSession.active()
    path = spark._jvm.org.apache.hadoop.fs.Path(request)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    while not query.awaitTermination(poll):
        if files.exists(path):
            query.stop()
            return


def finish(query: StreamingQuery) -> None:
    """Wait for a run-once query to end and re-raise any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
