"""Streaming line sources.

Every source yields a streaming DataFrame with a ``value`` column holding one
line per row; the word-count transforms work on any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1, glob: str | None = None) -> DataFrame:
    """Lines of new text files dropped into ``folder``, at most ``max_files_per_trigger`` per micro-batch.

    Adds ``file`` (the file's path) so counts can be traced to their input.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select("value", F.col("_metadata.file_path").alias("file"))


def table_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Rows of new files (Parquet by default) arriving in ``folder``, with an explicit schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def socket_stream(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Lines read from a TCP socket (a server must already listen at ``host:port``).

    The socket source keeps no offsets and cannot replay after a failure; use
    it for demonstrations, and a file or message-queue source in production.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stamp_arrival(lines: DataFrame, name: str = "timestamp") -> DataFrame:
    """Add the processing time of the micro-batch that reads each line."""
    return lines.withColumn(name, F.current_timestamp())
