"""Readers for the project's tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the data folder; a missing table is an error."""
    return spark.read.parquet(table_path(folder, name))


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows without truncating long values."""
    df.show(n, truncate=False)


def report(message: str, *values: object) -> None:
    """Print one line of a job's report."""
    print(message % values if values else message, flush=True)
