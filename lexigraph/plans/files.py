"""File-system listing queries and dataset maintenance jobs.

Inputs are the ``fs_entries`` listing table and the ``corpus_lines`` text
table of a data folder.  Jobs that write take an output folder; without one
they write to a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators.iterate import scratch_path
from lexigraph.sources import files
from lexigraph.sources.tables import read_table, report

# DuckDB statement of the readable-file inventory over an ``fs_entries`` view.
FILE_INVENTORY_SQL = r"""
SELECT path, length, modified_at
FROM fs_entries
WHERE NOT is_dir AND length > 0
  AND NOT list_bool_or(list_transform(string_split(path, '/'), lambda p: starts_with(p, '_') OR starts_with(p, '.')))
"""

# DuckDB statement of the per-directory totals over an ``fs_entries`` view.
DIRECTORY_SUMMARY_SQL = r"""
SELECT d.path,
       1 + count(CASE WHEN x.is_dir THEN 1 END) AS dirs,
       count(CASE WHEN NOT x.is_dir THEN 1 END) AS files,
       coalesce(sum(CASE WHEN NOT x.is_dir THEN x.length END), 0) AS bytes
FROM fs_entries d
LEFT JOIN fs_entries x
  ON x.path <> d.path AND (d.path = '/' OR starts_with(x.path, d.path || '/'))
WHERE d.is_dir
GROUP BY d.path
"""


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's file-system listing."""
    return read_table(spark, folder, "fs_entries")


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Readable data files ``(path, length, modified_at)``: no markers, hidden or empty files."""
    return files.readable_files(listing(spark, folder))


def directory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For every directory: directories (itself included) and files beneath it, and their bytes."""
    return files.directory_summary(listing(spark, folder))


def directory_listing_job(spark: SparkSession, folder: str, root: str = "/warehouse") -> DataFrame:
    """Recursive listing below ``root`` with each entry's depth; prints item, file and directory totals."""
    entries = files.listing_below(listing(spark, folder), root)
    totals = files.listing_totals(entries).first()
    report("%s: %d items, %d files, %d directories", root, totals["items"], totals["files"], totals["directories"])
    return entries


def dataset_ingest_job(spark: SparkSession, folder: str, target: str | None = None, mode: str = "create") -> DataFrame:
    """Load the folder's text lines into a dataset folder (create, overwrite or append)."""
    dest = target or scratch_path(spark, "ingest") + "/corpus"
    lines = read_table(spark, folder, "corpus_lines").select("path", "line_no", "value")
    return files.ingest(lines, dest, mode)


ARCHIVE = "corpus/archive/all-volumes.txt"
LETTERS = "corpus/letters/"


def dataset_append_job(
    spark: SparkSession,
    folder: str,
    position: str = "start",
    target: str | None = None,
    target_file: str = ARCHIVE,
    added_prefix: str = LETTERS,
) -> DataFrame:
    """Add the letters' lines at the start (or end) of the archive file's dataset, rewritten in order.

    The archive's lines are first ingested as the target dataset; the letters
    (every file whose path starts with ``added_prefix``, in path and line
    order) are then added at ``position`` and the target is replaced by the
    combined, renumbered lines ``(line_no, value)``.
    """
    root = target or scratch_path(spark, "append")
    lines = read_table(spark, folder, "corpus_lines").select("path", "line_no", "value")
    target_path = f"{root}/target"
    files.ingest(lines.where(F.col("path") == target_file).select("line_no", "value"), target_path, "overwrite")
    added = lines.where(F.col("path").startswith(added_prefix))
    return files.extend_dataset(spark, target_path, added, position, f"{root}/staging")


def compaction_plan_job(spark: SparkSession, folder: str, block_size: int = 128 * 1024 * 1024) -> DataFrame:
    """Directories whose data files would fit in fewer files of ``block_size`` bytes.

    Only a directory's own files count: ``(path, files, bytes, files_after)``.
    """
    data = files.readable_files(listing(spark, folder)).where(~F.col("path").endswith(".crc"))
    parent = F.regexp_replace("path", "/[^/]*$", "")
    totals = data.groupBy(F.when(parent == "", "/").otherwise(parent).alias("path")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    return totals.withColumn("files_after", F.ceil(F.col("bytes") / block_size)).where(F.col("files_after") < F.col("files"))
