"""File-system listings and text datasets.

A listing is a table ``(path, is_dir, length, modified_at, ...)`` of absolute
paths, as produced by a recursive file-system scan.  ``scan_files`` builds
the data-file part of such a table for any Hadoop-readable folder.  Datasets
of lines are written and extended with Spark writers, never by editing files
in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators.iterate import number_rows

WRITE_MODES = {"create": "errorifexists", "overwrite": "overwrite", "append": "append"}


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files below ``root`` as ``(path, length, modified_at)``.

    Uses the binary-file source with recursive lookup and reads only its
    metadata columns, so file contents are never loaded.  Like any Spark
    file source it skips empty files and names starting with ``_`` or ``.``.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", F.col("modificationTime").alias("modified_at"))
    )


def _parts(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda p: p != F.lit(""))


def readable_files(listing: DataFrame) -> DataFrame:
    """Files a reader would load: non-empty, and no path part starting with ``_`` or ``.``.

    This leaves out ``_SUCCESS`` markers, anything under ``_temporary`` and
    hidden files such as ``.crc`` checksums.
    """
    hidden = F.exists(_parts(F.col("path")), lambda p: p.startswith("_") | p.startswith("."))
    return listing.where(~F.col("is_dir") & (F.col("length") > 0) & ~hidden).select("path", "length", "modified_at")


def ancestors(path: Column) -> Column:
    """Every proper ancestor directory of an absolute path, ``/`` first."""
    parts = _parts(path)
    n = F.size(parts)
    inner = F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n - 1), lambda k: F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, k), "/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(path == "/", F.array().cast("array<string>")).otherwise(F.concat(F.array(F.lit("/")), inner))


def directory_summary(listing: DataFrame) -> DataFrame:
    """For every directory: directories beneath it plus itself, files beneath it and their bytes.

    Each entry is counted once per ancestor directory (one row per level of
    nesting), and the per-directory totals are summed before the shuffle, so
    the root, which every entry lies under, costs one row per map task.
    """
    dirs = listing.where(F.col("is_dir")).select("path")
    contrib = listing.select(
        F.explode(ancestors(F.col("path"))).alias("path"),
        F.col("is_dir").cast("long").alias("_d"),
        (~F.col("is_dir")).cast("long").alias("_f"),
        F.when(~F.col("is_dir"), F.col("length")).otherwise(F.lit(0)).alias("_b"),
    )
    totals = contrib.groupBy("path").agg(F.sum("_d").alias("_d"), F.sum("_f").alias("_f"), F.sum("_b").alias("_b"))
    return dirs.join(totals, "path", "left").select(
        "path",
        (F.coalesce("_d", F.lit(0)) + 1).cast("long").alias("dirs"),
        F.coalesce("_f", F.lit(0)).cast("long").alias("files"),
        F.coalesce("_b", F.lit(0)).cast("long").alias("bytes"),
    )


def listing_below(listing: DataFrame, root: str) -> DataFrame:
    """Entries strictly below ``root`` with ``depth``, the number of path parts below it."""
    prefix = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    below = listing.where(F.col("path").startswith(prefix) & (F.length("path") > len(prefix)))
    return below.select(
        "path", "is_dir", "length", "modified_at", F.size(_parts(rel)).cast("int").alias("depth")
    )


def listing_totals(entries: DataFrame) -> DataFrame:
    """One row: ``items``, ``files`` and ``directories`` of a listing."""
    return entries.agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(~F.col("is_dir"), F.lit(1))).alias("files"),
        F.count(F.when(F.col("is_dir"), F.lit(1))).alias("directories"),
    )


def ingest(lines: DataFrame, target: str, mode: str = "create") -> DataFrame:
    """Load lines into the dataset folder ``target`` and return the dataset.

    ``mode`` is ``create`` (fail if the target exists), ``overwrite`` or
    ``append``.  Missing parent folders are created by the writer.
    """
    try:
        write_mode = WRITE_MODES[mode]
    except KeyError:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}") from None
    lines.write.mode(write_mode).parquet(target)
    return lines.sparkSession.read.parquet(target)


def combine_lines(target: DataFrame, added: DataFrame, position: str = "end") -> DataFrame:
    """Lines of ``target`` (ordered by ``line_no``) with ``added`` (ordered by path, line_no) at one end.

    Returns ``(line_no, value)`` numbered 1..n in the combined order.  The
    numbering is distributed (range partitioning plus per-partition offsets).
    """
    if position not in ("start", "end"):
        raise ValueError("position must be 'start' or 'end'")
    target_seg, added_seg = (0, 1) if position == "end" else (1, 0)
    t = target.select(F.lit(target_seg).alias("_seg"), F.lit("").alias("_path"), F.col("line_no").alias("_no"), "value")
    a = added.select(F.lit(added_seg).alias("_seg"), F.col("path").alias("_path"), F.col("line_no").alias("_no"), "value")
    numbered = number_rows(t.unionByName(a), ["_seg", "_path", "_no"], "line_no")
    return numbered.select("line_no", "value")


def _rename(spark: SparkSession, old: str, new: str) -> None:
    source = spark._jvm.org.apache.hadoop.fs.Path(old)
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, spark._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"could not rename {old} to {new}")


def extend_dataset(spark: SparkSession, target_path: str, added: DataFrame, position: str, staging: str) -> DataFrame:
    """Add lines at one end of the dataset at ``target_path``, rewriting it in order.

    The combined lines are first written to ``staging``, which then takes the target's place.  The old
    dataset is never deleted: it moves to ``staging`` with ``-replaced`` added, and back if the new one
    can't take its place.
    """
    combine_lines(spark.read.parquet(target_path), added, position).write.mode("errorifexists").parquet(staging)
    replaced = staging.rstrip("/") + "-replaced"
    _rename(spark, target_path, replaced)
    try:
        _rename(spark, staging, target_path)
    except Exception:
        _rename(spark, replaced, target_path)
        raise
    spark.catalog.refreshByPath(target_path)
    return spark.read.parquet(target_path)
