"""Bounded samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows drawn for each wanted row, so that an even draw rarely falls short before the exact cut.
OVERDRAW = 1.5


def rows_per_label(df: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of each non-null ``label``, chosen by a hash of ``key``.

    The choice depends only on keys and label counts, so it is the same on every run.  Rows are
    thinned by hash before they are ranked: no label, however common, is gathered in one task.
    Rows with a null label are never chosen.
    """
    labelled = df.filter(F.col(label).isNotNull())
    counts = labelled.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = (
        labelled.join(F.broadcast(counts), F.col(label) == F.col("_label"))
        .withColumn("_draw", draw)
        .filter(F.col("_draw") * F.col("_rows") <= F.lit(limit * OVERDRAW + 20))
    )
    order = Window.partitionBy("_label").orderBy("_draw", key)
    return drawn.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= limit).select(*df.columns)


def in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to ``fold`` of ``folds``, by the CRC-32 of its key written as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
