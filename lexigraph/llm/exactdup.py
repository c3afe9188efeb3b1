"""Exact duplicates in large corpora, by built-in Spark functions alone.

Copies are combined in three steps: within each partition of the input, then per salted share of a
text's copies, then over all shares.  Every step groups by the whole text, beside a digest that deals
the rows out, so two texts never count as equal because their digests are.  However many copies a text
has, a task gets at most one row per input partition of its share.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.iterate import materialize_with

#: Shares into which the copies of one text are dealt before the last step.
SALTS = 64
#: A group with more than this part of all rows is joined without moving its rows.
LARGE = 1000


def sha256(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8, in lower-case hexadecimal."""
    return F.sha2(text, 256)


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each row's group of texts that are equal once A to Z are lower-cased.

    Returns the key, ``keep_id`` (the greatest key of the group), ``group_size``, ``kept`` (whether the
    row is the one to keep) and ``digest`` of the lower-cased text.  A null text counts as empty.  Rows
    that repeat a key are counted one by one and kept or dropped together; a null key is never the
    greatest while the group has another.
    """
    return _duplicates(df, key, text, digest, False)


def _duplicates(df: DataFrame, key: str, text: str, digest: Callable[[Column], Column], by_text: bool) -> DataFrame:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = df.select(F.col(key).alias("id"), lowered.alias("text"))
    rows = rows.withColumn("deal", F.col("text") if by_text else digest(F.col("text")))

    shares = rows.groupBy("deal", "text", (F.spark_partition_id() % SALTS).alias("salt")).agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    texts = shares.repartition("deal").groupBy("deal", "text").agg(F.max("id").alias("keep_id"), F.sum("n").alias("n"))
    groups = texts.groupBy("deal").agg(F.max("keep_id").alias("keep_id"), F.max("n").alias("n"), F.count(F.lit(1)).alias("texts"))
    groups, seen = materialize_with(groups.filter("n > 1 or texts > 1"), "copies", clashes=F.count_if(F.col("texts") > 1))
    if seen["clashes"]:  # the digest can't tell some texts apart, so the texts themselves must do
        return _duplicates(df, key, text, digest, True)

    members, counted = materialize_with(rows.select("id", "deal"), "digests", rows=F.count(F.lit(1)))
    large = F.col("n") * LARGE > counted["rows"]
    few, rest = F.broadcast(groups.filter(large).drop("texts")), groups.filter(~large).drop("texts")
    found = members.join(few, "deal").unionByName(members.join(few, "deal", "left_anti").join(rest, "deal", "left"))
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(key),
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        (digest(F.col("deal")) if by_text else F.col("deal")).alias("digest"),
    )
