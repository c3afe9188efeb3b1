"""Small summaries of text that can be merged: a day is read once, and any range of days is told from them.

A summary holds an exact token count and two sketches, one for the number of distinct words and one for
the frequent words.  Merging sketches gives what one sketch over all the text would have told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexigraph.functions.text import tokenizer

#: Distinct counts use 2**14 registers, a standard error under 1%.
PRECISION = 14
#: Words tracked for the frequent ones; counts are off by at most about 0.0003 of all tokens.
TRACKED = 10_000


def utc_day(time_col: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time_col) / 86_400_000_000).cast("int"))


def summarise_days(lines: DataFrame, time_col: str, line_col: str = "value", how: str = "normalised") -> DataFrame:
    """One summary per UTC day with lines: ``(day, tokens, distinct, frequent)``; lines without a time are left out."""
    timed = lines.where(F.col(time_col).isNotNull()).select(utc_day(time_col).alias("day"), F.explode_outer(tokenizer(how)(F.col(line_col))).alias("word"))
    return timed.groupBy("day").agg(
        F.count("word").alias("tokens"),
        F.hll_sketch_agg("word", PRECISION).alias("distinct"),
        # A line without words counts as an empty one, as this sketch can't be empty itself.
        F.expr(f"approx_top_k_accumulate(coalesce(word, ''), {TRACKED})").alias("frequent"),
    )


def add_days(lines: DataFrame, path: str, time_col: str, how: str = "normalised") -> None:
    """Summarise the days that the table in ``path`` doesn't hold yet and add them; saved days stay as they are."""
    fresh = lines.withColumn("_day", utc_day(time_col))
    try:
        saved = read_days(lines.sparkSession, path).select(F.col("day").alias("_day"))
        fresh = fresh.join(F.broadcast(saved), "_day", "left_anti")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    summarise_days(fresh, time_col, how=how).write.mode("append").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The summaries saved by ``add_days``, one row per day."""
    return spark.read.parquet(path)


def _told(distinct: Column, frequent: Column, k: int) -> tuple[Column, Column]:
    """Estimates from sketches: the number of distinct words, and the ``k`` most frequent ones."""
    best = F.filter(F.transform(F.call_function("approx_top_k_estimate", frequent, F.lit(k + 1)), lambda w: w["item"]), lambda w: w != "")
    return F.hll_sketch_estimate(distinct).cast("double"), F.slice(best, 1, k)


def range_totals(days: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """Tokens, distinct words and the ``k`` most frequent words from day ``first`` to day ``last``, from summaries alone.

    Without a summary in that range there is no row.
    """
    merged = days.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy(F.lit(1)).agg(
        F.sum("tokens").alias("tokens"), F.hll_union_agg("distinct").alias("distinct"), F.expr("approx_top_k_combine(frequent)").alias("frequent")
    )
    words, top = _told(F.col("distinct"), F.col("frequent"), k)
    return merged.select("tokens", words.alias("words"), top.alias("top_words"))


def totals_to_date(days: DataFrame, k: int = 10) -> DataFrame:
    """Each day's own totals and those of all days up to it.

    The running merge passes one task, which holds one small summary per day.
    """
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.select(
        "day",
        "tokens",
        F.hll_sketch_estimate("distinct").cast("double").alias("words"),
        F.sum("tokens").over(so_far).alias("tokens_to_date"),
        F.hll_union_agg("distinct").over(so_far).alias("_distinct"),
        F.expr("approx_top_k_combine(frequent) over (order by day rows between unbounded preceding and current row)").alias("_frequent"),
    )
    words, top = _told(F.col("_distinct"), F.col("_frequent"), k)
    return merged.select("day", "tokens", "words", "tokens_to_date", words.alias("words_to_date"), top.alias("top_words"))
