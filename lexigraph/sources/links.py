"""Edge-list and rank-state text formats.

An edge list is text with one ``source<whitespace>target`` pair per line,
``#`` comments, blank lines and optional extra tokens.  A rank state is one
``id TAB rank TAB comma-joined-links`` line per page.  Both arrive as a
DataFrame of lines ``(path, line_no, value)``, e.g. from ``read_lines`` or a
stored table, so the parsers run as column expressions on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.parse import comma_links, edge_tokens, rank_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files under ``path`` (file, folder or glob) as ``(path, line_no, value)``.

    Line numbers follow each file's line order: the reader keeps a file's
    lines in order within a split and splits in order of their byte offset.
    """
    from lexigraph.operators.iterate import number_within

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    numbered = number_within(raw, ["path"], ["_block", "_seq"], "line_no")
    return numbered.select("path", "line_no", "value")


def parse_edges(lines: DataFrame) -> DataFrame:
    """Edge lines as ``(path, line_no, src, dst, extra)``; ``extra`` is the third token or null.

    Lines are trimmed of characters up to U+0020; blank lines, ``#`` comments
    and lines with fewer than two tokens are skipped.  Ids are kept as exact text.
    """
    toks = edge_tokens(F.col("value"))
    return (
        # Exploded, each line is split once; a filter on the tokens would split it again.
        lines.select("path", "line_no", F.explode(F.array(toks)).alias("_t"))
        .where(F.col("_t").isNotNull())
        .select(
            "path",
            "line_no",
            F.col("_t")[0].alias("src"),
            F.col("_t")[1].alias("dst"),
            F.get(F.col("_t"), 2).alias("extra"),
        )
    )


def parse_rank_state(lines: DataFrame) -> DataFrame:
    """Rank-state lines as ``(path, line_no, id, rank, links)``.

    A line is cut at its first and second tab; lines with fewer than two tabs
    are skipped.  The rank is read as a double (decimal or scientific) and a
    rank that is not a number fails the job.  Links are split at commas with
    empty pieces dropped, order and repeats kept.
    """
    parts = rank_fields(F.col("value"))
    kept = lines.select("path", "line_no", parts.alias("_f")).where(F.col("_f").isNotNull())
    rank_text = F.col("_f")[1]
    rank = rank_text.try_cast("double")
    checked = F.when(rank.isNull(), F.raise_error(F.concat(F.lit("rank is not a number: "), rank_text))).otherwise(rank)
    return kept.select(
        "path",
        "line_no",
        F.col("_f")[0].alias("id"),
        checked.alias("rank"),
        comma_links(F.col("_f")[2]).alias("links"),
    )


def format_rank_state(state: DataFrame) -> DataFrame:
    """Rank state ``(id, rank, links)`` as ``line`` text: ``id TAB rank TAB a,b,c``.

    The rank is written in Java's shortest round-trip form, so reading the line
    back yields exactly the same double.  A node without links keeps its
    trailing tab.  An id containing a comma or tab could not be read back and
    fails the job.
    """
    bad = F.col("id").contains(",") | F.col("id").contains("\t")
    line = F.concat_ws(
        "\t",
        F.col("id"),
        F.col("rank").cast("string"),
        F.array_join(F.coalesce(F.col("links"), F.array().cast("array<string>")), ","),
    )
    return state.select(
        F.when(bad, F.raise_error(F.concat(F.lit("id cannot be written in rank state: "), F.col("id")))).otherwise(line).alias("line")
    )


def write_rank_state(state: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a rank state as text lines (see ``format_rank_state``)."""
    format_rank_state(state).write.mode(mode).text(path)


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a text rank state written by ``write_rank_state`` as ``(id, rank, links)``."""
    raw = spark.read.text(path).select(F.lit("").alias("path"), F.lit(0).cast("long").alias("line_no"), "value")
    return parse_rank_state(raw).select("id", "rank", "links")
