"""Exact duplicates against a DuckDB statement and on odd rows."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lexigraph.llm.exactdup import exact_duplicates
from lexigraph.llm.jobs import EXACT_COPIES_SQL, exact_copies


@pytest.mark.parametrize("digest", [F.sha1, lambda text: F.substring(text, 1, 1), lambda text: F.lit("same")])
def test_odd_rows_under_good_and_bad_digests(spark, digest):
    """Texts are told apart in full, even where their digests agree."""
    texts = [None, "", " ", "Same Text", "sAME tEXT", "same text ", "É", "é", "x" * 300_000 + "A", "x" * 300_000 + "a", "x" * 300_000 + "b"]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(3, "Same Text", "old"), (None, "same text", "old"), (None, "alone", "old")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, deal string").repartition(3), digest=digest)
    groups = sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["keep_id"], r["group_size"], r["kept"]) for r in found.collect() if r["keep_id"] is not None)
    assert groups == [
        (-1, 4, 4, False), (0, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True), (3, 4, 4, False), (3, 4, 4, False), (4, 4, 4, True),
        (5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True), (8, 9, 2, False), (9, 9, 2, True), (10, 10, 1, True),
    ]
    assert found.filter("keep_id is null").select("group_size", "kept").collect() == [(1, True)]


def test_large_groups_and_empty_tables(spark):
    """Two groups hold most rows; every row finds its own."""
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 < 2, F.concat(F.lit("Copy "), F.col("id") % 3)).otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_duplicates(docs.repartition(16))
    counts = found.groupBy("group_size").agg(F.count("*"), F.count_if("kept")).collect()
    assert sorted(map(tuple, counts)) == [(1, 6666, 6666), (6667, 13334, 2)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_job_matches_its_statement(spark, sf01):
    documents = os.path.join(sf01, "documents.parquet")
    duckdb.sql(f"create or replace view documents as select * from '{documents}'")
    found = {tuple(r) for r in exact_copies(spark, sf01).collect()}
    assert found == set(duckdb.sql(EXACT_COPIES_SQL).fetchall())
