"""The corpus pipeline on a small data folder, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_build_on_each_other(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf001), name)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_mixed_documents_stand_in_the_order_of_the_mix(spark):
    """Three sources of equal size: each stretch of the stage's output has about 5, 2 and 1 parts of them."""
    text = " ".join(["word"] * 40)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.lit("en").alias("lang"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"), F.lit(len(text)).cast("long").alias("n_chars"))
    mixed = [r["source"] for r in corpus_pipeline.mixed_sources(spark, docs, "").collect()]
    shares = {s: mixed.count(s) / len(mixed) for s in "abc"}
    for at in range(0, len(mixed) - 1000, 1000):
        part = mixed[at : at + 1000]
        assert all(abs(part.count(s) / 1000 - share) < 0.1 for s, share in shares.items())
