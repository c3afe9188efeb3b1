"""Ready-made jobs over the tables of a data folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import exactdup, infill, language, licenses, mixing, neardup, packing, quality, search, toxicity, warc
from lexigraph.llm.sampling import in_fold
from lexigraph.operators.iterate import scratch_path
from lexigraph.sources.tables import read_table

# DuckDB statement of the groups of equal texts over a ``documents`` view, A to Z in either case.
EXACT_COPIES_SQL = r"""
WITH lowered AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), grouped AS (
  SELECT doc_id, max(doc_id) OVER (PARTITION BY text) AS keep_id, count(*) OVER (PARTITION BY text) AS group_size, sha256(text) AS text_sha256
  FROM lowered
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = language.fit(docs.filter(~F.col("held_out")), "text", "lang", "doc_id")
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by two co-trained views, learned from labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit(docs, labels.filter(~in_fold("doc_id", 5, 0)))
    rated = quality.score(docs.withColumn("held_out", in_fold("doc_id", 5, 0)), model)
    return rated.select(
        "doc_id",
        "held_out",
        "text_score",
        "page_score",
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document by its nearest labelled examples outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    index = toxicity.fit(docs, labels.filter(~in_fold("doc_id", 5, 0)))
    rated = toxicity.score(docs.withColumn("held_out", in_fold("doc_id", 5, 0)), index)
    return rated.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and the source's size and target."""
    sized = mixing.sizes(read_table(spark, folder, "documents"))
    taken = mixing.mix(sized).groupBy("doc_id").agg(F.sum("length").alias("taken"))
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    goals = [(s, totals[s], t) for s, t in mixing.targets(totals).items()]
    plan = spark.createDataFrame(goals, "_source string, source_size long, target double")
    return (
        sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, end: int = 1) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, with a checksum of each piece.

    ``tokenizer`` defaults to the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, folder, "documents"), path, end)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates: links of similarity 0.75 over five-word shingles."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five greatest inner products of every fiftieth vector with all others."""
    return search.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives in the shared scratch folder and read every record back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how its wording departs from the template."""
    return licenses.scan(read_table(spark, folder, "documents").select("doc_id", "text"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts, the letters A to Z in either case, and whether it stays."""
    return exactdup.exact_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange documents for filling in the middle; digests of the output and of the text rebuilt from it."""
    made = infill.rearrange(read_table(spark, folder, "documents").select("doc_id", "text"))
    output, restored = F.sha2("output", 256), F.sha2(infill.restore("output", "form"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output.alias("output_sha256"), restored.alias("restored_sha256"))
