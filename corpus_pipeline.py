"""From raw documents to training sequences, stage by stage.

Each stage takes what the one before it kept: documents whose language is known, of good quality, one
of each group of near duplicates, mixed from all sources by weight, packed into sequences of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import language, mixing, neardup, packing, quality
from lexigraph.operators.iterate import materialize
from lexigraph.sources.tables import read_table

#: A document stays if its language is this certain (even odds between four are 0.25), and its quality this likely.
LEAST_LANGUAGE, LEAST_QUALITY = 0.3, 0.3
#: Places of the mix that are kept together.
STRETCH = 1024
#: The token that ends a document.
END = 1


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones have; those without a letter go."""
    model = language.fit(docs, "text", "lang", "doc_id")
    found = language.identify(docs, model)
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the co-trained classifiers don't take for bad ones."""
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    return quality.score(docs, model).filter(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    kept = neardup.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by their sources' target weights: some twice, some not at all, one per source in part.

    Documents that stand close together in the mix stay together, so every long stretch is near the weights.
    """
    pieces = mixing.mix(mixing.sizes(docs))
    taken = pieces.groupBy("doc_id", "epoch").agg(F.min("start").cast("int").alias("_start"), F.sum("length").cast("int").alias("_length"), F.min("slot").alias("_slot")).drop("epoch")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    part = F.array_join(F.slice(words, F.col("_start") + 1, F.col("_length")), "")
    text = F.when((F.col("_start") == 0) & (F.col("_length") == mixing.word_count("text")), F.col("text")).otherwise(part)
    mixed = docs.join(taken, "doc_id").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return mixed.repartition(F.floor(F.col("_slot") / STRETCH)).sortWithinPartitions("_slot").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack the documents, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's documents; each one's result is kept in the shared scratch folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
