"""Tokenizers and word counts, checked against plain-Python counting."""

from __future__ import annotations

import collections
import datetime
import math
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from lexigraph.functions.text import ascii_whitespace_tokens, normalised_tokens, whitespace_tokens
from tests.helpers import LINES_SCHEMA, write_table

# Made-up lines covering the tokenizer edge cases.
ODD_LINES = [
    "Re-run, RE-RUN café 42!",
    "tab\tseparated\tWORDS\r",
    "no break and　ideographic",
    "   ",
    "",
    None,
    "Data, data DATA.",
    "info\x1cseparator",
]


def py_normalised(v):
    if v is None:
        return []
    cleaned = re.sub(r"[^a-z0-9 \t\n\x0b\x0c\r]", "", v.lower())
    return [t for t in re.split(r"[ \t\n\x0b\x0c\r]+", cleaned) if t]


def py_whitespace(v):
    return [] if v is None else v.lower().split()


def py_ascii(v):
    return [] if v is None else [t for t in re.split(r"[ \t\n\x0b\x0c\r]+", v.lower()) if t]


def test_tokenizers_on_odd_lines(spark):
    df = spark.createDataFrame([(v,) for v in ODD_LINES], "value string")
    got = df.select(
        normalised_tokens(F.col("value")).alias("n"),
        whitespace_tokens(F.col("value")).alias("w"),
        ascii_whitespace_tokens(F.col("value")).alias("a"),
    ).collect()
    for v, row in zip(ODD_LINES, got):
        assert (row["n"] or []) == py_normalised(v)
        assert (row["w"] or []) == py_whitespace(v)
        assert (row["a"] or []) == py_ascii(v)
    assert py_normalised("Re-run, RE-RUN café 42!") == ["rerun", "rerun", "caf", "42"]


def _folder(spark, tmp_dir, lines):
    rows = [(f"f{i % 3}.txt", i + 1, v) for i, v in enumerate(lines)]
    write_table(spark, tmp_dir, "corpus_lines", rows, LINES_SCHEMA)
    return tmp_dir


def test_read_lines_keeps_file_order_across_splits(spark, tmp_dir):
    from lexigraph.sources.links import read_lines

    with open(tmp_dir + "/big.txt", "w") as f:
        for i in range(5000):
            f.write(f"line {i + 1} " + "x" * (i % 37) + "\n")
    with open(tmp_dir + "/small.txt", "w") as f:
        f.write("first\nsecond\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, tmp_dir + "/*.txt").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r["line_no"], r["value"]) for r in lines if r["path"].endswith("big.txt"))
    assert [int(v.split()[1]) for _, v in big] == list(range(1, 5001))
    assert [n for n, _ in big] == list(range(1, 5001))
    assert sorted((r["line_no"], r["value"]) for r in lines if r["path"].endswith("small.txt")) == [(1, "first"), (2, "second")]


def closed_phrases(lines, least):
    """Count every phrase; leave out those that a phrase longer by one word contains as often."""
    counts = collections.Counter(tuple(words[i:j]) for words in lines for i in range(len(words)) for j in range(i + 2, len(words) + 1))
    covered = {part for phrase, n in counts.items() for part in (phrase[1:], phrase[:-1]) if counts[part] == n}
    return {(" ".join(p), len(p), n) for p, n in counts.items() if n >= least and p not in covered}
