"""Documents rearranged for filling in the middle, against regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lexigraph.llm import infill

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(key, text, rate=50):
    text = text or ""
    tokens, drawn = TOKEN.findall(text), hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(tokens), "plain", text, None, None
    if h[3] % 100 < 80:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_rearranged_documents(spark):
    draw = random.Random(5)
    texts = [None, "", " ", "\t\n", "a", " a", "a ", "<P>", "a <M> b", "<", "S> <S", "é ü \U0001f600\x0b漢字\x1f ", "w " * 150_000]
    texts += ["".join(draw.choices("ab é\n\t漢<>SP \x08\x0e", k=draw.randint(1, 60))) for _ in range(600)]
    rows = [*[(i, t, "old") for i, t in enumerate(texts)], (None, "no key", "old"), (5, "a b c", "old"), (5, "a b c", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, whole string").withColumn("n", F.lit("old"))
    for rate in (50, 100):
        made = infill.rearrange(docs, rate=rate)
        assert made.columns == ["doc_id", "text", "whole", "n", "form", "output", "prefix_chars", "middle_chars"]
        for row in made.withColumn("back", infill.restore("output", "form")).collect():
            assert (row["n"], row["form"], row["output"], row["prefix_chars"], row["middle_chars"]) == expected(row["doc_id"], row["text"], rate)
            assert row["back"] == (row["text"] or "")
    assert infill.rearrange(docs.limit(0)).count() == 0


def test_cuts_anywhere_in_a_batch():
    """Every cut of texts that share words of eight bytes, in slices of a larger array."""
    texts = ["ab cd", "", "e", " f  ", "ghijklmnopq r", "", "\n"]
    for first in range(7):
        array = pa.array(["skipped x", *texts], pa.large_string()).slice(1)
        n, start, end = infill.cuts(array, np.full(7, first), np.full(7, 3))
        for text, count, a, b in zip(texts, n, start, end, strict=True):
            tokens = TOKEN.findall(text)
            low, high = sorted((first % (len(tokens) + 1), 3 % (len(tokens) + 1)))
            assert (count, a, b) == (len(tokens), len("".join(tokens[:low])), len("".join(tokens[:high])))
