"""Hard negatives against a search that compares every pair with whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexigraph.llm import negatives


def brute_force(rows, positives=5, count=3, least=50, most=95):
    good = sorted((i, lab, [math.floor(256 * x) for x in v]) for i, v, lab in rows if lab is not None and v and all(x is not None and math.isfinite(x) for x in v))
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    found = []
    for i, lab, v in good:
        if i % 10:
            continue
        ranked = sorted((-score(v, w), j, other) for j, other, w in good if j != i and len(w) == len(v))
        for s, j, _ in [r for r in ranked if r[2] == lab][:positives]:
            fit = [r for r in ranked if r[2] != lab and -least * s <= -100 * r[0] <= -most * s][:count]
            found += [(i, j, n, r[1], -s, -r[0]) for n, r in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [32_768, 40])
def test_negatives(spark, monkeypatch, blocks):
    """Small blocks give the same rows; odd vectors take no part, copies and ties do."""
    monkeypatch.setattr(negatives, "DATA_ROWS", blocks)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", max(8, blocks // 10))
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(0.1, 0.2, 70)], int(i % 3 == 0)) for i in range(200)]
    rows += [(200 + i, rows[10][1], i % 2) for i in range(30)]
    rows += [(300, None, 1), (310, [], 1), (320, [math.nan] * 70, 0), (330, [math.inf] * 70, 0), (340, [None] * 70, 0), (350, [1.0] * 70, None), (360, [0.5, 2.0], 1), (361, [1.5, 2.0], 1), (362, [0.5, 1.0], 0)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    found = negatives.hard_negatives(df.unionByName(df.filter("vec_id < 20")), F.col("vec_id") % 10 == 0)
    expected = brute_force(rows)
    assert expected and sorted(map(tuple, found.collect())) == expected
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [3, 1_000, 10_000_000])
def test_exact_products(size):
    """Scores that need one prime, or all of them, and more columns than one sum can take."""
    draw = np.random.default_rng(size)
    a, b = draw.integers(-size, size + 1, (20, 150)), draw.integers(-size, size + 1, (30, 150))
    primes, bound = negatives.needed_primes(a, b)
    assert np.array_equal(negatives.products(*[[negatives.remainders(x, p) for p in primes] for x in (a, b)], primes, bound), a @ b.T)
    with pytest.raises(ValueError):
        negatives.needed_primes(a + 2**40, b + 2**40)
