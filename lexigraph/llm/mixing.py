"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each one block of words from one source.  Van der Corput points, sent
through the sources' cumulative weights, name each slot's source; so every stretch of the mix, not
only the whole, is close to the target weights.  A source's documents are shuffled and laid end to
end, and its slots take equal blocks from that row one after another, starting again at its end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators.iterate import materialize

#: Words in a slot.
BLOCK = 512
#: Words, and documents, of a source that one task lays end to end.
RUN_WORDS, RUN_DOCUMENTS = 2_000_000, 5_000
#: Bits of a schedule's points.
_BITS = 48


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn and divide ``share`` of all
    words by them.  None gets more than ``most`` times its size; what that leaves goes to the others
    by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_weight, out = share * sum(sizes.values()), sum(weight.values()), {}
    for s in sorted(order, key=lambda s: most * sizes[s] / weight[s]):
        out[s] = min(most * sizes[s], left * weight[s] / open_weight) if open_weight > 0 else 0.0
        left -= out[s]
        open_weight -= weight[s]
    return {s: out[s] for s in order}


def points_below(count: int, bound: int) -> int:
    """How many of the first ``count`` points lie below ``bound`` (of 2 ** 48)."""
    total, start = 0, 0
    for bit in reversed(range(count.bit_length())):
        if count >> bit & 1:
            first = int(_points(np.array([start], np.uint64))[0])
            gap = 1 << (_BITS - bit)
            total += min(1 << bit, max(0, -(-(bound - first) // gap)))
            start += 1 << bit
    return total


def _points(at: np.ndarray) -> np.ndarray:
    """Van der Corput points as integers: the lowest 48 bits in reverse."""
    x = at.astype(np.uint64)
    for step, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF)):
        x = ((x >> np.uint64(step)) & np.uint64(mask)) | ((x & np.uint64(mask)) << np.uint64(step))
    return ((x >> np.uint64(32)) | (x << np.uint64(32))) >> np.uint64(64 - _BITS)


def schedule(spark, needs: list[int]) -> DataFrame:
    """Slots ``slot``, ``source_no`` and ``rank``: source ``i`` gets the ranks 0 to ``needs[i]`` - 1.

    The few slots by which the points miss a source's number stand at the end.
    """
    total = sum(needs)
    edges = [0, *(round(sum(needs[: i + 1]) / max(1, total) * (1 << _BITS)) for i in range(len(needs)))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(0).to_numpy()
            if len(slots):
                source = np.searchsorted(np.array(edges[1:], np.uint64), _points(slots), side="right")
                order = np.argsort(source, kind="stable")
                kinds, first, n = np.unique(source[order], return_index=True, return_counts=True)
                before = [points_below(int(slots[0]), edges[k + 1]) - points_below(int(slots[0]), edges[k]) for k in kinds]
                rank = np.empty(len(slots), np.int64)
                rank[order] = np.arange(len(slots)) + np.repeat(np.array(before) - first, n)
                keep = rank < np.array(needs)[source]
                yield pa.record_batch([slots[keep], source[keep].astype(np.int32), rank[keep]], ["slot", "source_no", "rank"])

    placed = spark.range(total).mapInArrow(place, "slot long, source_no int, rank long")
    missing, at = [], total
    for i, need in enumerate(needs):
        for rank in range(points_below(total, edges[i + 1]) - points_below(total, edges[i]), need):
            missing.append((at, i, rank))
            at += 1
    return placed.unionByName(spark.createDataFrame(missing, placed.schema)) if missing else placed


def sizes(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document's key, ``source`` and ``size`` in words, counted once and kept in the shared folder."""
    return materialize(df.select(key, F.col("source").cast("string").alias("source"), word_count("text").alias("size")), "sizes")


def mix(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: ``slot``, ``source``, the key, ``epoch``, ``start`` and ``length``.

    ``sized`` has the columns of ``sizes``.  ``start`` and ``length`` count the document's
    words; ``epoch`` tells a document's repetitions apart.  Documents without words have no piece, but
    their sources keep their place in the order of the weights.
    The same rows give the same mix.  One row per source passes through Spark's driver.
    """
    spark = sized.sparkSession
    docs = sized.select(F.col(key).alias("_key"), "source", "size")
    totals = docs.groupBy("source").agg(F.sum("size").alias("n"), F.count_if(F.col("size") > 0).alias("docs")).collect()
    words = {r["source"]: r["n"] for r in totals}
    goal = {s: int(t + 1e-6) for s, t in targets(words, weights, share, most).items()}
    runs = {r["source"]: max(-(-r["n"] // RUN_WORDS), -(-r["docs"] // RUN_DOCUMENTS)) for r in totals}
    table = [(i, s, words[s], goal[s], runs[s]) for i, s in enumerate(goal)]
    plan = spark.createDataFrame(table, "source_no int, _source string, source_size long, goal long, runs int")

    draw = F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 40))
    laid = (
        docs.filter("size > 0").join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("draw", draw)
        .withColumn("run", F.floor(F.col("draw") * F.col("runs") / F.lit(1 << 40)))
    )
    by_run = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        laid.groupBy("source_no", "run").agg(F.sum("size").alias("_n")).select("source_no", "run", F.coalesce(F.sum("_n").over(by_run), F.lit(0)).alias("_before"))
    )
    in_run = Window.partitionBy("source_no", "run").orderBy("draw", "_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = laid.withColumn("_in", F.coalesce(F.sum("size").over(in_run), F.lit(0))).join(offsets, ["source_no", "run"]).withColumn("_at", F.col("_before") + F.col("_in"))

    turns = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(int(np.ceil(most)))))).withColumn("_from", F.col("_at") + F.col("epoch") * F.col("source_size"))
    turns = turns.withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("goal"))).filter("_from < _to")
    pieces = turns.withColumn("rank", F.explode(F.sequence(F.floor(F.col("_from") / BLOCK), F.floor((F.col("_to") - 1) / BLOCK))))
    begin, end = F.greatest("_from", F.col("rank") * BLOCK), F.least("_to", (F.col("rank") + 1) * BLOCK)
    pieces = pieces.select("source_no", "source", "rank", "_key", "epoch", (begin - F.col("_from")).alias("start"), (end - begin).alias("length"))
    slots = schedule(spark, [-(-g // BLOCK) for g in goal.values()])
    return slots.join(pieces, ["source_no", "rank"]).select("slot", "source", F.col("_key").alias(key), "epoch", "start", "length")
