"""Hard negatives: rows that score almost as well as an anchor's true neighbours but bear another label.

Scores are exact inner products of whole numbers, computed by fast float32 matrix products: components
are reduced modulo a few small primes, so that no sum outgrows float32's 24 bits, and the Chinese
remainder theorem turns a pair's remainders back into its score.  Anchors meet the data block by block,
first the rows of their own label to find positives, then all rows to find negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.groups import each_group

#: With remainders of at most half a prime, a sum of 64 products stays below 2**24.
PRIMES, WIDTH = (1021, 1019, 1013, 1009, 997, 991), 64
#: Greatest size of a score.
MOST = 1 << 55
#: Rows of data, and anchors, that meet in one task, and scores held at a time.
DATA_ROWS, ANCHOR_ROWS, SCORES = 32_768, 32_768, 2_000_000
#: Stands for "no row" among scores.
NONE = np.iinfo(np.int64).min


def remainders(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Components modulo ``prime``, between minus and plus half of it."""
    half = prime // 2
    return ((vectors + half) % prime - half).astype(np.float32)


def needed_primes(a: np.ndarray, b: np.ndarray) -> tuple[list[int], int]:
    """Enough primes to tell apart all inner products of rows of ``a`` and ``b``, and a bound of their size."""
    lengths = [float(np.linalg.norm(x.astype(np.float64), axis=1).max(initial=0)) for x in (a, b)]
    bound = int(lengths[0] * lengths[1] * (1 + 1e-9)) + 1
    if bound > MOST:
        raise ValueError("vectors are too long for exact scores in 64 bits")
    count = next(n for n in range(1, len(PRIMES) + 1) if prod(PRIMES[:n]) > 2 * bound)
    return list(PRIMES[:count]), bound


def products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int], bound: int) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, both given as remainders by prime.

    ``bound`` is added to every score while it is put together, so that none is negative.
    """
    total, known = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, prime in zip(a, b, primes, strict=True):
        found = np.full(total.shape, bound % prime, np.int64)
        for at in range(0, x.shape[1], WIDTH):
            found += (x[:, at : at + WIDTH] @ y[:, at : at + WIDTH].T).astype(np.int64)
        total += (found - total) % prime * pow(known, -1, prime) % prime * known
        known *= prime
    return total - bound


def leading(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Column and score of each row's best, then of its second best, and so on; ties to the first column."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        yield column, scores[rows, column]
        scores[rows, column] = NONE


def _meet(data: DataFrame, anchors: DataFrame, blocks: int, parts: int, own_label: bool) -> DataFrame:
    """Copy blocks of data to the parts of the anchors, and the reverse, sorted by the task they meet in."""
    shelf = F.col("label") if own_label else F.lit(0)
    keys = ["shelf", "width", "block", "part"]

    def dealt(df: DataFrame, own: str, n: int, across: str, others: int) -> DataFrame:
        placed = df.withColumns({"shelf": shelf.cast("string"), "width": F.size("v"), own: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")})
        return placed.withColumn(across, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    both = dealt(data, "block", blocks, "part", parts).unionByName(dealt(anchors, "part", parts, "block", blocks), allowMissingColumns=True)
    return both.repartition(*keys).sortWithinPartitions(*keys, "id")


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """For some anchors at a time: their rows, exact scores with a block's data, and the data's ids and labels."""
    for table in each_group(batches, ["shelf", "width", "block", "part"], 0):
        asks = pc.is_valid(table["positives"])
        anchors, data = table.filter(asks), table.filter(pc.invert(asks))
        if not len(anchors) or not len(data):
            continue
        a, b = (pc.list_flatten(t["v"]).to_numpy().reshape(len(t), -1) for t in (anchors, data))
        primes, bound = needed_primes(a, b)
        reduced = [remainders(b, p) for p in primes]
        ids, labels = data["id"].to_numpy(), np.array(data["label"].to_pylist())
        step = max(1, SCORES // len(b))
        for at in range(0, len(a), step):
            yield anchors.slice(at, step), products([remainders(a[at : at + step], p) for p in primes], reduced, primes, bound), ids, labels


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` of another.

    Components become whole numbers, floor(``scale`` * x); a score is the inner product with the anchor,
    and ties go to the smaller key.  A negative scores between ``least`` and ``most`` percent of the
    positive.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.

    Rows with a null key, label or vector, an empty vector, or a component that is null, infinite or NaN
    take no part; vectors are compared with those of equal length.  Of rows that repeat a key, the one
    with the greatest label and vector counts.
    """
    good = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = df.filter(good & (F.size(vector) > 0) & F.col(key).isNotNull() & F.col(label).isNotNull())
    rows = usable.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).alias("label"), whole.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("row"))
    rows = rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")
    counted = usable.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    blocks, parts = (max(1, -(-n // most_rows)) for n, most_rows in zip(counted, (DATA_ROWS, ANCHOR_ROWS), strict=True))
    data, anchors = rows.drop("asks"), rows.filter("asks").drop("asks")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asking, scores, ids, _ in _scores(batches):
            own = asking["id"].to_numpy()
            scores[own[:, None] == ids] = NONE
            for column, score in leading(scores, positives):
                real = score > NONE
                yield pa.record_batch([own[real], ids[column[real]], score[real]], ["anchor_id", "id", "score"])

    nothing = F.array().cast("array<struct<score:long,id:long>>")
    close = _meet(data, anchors.withColumn("positives", nothing), blocks, parts, True).mapInArrow(near, "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    close = close.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives)
    close = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", "id")).alias("positives"))

    def hard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asking, scores, ids, labels in _scores(batches):
            own, known = asking["id"].to_numpy(), asking["positives"].to_pylist()
            scores[np.array(asking["label"].to_pylist())[:, None] == labels] = NONE
            for i in range(max(map(len, known))):
                has = np.array([len(p) > i for p in known])
                mine = np.array([p[i]["score"] if len(p) > i else 0 for p in known])
                name = np.array([p[i]["id"] if len(p) > i else 0 for p in known])
                below = np.where(scores <= (mine * most // 100)[:, None], scores, NONE)
                for column, score in leading(below, negatives):
                    real = has & (score > NONE) & (score >= -(-mine * least // 100))
                    yield pa.record_batch([own[real], name[real], mine[real], ids[column[real]], score[real]], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    met = _meet(data, anchors.join(close, "id"), blocks, parts, False)
    found = met.mapInArrow(hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
