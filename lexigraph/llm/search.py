"""Exact search for the greatest inner products with two cover trees.

Queries and data are each indexed in a tree whose nodes are balls: a node's children cover its rows
within half its radius.  Both trees are searched together.  The centres and radii of two nodes bound
every inner product between their rows; a pair of nodes whose bound is below the worst k-th score of
the query node's rows is passed over with all that lies beneath it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.groups import each_group

#: Rows of data, and queries, that meet in one task.
DATA_ROWS, QUERY_ROWS = 8192, 4096
#: A node with fewer rows, or whose rows need more children to cover them, isn't divided.
LEAST_ROWS, MOST_CHILDREN = 64, 24


@dataclass
class Node:
    """Rows ``begin`` to ``end`` of the tree's order, all within ``radius`` of ``centre``."""

    begin: int
    end: int
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """An order of the rows and the root of a cover tree over it."""
    order = np.arange(len(points))

    def grow(begin: int, end: int, centre: np.ndarray) -> Node:
        rows = points[order[begin:end]]
        away = np.linalg.norm(rows - centre, axis=1)
        node = Node(begin, end, centre, float(away.max(initial=0)), [])
        if end - begin < LEAST_ROWS or not node.radius:
            return node
        owner, centres = np.zeros(len(rows), np.int64), [centre]
        while away.max() > node.radius / 2:
            if len(centres) == MOST_CHILDREN:
                return node
            centres.append(rows[away.argmax()])
            new = np.linalg.norm(rows - centres[-1], axis=1)
            owner[new < away] = len(centres) - 1
            away = np.minimum(away, new)
        order[begin:end] = order[begin:end][np.argsort(owner, kind="stable")]
        at = begin
        for middle, n in zip(centres, np.bincount(owner, minlength=len(centres)), strict=True):
            if n:
                node.children.append(grow(at, at + int(n), middle))
                at += int(n)
        return node

    return order, grow(0, len(points), points.mean(axis=0))


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` greatest inner products of each query with the points of other ids, ties to the smaller id.

    Returns query ids, ids and scores, best first for each query.
    """
    query_order, query_root = cover_tree(queries)
    order, root = cover_tree(points)
    query_ids, queries, ids, points = query_ids[query_order], queries[query_order], ids[order], points[order]
    scores = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), np.int64)

    def bound(a: Node, b: Node) -> float:
        return float(a.centre @ b.centre + np.linalg.norm(a.centre) * b.radius + np.linalg.norm(b.centre) * a.radius + a.radius * b.radius)

    def compare(a: Node, b: Node) -> None:
        product = queries[a.begin : a.end] @ points[b.begin : b.end].T
        product[query_ids[a.begin : a.end, None] == ids[None, b.begin : b.end]] = -np.inf
        least = scores[a.begin : a.end, -1]
        if product.shape[1] > k:
            least = np.maximum(least, np.partition(product, -k, axis=1)[:, -k])
        row, column = np.nonzero((product >= least[:, None]) & (product > -np.inf))
        rows = np.concatenate([np.repeat(np.arange(a.end - a.begin), k), row])
        value = np.concatenate([scores[a.begin : a.end].ravel(), product[row, column]])
        name = np.concatenate([found[a.begin : a.end].ravel(), ids[b.begin + column]])
        best = np.lexsort((name, -value, rows))
        first = np.searchsorted(rows[best], np.arange(a.end - a.begin))
        best = best[first[:, None] + np.arange(k)]
        scores[a.begin : a.end], found[a.begin : a.end] = value[best], name[best]

    pairs = [(bound(query_root, root), query_root, root)] if len(ids) and len(query_ids) else []
    while pairs:
        most, a, b = pairs.pop()
        if most * (1 + 1e-9) + 1e-6 < scores[a.begin : a.end, -1].min():
            continue
        if not a.children and not b.children:
            compare(a, b)
        elif b.children and (b.radius >= a.radius or not a.children):
            pairs += sorted(((bound(a, child), a, child) for child in b.children), key=lambda p: p[0])
        else:
            pairs += [(bound(child, b), child, b) for child in a.children]
    real = scores > -np.inf
    return np.repeat(query_ids, k).reshape(-1, k)[real], found[real], scores[real]


def top_inner_products(df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the greatest inner product.

    Components are first turned into whole numbers, floor(``scale`` * x), so scores are exact.
    Returns ``query_id``, ``rank`` from 1, the key and ``score``; ties go to the smaller key.  Null
    vectors and those with null, infinite or NaN components take no part; vectors are compared with
    those of equal length.  Queries meet the data block by block.
    """
    good = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = df.filter(good & (F.size(vector) > 0)).select(F.col(key).cast("long").alias("id"), F.size(vector).alias("width"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    counted = df.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, query_blocks = (max(1, -(-n // most)) for n, most in zip(counted, (DATA_ROWS, QUERY_ROWS), strict=True))

    def spread(seed: int, own: int, other: int, name: str, across: str) -> list[Column]:
        return [F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(own)).cast("int").alias(name), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(across)]

    data = rows.select("id", "width", "v", *spread(1, blocks, query_blocks, "block", "query_block"), F.lit(False).alias("asks"))
    asked = rows.filter("asks").select("id", "width", "v", *spread(2, query_blocks, blocks, "query_block", "block"), F.lit(True).alias("asks"))
    met = data.unionByName(asked).repartition("width", "block", "query_block").sortWithinPartitions("width", "block", "query_block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, ["width", "block", "query_block"], 0):
            ids, asks = table["id"].to_numpy(), np.asarray(table["asks"].to_numpy(), bool)
            vectors = pc.list_flatten(table["v"]).to_numpy().reshape(len(ids), -1)
            columns = search(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)
            yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "id", "score"])

    best = met.mapInArrow(run, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), F.col("score").cast("long").alias("score"))
