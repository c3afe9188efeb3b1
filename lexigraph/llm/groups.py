"""Groups in distributed data: runs of sorted rows in a task, and connected components of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.iterate import materialize_with


def each_group(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Cut batches sorted by ``keys`` into tables that hold whole groups.

    A table has one group, or as many as fit in ``rows`` rows.
    """
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        starts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if waiting and any(waiting[-1][k][-1].as_py() != table[k][0].as_py() for k in keys):
            starts = np.append(0, starts)
        begin = 0
        for start, following in zip(starts, np.append(starts, batch.num_rows)[1:], strict=True):
            held = sum(t.num_rows for t in waiting) + int(start) - begin
            if held and held + following - start > rows:
                yield pa.concat_tables([*waiting, table.slice(begin, int(start) - begin)]).combine_chunks()
                waiting, begin = [], int(start)
        waiting.append(table.slice(begin))
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b``: each linked ``id`` with the smallest one of its component as ``root``.

    Every round hangs each node's greater neighbours, then its smaller ones, on the smallest node
    that it knows; the rounds needed grow with the logarithm of the number of nodes.  The links of a
    round are kept in the shared folder, so a lost executor doesn't set the loop back.
    """
    seen = None
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    marks = {"n": F.count(F.lit(1)), "sum": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))}
    edges, found = materialize_with(edges, "links", **marks)
    while found != seen:
        seen = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges, found = materialize_with(small.select("e.a", "e.b").filter("a <> b").distinct(), "links", **marks)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
