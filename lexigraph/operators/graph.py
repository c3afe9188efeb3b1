"""Basic directed-graph operators on ``(vertices, edges)`` DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.iterate import materialize


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In- and out-degree of every vertex; parallel edges each count, a self-loop adds to both.

    Both degrees come from one grouping: each edge contributes an out-count
    to its source and an in-count to its target, pre-aggregated before the
    shuffle so a hub costs one row per map task.  Vertices without edges get 0.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    per_vertex = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree"))
    return vertices.join(per_vertex, "id", "left").select(
        "id",
        "name",
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
    )


def transpose(edges: DataFrame) -> DataFrame:
    """Reverse every edge, keeping its relationship and file position."""
    return edges.select("ord", F.col("dst").alias("src"), F.col("src").alias("dst"), "relationship")


def size_summary(graph_vertices: DataFrame, edges: DataFrame, dropped: DataFrame) -> DataFrame:
    """One row: vertices, edges, distinct edges, self-loops and dropped edges.

    The per-pair counts are computed once and each input contributes one
    tagged row set to a single conditional aggregation.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    pair_rows = pairs.select(
        F.lit("p").alias("tag"),
        F.col("n").alias("edges"),
        F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(F.lit(0)).alias("loops"),
    )
    vertex_rows = graph_vertices.select(F.lit("v").alias("tag"), F.lit(0).cast("long").alias("edges"), F.lit(0).cast("long").alias("loops"))
    drop_rows = dropped.select(F.lit("d").alias("tag"), F.lit(0).cast("long").alias("edges"), F.lit(0).cast("long").alias("loops"))
    rows = pair_rows.unionByName(vertex_rows).unionByName(drop_rows)

    def count_tag(tag: str) -> F.Column:
        return F.count(F.when(F.col("tag") == tag, F.lit(1))).cast("long")

    return rows.agg(
        count_tag("v").alias("vertices"),
        F.coalesce(F.sum("edges"), F.lit(0)).cast("long").alias("edges"),
        count_tag("p").alias("distinct_edges"),
        F.coalesce(F.sum("loops"), F.lit(0)).cast("long").alias("self_loops"),
        count_tag("d").alias("dropped_edges"),
    )


def out_neighbours(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Out-edges ``(root, ord, dst)`` of each root; ``roots`` has column ``root``."""
    return edges.join(roots.withColumnRenamed("root", "src"), "src", "left_semi").select(
        F.col("src").alias("root"), "ord", "dst"
    )


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles, clustering)`` of every vertex in the undirected simple graph.

    Each link points from the end with fewer neighbours to the other.  Pairs of targets of one
    source are then looked up among the links.  So directed, no vertex has more than the square root
    of twice the number of links as targets, so a hub makes no quadratic list of pairs.
    """
    ends = edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    links = materialize(ends, "links")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    a, b = (degree.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"_{end}")) for end in "ab")
    ranked = links.join(a, "a").join(b, "b")
    out = materialize(ranked.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")), "directed-links")
    wedges = out.select("low", F.col("high").alias("one")).join(out.select("low", F.col("high").alias("two")), "low").where(F.col("one") < F.col("two"))
    closed = wedges.join(out.select(F.col("low").alias("one"), F.col("high").alias("two")), ["one", "two"])
    corners = closed.select(F.explode(F.array("low.id", "one.id", "two.id")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    n, t = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return vertices.select("id").join(degree, "id", "left").join(corners, "id", "left").select(
        "id", n.alias("neighbours"), t.alias("triangles"), F.when(n > 1, t / (n * (n - 1) / 2)).alias("clustering")
    )
