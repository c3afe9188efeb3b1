"""Core numbers: how deep each vertex sits in the dense part of a graph, edge directions aside."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators.components import MAX_ROUNDS
from lexigraph.operators.iterate import discard, materialize, materialize_with

log = logging.getLogger(__name__)


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, core)``: the greatest k such that the vertex has k neighbours in the k-core.

    Every vertex first takes its number of neighbours for its core number.  In each round it lowers that
    to the greatest k of which k neighbours claim at least as much, until no claim changes; after the first
    round, only neighbours of vertices with a new claim look again.  Claims are counted by value before they
    are compared, so a hub costs one row per distinct claim.  The rounds merge sorted tables instead of
    broadcasting, so no claims pass through the driver.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    pairs = materialize(pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "neighbours")
    degree = pairs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
    state = materialize(degree.select("id", "neighbours", F.col("neighbours").alias("core"), F.lit(True).alias("_changed")), "cores")
    # With a fixed number of partitions, joins by target use them as they are.
    width = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = pairs.repartition(width, "dst").sortWithinPartitions("dst").cache()
    downwards = Window.partitionBy("dst").orderBy(F.desc("core"))
    for done in range(1, MAX_ROUNDS + 1):
        lowered = state.where("_changed").select(F.col("id").alias("dst"))
        told = kept.join(lowered.hint("merge"), "dst", "left_semi").select(F.col("src").alias("dst")).distinct()
        asked = kept.join(told.hint("merge"), "dst", "left_semi") if done > 1 else kept
        claims = asked.join(state.select(F.col("id").alias("src"), "core").hint("merge"), "src").groupBy("dst", "core").agg(F.count(F.lit(1)).alias("n"))
        backed = claims.select("dst", F.least("core", F.sum("n").over(downwards)).alias("k")).groupBy(F.col("dst").alias("id")).agg(F.max("k").alias("k"))
        lower = F.coalesce(F.col("k") < F.col("core"), F.lit(False)).alias("_changed")
        new = state.drop("_changed").join(backed.hint("merge"), "id", "left").select("id", "neighbours", F.least("core", "k").alias("core"), lower)
        old = state
        state, seen = materialize_with(new, "cores", changed=F.count_if("_changed"))
        discard(old)
        if not seen["changed"]:
            log.info("core numbers: settled after %d rounds", done)
            kept.unpersist()
            discard(pairs)
            known = vertices.select("id").distinct().join(state, "id", "left")
            return known.select("id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))
    raise RuntimeError(f"core numbers did not settle within {MAX_ROUNDS} rounds")
