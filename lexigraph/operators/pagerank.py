"""PageRank as a Spark iteration.

The rank update follows the classic unnormalised form

    r'(v) = jump(v) + d * sum over edges u -> v of r(u) * w(u, v)

where ``w(u, v)`` is the share of ``u``'s rank sent along the edge (``1 /
outdeg(u)`` for plain links; anchor weights for weighted links) and ``jump``
is ``1 - d`` for every node by default.  Nodes without out-links pass nothing
on unless ``spread_dangling`` is set, which divides their mass evenly over all
nodes and makes the ranks a probability distribution.

Layout: nodes are dealt into blocks by their id and numbered within them, so a block's
ranks are one array.  The links of a block are packed into arrays too, partitioned by
block and cached once; blocks with very many links have several parts.  Each iteration
then shuffles only the arrays of ranks and, for each pair of blocks, the sums for the
targets that the links between them have, so a page linked from everywhere costs one
number per block.  The state is written to Parquet in the shared checkpoint folder and
read back every iteration, so the plan stays short and a lost executor recomputes one
iteration.

Where only the fixed point counts, some steps are followed by a leap: a rank whose
changes shrink by a steady factor is moved by all its coming changes at once.  The
steps after a leap correct it, and leaps become ever rarer, so a bad one can't keep
a run from converging.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators.iterate import discard, materialize, materialize_with

log = logging.getLogger(__name__)

DAMPING = 0.85
ITERATIONS = 10


@dataclass
class RankRun:
    """Result of a PageRank run: final state and the number of steps applied."""

    ranks: DataFrame
    iterations: int


def distinct_links(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs with ``lines``, how many edge rows give each."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("lines"))


def node_ids(pairs: DataFrame) -> DataFrame:
    """Every id that appears as a source or a target."""
    return pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def adjacency(pairs: DataFrame) -> DataFrame:
    """Each node with its sorted distinct targets, out-degree and in-degree (distinct sources).

    One shuffle on the node id: each pair contributes its target to the
    source's list and a count of one to the target's in-degree.
    """
    entries = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("link"), F.lit(0).alias("inc")),
                F.struct(F.col("dst").alias("id"), F.lit(None).cast("string").alias("link"), F.lit(1).alias("inc")),
            )
        ).alias("e")
    ).select("e.*")
    grouped = entries.groupBy("id").agg(
        F.sort_array(F.collect_list("link")).alias("links"), F.sum("inc").cast("long").alias("in_degree")
    )
    return grouped.select("id", "links", F.size("links").cast("long").alias("out_degree"), "in_degree")


def initial_state(pairs: DataFrame, n: int | None = None) -> DataFrame:
    """Rank state ``(id, rank, links)``: every node at ``1/N`` with its sorted distinct targets."""
    adj = adjacency(pairs)
    if n is None:
        n = adj.count()
    rank = 1.0 / n if n else 0.0
    return adj.select("id", F.lit(rank).alias("rank"), "links")


#: Nodes of a block.
NODES_TOGETHER = 200_000
#: Links of one block that are kept together; a block with more is split.
LINKS_TOGETHER = 2_000_000
#: Steps before the first leap of a run to the fixed point.
FIRST_LEAP = 12


def weighted_edges(pairs: DataFrame, weight: str | None = None) -> DataFrame:
    """``(src, dst, w)`` with each source's shares summing to one.

    Without ``weight`` every distinct target gets ``1 / outdeg``; otherwise the
    share is proportional to the ``weight`` column.
    """
    own = F.lit(1.0) if weight is None else F.col(weight)
    sums = pairs.groupBy("src").agg(F.sum(own).alias("_sum"))
    return pairs.join(sums, "src").select("src", "dst", (own / F.col("_sum")).cast("double").alias("w"))


def split_sources(edges: DataFrame, together: int = LINKS_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """Edges with a ``part``, partitioned by source and part, and the sources with several parts.

    No part has many more than ``together`` links.  The second table has at most one row for every
    ``together`` links.
    """
    counted = edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("parts"))
    heavy = materialize(counted.where("parts > 1"), "heavy-sources")
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    tagged = edges.join(heavy, "src", "left").select("src", part.alias("part"), "dst", "w")
    return tagged.repartition("src", "part"), heavy


def copied(state: DataFrame, heavy: DataFrame) -> DataFrame:
    """The ranks ``(src, rank)`` once for each part of their source."""
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return state.join(heavy, "src", "left").select("src", "rank", F.explode(parts).alias("part"))


def numbered(nodes: DataFrame, n: int) -> DataFrame:
    """``nodes`` with their ``block`` and their place ``at`` in it, from 0."""
    blocks = max(nodes.sparkSession.sparkContext.defaultParallelism, -(-n // NODES_TOGETHER))
    dealt = nodes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return dealt.withColumn("at", F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1)


def between_blocks(edges: DataFrame, places: DataFrame) -> DataFrame:
    """Edges with the blocks of their ends as ``src`` and ``dst``; ``w`` holds the places there and the share."""
    ends = [places.select(F.col("id").alias(end), F.struct("block", "at").alias(f"_{end}")) for end in ("src", "dst")]
    share = F.coalesce("w", F.lit(0.0)).alias("share")
    link = F.struct(F.col("_src.at").alias("origin"), F.col("_dst.at").alias("target"), share).alias("w")
    return edges.join(ends[0], "src").join(ends[1], "dst").select(F.col("_src.block").alias("src"), F.col("_dst.block").alias("dst"), link)


def _pack_links(links: pd.DataFrame) -> pd.DataFrame:
    """The links of a part in one row, by target; ``masks`` tells which nodes of each block in ``blocks`` are targets."""
    links = links.sort_values(["dst", "target"])
    block, target = links["dst"].to_numpy(), links["target"].to_numpy()
    first = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (target[1:] != target[:-1])])
    blocks, at = np.unique(block[first], return_index=True)
    masks = [np.packbits(np.bincount(places).astype(bool)).tobytes() for places in np.split(target[first], at[1:])]
    packed = {
        "src": links["src"].iloc[0],
        "part": links["part"].iloc[0],
        "origins": links["origin"].to_numpy(np.int32).tobytes(),
        "shares": links["share"].to_numpy(np.float64).tobytes(),
        "firsts": first.astype(np.int32).tobytes(),
        "blocks": blocks.astype(np.int32),
        "starts": at.astype(np.int32),
        "masks": masks,
    }
    return pd.DataFrame({name: [value] for name, value in packed.items()})


def packed_links(tagged: DataFrame) -> DataFrame:
    """Links between blocks, each part of a block in one row.

    The number of partitions is fixed, so that joins use them as they are.
    """
    schema = "src int, part int, origins binary, shares binary, firsts binary, blocks array<int>, starts array<int>, masks array<binary>"
    flat = tagged.select("src", "part", "dst", "w.origin", "w.target", "w.share")
    width = int(tagged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = flat.groupBy("src", "part").applyInPandas(_pack_links, schema)
    return packed.repartition(width, "src", "part").sortWithinPartitions("src", "part").cache()


def _send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each part's links pass on: for each block the sums of its targets, in their order."""
    for rows in parts:
        for row in rows.itertuples():
            passed = np.frombuffer(row.rank)[np.frombuffer(row.origins, np.int32)] * np.frombuffer(row.shares)
            sums = np.split(np.add.reduceat(passed, np.frombuffer(row.firsts, np.int32)), row.starts[1:])
            yield pd.DataFrame({"block": row.blocks, "mask": list(row.masks), "sums": [x.tobytes() for x in sums]})


STATE = "block int, jump binary, sink binary, rank binary, change binary, before binary, moved double, lost double"
STATE_COLUMNS = [column.split()[0] for column in STATE.split(", ")]


def _pack_state(nodes: pd.DataFrame) -> pd.DataFrame:
    """A block's nodes as one row of arrays."""
    nodes = nodes.sort_values("at")
    rank, sink = nodes["rank"].to_numpy(np.float64), nodes["sink"].to_numpy(bool)
    none = np.zeros(len(rank)).tobytes()
    jump = nodes["jump"].to_numpy(np.float64).tobytes()
    return pd.DataFrame([[nodes["block"].iloc[0], jump, sink.tobytes(), rank.tobytes(), none, none, 0.0, rank[sink].sum()]], columns=STATE_COLUMNS)


def _updated(damping: float, extra: float, relative: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """One step of a block's ranks, given its state and what was sent to it."""

    def update(state: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        own = state.iloc[0]
        old, sink = np.frombuffer(own["rank"]), np.frombuffer(own["sink"], bool)
        mass = np.zeros(len(old))
        for mask, sums in zip(sent["mask"], sent["sums"], strict=True):
            mass[np.unpackbits(np.frombuffer(mask, np.uint8), count=len(old)).view(bool)] += np.frombuffer(sums)
        rank = np.frombuffer(own["jump"]) + damping * mass + extra
        change = rank - old
        size = np.abs(change)
        if relative:
            size = np.divide(size, np.abs(rank), out=np.zeros(len(rank)), where=rank != 0)
        kept = [change.tobytes(), own["change"]] if relative else [b"", b""]
        return pd.DataFrame([[own["block"], own["jump"], own["sink"], rank.tobytes(), *kept, size.max(), rank[sink].sum()]], columns=STATE_COLUMNS)

    return update


def _leaping(damping: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Move each rank by all its coming changes, if they go on to shrink as the last one did."""

    def leap(states: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in states:
            for i, own in rows.iterrows():
                change, before = np.frombuffer(own["change"]), np.frombuffer(own["before"])
                factor = np.divide(change, before, out=np.zeros(len(change)), where=before != 0).clip(0, damping)
                rows.at[i, "rank"] = (np.frombuffer(own["rank"]) + change * factor / (1 - factor)).tobytes()
            yield rows

    return leap


def _unpack(states: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node's block, place and rank."""
    for rows in states:
        for block, rank in zip(rows["block"], rows["rank"], strict=True):
            ranks = np.frombuffer(rank)
            yield pd.DataFrame({"block": np.int32(block), "at": np.arange(len(ranks), dtype=np.int32), "rank": ranks})


def run(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    initial: DataFrame | None = None,
    n: int | None = None,
    damping: float = DAMPING,
    iterations: int | None = ITERATIONS,
    jump: F.Column | None = None,
    spread_dangling: bool = False,
    tolerance: float | None = None,
    relative: bool = False,
    max_iterations: int = 1000,
    on_state: Callable[[int, DataFrame], None] | None = None,
) -> RankRun:
    """Iterate the rank update.

    ``nodes`` has ``id`` (and optional extra columns used by ``jump``);
    ``edges`` has ``(src, dst, w)``.  ``initial`` is ``(id, rank)``; by default
    every node starts at ``1/N``.  ``jump`` is the per-node teleport term
    (default ``1 - damping``).  With ``tolerance`` the loop stops after the
    first step whose largest change is below it, failing at ``max_iterations``;
    otherwise it runs exactly ``iterations`` steps.  With ``relative`` changes are
    compared with the new rank, and the run heads for the fixed point without
    keeping to the states of single steps.  ``on_state(i, state)`` receives each step's state
    ``(id, rank)`` (``i`` from 1) to keep a snapshot of it.
    """
    jump_col = jump if jump is not None else F.lit(1.0 - damping)
    if n is None:
        n = nodes.count()
    state = nodes.select("id", jump_col.cast("double").alias("jump"))
    if initial is None:
        state = state.withColumn("rank", F.lit(1.0 / n if n else 0.0))
    else:
        state = state.join(initial.groupBy("id").agg(F.sum("rank").alias("rank")), "id", "left").fillna(0.0, ["rank"])
    places = materialize(numbered(state, n), "places")
    edges = materialize(between_blocks(edges, places), "shares")
    tagged, heavy = split_sources(edges)
    links = packed_links(tagged)

    start = places.withColumn("sink", F.lit(False))
    if spread_dangling:
        linked = edges.select(F.col("src").alias("block"), F.col("w.origin").alias("at"), F.lit(False).alias("sink")).distinct()
        start = places.join(linked, ["block", "at"], "left").fillna(True, ["sink"])
    start = start.select("block", "at", "jump", "sink", "rank").groupBy("block").applyInPandas(_pack_state, STATE)
    metrics = {"lost": F.sum("lost"), "change": F.max("moved")}
    written, seen = materialize_with(start, "rank-init", **metrics)
    state = written

    def ranks() -> DataFrame:
        """The state as ``(id, rank)``."""
        return places.select("id", "block", "at").join(state.select("block", "rank").mapInPandas(_unpack, "block int, at int, rank double"), ["block", "at"]).select("id", "rank")

    step, leap = 0, FIRST_LEAP
    limit = iterations if tolerance is None else max_iterations
    try:
        while step < limit:
            step += 1
            # Merging keeps the links where they are and the ranks away from the driver.
            own = copied(state.select(F.col("block").alias("src"), "rank"), heavy).hint("merge")
            sent = links.join(own, ["src", "part"]).mapInPandas(_send, "block int, mask binary, sums binary")
            extra = damping * (seen["lost"] or 0.0) / n if spread_dangling else 0.0
            new = state.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(_updated(damping, extra, relative), STATE)
            old, (written, seen) = written, materialize_with(new, f"rank-{step:03d}", **metrics)
            discard(old)
            state = written
            if on_state is not None:
                on_state(step, ranks())
            if tolerance is None:
                continue
            change = seen["change"] or 0.0
            log.info("rank step %d: largest change %g", step, change)
            if change < tolerance:
                break
            if relative and step == leap:
                state, leap = state.mapInPandas(_leaping(damping), STATE), 2 * leap
        else:
            if tolerance is not None:
                raise RuntimeError(f"PageRank did not converge to {tolerance} within {max_iterations} iterations")
        return RankRun(materialize(ranks(), "rank-final"), step)
    finally:
        links.unpersist()
        discard(edges, heavy, places, written)
