"""Queries and jobs over web-link edge lists and saved rank states.

Inputs are the ``link_lines`` table (edge-list text lines) and the
``rank_lines`` table (a saved ``id TAB rank TAB links`` state) of a data
folder.  The PageRank queries share one definition: distinct edges,
``outdeg(u)`` = distinct targets of ``u``, ranks starting at ``1/N`` and the
unnormalised update ``r'(v) = 0.15 + 0.85 * sum r(u) / outdeg(u)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.functions.parse import anchor_weight
from lexigraph.operators import pagerank as pr
from lexigraph.operators.backbone import strongest_forest
from lexigraph.operators.iterate import materialize, scratch_path, spread
from lexigraph.sources.links import format_rank_state, parse_edges, parse_rank_state
from lexigraph.sources.tables import read_table, report

# DuckDB statement of the distinct links over a ``link_lines`` view.
DISTINCT_LINKS_SQL = r"""
WITH kept AS (
  SELECT regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                               '[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS t
  FROM link_lines
)
SELECT t[1] AS src, t[2] AS dst, count(*) AS lines
FROM kept
WHERE t[1] <> '' AND NOT starts_with(t[1], '#') AND len(t) >= 2
GROUP BY 1, 2
"""

# DuckDB statement of the node, edge-line and distinct-edge counts over a ``link_lines`` view.
NODE_COUNT_SQL = r"""
WITH kept AS (
  SELECT regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                               '[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS t
  FROM link_lines
), e AS (
  SELECT t[1] AS src, t[2] AS dst FROM kept WHERE t[1] <> '' AND NOT starts_with(t[1], '#') AND len(t) >= 2
)
SELECT (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS nodes,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges
"""


def edges(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed edge lines ``(path, line_no, src, dst, extra)`` of the folder's link list."""
    return parse_edges(spread(read_table(spark, folder, "link_lines").select("path", "line_no", "value")))


def edge_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept edge line as ``(path, line_no, src, dst)``; repeated edges stay."""
    return edges(spark, folder).select("path", "line_no", "src", "dst")


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(src, dst)`` pairs with the number of lines giving each."""
    return pr.distinct_links(edges(spark, folder))


def node_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct ``nodes``, kept edge lines and distinct edges.

    The distinct pairs are computed once; each pair then tags its source with
    its line count and a pair count and its target with zeros, so a single
    grouping on the id gives all three totals.
    """
    pairs = pr.distinct_links(edges(spark, folder))
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("lines").alias("l"), F.lit(1).alias("p")),
                F.struct(F.col("dst").alias("id"), F.lit(0).cast("long").alias("l"), F.lit(0).alias("p")),
            )
        ).alias("e")
    ).select("e.*")
    per_node = ends.groupBy("id").agg(F.sum("l").alias("l"), F.sum("p").alias("p"))
    return per_node.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("distinct_edges"),
    )


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each node with its sorted distinct targets, out-degree and in-degree."""
    return pr.adjacency(pr.distinct_links(edges(spark, folder)))


def pagerank_init(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Initial rank state: every node at ``1/N`` with its sorted distinct targets."""
    return pr.initial_state(pr.distinct_links(edges(spark, folder)), n)


def _link_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs and the node table, each computed once."""
    pairs = materialize(pr.distinct_links(edges(spark, folder)).select("src", "dst"), "links")
    return pairs, materialize(pr.node_ids(pairs), "nodes")


def ranks(
    spark: SparkSession,
    folder: str,
    iterations: int = pr.ITERATIONS,
    damping: float = pr.DAMPING,
    n: int | None = None,
) -> DataFrame:
    """PageRank of every node after ``iterations`` steps (unnormalised update)."""
    pairs, nodes = _link_graph(spark, folder)
    run = pr.run(nodes, pr.weighted_edges(pairs), n=n, damping=damping, iterations=iterations)
    return run.ranks


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank after 10 steps with damping 0.85; ``(id, rank)``."""
    return ranks(spark, folder)


def _by_rank(desc: bool = True):
    r6 = F.round("rank", 6)
    return [r6.desc() if desc else r6.asc(), F.col("id").asc()]


def top_ranks(state: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest ranks, ties (equal to 6 decimals) by id; numbered by position."""
    top = state.orderBy(*_by_rank()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*_by_rank())).cast("int").alias("position"), "id", "rank")


def rank_stats(state: DataFrame) -> DataFrame:
    """One row: node count, mean rank, highest and lowest node (ties to 6 decimals by smallest id)."""
    r6 = F.round("rank", 6)
    agg = state.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.avg("rank").alias("mean_rank"),
        F.min(F.struct((-r6).alias("k"), F.col("id"), F.col("rank"))).alias("hi"),
        F.min(F.struct(r6.alias("k"), F.col("id"), F.col("rank"))).alias("lo"),
    )
    return agg.select(
        "nodes",
        "mean_rank",
        F.col("hi.id").alias("max_id"),
        F.col("hi.rank").alias("max_rank"),
        F.col("lo.id").alias("min_id"),
        F.col("lo.rank").alias("min_rank"),
    )


def pagerank_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` highest-ranked pages after 10 steps."""
    return top_ranks(ranks(spark, folder), k)


def pagerank_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Node count, mean, highest and lowest ranked node after 10 steps."""
    return rank_stats(ranks(spark, folder))


def pagerank_history(spark: SparkSession, folder: str, out: str | None = None, iterations: int = pr.ITERATIONS) -> DataFrame:
    """Total, mean and node count of the rank state after each step (0 = initial state).

    Each step's state is kept as a Parquet snapshot ``state-NN`` under ``out``
    (a new folder in the shared checkpoint folder by default); the history is
    one grouped read over all snapshots.
    """
    root = (out or scratch_path(spark, "pagerank-history")).rstrip("/")
    pairs, nodes = _link_graph(spark, folder)
    n = nodes.count()
    init = nodes.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    init.write.mode("overwrite").parquet(f"{root}/state-00")

    def keep(i: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{root}/state-{i:02d}")

    pr.run(nodes, pr.weighted_edges(pairs), n=n, iterations=iterations, on_state=keep)
    snaps = spark.read.parquet(f"{root}/state-*").withColumn(
        "iteration", F.regexp_extract(F.col("_metadata.file_path"), r"state-(\d+)", 1).cast("int")
    )
    return snaps.groupBy("iteration").agg(
        F.sum("rank").alias("total"), F.avg("rank").alias("mean"), F.count(F.lit(1)).alias("nodes")
    )


def pagerank_converged(spark: SparkSession, folder: str, tolerance: float = 1e-4, max_iterations: int = 500) -> DataFrame:
    """PageRank run until no rank moves by ``tolerance`` or more in a step; with the step count."""
    pairs, nodes = _link_graph(spark, folder)
    run = pr.run(nodes, pr.weighted_edges(pairs), tolerance=tolerance, max_iterations=max_iterations)
    return run.ranks.select("id", "rank", F.lit(run.iterations).cast("int").alias("iterations"))


def pagerank_fixed_point(spark: SparkSession, folder: str, relative_error: float = 1e-3, max_iterations: int = 2000) -> DataFrame:
    """The fixed point of the rank update, to within ``relative_error`` of every rank.

    Each update shrinks the error by the damping factor, so once the largest relative
    step change is ``c`` the remaining error is about ``c * d / (1 - d)``.  The
    loop stops when that bound is ten times smaller than ``relative_error``.
    """
    d = pr.DAMPING
    step_tol = relative_error * (1 - d) / d / 10
    pairs, nodes = _link_graph(spark, folder)
    run = pr.run(nodes, pr.weighted_edges(pairs), tolerance=step_tol, relative=True, max_iterations=max_iterations)
    return run.ranks


def personalized_pagerank(spark: SparkSession, folder: str, jump_to: tuple[str, ...] = ("7",), iterations: int = pr.ITERATIONS) -> DataFrame:
    """PageRank whose random jumps land on the ``jump_to`` pages, spread evenly over them."""
    pairs, nodes = _link_graph(spark, folder)
    share = (1 - pr.DAMPING) / len(jump_to)
    jump = F.when(F.col("id").isin(list(jump_to)), F.lit(share)).otherwise(F.lit(0.0))
    return pr.run(nodes, pr.weighted_edges(pairs), iterations=iterations, jump=jump).ranks


def weighted_pagerank(spark: SparkSession, folder: str, iterations: int = pr.ITERATIONS) -> DataFrame:
    """PageRank where a link's share follows the anchor weights (third token) of its lines."""
    e = edges(spark, folder).select("src", "dst", anchor_weight(F.col("extra")).alias("weight"))
    pairs = materialize(e.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "weighted-links")
    nodes = materialize(pr.node_ids(pairs), "nodes")
    return pr.run(nodes, pr.weighted_edges(pairs, "weight"), iterations=iterations).ranks


def dangling_aware_pagerank(spark: SparkSession, folder: str, iterations: int = pr.ITERATIONS) -> DataFrame:
    """Normalised PageRank: rank of pages without out-links is spread evenly, ranks sum to 1."""
    pairs, nodes = _link_graph(spark, folder)
    n = nodes.count()
    jump = F.lit((1 - pr.DAMPING) / n if n else 0.0)
    return pr.run(nodes, pr.weighted_edges(pairs), n=n, iterations=iterations, jump=jump, spread_dangling=True).ranks


# ---------------------------------------------------------------- rank state


def rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """The saved rank state of the folder, parsed."""
    return parse_rank_state(read_table(spark, folder, "rank_lines").select("path", "line_no", "value"))


def rank_state_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rank-state lines ``(path, line_no, id, rank, links)``; malformed lines skipped."""
    return rank_state(spark, folder)


def rank_state_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed rank state written back as ``id TAB rank TAB links`` text lines."""
    return format_rank_state(rank_state(spark, folder).select("id", "rank", "links"))


def _state_graph(state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Nodes, weighted edges and links of a parsed state.

    Every id with a line or named in links is a node; each listed link carries
    ``1 / len(links)`` of its source's rank, so a repeated link counts twice.
    """
    state = state.select("id", "rank", "links")
    edge_rows = state.select(
        F.col("id").alias("src"),
        F.explode("links").alias("dst"),
        (F.lit(1.0) / F.size("links")).alias("w"),
    )
    nodes = state.select("id").unionByName(edge_rows.select(F.col("dst").alias("id"))).distinct()
    return nodes, edge_rows, state


def _with_links(ranks_df: DataFrame, state: DataFrame) -> DataFrame:
    links = state.select("id", "links")
    return ranks_df.join(links, "id", "left").select(
        "id", "rank", F.coalesce(F.col("links"), F.array().cast("array<string>")).alias("links")
    )


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One rank update applied to the saved rank state: ``(id, rank, links)``."""
    state = materialize(rank_state(spark, folder).select("id", "rank", "links"), "rank-state")
    nodes, edge_rows, state = _state_graph(state)
    run = pr.run(nodes, edge_rows, initial=state, iterations=1)
    return _with_links(run.ranks, state)


def _text_snapshots(spark: SparkSession, out: str, links: DataFrame):
    """A state callback writing each step as text rank state ``iterNN`` (from 00)."""

    def keep(i: int, df: DataFrame) -> None:
        format_rank_state(_with_links(df, links)).write.mode("overwrite").text(f"{out}/iter{i - 1:02d}")

    return keep


def _publish_final(spark: SparkSession, out: str, last: int) -> None:
    spark.read.text(f"{out}/iter{last - 1:02d}").write.mode("overwrite").text(f"{out}/final")


def _report(state: DataFrame) -> None:
    for row in top_ranks(state, 20).collect():
        report("top %2d  %s  %.6f", row["position"], row["id"], row["rank"])
    stats = rank_stats(state).first()
    report(
        "nodes %d, mean %.6f, highest %s %.6f, lowest %s %.6f",
        stats["nodes"], stats["mean_rank"], stats["max_id"], stats["max_rank"], stats["min_id"], stats["min_rank"],
    )


def pagerank_preprocess_job(spark: SparkSession, folder: str, out: str | None = None, n: int | None = None) -> DataFrame:
    """Turn the raw edge list into an initial text rank state under ``out``.

    Comment, blank and one-token lines are skipped, the nodes are counted
    (unless ``n`` is given) and the state is written as ``id TAB rank TAB
    links`` lines.  Ids containing a comma or tab fail the job.
    """
    target = out or scratch_path(spark, "pagerank-initial")
    state = materialize(pagerank_init(spark, folder, n), "rank-initial")
    format_rank_state(state).write.mode("overwrite").text(target)
    return state


def pagerank_job(spark: SparkSession, folder: str, out: str | None = None, iterations: int = pr.ITERATIONS) -> DataFrame:
    """End-to-end PageRank with text snapshots under ``out``.

    Writes ``initial``, then each step's state to ``iter00`` .. ``iterNN``
    (replacing old output), copies the last to ``final``, prints the top 20 and
    the rank statistics, and returns the final ``(id, rank)``.
    """
    root = (out or scratch_path(spark, "pagerank-job")).rstrip("/")
    pairs, nodes = _link_graph(spark, folder)
    n = nodes.count()
    init = materialize(pr.initial_state(pairs, n), "rank-initial")
    format_rank_state(init).write.mode("overwrite").text(f"{root}/initial")
    run = pr.run(nodes, pr.weighted_edges(pairs), n=n, iterations=iterations, on_state=_text_snapshots(spark, root, init))
    _publish_final(spark, root, run.iterations)
    _report(run.ranks)
    return run.ranks


def pagerank_resume(spark: SparkSession, state: DataFrame, out: str, iterations: int = pr.ITERATIONS) -> DataFrame:
    """Continue PageRank from a parsed state ``(id, rank, links)`` for ``iterations`` steps."""
    state = materialize(state.select("id", "rank", "links"), "rank-state")
    nodes, edge_rows, state = _state_graph(state)
    run = pr.run(nodes, edge_rows, initial=state, iterations=iterations, on_state=_text_snapshots(spark, out, state))
    _publish_final(spark, out, run.iterations)
    return _with_links(run.ranks, state)


def pagerank_resume_job(spark: SparkSession, folder: str, out: str | None = None, iterations: int = pr.ITERATIONS) -> DataFrame:
    """Resume from the folder's saved text rank state and run ``iterations`` more steps.

    Any snapshot written by these jobs (``iterNN`` or ``final``) can be passed
    back through ``read_rank_state`` and ``pagerank_resume`` to continue again.
    """
    root = (out or scratch_path(spark, "pagerank-resume")).rstrip("/")
    return pagerank_resume(spark, rank_state(spark, folder), root, iterations)


def link_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many nodes have each out-degree and in-degree (distinct links): ``(direction, degree, nodes)``.

    The shape of the degree distribution tells how skewed the rank shuffle
    will be and how much mass dead ends (out-degree 0) lose each step.
    """
    adj = pr.adjacency(pr.distinct_links(edges(spark, folder)))
    both = adj.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        ).alias("d")
    ).select("d.*")
    return both.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("nodes"))


def rank_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Saved ranks against those of the current links: ``(id, old_rank, new_rank, ratio)``.

    Of a saved id with several lines the highest rank counts.  A saved rank that is not a number
    fails the job.  Prints how many pages rose, fell, appeared and vanished.
    """
    saved = F.split(F.col("value"), "\t", 3)
    lines = read_table(spark, folder, "rank_lines").where(F.size(saved) == 3).select(saved[0].alias("id"), F.trim(saved[1]).alias("text"))
    number = F.expr("try_cast(text as double)")
    checked = F.when(number.isNull() | F.isnan(number), F.raise_error(F.concat(F.lit("not a rank: "), "text"))).otherwise(number)
    old = lines.groupBy("id").agg(F.max(checked).alias("old_rank"))
    new = ranks(spark, folder).withColumnRenamed("rank", "new_rank")
    ratio = F.when(F.col("old_rank") != 0, F.col("new_rank") / F.col("old_rank"))
    change = materialize(old.join(new, "id", "full").select("id", "old_rank", "new_rank", ratio.alias("ratio")), "rank-change")
    kinds = {"rose": F.col("new_rank") > F.col("old_rank"), "fell": F.col("new_rank") < F.col("old_rank"), "appeared": F.col("old_rank").isNull(), "vanished": F.col("new_rank").isNull()}
    found = change.agg(*[F.count_if(test).alias(kind) for kind, test in kinds.items()]).first()
    report("pages: " + ", ".join(f"{found[kind]} {kind}" for kind in kinds))
    return change


def link_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest and strongest ties that keep all connected pages connected: ``(page_a, page_b, strength)``.

    A tie is as strong as the number of lines that link its two pages, both directions together.
    """
    ends = edges(spark, folder).where(F.col("src") != F.col("dst"))
    pairs = ends.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.count(F.lit(1)).alias("strength"))
    return strongest_forest(pairs).select(F.col("a").alias("page_a"), F.col("b").alias("page_b"), "strength")
