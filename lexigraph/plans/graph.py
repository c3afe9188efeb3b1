"""Queries and jobs over the property graph of a data folder.

Inputs: ``graph_vertices (ord, id, name)``, ``graph_edges (ord, src, dst,
relationship)``, ``graph_starts (request_id, start_id, requested_at)`` and
the comma-separated export in ``csv_graph_lines``.  The graph G is built
once per query by ``load``: a vertex is an id with a named row (the first
by ``ord`` wins); edges with an undeclared end are set aside.  Ids compare as
exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.operators import components as comps
from lexigraph.operators import cores, traversal
from lexigraph.operators.graph import degrees as vertex_degrees
from lexigraph.operators.graph import out_neighbours as neighbours_of
from lexigraph.operators.graph import size_summary, transpose, triangles
from lexigraph.operators.iterate import materialize, number_rows, scratch_path
from lexigraph.operators.layers import longest_paths
from lexigraph.sources.graph import Graph, build_graph, comma_edges, comma_vertices, declared_vertices
from lexigraph.sources.tables import read_table, report

# DuckDB statement of the in- and out-degrees over ``graph_vertices`` and ``graph_edges`` views.
DEGREES_SQL = r"""
WITH named AS (
  SELECT id, ord, name FROM graph_vertices
  WHERE name IS NOT NULL AND regexp_replace(name, '\s', '', 'g') <> ''
),
v AS (
  SELECT id, arg_min(name, ord) AS name FROM named GROUP BY id
),
e AS (
  SELECT src, dst FROM graph_edges WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
)
SELECT v.id,
       trim(regexp_replace(v.name, '[ \t\r\n]+', ' ', 'g')) AS name,
       (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree
FROM v
"""

# DuckDB statement of the edges with an undeclared end, over ``graph_vertices`` and ``graph_edges`` views.
UNDECLARED_ENDPOINTS_SQL = r"""
WITH v AS (
  SELECT DISTINCT id FROM graph_vertices
  WHERE name IS NOT NULL AND regexp_replace(name, '\s', '', 'g') <> ''
)
SELECT ord, src, dst,
       CASE WHEN src NOT IN (SELECT id FROM v) AND dst NOT IN (SELECT id FROM v) THEN 'both'
            WHEN src NOT IN (SELECT id FROM v) THEN 'src' ELSE 'dst' END AS missing
FROM graph_edges
WHERE src NOT IN (SELECT id FROM v) OR dst NOT IN (SELECT id FROM v)
"""

# DuckDB statement of the start check over ``graph_vertices`` and ``graph_starts`` views.
START_RESOLUTION_SQL = r"""
WITH v AS (
  SELECT DISTINCT id FROM graph_vertices
  WHERE name IS NOT NULL AND regexp_replace(name, '\s', '', 'g') <> ''
)
SELECT request_id, start_id, start_id IN (SELECT id FROM v) AS known FROM graph_starts
"""

# DuckDB statement of the breadth-first hop depths, a bounded recursion over the graph's views.
BFS_DEPTHS_SQL = r"""
WITH RECURSIVE v AS (
  SELECT DISTINCT id FROM graph_vertices
  WHERE name IS NOT NULL AND regexp_replace(name, '\s', '', 'g') <> ''
), e AS (
  SELECT DISTINCT src, dst FROM graph_edges WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
), roots AS (
  SELECT DISTINCT start_id AS root FROM graph_starts WHERE start_id IN (SELECT id FROM v)
), b(root, id, depth) AS (
  SELECT root, root, 0 FROM roots
  UNION
  SELECT b.root, e.dst, b.depth + 1 FROM b JOIN e ON b.id = e.src WHERE b.depth < 10
)
SELECT root, id, CAST(min(depth) AS INTEGER) AS depth FROM b GROUP BY root, id
"""


def load(spark: SparkSession, folder: str, validate: bool = False) -> Graph:
    """The folder's graph G, not yet computed; with ``validate`` an empty input fails the load."""
    raw_v = read_table(spark, folder, "graph_vertices").select("id", "ord", "name")
    raw_e = read_table(spark, folder, "graph_edges").select("ord", "src", "dst", "relationship")
    return build_graph(raw_v, raw_e, validate=validate)


def load_for_loops(spark: SparkSession, folder: str, validate: bool = False) -> Graph:
    """The folder's graph G, computed once and kept for jobs that read it many times."""
    g = load(spark, folder, validate)
    return Graph(materialize(g.vertices, "graph-vertices"), materialize(g.edges, "graph-edges"), g.dropped)


def requested_roots(spark: SparkSession, folder: str, g: Graph) -> DataFrame:
    """Distinct requested start ids that are vertices of G, as ``root``."""
    starts = read_table(spark, folder, "graph_starts").select(F.col("start_id").alias("id")).distinct()
    return starts.join(g.vertices.select("id"), "id", "left_semi").select(F.col("id").alias("root"))


# ------------------------------------------------------------------ loading and validation


def vertex_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Declared vertices ``(id, ord, name)``: first named row per id, name cleaned."""
    raw = read_table(spark, folder, "graph_vertices").select("id", "ord", "name")
    return declared_vertices(raw).select("id", "ord", "name")


def graph_load(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Edges of G ``(ord, src, dst, relationship)``; fails on empty inputs.

    Edges with an undeclared end are written, with what they miss, to the folder ``quarantine``, by
    default a new one in the shared checkpoint folder.
    """
    g = load(spark, folder, validate=True)
    g.dropped.write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "quarantined-edges"))
    return g.edges


def undeclared_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Edges with an end the vertex list never declares: ``(ord, src, dst, missing)``."""
    return load(spark, folder).dropped.select("ord", "src", "dst", "missing")


def start_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """For every traversal request, whether its start id is a vertex of G."""
    starts = read_table(spark, folder, "graph_starts").select("request_id", "start_id")
    known = vertex_list_scan(spark, folder).select(F.col("id").alias("start_id"), F.lit(True).alias("known"))
    return starts.join(known, "start_id", "left").select(
        "request_id", "start_id", F.coalesce("known", F.lit(False)).alias("known")
    )


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degree of every vertex of G, isolated vertices included."""
    g = load(spark, folder)
    return vertex_degrees(g.vertices, g.edges)


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex and edge counts of G, with distinct edges, self-loops and dropped edges."""
    g = load(spark, folder)
    return size_summary(g.vertices, g.edges, g.dropped)


def transpose_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge of G reversed, relationship and file position kept."""
    return transpose(load(spark, folder).edges)


def out_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Out-edges ``(root, ord, dst)`` of each requested start vertex."""
    g = load(spark, folder)
    return neighbours_of(g.edges, requested_roots(spark, folder, g))


def comma_vertex_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex lines of the comma-separated export as ``(path, line_no, id, name)``."""
    return comma_vertices(read_table(spark, folder, "csv_graph_lines"))


def comma_edge_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Edge lines of the comma-separated export as ``(path, line_no, src, dst, relationship)``."""
    return comma_edges(read_table(spark, folder, "csv_graph_lines"))


# ------------------------------------------------------------------ breadth-first


def bfs_depths(spark: SparkSession, folder: str, max_depth: int = 10) -> DataFrame:
    """Fewest hops ``(root, id, depth)`` from each requested start, up to ``max_depth``."""
    g = load_for_loops(spark, folder)
    return traversal.bfs(g.edges, requested_roots(spark, folder, g), max_depth)


def bfs_levels(spark: SparkSession, folder: str, max_depth: int = 10) -> DataFrame:
    """Per start and hop distance: how many vertices, and which (ascending)."""
    depths = bfs_depths(spark, folder, max_depth)
    return depths.groupBy("root", "depth").agg(
        F.count(F.lit(1)).alias("vertices"), F.sort_array(F.collect_list("id")).alias("ids")
    )


def reach_by_hop(spark: SparkSession, folder: str, hops: int = 10) -> DataFrame:
    """How far a change at each vertex can spread: about how many vertices it reaches within 0 to ``hops`` hops."""
    g = load(spark, folder)
    return traversal.reach_by_hop(g.vertices, g.edges, hops)


# ------------------------------------------------------------------ components


def _scc(spark: SparkSession, folder: str, g: Graph | None = None) -> DataFrame:
    g = g or load_for_loops(spark, folder)
    return materialize(comps.strong_components(g.vertices, g.edges).select("id", "component"), "scc")


def scc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact strongly connected components, each labelled by its smallest member id."""
    return _scc(spark, folder)


def scc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each strong component with its size and sorted member list."""
    return comps.component_sizes(_scc(spark, folder))


def scc_largest(spark: SparkSession, folder: str) -> DataFrame:
    """The strong component with the most members (ties to the smallest label)."""
    sizes = comps.component_sizes(_scc(spark, folder), members=False)
    return sizes.orderBy(F.desc("size"), F.asc("component")).limit(1)


def scc_count(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices, strong components, and components with at least two members."""
    sizes = comps.component_sizes(_scc(spark, folder), members=False)
    return sizes.agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("vertices"),
        F.count(F.lit(1)).alias("components"),
        F.count(F.when(F.col("size") >= 2, F.lit(1))).alias("multi_vertex"),
    )


def scc_condensation(spark: SparkSession, folder: str) -> DataFrame:
    """The component graph: edges of G between different strong components, counted."""
    g = load_for_loops(spark, folder)
    labels = _scc(spark, folder, g)
    linked = g.edges.join(labels.select(F.col("id").alias("src"), F.col("component").alias("src_component")), "src").join(
        labels.select(F.col("id").alias("dst"), F.col("component").alias("dst_component")), "dst"
    )
    return (
        linked.where(F.col("src_component") != F.col("dst_component"))
        .groupBy("src_component", "dst_component")
        .agg(F.count(F.lit(1)).alias("edges"))
    )


def dependency_layers(g: Graph, labels: DataFrame) -> DataFrame:
    """Each vertex's group, layer and whether the group is circular, given strong components ``labels``."""
    ends = [labels.select(F.col("id").alias(end), F.col("component").alias(f"_{end}")) for end in ("src", "dst")]
    linked = g.edges.select("src", "dst").join(ends[0], "src").join(ends[1], "dst")
    between = linked.where("_src <> _dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst"))
    groups = labels.groupBy("component").agg(F.count(F.lit(1)).alias("_members"))
    layers = longest_paths(groups.select(F.col("component").alias("id")), between.distinct())
    loops = g.edges.where("src = dst").select(F.col("src").alias("id"), F.lit(True).alias("_loop")).distinct()
    placed = labels.join(groups, "component").join(layers.withColumnRenamed("id", "component"), "component").join(loops, "id", "left")
    return placed.select("id", "component", F.col("length").cast("int").alias("layer"), ((F.col("_members") > 1) | F.coalesce("_loop", F.lit(False))).alias("circular"))


def dependency_layers_job(spark: SparkSession, folder: str, circles: str | None = None, shown: int = 10) -> DataFrame:
    """Put a dependency graph in processing order: ``(id, component, layer, circular)`` per vertex.

    Every edge leads from a lower layer to a higher one, except within a group of vertices that depend
    on each other in a circle.  Those groups are written as ``(component, id)`` rows, sorted, to the
    folder ``circles``, by default a new one in the shared checkpoint folder; the ``shown`` largest are
    printed with their first members.
    """
    g = load_for_loops(spark, folder)
    result = materialize(dependency_layers(g, _scc(spark, folder, g)), "dependency-layers")
    path = circles or scratch_path(spark, "circular-groups")
    result.where("circular").select("component", "id").orderBy("component", "id").write.mode("errorifexists").parquet(path)
    groups = spark.read.parquet(path)
    place = F.row_number().over(Window.partitionBy("component").orderBy("id"))
    first = groups.withColumn("_place", place).where(F.col("_place") <= shown).groupBy("component").agg(F.sort_array(F.collect_list("id")).alias("first"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    report("%d circular groups, all listed in %s", sizes.count(), path)
    for row in sizes.join(first, "component").orderBy(F.desc("members"), "component").limit(shown).collect():
        report("%s: %d members: %s%s", row["component"], row["members"], ", ".join(row["first"]), ", ..." if row["members"] > shown else "")
    return result


def scc_capped(spark: SparkSession, folder: str, iterations: int = 3) -> DataFrame:
    """Strong components found within ``iterations`` passes.

    Vertices still open after the last pass keep their own id and are marked as not ``resolved``.
    """
    g = load_for_loops(spark, folder)
    return comps.strong_components(g.vertices, g.edges, max_passes=iterations)


def label_propagation(spark: SparkSession, folder: str, max_rounds: int = 20) -> DataFrame:
    """Minimum-label propagation forward then backward, each phase capped at ``max_rounds``."""
    g = load_for_loops(spark, folder)
    return comps.label_propagation(g.vertices, g.edges, max_rounds)


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components, labelled by the smallest member id."""
    g = load_for_loops(spark, folder)
    return comps.weak_components(g.vertices, g.edges)


def numbered_components(labels: DataFrame) -> DataFrame:
    """Number components 0..k-1 in the order of their labels."""
    numbered = number_rows(labels.select("component").distinct(), ["component"], "_n")
    return labels.join(numbered, "component").select("id", (F.col("_n") - 1).alias("component"))


METHODS = ("smallest_id", "numbered", "propagation")


def compare_methods(labelled: DataFrame, methods: tuple[str, ...] = METHODS) -> DataFrame:
    """Pairwise comparison of label columns of ``labelled`` (one row per vertex).

    Two labellings partition the vertices identically exactly when the number
    of distinct label pairs equals the number of distinct labels of each.
    """
    pairs = [(a, b) for i, a in enumerate(methods) for b in methods[i + 1:]]
    aggs = [F.count_distinct(m).alias(f"n_{m}") for m in methods]
    aggs += [F.count_distinct(F.struct(a, b)).alias(f"n_{a}__{b}") for a, b in pairs]
    counts = labelled.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("method_a"),
            F.lit(b).alias("method_b"),
            F.col(f"n_{a}").alias("components_a"),
            F.col(f"n_{b}").alias("components_b"),
            (F.col(f"n_{a}") == F.col(f"n_{b}")).alias("same_count"),
            ((F.col(f"n_{a}__{b}") == F.col(f"n_{a}")) & (F.col(f"n_{a}__{b}") == F.col(f"n_{b}"))).alias("same_partition"),
        )
        for a, b in pairs
    ]
    return counts.select(F.inline(F.array(*rows)))


def _all_labels(spark: SparkSession, folder: str, g: Graph) -> DataFrame:
    labels = _scc(spark, folder, g)
    numbered = numbered_components(labels)
    prop = comps.label_propagation(g.vertices, g.edges)
    return materialize(
        labels.select("id", F.col("component").alias("smallest_id"))
        .join(numbered.select("id", F.col("component").alias("numbered")), "id")
        .join(prop.select("id", F.col("component").alias("propagation")), "id"),
        "scc-methods",
    )


def scc_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare component methods pairwise: label counts and whether the partitions agree."""
    g = load_for_loops(spark, folder)
    return compare_methods(_all_labels(spark, folder, g))


def scc_all_methods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees, strong components and label propagation per vertex, with printed comparisons.

    Prints vertex and edge counts, component sizes and the largest component,
    and for each pair of methods whether counts and partitions agree.
    """
    g = load_for_loops(spark, folder, validate=True)
    labelled = _all_labels(spark, folder, g)
    deg = vertex_degrees(g.vertices, g.edges)
    result = deg.join(labelled, "id").select(
        "id", "in_degree", "out_degree", F.col("smallest_id").alias("scc"), "propagation"
    )
    report("graph: %d vertices, %d edges (%d dropped)", g.vertices.count(), g.edges.count(), g.dropped.count())
    sizes = comps.component_sizes(labelled.select("id", F.col("smallest_id").alias("component")), members=False)
    largest = sizes.orderBy(F.desc("size"), F.asc("component")).first()
    report("%d strong components; largest %s with %d vertices", sizes.count(), largest["component"], largest["size"])
    for row in compare_methods(labelled).collect():
        report(
            "%s vs %s: %d vs %d components, same count %s, same partition %s",
            row["method_a"], row["method_b"], row["components_a"], row["components_b"], row["same_count"], row["same_partition"],
        )
    return result


# ------------------------------------------------------------------ neighbourhoods


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's neighbours, triangles and clustering coefficient, edge directions aside."""
    g = load_for_loops(spark, folder)
    return triangles(g.vertices, g.edges)


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's neighbours and core number, to tell the graph's backbone from its fringe."""
    g = load_for_loops(spark, folder)
    return cores.core_numbers(g.vertices, g.edges)
