"""Property-graph inputs: vertex and edge lists, as tables or comma-separated files.

A graph is a pair of DataFrames: ``vertices (id, ord, name)`` and ``edges
(ord, src, dst, relationship)``.  ``ord`` is the position in the source file;
a DataFrame has no row order, so order-dependent algorithms (depth-first
search, default start vertex) read it as a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.parse import csv_fields, edge_tokens, unquote
from lexigraph.functions.text import clean_name, is_blank, strip_control
from lexigraph.operators.iterate import number_rows
from lexigraph.sources.links import parse_edges, read_lines


@dataclass
class Graph:
    """Declared vertices, the edges between them, and the edges left out.

    ``vertices``: ``(id, ord, name)``, one row per id.  ``edges``: ``(ord, src,
    dst, relationship)`` whose both ends are declared; parallel edges and
    self-loops stay.  ``dropped``: ``(ord, src, dst, relationship, missing)``
    for edges with an undeclared end, ``missing`` being ``'src'``, ``'dst'`` or
    ``'both'``.
    """

    vertices: DataFrame
    edges: DataFrame
    dropped: DataFrame


def declared_vertices(raw: DataFrame) -> DataFrame:
    """One row per declared id: the row with the smallest ``ord`` among rows with a name.

    Id-only rows (null or blank name) are not declarations.  The name has its
    whitespace runs collapsed to one space and is trimmed.
    """
    named = raw.where(~is_blank(F.col("name")))
    first = named.groupBy("id").agg(F.min(F.struct("ord", "name")).alias("_f"))
    return first.select("id", F.col("_f.ord").alias("ord"), clean_name(F.col("_f.name")).alias("name"))


def attach_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges with ``src_ok`` and ``dst_ok`` flags telling whether each end is declared."""
    ids = vertices.select("id")
    return edges.join(
        ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok")), "src", "left"
    ).join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "left").select(
        "ord",
        "src",
        "dst",
        "relationship",
        F.coalesce("src_ok", F.lit(False)).alias("src_ok"),
        F.coalesce("dst_ok", F.lit(False)).alias("dst_ok"),
    )


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when an input has no rows."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")


def build_graph(raw_vertices: DataFrame, raw_edges: DataFrame, validate: bool = True) -> Graph:
    """Build a graph from raw vertex rows ``(id, ord, name)`` and edge rows ``(ord, src, dst, relationship)``.

    With ``validate`` an input without rows, or without any declared vertex, is an error.
    """
    if validate:
        require_rows(raw_vertices, "vertex list")
        require_rows(raw_edges, "edge list")
    vertices = declared_vertices(raw_vertices)
    flagged = attach_endpoints(raw_edges.select("ord", "src", "dst", "relationship"), vertices)
    edges = flagged.where(F.col("src_ok") & F.col("dst_ok")).select("ord", "src", "dst", "relationship")
    missing = (
        F.when(~F.col("src_ok") & ~F.col("dst_ok"), "both").when(~F.col("src_ok"), "src").otherwise("dst")
    )
    dropped = flagged.where(~(F.col("src_ok") & F.col("dst_ok"))).select(
        "ord", "src", "dst", "relationship", missing.alias("missing")
    )
    return Graph(vertices, edges, dropped)


def comma_vertices(lines: DataFrame, by_name: bool = True) -> DataFrame:
    """Parse ``id,name`` lines of comma-separated vertex files into ``(path, line_no, id, name)``.

    Lines are trimmed of characters up to U+0020; blank lines and the
    ``id,name`` header are skipped.  The name is everything after the first
    comma, trimmed, with one pair of enclosing double quotes removed.  Lines
    without a comma, or with an empty id or name, are dropped.  With
    ``by_name`` only lines of files named ``vertices.csv`` are read.
    """
    v = strip_control(F.col("value"))
    pos = F.instr(v, ",")
    ident = strip_control(F.substring_index(v, ",", 1))
    name = unquote(strip_control(v.substr(pos + 1, F.length(v))))
    if by_name:
        lines = lines.where(F.col("path").endswith("/vertices.csv"))
    kept = lines.select(
        "path", "line_no", v.alias("_v"), pos.alias("_pos"), ident.alias("id"), name.alias("name")
    )
    return kept.where(
        (F.col("_v") != "") & (F.col("_v") != "id,name") & (F.col("_pos") > 0) & (F.col("id") != "") & (F.col("name") != "")
    ).select("path", "line_no", "id", "name")


def comma_edges(lines: DataFrame, by_name: bool = True) -> DataFrame:
    """Parse ``src,dst[,relationship]`` lines of comma-separated edge files.

    Lines are trimmed; blank lines, ``#`` comments and the ``src,dst,relationship``
    or ``src,dst`` header are skipped.  Fields are split at commas and trimmed;
    lines with fewer than two fields or an empty end are dropped.  An empty
    relationship becomes null; further fields are ignored.  With ``by_name``
    only lines of files named ``edges.csv`` are read.
    """
    v = strip_control(F.col("value"))
    f = csv_fields(F.col("value"))
    if by_name:
        lines = lines.where(F.col("path").endswith("/edges.csv"))
    kept = lines.select(
        "path", "line_no", v.alias("_v"), f.alias("_f")
    )
    return kept.where(
        (F.col("_v") != "")
        & ~F.col("_v").startswith("#")
        & ~F.col("_v").isin("src,dst,relationship", "src,dst")
        & (F.size("_f") >= 2)
        & (F.col("_f")[0] != "")
        & (F.col("_f")[1] != "")
    ).select(
        "path",
        "line_no",
        F.col("_f")[0].alias("src"),
        F.col("_f")[1].alias("dst"),
        F.when(F.get(F.col("_f"), 2) != "", F.get(F.col("_f"), 2)).alias("relationship"),
    )


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """Whitespace vertex-list lines as ``(path, line_no, id, name)``.

    Lines are trimmed of characters up to U+0020; blank lines, ``#`` comments
    and id-only lines are skipped.  The first token is the id and the rest,
    joined by single spaces, the name.
    """
    toks = edge_tokens(F.col("value"))
    return (
        lines.select("path", "line_no", toks.alias("_t"))
        .where(F.col("_t").isNotNull())
        .select(
            "path",
            "line_no",
            F.col("_t")[0].alias("id"),
            F.array_join(F.slice(F.col("_t"), 2, F.size(F.col("_t")) - 1), " ").alias("name"),
        )
    )


def parse_graph_edge_lines(lines: DataFrame) -> DataFrame:
    """Whitespace edge-list lines as ``(path, line_no, src, dst, relationship)``.

    The relationship is ``edge_<src>_<dst>``; further tokens are ignored.
    """
    return parse_edges(lines).select(
        "path", "line_no", "src", "dst", F.concat(F.lit("edge_"), F.col("src"), F.lit("_"), F.col("dst")).alias("relationship")
    )


def load_graph_files(spark, vertices_path: str, edges_path: str, sep: str = "whitespace") -> Graph:
    """Load a graph from vertex and edge text files (``sep`` is ``'whitespace'`` or ``'comma'``).

    File order becomes ``ord``: lines are numbered across the files of each
    input in path and line order.  Missing or empty inputs fail the load,
    repeated vertex ids keep their first declaration, and edges with an
    undeclared end are set aside in ``dropped``.
    """
    v_lines, e_lines = read_lines(spark, vertices_path), read_lines(spark, edges_path)
    if sep == "comma":
        v_rows = comma_vertices(v_lines, by_name=False)
        e_rows = comma_edges(e_lines, by_name=False)
    elif sep == "whitespace":
        v_rows, e_rows = parse_vertex_lines(v_lines), parse_graph_edge_lines(e_lines)
    else:
        raise ValueError("sep must be 'whitespace' or 'comma'")
    raw_v = number_rows(v_rows, ["path", "line_no"], "ord").select("id", "ord", "name")
    raw_e = number_rows(e_rows, ["path", "line_no"], "ord").select("ord", "src", "dst", "relationship")
    return build_graph(raw_v, raw_e, validate=True)
