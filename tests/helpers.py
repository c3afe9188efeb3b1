"""Build small data folders of project tables for tests."""

from __future__ import annotations

import os

VERTEX_SCHEMA = "ord long, id string, name string"
EDGE_SCHEMA = "ord long, src string, dst string, relationship string"
LINES_SCHEMA = "path string, line_no long, value string"
STARTS_SCHEMA = "request_id long, start_id string, requested_at timestamp"
FS_SCHEMA = (
    "path string, is_dir boolean, length long, modified_at timestamp, replication int, "
    "block_size long, owner string, permission string"
)


def write_table(spark, folder: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def graph_folder(spark, folder: str, edges: str, starts=("A",), extra_vertices=()) -> str:
    """A folder with a graph given as 'A>B,C; B>C' adjacency text, vertex ord by first appearance."""
    order: list[str] = []
    edge_rows = []
    for part in edges.split(";"):
        part = part.strip()
        if not part:
            continue
        src, targets = part.split(">")
        src = src.strip()
        if src not in order:
            order.append(src)
        for dst in targets.split(","):
            dst = dst.strip()
            edge_rows.append((len(edge_rows) + 1, src, dst, None))
    for _, s, d, _ in edge_rows:
        for v in (s, d):
            if v not in order:
                order.append(v)
    for v in extra_vertices:
        if v not in order:
            order.append(v)
    vertex_rows = [(i + 1, v, f"name {v}") for i, v in enumerate(order)]
    write_table(spark, folder, "graph_vertices", vertex_rows, VERTEX_SCHEMA)
    write_table(spark, folder, "graph_edges", edge_rows, EDGE_SCHEMA)
    import datetime

    t = datetime.datetime(2024, 3, 4)
    write_table(spark, folder, "graph_starts", [(i + 1, s, t) for i, s in enumerate(starts)], STARTS_SCHEMA)
    return folder
