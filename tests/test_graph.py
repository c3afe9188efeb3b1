"""Graph queries on small, odd and random graphs, against textbook algorithms."""

from __future__ import annotations

import collections
import datetime
import itertools
import random
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lexigraph.operators import cores
from lexigraph.operators.cores import core_numbers
from lexigraph.operators.iterate import materialize_with
from lexigraph.plans import graph
from tests import textbook as ref
from tests.helpers import EDGE_SCHEMA, STARTS_SCHEMA, VERTEX_SCHEMA, graph_folder, write_table

NAMES = [f"v{i}" for i in range(8)]
# Two rings joined by a bridge, a tail with a self-loop, a repeated edge and a vertex of its own.
RINGS = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 3), (4, 5), (4, 5), (5, 5), (0, 2)]


def _rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def _folder(spark, pairs):
    folder = tempfile.mkdtemp(prefix="lexigraph-graph-")
    edges = [(NAMES[a], NAMES[b]) for a, b in pairs]
    write_table(spark, folder, "graph_vertices", [(i + 1, v, v) for i, v in enumerate(NAMES)], VERTEX_SCHEMA)
    write_table(spark, folder, "graph_edges", [(i + 1, s, d, None) for i, (s, d) in enumerate(edges)], EDGE_SCHEMA)
    day = datetime.datetime(2024, 1, 1)
    write_table(spark, folder, "graph_starts", [(1, "v0", day), (2, "v3", day)], STARTS_SCHEMA)
    return folder, edges


def test_component_reports(spark, capsys):
    folder, edges = _folder(spark, RINGS)
    scc = ref.scc(NAMES, edges)
    members = collections.defaultdict(list)
    for v in NAMES:
        members[scc[v]].append(v)
    summary = {r["component"]: (r["size"], r["members"]) for r in graph.scc_summary(spark, folder).collect()}
    assert summary == {c: (len(m), m) for c, m in members.items()}
    largest = graph.scc_largest(spark, folder).first()
    assert (largest["component"], largest["size"]) == ("v0", 3)
    assert graph.scc_count(spark, folder).first().asDict() == {"vertices": 8, "components": 5, "multi_vertex": 2}
    between = collections.Counter((scc[a], scc[b]) for a, b in edges if scc[a] != scc[b])
    assert _rows(graph.scc_condensation(spark, folder), "src_component", "dst_component", "edges") == {(*k, n) for k, n in between.items()}
    propagated = ref.label_propagation(NAMES, edges)
    job = {r["id"]: r for r in graph.scc_all_methods_job(spark, folder).collect()}
    for v in NAMES:
        assert (job[v]["scc"], job[v]["propagation"]) == (scc[v], propagated[v])
        assert job[v]["in_degree"] == sum(b == v for _, b in edges)
        assert job[v]["out_degree"] == sum(a == v for a, _ in edges)
    assert "5 strong components; largest v0 with 3 vertices" in capsys.readouterr().out


def test_compared_methods(spark):
    folder, edges = _folder(spark, RINGS)
    same = {(r["method_a"], r["method_b"]): (r["components_a"], r["components_b"], r["same_partition"]) for r in graph.scc_compare(spark, folder).collect()}
    groups = len(set(ref.label_propagation(NAMES, edges).values()))
    assert same == {("smallest_id", "numbered"): (5, 5, True), ("smallest_id", "propagation"): (5, groups, False), ("numbered", "propagation"): (5, groups, False)}


def test_dependency_layers(spark, tmp_dir, capsys):
    """A chain of 70 tasks with short cuts, two circles and a self-loop, against a walk in processing order."""
    pairs = [(f"t{i:02d}", f"t{i + 1:02d}") for i in range(70)] + [(f"t{i:02d}", f"t{i * 7 % 60 + 11:02d}") for i in range(0, 60, 3) if i * 7 % 60 + 11 > i]
    pairs += [("t20", "x"), ("x", "y"), ("y", "x"), ("y", "t40"), ("t05", "t03"), ("z", "z"), ("z", "t69"), ("t01", "t02")]
    names = sorted({v for p in pairs for v in p} | {"alone"})
    folder = graph_folder(spark, tmp_dir, "; ".join(f"{a}>{b}" for a, b in pairs), extra_vertices=["alone"])
    component = ref.scc(names, pairs)
    layer = dict.fromkeys(component.values(), 0)
    for _ in layer:
        for a, b in pairs:
            if component[a] != component[b]:
                layer[component[b]] = max(layer[component[b]], layer[component[a]] + 1)
    found = {r["id"]: (r["component"], r["layer"], r["circular"]) for r in graph.dependency_layers_job(spark, folder, f"{tmp_dir}/circles").collect()}
    circular = {"x", "y", "z", "t03", "t04", "t05"}
    assert found == {v: (component[v], layer[component[v]], v in circular) for v in names} and max(layer.values()) > 60
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_dir}/circles").collect()} == {(component[v], v) for v in circular}
    assert "t03: 3 members: t03, t04, t05\n" in capsys.readouterr().out


def test_neighbours_and_levels(spark):
    folder, edges = _folder(spark, RINGS)
    assert _rows(graph.transpose_graph(spark, folder), "ord", "src", "dst") == {(i + 1, b, a) for i, (a, b) in enumerate(edges)}
    out = {(a, i + 1, b) for i, (a, b) in enumerate(edges) if a in ("v0", "v3")}
    assert _rows(graph.out_neighbours(spark, folder), "root", "ord", "dst") == out
    levels = collections.defaultdict(list)
    for root in ("v0", "v3"):
        for v, d in sorted(ref.bfs(ref.adjacency(edges), root).items()):
            levels[root, d].append(v)
    got = {(r["root"], r["depth"]): (r["vertices"], r["ids"]) for r in graph.bfs_levels(spark, folder).collect()}
    assert got == {k: (len(v), v) for k, v in levels.items()}


def test_reach_by_hop(spark, tmp_dir):
    """A chain of 30 vertices whose every link also leads to leaves of its own, and a ring."""
    pairs = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)] + [(f"c{i:02d}", f"leaf{i:02d}-{j}") for i in range(30) for j in range(20)]
    pairs += [("x", "y"), ("y", "z"), ("z", "x"), ("x", "x"), ("x", "y")]
    folder = graph_folder(spark, tmp_dir, "; ".join(f"{a}>{b}" for a, b in pairs), extra_vertices=["alone"])
    found = {(r["id"], r["hops"]): r["reach"] for r in graph.reach_by_hop(spark, folder, hops=6).collect()}
    names = {v for p in pairs for v in p} | {"alone"}
    assert len(found) == 7 * len(names)
    for root in names:
        depth = ref.bfs(ref.adjacency(pairs), root, 6)
        for hops in range(7):
            exact = sum(d <= hops for d in depth.values())
            assert abs(found[root, hops] - exact) <= 0.1 * exact


def test_core_numbers(spark):
    """Random edges, denser among the first vertices, against plain peeling."""
    draw = random.Random(8)
    names = [f"n{i:03d}" for i in range(150)]
    pairs = [tuple(draw.choices(names[: draw.choice([12, 40, 150])], k=2)) for _ in range(400)]
    vertices, edges = spark.createDataFrame([(v,) for v in names], "id string"), spark.createDataFrame(pairs, "src string, dst string")
    exact = ref.cores(names, pairs)
    found = {r["id"]: (r["neighbours"], r["core"]) for r in core_numbers(vertices, edges).collect()}
    assert {v: core for v, (_, core) in found.items()} == exact and max(exact.values()) > 5 > min(exact.values())
    assert {v: n for v, (n, _) in found.items()} == {v: len({*a, *b} - {v}) for v in names for a, b in [([y for x, y in pairs if x == v], [x for x, y in pairs if y == v])]}


def test_core_claims_bypass_the_driver(spark, monkeypatch):
    """No round broadcasts a table, however small."""
    plans = []

    def planned(df, name="state", **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_with(df, name, **metrics)

    monkeypatch.setattr(cores, "materialize_with", planned)
    vertices, edges = spark.createDataFrame([(v,) for v in "abcd"], "id string"), spark.createDataFrame([*zip("abca", "bcad")], "src string, dst string")
    assert _rows(core_numbers(vertices, edges), "id", "core") == {("a", 2), ("b", 2), ("c", 2), ("d", 1)}
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_hop_limit(spark, tmp_dir):
    path = "; ".join(f"p{i:02d}>p{i + 1:02d}" for i in range(11))
    folder = graph_folder(spark, tmp_dir, path, starts=("p00",))
    assert max(r["depth"] for r in graph.bfs_depths(spark, folder).collect()) == 10


def test_bad_inputs(spark, tmp_dir):
    write_table(spark, tmp_dir, "graph_vertices", [(1, "A", "a"), (2, "B", "  "), (3, "A", "later"), (4, "C", "c\t c ")], VERTEX_SCHEMA)
    write_table(spark, tmp_dir, "graph_edges", [(1, "A", "C", "x"), (2, "A", "B", None), (3, "Z", "Z", None), (4, "Z", "A", None)], EDGE_SCHEMA)
    vertices = {r["id"]: (r["ord"], r["name"]) for r in graph.vertex_list_scan(spark, tmp_dir).collect()}
    assert vertices == {"A": (1, "a"), "C": (4, "c c")}
    missing = {r["ord"]: r["missing"] for r in graph.undeclared_endpoints(spark, tmp_dir).collect()}
    assert missing == {2: "dst", 3: "both", 4: "src"}
    assert graph.graph_size(spark, tmp_dir).first().asDict() == {
        "vertices": 2, "edges": 1, "distinct_edges": 1, "self_loops": 0, "dropped_edges": 3
    }
    kept = _rows(graph.graph_load(spark, tmp_dir, tmp_dir + "/quarantine"), "ord", "relationship")
    assert kept == {(1, "x")}
    assert _rows(spark.read.parquet(tmp_dir + "/quarantine"), "ord", "missing") == {(2, "dst"), (3, "both"), (4, "src")}
    write_table(spark, tmp_dir + "/empty", "graph_vertices", [], VERTEX_SCHEMA)
    write_table(spark, tmp_dir + "/empty", "graph_edges", [], EDGE_SCHEMA)
    with pytest.raises(ValueError):
        graph.graph_load(spark, tmp_dir + "/empty")


graphs = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=18)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(graphs)
def test_random_graphs_match_textbook(spark, pairs):
    folder, edges = _folder(spark, pairs)
    assert {r["id"]: r["component"] for r in graph.scc(spark, folder).collect()} == ref.scc(NAMES, edges)
    assert {r["id"]: r["component"] for r in graph.weak_components(spark, folder).collect()} == ref.weak(NAMES, edges)
    assert {r["id"]: r["component"] for r in graph.label_propagation(spark, folder).collect()} == ref.label_propagation(NAMES, edges)
    adj = ref.adjacency(edges)
    hops = {(root, v, d) for root in ("v0", "v3") for v, d in ref.bfs(adj, root).items()}
    assert _rows(graph.bfs_depths(spark, folder), "root", "id", "depth") == hops
    near = {v: {a if b == v else b for a, b in edges if v in (a, b) and a != b} for v in NAMES}
    expected = set()
    for v in NAMES:
        found, n = sum(b in near[a] for a, b in itertools.combinations(sorted(near[v]), 2)), len(near[v])
        expected.add((v, n, found, found / (n * (n - 1) / 2) if n > 1 else None))
    assert _rows(graph.triangle_counts(spark, folder), "id", "neighbours", "triangles", "clustering") == expected


def test_load_graph_from_text_files(spark, tmp_dir):
    from lexigraph.sources.graph import load_graph_files

    # Made-up vertex and edge files in both supported layouts.
    with open(tmp_dir + "/vertices.txt", "w") as f:
        f.write("# vertices\nA Alice  Smith \nB\nB Bob\nC Carol\nA Again\n")
    with open(tmp_dir + "/edges.txt", "w") as f:
        f.write("# edges\nA B\nB\tC extra\nC Z\n\n")
    g = load_graph_files(spark, tmp_dir + "/vertices.txt", tmp_dir + "/edges.txt")
    assert {r["id"]: r["name"] for r in g.vertices.collect()} == {"A": "Alice Smith", "B": "Bob", "C": "Carol"}
    assert [(r["src"], r["dst"], r["relationship"]) for r in g.edges.orderBy("ord").collect()] == [
        ("A", "B", "edge_A_B"), ("B", "C", "edge_B_C")
    ]
    assert [r["missing"] for r in g.dropped.collect()] == ["dst"]
    with open(tmp_dir + "/vertices.csv", "w") as f:
        f.write('id,name\nA,"Smith, Alice"\nB,Bob\nC,\n')
    with open(tmp_dir + "/edges.csv", "w") as f:
        f.write("src,dst,relationship\nA,B,knows\nB , A\n")
    g = load_graph_files(spark, tmp_dir + "/vertices.csv", tmp_dir + "/edges.csv", sep="comma")
    assert {r["id"]: r["name"] for r in g.vertices.collect()} == {"A": "Smith, Alice", "B": "Bob"}
    assert [(r["src"], r["dst"], r["relationship"]) for r in g.edges.orderBy("ord").collect()] == [
        ("A", "B", "knows"), ("B", "A", None)
    ]
