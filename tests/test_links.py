"""Edge-list parsing, rank state round trips and PageRank against hand and brute-force values."""

from __future__ import annotations

import collections
import functools
import os
import random

import pytest

from lexigraph.operators import pagerank as pr
from lexigraph.operators.iterate import checkpoint_root, materialize_with
from lexigraph.plans import links
from lexigraph.sources.links import read_rank_state, write_rank_state
from tests import textbook
from tests.helpers import LINES_SCHEMA, write_table

# Nine pages: a ring with chords, a page that only links out and one that links to itself.
PAGES = "1>2,5; 2>3; 3>4,1,7; 4>5; 5>6,2; 6>1,4; 7>7,3; 8>1,2,3,4; 9>8"


def link_lines(spec: str) -> list[str]:
    out = ["# source\ttarget"]
    for part in spec.split(";"):
        src, targets = part.strip().split(">")
        out += [f"{src}\t{t}" for t in targets.split(",")]
    return out


def folder_with_links(spark, folder, lines):
    write_table(spark, folder, "link_lines", [("crawl/a.tsv", i + 1, v) for i, v in enumerate(lines)], LINES_SCHEMA)
    return folder


def brute_pagerank(lines, steps=10, d=0.85, jump=None, dangling=False, weighted=False):
    pairs = collections.defaultdict(float)
    for v in lines:
        s = v.strip("".join(chr(c) for c in range(33)))
        if not s or s.startswith("#"):
            continue
        t = s.split()
        if len(t) < 2:
            continue
        w = 1.0
        if weighted and len(t) > 2:
            try:
                x = float(t[2])
                w = x if x > 0 and x != float("inf") else 1.0
            except ValueError:
                w = 1.0
        pairs[(t[0], t[1])] = pairs[(t[0], t[1])] + w if weighted else 1.0
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    n = len(nodes)
    total = collections.defaultdict(float)
    for (a, _), w in pairs.items():
        total[a] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(steps):
        m = collections.defaultdict(float)
        for (a, b), w in pairs.items():
            m[b] += r[a] * w / total[a]
        lost = sum(r[v] for v in nodes if v not in total) if dangling else 0.0
        if dangling:
            r = {v: (1 - d) / n + d * (lost / n + m[v]) for v in nodes}
        elif jump is not None:
            r = {v: (1 - d) * (v in jump) / len(jump) + d * m[v] for v in nodes}
        else:
            r = {v: (1 - d) + d * m[v] for v in nodes}
    return r


def test_edge_parsing_skips_odd_lines(spark, tmp_dir):
    # Made-up edge lines with the kinds of noise real crawls carry.
    lines = ["# header", "", "   ", "\t1\t2\r", "3  4 nofollow", "5", "#6 7", "8\t \t9\t0.5", "a b"]
    folder = folder_with_links(spark, tmp_dir, lines)
    got = [(r["line_no"], r["src"], r["dst"]) for r in links.edge_list_scan(spark, folder).orderBy("line_no").collect()]
    assert got == [(4, "1", "2"), (5, "3", "4"), (8, "8", "9"), (9, "a", "b")]
    counts = links.node_count(spark, folder).first().asDict()
    assert counts == {"nodes": 8, "edges": 4, "distinct_edges": 4}


def test_ranks_match_brute_force(spark, tmp_dir):
    lines = link_lines(PAGES)
    folder = folder_with_links(spark, tmp_dir, lines)
    one = {r["id"]: r["rank"] for r in links.ranks(spark, folder, iterations=1).collect()}
    ten = {r["id"]: r["rank"] for r in links.pagerank(spark, folder).collect()}
    exact = brute_pagerank(lines)
    assert one == pytest.approx(brute_pagerank(lines, steps=1)) and ten == pytest.approx(exact)
    best = sorted(exact, key=lambda v: (-round(exact[v], 6), v))
    assert [r["id"] for r in links.pagerank_top(spark, folder, k=3).collect()] == best[:3]
    stats = links.pagerank_stats(spark, folder).first()
    assert (stats["nodes"], stats["max_id"], stats["min_id"]) == (9, best[0], min(exact, key=lambda v: (round(exact[v], 6), v)))
    assert stats["mean_rank"] == pytest.approx(sum(exact.values()) / 9)
    runs = [brute_pagerank(lines, steps=i) for i in range(80)]
    steps = next(i for i in range(1, 80) if max(abs(runs[i][v] - runs[i - 1][v]) for v in exact) < 1e-4)
    assert {r["iterations"] for r in links.pagerank_converged(spark, folder).collect()} == {steps}


def test_adjacency_and_first_state(spark, tmp_dir):
    folder = folder_with_links(spark, tmp_dir, ["b a", "b c", "b a", "c c"])
    lists = {r["id"]: (r["links"], r["out_degree"], r["in_degree"]) for r in links.adjacency_lists(spark, folder).collect()}
    assert lists == {"a": ([], 0, 1), "b": (["a", "c"], 2, 0), "c": (["c"], 1, 2)}
    for state in (links.pagerank_init(spark, folder), links.pagerank_preprocess_job(spark, folder, tmp_dir + "/state")):
        assert {r["id"]: (r["rank"], r["links"]) for r in state.collect()} == {k: (pytest.approx(1 / 3), v[0]) for k, v in lists.items()}
    assert read_rank_state(spark, tmp_dir + "/state").count() == 3


def test_heavy_source_is_split(spark):
    edges = spark.range(1000).selectExpr("'hub' AS src", "cast(id AS string) AS dst", "0.001D AS w")
    table, heavy = pr.split_sources(edges.unionByName(spark.createDataFrame([("1", "hub", 1.0)], edges.schema)), together=50)
    assert [tuple(r) for r in heavy.collect()] == [("hub", 20)]
    sizes = table.where("src = 'hub'").groupBy("part").count().collect()
    assert len(sizes) == 20 and max(r["count"] for r in sizes) < 100
    ranks = spark.createDataFrame([("hub", 1.0), ("1", 0.5)], "src string, rank double")
    assert table.join(pr.copied(ranks, heavy), ["src", "part"]).selectExpr("sum(rank * w)").first()[0] == pytest.approx(1.5)


def test_steps_keep_few_rows(spark, monkeypatch):
    """Ranks move as arrays of whole blocks, also where blocks are small and their links are split."""
    rows = []

    def counted(df, name="state", **metrics):
        written, seen = materialize_with(df, name, **metrics)
        rows.extend([written.count()] if name.startswith("rank-0") else [])
        return written, seen

    monkeypatch.setattr(pr, "materialize_with", counted)
    monkeypatch.setattr(pr, "NODES_TOGETHER", 40, raising=False)
    monkeypatch.setattr(pr, "split_sources", functools.partial(pr.split_sources, together=15))
    draw = random.Random(5)
    pairs = sorted({(str(draw.randrange(200)), str(min(draw.randrange(200), draw.randrange(200)))) for _ in range(700)})
    found = spark.createDataFrame(pairs, "src string, dst string")
    run = pr.run(pr.node_ids(found), pr.weighted_edges(found), iterations=2)
    assert {r["id"]: r["rank"] for r in run.ranks.collect()} == pytest.approx(brute_pagerank([" ".join(pair) for pair in pairs], steps=2))
    assert len(rows) == 2 and max(rows) <= 5


def test_only_the_result_is_left(spark, tmp_dir):
    folder = folder_with_links(spark, tmp_dir + "/data", link_lines(PAGES))
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert links.pagerank(spark, folder).count() == 9
    assert len([f for f in set(os.listdir(root)) - before if f.startswith("rank-")]) == 1


def test_nodes_are_sought_once(spark, tmp_dir):
    """A run reads the nodes several times, which must not go through all links again."""
    folder = folder_with_links(spark, tmp_dir, link_lines(PAGES))
    _, nodes = links._link_graph(spark, folder)
    assert sorted(r["id"] for r in nodes.collect()) == list("123456789")
    assert "Aggregate" not in nodes._jdf.queryExecution().optimizedPlan().toString()


def test_rank_changes(spark, tmp_dir, capsys):
    lines = link_lines(PAGES)
    folder = folder_with_links(spark, tmp_dir, lines)
    state = ["1\t0.01\t2", "1\t0.02\t", "2\t90\t", "gone\t1E-3\t1", "no tabs", "3\t0\t"]
    write_table(spark, folder, "rank_lines", [("ranks/p", i + 1, v) for i, v in enumerate(state)], LINES_SCHEMA)
    got = {r["id"]: (r["old_rank"], r["new_rank"], r["ratio"]) for r in links.rank_change_job(spark, folder).collect()}
    new = brute_pagerank(lines)
    old = {"1": 0.02, "2": 90.0, "gone": 0.001, "3": 0.0}
    assert got.keys() == new.keys() | old.keys()
    for page, (was, now, ratio) in got.items():
        assert was == old.get(page) and now == (pytest.approx(new[page]) if page in new else None)
        assert ratio == (pytest.approx(new[page] / old[page]) if page in new and old.get(page) else None)
    assert "pages: 2 rose, 1 fell, 6 appeared, 1 vanished" in capsys.readouterr().out


def test_lost_mass_and_parallel_edges(spark, tmp_dir):
    folder = folder_with_links(spark, tmp_dir, ["A B", "A B"])
    one = {r["id"]: r["rank"] for r in links.ranks(spark, folder, iterations=1).collect()}
    assert one == pytest.approx({"A": 0.15, "B": 0.575})
    history = {r["iteration"]: r["total"] for r in links.pagerank_history(spark, folder, iterations=2).collect()}
    assert history[0] == pytest.approx(1.0)
    assert sorted(history) == [0, 1, 2]


def test_variants_match_brute_force(spark, tmp_dir):
    lines = link_lines(PAGES) + ["11\t3\t2.5", "11\t4\t0.5", "12\t3\tnofollow", "3\t13"]
    folder = folder_with_links(spark, tmp_dir, lines)
    cases = {
        "dangling": (links.dangling_aware_pagerank, dict(dangling=True)),
        "personal": (links.personalized_pagerank, dict(jump={"7"})),
        "weighted": (links.weighted_pagerank, dict(weighted=True)),
    }
    for name, (fn, kwargs) in cases.items():
        got = {r["id"]: r["rank"] for r in fn(spark, folder).collect()}
        assert got == pytest.approx(brute_pagerank(lines, **kwargs), rel=1e-9), name
    dangling = links.dangling_aware_pagerank(spark, folder).agg({"rank": "sum"}).first()[0]
    assert dangling == pytest.approx(1.0)


def test_fixed_point_is_within_tolerance(spark, tmp_dir):
    lines = link_lines(PAGES)
    folder = folder_with_links(spark, tmp_dir, lines)
    exact = brute_pagerank(lines, steps=400)
    got = {r["id"]: r["rank"] for r in links.pagerank_fixed_point(spark, folder).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-3 * v


def test_fixed_point_takes_few_steps(spark):
    draw = random.Random(3)
    pairs = sorted({(str(draw.randrange(60)), str(draw.randrange(60))) for _ in range(250)} | {("alone", "alone"), ("far", "alone")})
    found = spark.createDataFrame(pairs, "src string, dst string")
    run = pr.run(pr.node_ids(found), pr.weighted_edges(found), tolerance=1.7e-5, relative=True, max_iterations=45)
    exact = brute_pagerank([" ".join(pair) for pair in pairs], steps=300)
    assert {r["id"]: r["rank"] for r in run.ranks.collect()} == pytest.approx(exact, rel=1e-3)


def test_rank_state_round_trip_and_step(spark, tmp_dir):
    # Made-up saved state, including malformed lines that must be skipped.
    state = ["a\t0.5\tb,c,b", "b\t3.2E-5\t", "c\t1\ta", "bad line", "d 1 a", "", "e\t0.25\t,x,"]
    write_table(spark, tmp_dir, "rank_lines", [("ranks/p", i + 1, v) for i, v in enumerate(state)], LINES_SCHEMA)
    parsed = {r["id"]: (r["rank"], list(r["links"])) for r in links.rank_state_scan(spark, tmp_dir).collect()}
    assert parsed == {"a": (0.5, ["b", "c", "b"]), "b": (3.2e-5, []), "c": (1.0, ["a"]), "e": (0.25, ["x"])}
    lines = [r["line"] for r in links.rank_state_lines(spark, tmp_dir).collect()]
    assert "b\t3.2E-5\t" in lines
    out = tmp_dir + "/state"
    write_rank_state(links.rank_state(spark, tmp_dir).select("id", "rank", "links"), out)
    back = {r["id"]: (r["rank"], list(r["links"])) for r in read_rank_state(spark, out).collect()}
    assert back == parsed
    step = {r["id"]: r["rank"] for r in links.pagerank_step(spark, tmp_dir).collect()}
    assert step == pytest.approx({
        "a": 0.15 + 0.85 * 1.0,
        "b": 0.15 + 0.85 * (2 * 0.5 / 3),
        "c": 0.15 + 0.85 * (0.5 / 3),
        "e": 0.15,
        "x": 0.15 + 0.85 * 0.25,
    })


def test_bad_rank_fails(spark, tmp_dir):
    write_table(spark, tmp_dir, "rank_lines", [("ranks/p", 1, "a\tnot-a-number\tb")], LINES_SCHEMA)
    with pytest.raises(Exception):
        links.rank_state_scan(spark, tmp_dir).collect()


def test_jobs_write_snapshots(spark, tmp_dir):
    folder = folder_with_links(spark, tmp_dir + "/data", link_lines(PAGES))
    out = tmp_dir + "/job"
    final = {r["id"]: r["rank"] for r in links.pagerank_job(spark, folder, out).collect()}
    assert final["1"] == pytest.approx(brute_pagerank(link_lines(PAGES))["1"])
    saved = {r["id"]: r["rank"] for r in read_rank_state(spark, out + "/final").collect()}
    assert saved == final
    nine = read_rank_state(spark, out + "/iter08")
    assert nine.count() == 9
    with pytest.raises(Exception):
        write_rank_state(spark.createDataFrame([("a,b", 1.0, [])], "id string, rank double, links array<string>"), tmp_dir + "/bad")


def test_degree_distribution(spark, tmp_dir):
    folder = folder_with_links(spark, tmp_dir, ["a b", "a c", "a c", "b c", "c c"])
    got = {(r["direction"], r["degree"]): r["nodes"] for r in links.link_degree_distribution(spark, folder).collect()}
    assert got == {("out", 2): 1, ("out", 1): 2, ("in", 0): 1, ("in", 1): 1, ("in", 3): 1}


def test_backbone_keeps_the_strongest_ties(spark, tmp_dir):
    draw = random.Random(5)
    lines = [f"{draw.randrange(40)} {draw.randrange(40)}" for _ in range(150)] + [f"hub {n}" for n in range(0, 40, 2)]
    # A chain apart from the rest, a page that links only to itself and lines that are no links.
    lines += [f"c{n:02d}\tc{n + 1:02d}" for n in range(20)] + ["alone alone", "# a comment", "", "single"]
    strengths = collections.Counter(tuple(sorted(v.split())) for v in lines if len(set(v.split())) == 2 and v[0] != "#")
    got = {(r["page_a"], r["page_b"]): r["strength"] for r in links.link_backbone(spark, folder_with_links(spark, tmp_dir, lines)).collect()}
    assert got == textbook.strongest_forest(strengths)


def test_backbone_of_no_links(spark, tmp_dir):
    assert links.link_backbone(spark, folder_with_links(spark, tmp_dir, ["# nothing"])).collect() == []
