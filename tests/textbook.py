"""Textbook single-machine graph algorithms used as test oracles."""

from __future__ import annotations

import collections


def adjacency(edges):
    adj = collections.defaultdict(list)
    for s, d in edges:
        adj[s].append(d)
    return adj


def reach(adj, root):
    seen, todo = {root}, [root]
    while todo:
        v = todo.pop()
        for w in adj.get(v, []):
            if w not in seen:
                seen.add(w)
                todo.append(w)
    return seen


def scc(vertices, edges):
    adj = adjacency(edges)
    radj = adjacency([(d, s) for s, d in edges])
    comp = {}
    for v in vertices:
        if v not in comp:
            members = reach(adj, v) & reach(radj, v)
            for m in members:
                comp[m] = min(members)
    return comp


def weak(vertices, edges):
    u = adjacency(list(edges) + [(d, s) for s, d in edges])
    comp = {}
    for v in vertices:
        if v not in comp:
            members = reach(u, v)
            for m in members:
                comp[m] = min(members)
    return comp


def bfs(adj, root, max_depth=10):
    depth = {root: 0}
    level = [root]
    d = 0
    while level and d < max_depth:
        d += 1
        nxt = []
        for v in level:
            for w in adj.get(v, []):
                if w not in depth:
                    depth[w] = d
                    nxt.append(w)
        level = nxt
    return depth


def label_propagation(vertices, edges, cap=20):
    label = {v: v for v in vertices}
    for forward in (True, False):
        for _ in range(cap):
            new = dict(label)
            for s, d in edges:
                a, b = (s, d) if forward else (d, s)
                if label[a] < new[b]:
                    new[b] = label[a]
            changed = new != label
            label = new
            if not changed:
                break
    return label


def cores(vertices, edges):
    near = {v: set() for v in vertices}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[v]))
        core[v] = k
        for w in near.pop(v):
            near[w].discard(v)
    return core


def strongest_forest(strengths):
    """Pairs kept when taken by falling strength, then by their ids, leaving out those that close a cycle."""
    group, kept = {}, {}

    def root(v):
        while group.get(v, v) != v:
            v = group[v]
        return v

    for (a, b), strength in sorted(strengths.items(), key=lambda tie: (-tie[1], tie[0])):
        if root(a) != root(b):
            group[root(a)] = root(b)
            kept[a, b] = strength
    return kept
