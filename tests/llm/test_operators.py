"""Corpus operators on small made-up rows, odd ones included, against brute force or exact round trips."""

from __future__ import annotations

import itertools
import os
import random
import textwrap
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexigraph.llm import language, licenses, mixing, neardup, packing, quality, search, syncmers, toxicity, warc
from lexigraph.llm.groups import connected

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, extra string, score int"


def docs(spark, rows):
    """Documents with a null in any column that isn't given, and columns that operators also use."""
    return spark.createDataFrame([(*r, *[None] * (6 - len(r))) for r in rows], DOCS)


def words(seed, n, letters="abcdefghij"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)]


def odd_texts():
    return [None, "", "   \n", "!!! 12", "one", "ß İ 漢字 \U0001f600", "x" * 200_000, " ".join(words(1, 30_000))]


def test_language(spark):
    rows = [(i, " ".join(words(i, 60, "abcde" if i % 2 else "vwxyz")), "low" if i % 2 else "high") for i in range(40)]
    model = language.fit(docs(spark, rows), "text", "lang", "doc_id")
    odd = [(100 + i, t) for i, t in enumerate(odd_texts())]
    mixed = docs(spark, rows + odd).withColumn("lang_pred", F.lit("old"))
    found = {r["doc_id"]: r for r in language.identify(mixed, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[100 + i]["lang_pred"] for i in range(4)] == ["und"] * 4
    assert all(0 <= r["lang_score"] <= 1 for r in found.values()) and "extra" in found[0]
    unlabelled = language.fit(docs(spark, odd), "text", "lang", "doc_id")
    assert {r["lang_pred"] for r in language.identify(docs(spark, rows), unlabelled).collect()} == {"und"}


def test_samples_take_from_every_text():
    texts = ["a" * 500, "b" * 9, "c" * 500, "d" * 500]
    assert language.sample(texts, 310) == " " + "a" * 99 + " " + "b" * 9 + " " + "c" * 99 + " " + "d" * 99
    assert language.sample(texts, 10_000) == "".join(f" {t}" for t in texts) and language.sample([], 10) == ""


def test_letters_beyond_the_basic_plane():
    """Emoji aren't letters there; Gothic letters are."""
    gothic = "".join(chr(0x10330 + i % 17) for i in range(60))
    model = language.LanguageModel((("got", gothic), ("low", " ".join(words(1, 60)))))
    found = [lang for lang, _ in language.classify(["\U0001f600\U0001f680", "\U0001f600 12", gothic[5:40], "abc \U0001f600"], model)]
    assert found == ["und", "und", "got", "low"]


def test_large_alphabets_stay_small():
    """Four made-up languages of 1,500 letters each, all different, as in scripts with a sign for each word."""
    draw = np.random.default_rng(1)
    signs = [[chr(0x4E00 + 1500 * i + int(n)) for n in (draw.zipf(1.2, 16_000) - 1) % 1500] for i in range(4)]
    tracemalloc.start()
    model = language.LanguageModel(tuple((str(i), "".join(s)) for i, s in enumerate(signs)))
    found = language.classify(["".join(draw.permutation(s[:400])) for s in signs], model)
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
    assert [lang for lang, _ in found] == ["0", "1", "2", "3"]


def test_phrases_are_longest_matches():
    sample, text = " ".join(words(3, 80, "abc")), "".join(words(4, 40, "abc"))[: language.BLOCK]
    at, phrases = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        at, phrases = end, phrases + 1
    letters, found = language.Parser([sample]).parse([text, None])
    assert letters.tolist() == [len(text), 0] and found[0, 0] == phrases


def test_quality(spark):
    good = [(i, " ".join(words(i, 80)), "en", "site") for i in range(60)]
    bad = [(100 + i, " ".join(w.upper() + "!!" for w in words(i, 80)), None, None) for i in range(60)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 100)) for r in good[::2] + bad[::2]] + [(1, None)], "doc_id long, quality int")
    everything = docs(spark, good + bad + [(200 + i, t) for i, t in enumerate(odd_texts())]).withColumns({"_key": F.lit(1), "_y": F.lit("old")})
    rated = {r["doc_id"]: r["quality_score"] for r in quality.score(everything, quality.fit(everything, labels)).collect()}
    assert len(rated) == 128 and all(0 <= s <= 1 for s in rated.values())
    assert all((rated[r[0]] >= 0.5) == (r[0] < 100) for r in good + bad)
    none = quality.score(everything, quality.fit(everything, labels.limit(0)))
    assert {r["quality_score"] for r in none.collect()} == {0.5}


def test_toxicity(spark):
    rows = [(i, " ".join([*words(i, 50), "Zounds!"] if i % 3 == 0 else words(i, 50))) for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 60)] + [(61, None)], "doc_id long, toxic int")
    everything = docs(spark, rows + [(200 + i, t) for i, t in enumerate(odd_texts())])
    rated = {r["doc_id"]: r for r in toxicity.score(everything, toxicity.fit(everything, labels)).collect()}
    assert all((rated[i]["toxicity"] >= 0.5) == (i % 3 == 0) for i in range(90))
    assert rated[63]["evidence"][0]["toxic"] == 1 and rated[200]["evidence"] == [] and rated[200]["toxicity"] < 0.5
    none = toxicity.score(everything, toxicity.fit(everything, labels.limit(0)))
    assert none.count() == 98


def test_mislabelled_examples_are_not_believed():
    """Ten clean examples are called toxic here; neither they nor their copies are scored by their own labels."""
    text = {i: " ".join([*words(i, 50), *(["zounds", "egad"] if i % 3 == 0 else [])]) for i in range(300)}
    wrong = [i for i in range(300) if i % 30 == 1]
    index = toxicity.build_index([(i, t, int(i % 3 == 0 or i in wrong)) for i, t in text.items()], 0.4)
    near = index.search_all([index.vector(text[i]) for i in text], copies=False)
    marked = {i for i, found in zip(text, near, strict=True) if index.score(found) >= 0.5}
    assert marked == {i for i in text if i % 3 == 0}


def test_nearest_examples_are_exact():
    names = [f"bad{c}" for c in "abcdefgh"]
    draw = random.Random(2)
    examples = [(i, " ".join(draw.choices(names, k=5) if i % 2 else words(i, 5)), i % 2) for i in range(400)]
    index = toxicity.build_index(examples, 0.5)
    text = dict((i, t) for i, t, _ in examples)
    vectors = [index.vector(text[i]) for i in index.ids]
    dense = np.zeros((len(vectors), len(index.terms)))
    for row, v in zip(dense, vectors):
        if v:
            row[[t for t, _ in v]] = index.weights(v)
    for at in range(0, 400, 7):
        cosines = np.round(dense @ dense[at], 9)
        best = sorted((-c, e) for e, c in enumerate(cosines) if c > 0 and e != at)[: index.neighbours]
        assert [e for _, e in index.search(vectors[at], at)] == [e for _, e in best]


def test_rare_toxic_words_count():
    """Two toxic examples hold a word that no other example has, and not the usual toxic one."""
    examples = [(i, " ".join([*words(i, 50), *(["gadzooks"] if i in (1, 3) else ["zounds"] if i % 2 else [])]), i % 2) for i in range(200)]
    index = toxicity.build_index(examples, 0.5)
    near = index.search(index.vector("Gadzooks, said the unheard-of"))
    assert sorted(index.ids[e] for _, e in near) == [1, 3]
    assert index.score(near) > index.score(index.search(index.vector(" ".join(words(999, 50)))))
    assert set(index.terms) == {w for _, text, _ in examples for w in text.split()}


def brute_groups(rows):
    sets = {}
    for key, text in rows:
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(s), root[k]) for k, s in sets.items()}


@pytest.mark.parametrize("rows_together", [neardup.BUCKET_ROWS, 8])
def test_near_duplicates(spark, monkeypatch, rows_together):
    """With few rows in a bucket, and few shingles in a group, both are dealt to several tasks."""
    monkeypatch.setattr(neardup, "BUCKET_ROWS", rows_together)
    if rows_together == 8:
        monkeypatch.setattr(neardup, "GROUP_SHINGLES", 2000)
    draw, rows = random.Random(7), list(enumerate(odd_texts()))
    for group in range(6):
        base = words(group, 120)
        for _ in range(12):  # copies with a few changes, so that some are linked only through others
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(500, "A b"), (501, "a  B\n"), (502, "a b c")]
    found = {r["doc_id"]: r for r in neardup.near_duplicates(docs(spark, rows)).collect()}
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == brute_groups(rows)
    assert all(r["kept"] == (k == r["component_id"]) for k, r in found.items())


def test_word_hashes_tell_words_apart():
    long = "y" * (2 * neardup.SLICE - 3)
    text = " ".join(["Ab", long, "ab\tba", *words(4, 40_000), long, "é É \x1c \x85", long + "y", "ba"]) + "\r\n"
    found, split = neardup.word_hashes(text.encode()), text.encode().lower().split()
    assert len(found) == len(split) and len(set(zip(found.tolist(), split))) == len(set(split)) == len(set(found.tolist()))


def test_sketches_estimate_distance():
    for shared in (1000, 900, 800):
        a, b = np.arange(1000), np.arange(1000 - shared, 2000 - shared)
        x, y = (neardup.samples((s.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) for s in (a, b))
        sketches = [np.frombuffer(neardup.odd_sketch(s), np.uint64) for s in (x, y)]
        assert neardup.estimated_distance(*sketches) == pytest.approx(1 - shared / (2000 - shared), abs=0.15)


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = {r["id"]: r["root"] for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_search(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 6))
    vectors = [(i, (centres[i % 12] + 0.02 * draw.normal(size=6)).tolist()) for i in range(900)]
    vectors += [(900 + i, [0.5] * 6) for i in range(90)]  # equal scores
    odd = [(2000, None), (2050, []), (2100, [float("nan")] * 6), (2150, [None] * 6), (2200, [float("inf")] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in search.top_inner_products(df, F.col("vec_id") % 50 == 0).collect()}
    ids, x = np.array([i for i, _ in vectors]), np.floor(256 * np.array([v for _, v in vectors]))
    for q in range(0, 990, 50):
        scores = x @ x[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        assert [got[q, i + 1] for i in range(5)] == [(ids[j], scores[j]) for j in best]
    assert len(got) == 100
    assert search.top_inner_products(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_fingerprints(spark):
    text = " ".join(words(5, 400))
    near, far = text[:1500] + " ".join(words(6, 60)), " ".join(words(9, 400, "klmnopqrst"))
    a, b, c = syncmers.fingerprints([text, near, far])
    assert syncmers.likeness(a, b) > 0.5 > 0.1 > syncmers.likeness(a, c)
    # The choice of a stretch doesn't depend on what surrounds it.
    at, hashes = syncmers.syncmers(np.array([ord(x) for x in text]))
    later, shifted = syncmers.syncmers(np.array([ord(x) for x in "prefix" + text]))
    assert set(zip(at + 6, hashes)) == {(p, h) for p, h in zip(later, shifted) if p >= 6}
    rows = docs(spark, list(enumerate([*odd_texts(), *odd_texts()])))
    found = [r[0] for r in rows.orderBy("doc_id").select(syncmers.fingerprint("text")).collect()]
    assert found[:8] == found[8:] and found[0] == found[1] == "" and len(set(found)) == 7
    assert syncmers.likeness("", "") == 1 and syncmers.likeness(a, "") == 0


def test_archives(spark, tmp_dir):
    pages = [(i, f"http://example.org/{i}", f"<html>{' '.join(words(i, 300))}</html>") for i in range(60)]
    pages += [(70, None, None), (71, "a b\nc", ""), (72, "x", "é" * 200_000), (73, "y", pages[3][2]), (74, "z", pages[3][2])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, tmp_dir + "/archives")
    got = {r["page_id"]: r for r in warc.read_archives(spark, tmp_dir + "/archives").collect()}
    assert len(got) == len(pages)
    last = {html or "": page for page, _, html in pages}
    for page, _, html in pages:
        row, first = got[page], last[html or ""]
        assert row["payload_bytes"] == len((html or "").encode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == page else ("revisit", first))
        assert first != page or bytes(row["payload"]) == (html or "").encode()
    warc.write_archives(df.limit(0), tmp_dir + "/none")
    assert warc.read_archives(spark, tmp_dir + "/none").count() == 0


def test_licenses(spark):
    text = "Some text.\nReleased under the MIT License.\nThis work is licensed under the GNU General Public Licence, version 3."
    rows = [(1, text), (2, "The licence plate was lost."), *[(10 + i, t) for i, t in enumerate(odd_texts())]]
    found = sorted((r["start"], r["license"], text[r["start"] : r["end"]], r["differences"]) for r in licenses.scan(docs(spark, rows)).collect())
    assert [f[1] for f in found] == ["MIT", "GPL-3.0"]
    assert found[0][2:] == ("Released under the MIT License", [])
    assert found[1][3] == ["-license", "+licence"]
    for name, wording in licenses.NOTICES:
        assert [f["license"] for f in licenses.find(f"Before.\n{wording}\nAfter.")][:1] == [name]


def test_neighbouring_licenses_are_all_found():
    """Made-up texts with several notices closer together than a block is long."""
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    assert [(f["license"], f["differences"]) for f in licenses.find(f"{mit}\n{gpl}")] == [("MIT", []), ("GPL-3.0", [])]
    assert [f["start"] for f in licenses.find(f"{mit} {mit} {mit}")] == [0, 32, 64]
    several = [(name, w) for name, w in licenses.NOTICES if len(w) < 90]
    assert [f["license"] for f in licenses.find(" ".join(w for _, w in several))] == [name for name, _ in several]


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Source copies keep this notice.
2. Binary copies show this notice.
{}THIS SOFTWARE IS PROVIDED "AS IS"."""


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("Released under the BSD License.", "BSD"),
        ("Released under the ISC License.", "ISC"),
        ("Released under the Apache License.", None),
        ("Licensed under CC BY-ND 4.0.", None),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", None),
        ("Licensed under the Apache License, Version 1.1.", None),
        ("This work is licensed under the GNU General Public License, version 1.", None),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        (BSD.format(""), "BSD-2-Clause"),
        (BSD.format("3. Neither the name of the author nor those of others may be used to endorse products.\n"), "BSD-3-Clause"),
    ],
)
def test_names_and_versions_are_exact(text, license):
    """Shortened notices made up for this test."""
    assert [f["license"] for f in licenses.find(f"Before.\n{text}\nAfter.")] == ([license] if license else [])


def test_compression_chooses_the_candidates(monkeypatch):
    """With dictionaries that explain nothing, no notice is found."""
    plain = licenses.zstandard.ZstdCompressor(level=6, write_content_size=False)
    blind = [(*rest, plain) for *rest, _ in licenses._templates(licenses.NOTICES)]
    assert licenses.find("Released under the MIT License.")
    monkeypatch.setattr(licenses, "_templates", lambda notices: blind)
    assert not licenses.find("Released under the MIT License.")


def test_wrapped_licenses_are_found():
    for name, wording in licenses.NOTICES:
        for mark in ("", "# ", " * "):
            text = "Before.\n" + textwrap.fill(wording, 70, initial_indent=mark, subsequent_indent=mark) + "\nAfter."
            assert [(f["license"], f["differences"]) for f in licenses.find(text)] == [(name, [])]


@pytest.mark.parametrize(
    ("name", "thing", "license", "version"),
    [("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"), ("LGPL-2.1", "library", "Lesser ", "2.1"), ("LGPL-3.0", "library", "Lesser ", "3"), ("AGPL-3.0", "program", "Affero ", "3")],
)
def test_published_gnu_notices_are_found(name, thing, license, version):
    text = f"""
 * Example is part of a larger work, made up for this test.
 *
 * This {thing} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {license}General Public
 * License as published by the Free Software Foundation; either
 * version {version} of the License, or (at your option) any later version.
 *
 * This {thing} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {license}General Public License for more details.
"""
    (found,) = licenses.find(text)
    assert found["license"] == name and text[found["start"] : found["end"]].endswith("any later version")


def test_mix(spark):
    rows = [(i, " ".join(words(i, 40 + i % 90)), None, [None, "a", "b", "b", "b", "c"][i % 6]) for i in range(600)]
    sized = mixing.sizes(docs(spark, rows + [(1000 + i, t) for i, t in enumerate(odd_texts()[:5])]))
    pieces = mixing.mix(sized).collect()
    size = {r["doc_id"]: (r["source"], r["size"]) for r in sized.collect()}
    totals = {s: sum(n for x, n in size.values() if x == s) for s in ("a", "b", "c", None)}
    goals, taken, by_doc, slots = mixing.targets(totals), dict.fromkeys(totals, 0), {}, {}
    for p in pieces:
        taken[p["source"]] += p["length"]
        by_doc.setdefault(p["doc_id"], []).append(p)
        slots[p["slot"]] = slots.get(p["slot"], 0) + p["length"]
    assert taken == {s: pytest.approx(g, abs=1) for s, g in goals.items()} and max(slots.values()) == mixing.BLOCK
    for doc, own in by_doc.items():
        assert sum(p["length"] for p in own) <= 2 * size[doc][1]
        for _, turn in itertools.groupby(sorted(own, key=lambda p: (p["epoch"], p["start"])), key=lambda p: p["epoch"]):
            at = 0
            for p in turn:  # pieces follow each other from the first word
                assert p["start"] == at
                at += p["length"]
    assert sorted(pieces) == sorted(mixing.mix(sized).collect())
    assert mixing.mix(sized.limit(0)).count() == 0
    assert mixing.targets({"a": 100, "b": 10, None: 0}) == {"a": 145.0, "b": 20.0, None: 0.0}


def test_sources_without_words_keep_their_weight(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 0), ("b", 100), ("c", 100), ("d", 100)])]
    pieces = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    taken = {s: sum(p["length"] for p in pieces if p["source"] == s) for s in "abcd"}
    assert taken == {s: int(t + 1e-6) for s, t in mixing.targets({s: n for _, s, n in rows}).items()} and taken["d"] == 200


def test_points_are_counted():
    points = mixing._points(np.arange(1000, dtype=np.uint64)).astype(object)
    for count, bound in itertools.product((0, 1, 5, 333, 1000), (0, 1, 1 << 40, 3 << 45, 1 << 48)):
        assert mixing.points_below(count, bound) == sum(p < bound for p in points[:count])


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_packing(spark):
    texts = [*odd_texts(), "a <|endoftext|> b", *[" ".join(words(i, 20 + 7 * i)) for i in range(150)]]
    pieces = packing.pack(docs(spark, list(enumerate(texts))), TOKENIZER, 1).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    own, sequences = {}, {}
    for p in pieces:
        own.setdefault(p["doc_id"], []).append(p)
        sequences.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        joined = b"".join(bytes(p["ids"]) for p in sorted(own[i], key=lambda p: p["start"]))
        assert np.frombuffer(joined, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at and p["length"] == len(p["ids"]) // 4
            at += p["length"]
        assert at <= packing.CAPACITY
    assert packing.pack(docs(spark, []), TOKENIZER, 1).count() == 0


def test_windows_are_nearly_equal():
    draw = random.Random(1)
    sizes = [draw.randint(1, 600) for _ in range(500)]
    sums = np.bincount(packing.windows_of(sizes), sizes)
    assert sums.max() <= packing.CAPACITY and sums.max() - sums.min() < 30
    assert packing.partition([8, 7, 6, 5, 4], 2) in ([0, 1, 1, 0, 0], [1, 0, 0, 1, 1], [0, 1, 0, 1, 1], [1, 0, 1, 0, 0], [0, 1, 1, 0, 1], [1, 0, 0, 1, 0])
