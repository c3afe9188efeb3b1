"""Licence notices found by conditional compression.

A block of text near a licensing word is compressed with each notice's wording as a dictionary.  A
notice that the block holds saves a good part of its own length; those that do are ranked by what they
save and compared with the block word by word.  One is reported if few words differ and none of those
that name the licence or its version.  Where two overlap, the one that saves more stays.
"""

from __future__ import annotations

import re
from bisect import bisect
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
#: Begins after the subject, which is "This program", "This library" or the work's name.
_FREE = "is free software: you can redistribute it and/or modify it under the terms of the GNU {0}"
#: A short sentence, then the published notice: for later versions too, and in two forms for one version only.
_GNU_WORDINGS = (
    "This work is licensed under the GNU {0}, version {1}.",
    _FREE + " as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    _FREE + " as published by the Free Software Foundation, version {1} of the License.",
    _FREE + " version {1} as published by the Free Software Foundation.",
)
#: Usual wordings of licence notices by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("ISC", "Released under the ISC License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((name, wording.format(*rest)) for name, *rest in _GNU for wording in _GNU_WORDINGS),
)
#: Words that name a licence; they must stand in a text as they do in the notice, and so must all with a digit.
NAMES = frozenset("apache bsd isc mit mozilla public gnu general lesser library affero creative commons attribution cc by by-nc by-sa".split())
#: What follows the BSD conditions' first sentence: a third condition, and the end of the conditions.
BSD_THIRD, BSD_END = "neither the name", "this software is provided"
#: A block is looked at if it holds one of these, in lower case.
CUES = ("licen", "copyright", "permission is", "permitted provided")
#: The greatest share of a notice's words that may differ.
DIFFERENT = 0.2
#: The least bytes that a notice saves, as a share of its length.
SAVED = 0.25
#: Characters before and after a cue that make up its block.
REACH = 240

_word = re.compile(r"[\w.+-]*\w")
_cue = re.compile("|".join(CUES))


@lru_cache(maxsize=1)
def _templates(notices: tuple[tuple[str, str], ...]) -> list[tuple]:
    out = []
    for name, wording in notices:
        raw = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words = [m[0] for m in _word.finditer(wording.lower())]
        out.append((name, words, [w in NAMES or any(map(str.isdigit, w)) for w in words], len(raw.as_bytes()), zstandard.ZstdCompressor(level=6, dict_data=raw, write_content_size=False)))
    return out


def find(text: str | None, notices: tuple[tuple[str, str], ...] = NOTICES) -> list[dict]:
    """The notices in a text, in order, none overlapping another.

    Each has ``license``, ``start`` and ``end`` (code points), ``saving`` (the share by which the
    notice shrinks the compressed block) and ``differences`` (words as ``-missing`` or ``+added``).
    A BSD notice without all of its conditions is reported as ``BSD``.
    """
    lowered = (text or "").lower()
    if not any(cue in lowered for cue in CUES):
        return []
    if len(lowered) != len(text):  # a few letters grow in lower case; then places are kept by leaving them as they are
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    plain, passed = zstandard.ZstdCompressor(level=6, write_content_size=False), {}
    for cue in _cue.finditer(lowered):
        begin, end = max(0, cue.start() - REACH), cue.end() + REACH
        words = [m for m in _word.finditer(lowered, begin, min(end, len(lowered)))]
        block = lowered[begin:end].encode("utf-8", "surrogatepass")
        size = len(plain.compress(block))
        for i, (name, wording, telling, length, packer) in enumerate(_templates(notices)):
            if (saved := size - len(packer.compress(block))) < SAVED * length:
                continue
            allowed = int(DIFFERENT * len(wording))
            for first in [j for j, w in enumerate(words) if w[0] in wording[: allowed + 1]]:
                near = [w[0] for w in words[first : first + len(wording)]]
                changes = [c for c in SequenceMatcher(None, wording, near, autojunk=False).get_opcodes() if c[0] != "equal"]
                if changes and changes[-1][0] == "insert" and changes[-1][1] == len(wording):
                    near = near[: changes.pop()[3]]
                wrong = sum(max(b - a, d - c) for _, a, b, c, d in changes)
                renamed = any(any(telling[a:b]) or (a == b and all(telling[max(0, a - 1) : a + 1])) for _, a, b, _, _ in changes)
                if near and wrong <= allowed and not renamed:
                    told = [f"-{w}" for _, a, b, _, _ in changes for w in wording[a:b]] + [f"+{w}" for *_, c, d in changes for w in near[c:d]]
                    notice = {"license": name, "start": words[first].start(), "end": words[first + len(near) - 1].end(), "saving": saved / size, "differences": told}
                    rank = saved, -wrong
                    passed[i, notice["start"]] = max(passed.get((i, notice["start"]), (rank, notice)), (rank, notice), key=lambda p: p[0])
    found: list[dict] = []
    for _, notice in sorted(passed.values(), key=lambda p: p[0], reverse=True):
        at = bisect(found, notice["start"], key=lambda n: n["start"])
        if (at == 0 or found[at - 1]["end"] <= notice["start"]) and (at == len(found) or notice["end"] <= found[at]["start"]):
            found.insert(at, notice)
    for notice in found:
        if notice["license"] == "BSD" and (end := lowered.find(BSD_END, notice["end"])) >= 0:
            notice["license"] = "BSD-3-Clause" if BSD_THIRD in lowered[notice["end"] : end] else "BSD-2-Clause"
    return found


def scan(df: DataFrame, key: str = "doc_id", text: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row per notice found: the key, ``license``, ``start``, ``end``, ``saving`` and ``differences``.

    Texts without a notice, null and empty ones too, have no row.
    """
    kind = "struct<license: string, start: bigint, end: bigint, saving: double, differences: array<string>>"
    arrow = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saving", pa.float64()), ("differences", pa.list_(pa.string()))]))

    @F.arrow_udf(f"array<{kind}>")
    def look(texts: pa.Array) -> pa.Array:
        return pa.array([find(t.as_py(), notices) for t in texts], arrow)

    found = df.select(F.col(key), look(F.col(text)).alias("found"))
    return found.select(key, F.explode("found").alias("notice")).select(key, "notice.*")
