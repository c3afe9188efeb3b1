"""Document fingerprints from closed syncmers.

A stretch of 15 characters is a closed syncmer if the least of its 8-character substrings, by hash,
is the first or the last one.  That depends on the stretch alone, so an edit elsewhere in the text
never changes which stretches are chosen.  A fingerprint keeps the chosen stretches with the lowest
hashes and their places; two fingerprints are compared by the stretches they share in the same order.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters in an inner substring, and the number of them in a stretch; both are powers of two.
INNER, PLACES = 8, 8
STRETCH = INNER + PLACES - 1
#: Syncmers in a fingerprint.
KEPT = 64
#: Characters handled at a time.
SLICE = 400_000

_P = [np.uint64(0x9E3779B97F4A7C15 ** (1 << i) % (1 << 64)) for i in range(6)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def syncmers(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the closed syncmers in an array of code points."""
    rolled = points.astype(np.uint64) + np.uint64(1)
    for i in range(INNER.bit_length() - 1):
        rolled = rolled[: -(1 << i)] * _P[i] + rolled[1 << i :]
    inner = _mixed(rolled)
    least = inner
    for i in range(PLACES.bit_length() - 1):
        least = np.minimum(least[: -(1 << i)], least[1 << i :])
    at = np.flatnonzero((inner[: len(least)] == least) | (inner[PLACES - 1 :] == least))
    whole = np.zeros(len(at), np.uint64)
    for place in [*range(0, PLACES - 1, INNER), PLACES - 1]:
        whole = whole * _P[4] + rolled[at + place]
    return at, _mixed(whole)


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text, base64 of hashes and places; null and empty texts have an empty one.

    A text without a syncmer, as all under 15 characters are, is one stretch.
    """
    out: list[str] = []
    at = 0
    while at < len(texts):
        part, size = [], 0
        while at + len(part) < len(texts) and size < SLICE:
            part.append(texts[at + len(part)] or "")
            size += len(part[-1])
        at += len(part)
        points = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        places, hashes = syncmers(points) if len(points) >= STRETCH else (np.empty(0, np.int64), np.empty(0, np.uint64))
        ends = np.cumsum([len(t) for t in part])
        firsts = np.searchsorted(places, ends - [len(t) for t in part])
        lasts = np.searchsorted(places, ends - STRETCH, side="right")
        for text, end, first, last in zip(part, ends, firsts, lasts, strict=True):
            if not text:
                out.append("")
                continue
            found, where = (hashes[first:last] >> np.uint64(32)).astype(np.uint32), places[first:last] - (end - len(text))
            if not len(found):
                whole = np.uint64(len(text))
                for c in points[end - len(text) : end].astype(np.uint64).tolist():
                    whole = np.uint64((int(whole) * int(_P[0]) + c) & 0xFFFFFFFFFFFFFFFF)
                found, where = (_mixed(np.array([whole])) >> np.uint64(32)).astype(np.uint32), np.zeros(1, np.int64)
            if len(found) > 8 * KEPT:
                low = np.uint32(min(0xFFFFFFFF, (1 << 32) * 4 * KEPT // len(found)))
                if (few := found <= low).sum() > 2 * KEPT and len(np.unique(found[few])) >= KEPT:
                    found, where = found[few], where[few]
            kept, index = np.unique(found, return_index=True)
            out.append(b64encode(np.concatenate([kept[:KEPT], where[index[:KEPT]].astype(np.uint32)]).astype("<u4").tobytes()).decode())
    return out


def likeness(a: str | None, b: str | None) -> float:
    """How much of two texts is the same, 0 to 1, by fingerprint.

    Counts the syncmers that both hold in the same order, against the mean number of both, below the
    greatest hash that both fingerprints cover.  Two empty texts are alike.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    (hashes_a, at_a), (hashes_b, at_b) = (np.frombuffer(b64decode(x), "<u4").reshape(2, -1) for x in (a, b))
    top = min(int(h[-1]) if len(h) == KEPT else 0xFFFFFFFF for h in (hashes_a, hashes_b))
    n = int((hashes_a <= top).sum() + (hashes_b <= top).sum())
    _, of_a, of_b = np.intersect1d(hashes_a, hashes_b, assume_unique=True, return_indices=True)
    chain: list[int] = []
    for place in at_b[of_b][np.argsort(at_a[of_a], kind="stable")].tolist():
        to = bisect_left(chain, place)
        chain[to : to + 1] = [place]
    return min(1.0, 2 * len(chain) / max(1, n))


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprints(texts.to_pylist()), pa.string())


def _likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(likeness, a.to_pylist(), b.to_pylist()), pa.float64())


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column; equal texts have equal fingerprints."""
    return F.arrow_udf(_fingerprints, "string")(text)


def alike(a: str | Column, b: str | Column) -> Column:
    """The likeness, 0 to 1, of the texts behind two fingerprint columns."""
    return F.arrow_udf(_likenesses, "double")(a, b)
