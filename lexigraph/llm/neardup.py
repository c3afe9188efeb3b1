"""Near-duplicate groups: documents linked by a Jaccard similarity of word shingles, all links exact.

MinHash bands bring similar documents together.  Each document's MinHash samples are folded into an
odd sketch, a bitmap of parities; the bits in which two sketches differ tell how many samples differ,
most precisely for very similar documents.  Within a band's bucket every document is compared with a
few leaders, not with all others, which joins all possible links into candidate groups.  Inside a
candidate group, links are confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.groups import connected, each_group
from lexigraph.operators.iterate import materialize

#: Words in a shingle.
WORDS = 5
#: A pair of similarity 0.75 shares no band once in 190,000 times: (1 - 0.75 ** 4) ** 32.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
#: Bits of an odd sketch.
BITS = 512
#: A leader stands for documents up to the first estimated distance; a document is joined to every leader
#: up to the second.  A pair at true distance 0.25 then has a common leader, with three deviations to spare.
COVER, REACH = 0.15, 0.65
#: Rows of a bucket, and shingles of a candidate group, that one task takes at a time.
BUCKET_ROWS, GROUP_SHINGLES = 20_000, 2_000_000
#: Bytes hashed at a time; a longer word is hashed whole.
SLICE = 1 << 16

_draw = np.random.default_rng(5)
_FACTORS = _draw.integers(0, 1 << 31, SAMPLES, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, SAMPLES, np.uint32)[:, None]
_MIXERS = _draw.integers(0, 1 << 63, max(WORDS, ROWS) + 1, np.uint64) * np.uint64(2) + np.uint64(1)


# A number for each byte, 0 for ASCII white space; capitals have those of small letters.
_LETTERS = _draw.integers(1, 1 << 63, 256, np.uint64)
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0
_LETTERS[65:91] = _LETTERS[97:123]


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, _MIXERS[2])))


_POWERS = _powers(SLICE)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word, from running sums over the bytes, so that no word is handled by itself."""
    raw, out, begin = np.frombuffer(data, np.uint8), [np.empty(0, np.uint64)], 0
    while begin < len(raw):
        end = begin + SLICE
        while end < len(raw) and _LETTERS[raw[end]]:  # a slice ends with a word
            more = np.flatnonzero(_LETTERS[raw[end : end + SLICE]] == 0)
            end += int(more[0]) if len(more) else SLICE
        letters = _LETTERS[raw[begin:end]]
        edges = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
        powers = _POWERS if len(letters) <= SLICE else _powers(len(letters))
        sums = np.append(np.uint64(0), np.cumsum(letters * powers[: len(letters)]))
        # The last factor makes up for the word's place.
        out.append((sums[edges[1::2]] - sums[edges[::2]]) * _POWERS[SLICE - edges[::2]])
        begin = end
    found = np.concatenate(out)
    found = (found ^ (found >> np.uint64(32))) * _MIXERS[3]
    return found ^ (found >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are runs without ASCII white space, A to Z in lower case.  A text of fewer than five words
    is one shingle; one without words has none.
    """
    hashed = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(hashed):
        return hashed
    width = min(WORDS, len(hashed))
    mixed = np.full(len(hashed) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIXERS[0] + hashed[i : i + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIXERS[1]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def samples(found: np.ndarray) -> np.ndarray:
    """MinHash samples of a set of shingles."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[at : at + 4096] * _FACTORS ^ _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of samples."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = (keys ^ (keys >> np.uint64(31))) * _MIXERS[i] + rows[:, i]
    return (keys * _MIXERS[ROWS]).view(np.int64)


def odd_sketch(least: np.ndarray) -> bytes:
    """A bitmap in which each bit is the parity of the samples that fall on it."""
    mixed = (least.astype(np.uint64) + np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * _MIXERS[2]
    bits = np.bincount((mixed >> np.uint64(40)).astype(np.int64) % BITS, minlength=BITS) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def estimated_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard distances of sketches given as rows of 64-bit words, from the bits in which they differ."""
    apart = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
    return np.log(np.maximum(1e-9, 1 - 2 * apart / BITS)) * (-BITS / 4 / SAMPLES)


def join_leaders(group: np.ndarray, sketches: np.ndarray, leads: np.ndarray, more: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row, leader's row) of rows sorted by ``group``.

    Rows marked in ``leads`` lead their group.  With ``more``, the first row that no leader stands
    for becomes one, until all rows have a leader; each round serves all groups at once.
    """
    out = []
    first = np.flatnonzero(np.diff(group, prepend=group[:1] - 1)) if len(group) else np.empty(0, np.int64)
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(group))))
    waiting, free = leads.copy(), np.full(len(group), more)
    rows = np.arange(len(group))
    while True:
        open_rows = np.flatnonzero(waiting | free)
        if not len(open_rows):
            return out
        # Marked leaders come first, then the first row that is still free.
        order = open_rows[np.argsort(~waiting[open_rows], kind="stable")]
        kinds, at = np.unique(of[order], return_index=True)
        leader = np.full(len(first), -1)
        leader[kinds] = order[at]
        active = leader[of[rows]] >= 0
        rows = rows[active]
        lead = leader[of[rows]]
        distance = estimated_distance(sketches[rows], sketches[lead])
        near = (distance <= REACH) & (rows != lead)
        out.append((rows[near], lead[near]))
        free[rows[distance <= COVER]] = False
        waiting[leader[kinds]] = free[leader[kinds]] = False


def spanned(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the pairs ``a``, ``b`` connect it with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, end, least)
            np.minimum.at(root, before[end], least)
        root = root[root]
        if (root == before).all():
            return root


def candidate_links(signed: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` whose connected groups hold every pair that shares a band and may be similar.

    ``signed`` has ``id``, ``bands`` and ``sketch``.  A bucket with more rows than ``BUCKET_ROWS`` is
    dealt to several tasks, which then also compare their rows with each other's leaders.
    """
    placed = signed.select("id", F.explode("bands").alias("band"))
    sizes = placed.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = placed.join(sizes, "band").withColumn("parts", F.ceil(F.col("size") / BUCKET_ROWS).cast("int"))
    rows = met.join(signed.select("id", "sketch"), "id").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    rows = rows.select("band", "part", "parts", "id", "sketch", F.lit(False).alias("leads"))

    def lead(batches: Iterator[pa.RecordBatch], more: bool) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, ["band", "part"], BUCKET_ROWS):
            ids = table["id"].to_numpy()
            band, part = table["band"].to_numpy(), table["part"].to_numpy()
            group = np.cumsum((np.diff(band, prepend=band[:1]) != 0) | (np.diff(part, prepend=part[:1]) != 0))
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
            leads = np.asarray(table["leads"].to_numpy(zero_copy_only=False), bool)
            parts = table["parts"].to_numpy()
            pairs = join_leaders(group, sketches, leads, more)
            a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.empty(0, np.int64) for i in (0, 1))
            root = spanned(len(ids), a, b)
            tied = np.flatnonzero(root != np.arange(len(ids)))
            kept = {"a": ids[root[tied]], "b": ids[tied], "band": np.zeros(len(tied), np.int64), "parts": np.zeros(len(tied), np.int32)}
            if more and (parts > 1).any():
                leaders = np.unique(np.concatenate([b, np.setdiff1d(np.arange(len(ids)), a)]))
                leaders = leaders[parts[leaders] > 1]
                kept = {k: np.concatenate([v, w]) for (k, v), w in zip(kept.items(), (ids[leaders], ids[leaders], band[leaders], parts[leaders]), strict=True)}
            yield pa.record_batch([pa.array(v) for v in kept.values()], list(kept))

    schema = "a long, b long, band long, parts int"
    dealt = rows.repartition("band", "part").sortWithinPartitions("band", "part", "id")
    found = materialize(dealt.mapInArrow(lambda batches: lead(batches, True), schema), "candidates")
    links = found.filter("a <> b").select("a", "b")
    shared = found.filter("a = b").select("band", "parts", F.col("a").alias("id"))
    if shared.isEmpty():
        return links
    abroad = shared.join(signed.select("id", "sketch"), "id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    abroad = abroad.select("band", "part", "parts", "id", "sketch", F.lit(True).alias("leads"))
    again = rows.filter("parts > 1").unionByName(abroad).repartition("band", "part").sortWithinPartitions("band", "part", F.desc("leads"), "id")
    return links.unionByName(again.mapInArrow(lambda batches: lead(batches, False), schema).select("a", "b"))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is connected with by links of at least ``percent`` similarity.

    Sets are visited from link to link and compared only with those not reached yet, by counting
    common shingles in an inverted index.
    """
    root, sizes = np.arange(len(sets)), np.array([len(s) for s in sets], np.int64)
    left, stack = np.arange(len(sets)), []
    held = owner = np.empty(0, np.uint64)
    indexed = 0
    while len(left):
        if not stack:
            stack, left = [int(left[0])], left[1:]
        if 2 * len(left) <= indexed or not indexed:  # index anew what is left whenever half is gone
            held, owner = np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in left)]), np.repeat(left, sizes[left])
            order = np.argsort(held, kind="stable")
            held, owner, indexed = held[order], owner[order], max(1, len(left))
        at = stack.pop()
        low, high = np.searchsorted(held, sets[at], "left"), np.searchsorted(held, sets[at], "right")
        n = high - low
        common = np.bincount(owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))[left]
        near = 100 * common >= percent * (sizes[at] + sizes[left] - common)
        root[left[near]] = root[at]
        stack += left[near].tolist()
        left = left[~near]
    return root


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents connected by links of at least ``percent`` similarity.

    Returns the integer key, ``n_shingles``, ``component_id`` (the smallest key of the group) and
    ``kept``, true for that document alone.  Texts without words are linked with nothing.  Rows that
    repeat a key count as one document for each different text.
    """
    docs = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                found = shingles(value.as_py())
                least = samples(found)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), band_keys(least) if len(found) else [], odd_sketch(least)))
            n, digest, bands, sketch = zip(*rows, strict=True) if rows else [()] * 4
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip((n, digest, bands, sketch), kinds, strict=True)]
            yield pa.record_batch([batch.column(0), *columns], ["id", "n", "digest", "bands", "sketch"])

    signed = materialize(docs.mapInArrow(sign, "id long, n long, digest binary, bands array<long>, sketch binary"), "signatures")
    # Equal sets are one case: only the first document of each goes on.
    firsts = signed.filter("n > 0").groupBy("digest").agg(F.min("id").alias("first"))
    alone = signed.join(firsts.withColumnRenamed("digest", "_digest"), (F.col("id") == F.col("first")) & (F.col("digest") == F.col("_digest")), "left_semi")
    groups = connected(candidate_links(alone))

    sized = groups.join(alone.select("id", "n", "digest"), "id")
    weights = sized.groupBy("root").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("parts"))
    dealt = sized.join(weights, "root").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int"))
    # Each pair of parts meets in one task.
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.struct(F.least("part", o).alias("i"), F.greatest("part", o).alias("j")))
    dealt = dealt.withColumn("pair", F.explode(F.filter(pairs, lambda p: (F.col("parts") == 1) | (p["i"] != p["j"]))))
    texts = docs.join(dealt.select("id", "root", "pair.i", "pair.j"), "id")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, ["root", "i", "j"], 0):
            ids = table["id"].to_numpy()
            found = link_sets([shingles(t.as_py()) for t in table["text"]], percent)
            linked = found != np.arange(len(ids))
            yield pa.record_batch([pa.array(ids[found[linked]]), pa.array(ids[linked])], ["a", "b"])

    together = texts.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "id")
    classes = connected(together.mapInArrow(confirm, "a long, b long"))
    known = signed.join(firsts, "digest", "left").withColumn("first", F.coalesce("first", "id"))
    component = F.coalesce("root", "first")
    out = known.join(classes.withColumnRenamed("id", "_id"), F.col("first") == F.col("_id"), "left")
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
