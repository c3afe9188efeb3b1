"""Packing tokenized documents into training sequences by multiway differencing.

A document's full sequences stand alone; its rest is packed with other rests.  The Karmarkar-Karp
method starts with one partial partition per piece and keeps merging the two with the greatest
imbalance, the fullest windows of one onto the emptiest of the other, until one partition is left,
whose windows are nearly equal.  If a window exceeds the capacity, one more window is tried.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens in a sequence.
CAPACITY = 2048
#: Pieces that are packed together.
TOGETHER = 1600
#: Each document whose number in its task is a multiple of the first has its rest cut into pieces of the
#: second; such filler evens out windows that whole rests would leave unequal.
FILLER = 4, 256
#: Characters tokenized at a time.
SLICE = 1_000_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def partition(sizes: list[int], windows: int) -> list[int]:
    """The window of each size, so that the windows' sums are nearly equal."""
    # A node is a partial partition: its sums in descending order, and for each window where it stood in both parts.
    nodes: list[tuple] = []
    heap = []
    for size in sizes:
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, len(nodes)))
        nodes.append((sums, None, None, None, None))
    heapify(heap)
    while len(heap) > 1:
        _, a = heappop(heap)
        _, b = heap[0]
        sums = nodes[a][0] + nodes[b][0][::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        heapreplace(heap, (-int(sums[0]), len(nodes)))
        nodes[a], nodes[b] = (None, *nodes[a][1:]), (None, *nodes[b][1:])
        nodes.append((sums, a, b, order, windows - 1 - order))
    found = [0] * len(sizes)
    stack = [(len(nodes) - 1, np.arange(windows))] if nodes else []
    while stack:
        node, names = stack.pop()
        _, a, b, of_a, of_b = nodes[node]
        if a is None:
            found[node] = int(names[0])
            continue
        for part, of in ((a, of_a), (b, of_b)):
            own = np.empty_like(names)
            own[of] = names
            stack.append((part, own))
    return found


def windows_of(sizes: list[int], capacity: int = CAPACITY) -> list[int]:
    """The window of each size, in as few nearly equal windows as hold them."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = partition(sizes, windows)
        if np.bincount(found, sizes, windows).max(initial=0) <= capacity:
            return found
        windows += 1


@lru_cache(maxsize=2)
def encoder(spec: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to token ids, for a tokenizer file's content; no special tokens are added or read.

    Plain byte-level BPE runs in tiktoken, which gives the same ids several times faster.
    """
    import tiktoken

    parsed = json.loads(spec)
    model, before = parsed["model"], parsed.get("pre_tokenizer") or {}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", ())]
    ranks = [model["vocab"].get("".join(m), -1) for m in pairs]
    plain = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True) and not parsed.get("normalizer")
    if model.get("type", "BPE") == "BPE" and plain and ranks == sorted(ranks):
        kept = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        letters = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
        special = {t["content"] for t in parsed.get("added_tokens", ()) if t.get("special")}
        vocab = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocab, special_tokens={})
        return lambda texts: [fast.encode_ordinary(t) for t in texts]
    from tokenizers import Tokenizer

    slow = Tokenizer.from_str(spec)
    slow.encode_special_tokens = True
    return lambda texts: [e.ids for e in slow.encode_batch(texts, add_special_tokens=False)]


def pack(df: DataFrame, tokenizer: str, end: int, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file, read where the job is started; ``end`` is the id
    that closes each document.  Null texts count as empty, so they are just that id.  The result has
    a row per piece: the key, ``start`` and ``length`` in the document's tokens, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids``, little-endian unsigned 32-bit.

    Each task packs its own documents, ``TOGETHER`` rests at a time, so no text or token is shuffled.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    names = ["start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence, rests = encoder(spec.value), TaskContext.get().partitionId() << 33, []
        documents = 0

        def table(pieces: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True)) or [()] * 7
            kinds = [key_type, *[pa.int64()] * 5, pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["key", *names])

        def packed(pieces: list[tuple]) -> list[tuple]:
            nonlocal sequence
            found, filled, out = windows_of([p[2] for p in pieces], capacity), {}, []
            for (key, start, length, tokens, ids), window in zip(pieces, found, strict=True):
                out.append((key, start, length, tokens, sequence + window, filled.get(window, 0), ids))
                filled[window] = filled.get(window, 0) + length
            sequence += max(found) + 1
            return out

        key_type = pa.int64()
        for batch in batches:
            key_type = batch.schema.field("key").type
            keys, texts, at = batch.column(0).to_pylist(), batch.column(1), 0
            while at < len(keys):
                part, size = [], 0
                while at + len(part) < len(keys) and size < SLICE:
                    part.append(texts[at + len(part)].as_py())
                    size += len(part[-1])
                out = []
                for key, ids in zip(keys[at : at + len(part)], encode(part), strict=True):
                    data = np.array([*ids, end], "<u4").tobytes()
                    tokens = len(ids) + 1
                    whole = tokens - tokens % capacity
                    for start in range(0, whole, capacity):
                        out.append((key, start, capacity, tokens, sequence, 0, data[4 * start : 4 * (start + capacity)]))
                        sequence += 1
                    step = capacity if documents % FILLER[0] else FILLER[1]
                    for start in range(whole, tokens, step):
                        rests.append((key, start, min(step, tokens - start), tokens, data[4 * start : 4 * min(tokens, start + step)]))
                    documents += 1
                at += len(part)
                while len(rests) >= TOGETHER:
                    out += packed(rests[:TOGETHER])
                    del rests[:TOGETHER]
                yield table(out, key_type)
        if rests:
            yield table(packed(rests), key_type)

    found = rows.mapInArrow(run, f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return found.select(F.col("key").alias(key), *names)
