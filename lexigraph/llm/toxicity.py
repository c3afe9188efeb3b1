"""Toxicity scores from the nearest labelled documents.

Documents are compared by the cosine of TF-IDF vectors over all words of the examples.  A word also
weighs more the better it separates toxic from other examples; with IDF alone, the many rare words of
any long text outweigh the few that make it toxic.  An inverted index finds the examples that share a
word; the commonest words, which nearly all examples share, are compared by a matrix product of many
texts at a time.  The search is exact.  Neighbours vote, near ones more, and the vote is calibrated to a
probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.logistic import Linear, calibrate
from lexigraph.llm.sampling import rows_per_label

#: So many of the commonest words are kept as a table instead of postings, and compared for so many texts at a time.
COMMON, TOGETHER = 256, 64

#: Cosines from here on are those of equal word counts.
SAME = 1 - 1e-9

_word = re.compile(r"[^\W\d_]+")


def count_words(text: str | None) -> Counter:
    """The words of a text in lower case, with their counts."""
    return Counter(_word.findall((text or "").lower()))


@dataclass
class ExampleIndex:
    """Labelled examples as an inverted index.

    Terms are numbered from the commonest on.  The first ones are columns of ``common``, which has a
    row for each example; term ``t`` of the others has the postings ``postings[t]`` to ``postings[t + 1]``
    of ``examples`` and ``held``, the examples with it and their weights.
    """

    terms: dict[str, int]
    worth: np.ndarray
    ids: list[int]
    labels: np.ndarray
    common: np.ndarray
    postings: np.ndarray
    examples: np.ndarray
    held: np.ndarray
    neighbours: int
    prior: float
    scale: Linear = field(default_factory=lambda: Linear(np.zeros(1), 0.0))
    without: float = 0.5

    def vector(self, text: str | None) -> tuple[tuple[int, int], ...]:
        """The examples' words in a text with their counts."""
        return tuple(sorted((t, n) for word, n in count_words(text).items() if (t := self.terms.get(word)) is not None))

    def weights(self, counts: tuple[tuple[int, int], ...]) -> np.ndarray:
        """TF-IDF weights of length one."""
        return _weights(np.array(counts), self.worth)

    def search(self, counts: tuple[tuple[int, int], ...], but: int = -1) -> list[tuple[float, int]]:
        """The nearest examples as (cosine, position), nearest first, ties to the earlier one; ``but`` is left out."""
        return next(self.search_all([counts], [but]))

    def search_all(self, vectors: list[tuple[tuple[int, int], ...]], but: Iterable[int] = repeat(-1), copies: bool = True) -> Iterator[list[tuple[float, int]]]:
        """The result of ``search`` for each vector; without ``copies``, examples of equal word counts are left out."""
        but, wide = iter(but), self.common.shape[1]
        for start in range(0, len(vectors), TOGETHER):
            part = [np.array(v, np.int64).reshape(-1, 2) for v in vectors[start : start + TOGETHER]]
            weights = [_weights(pairs, self.worth) for pairs in part]
            rare = [int(np.searchsorted(pairs[:, 0], wide)) for pairs in part]
            table = np.zeros((len(part), wide))
            for row, pairs, w, n in zip(table, part, weights, rare, strict=True):
                row[pairs[:n, 0]] = w[:n]
            for sums, pairs, w, n in zip(table @ self.common.T, part, weights, rare, strict=True):
                found, owner = _spans(self.postings, pairs[n:, 0])
                sums += np.bincount(self.examples[found], w[n:][owner] * self.held[found], len(sums))
                if (left_out := next(but)) >= 0:
                    sums[left_out] = 0
                if not copies:
                    sums[sums >= SAME] = 0
                least = np.partition(sums, -self.neighbours)[-self.neighbours] if len(sums) > self.neighbours else 0
                near = np.flatnonzero((sums > 0) & (sums >= least - 1e-6))
                cosines = np.round(sums[near], 9)
                best = np.lexsort((near, -cosines))[: self.neighbours]
                yield [(float(cosines[i]), int(near[i])) for i in best if cosines[i] > 0]

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Log-odds of the neighbours' votes, each weighing more the smaller its distance, and of the prior as one faint vote.

        The nearest possible neighbour weighs about as much as all others usually do together.
        """
        weight = np.array([s / (1.3 - s) ** 2 for s, _ in near])
        share = float(weight @ self.labels[[e for _, e in near]])
        return float(np.log((share + self.prior) / (weight.sum() - share + 1 - self.prior)))

    def score(self, near: list[tuple[float, int]]) -> float:
        if not near:
            return self.without
        return float(1 / (1 + np.exp(-np.clip(self.scale.odds(np.array([self.vote(near)])), -30, 30))))


def _weights(pairs: np.ndarray, worth: np.ndarray) -> np.ndarray:
    w = (1 + np.log(pairs[:, 1])) * worth[pairs[:, 0]]
    return w / (np.linalg.norm(w) or 1)


def _spans(starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``starts[i]`` to ``starts[i + 1]`` for each i of ``at``, and which of ``at`` each belongs to."""
    first, size = starts[at], starts[at + 1] - starts[at]
    owner = np.repeat(np.arange(len(at)), size)
    return np.arange(len(owner)) + (first - np.cumsum(size) + size)[owner], owner


def separation(toxic: np.ndarray, other: np.ndarray, all_toxic: float, all_other: float) -> np.ndarray:
    """The G statistic of words held by so many toxic and other examples: 0 if both classes hold a word equally often."""
    total, held = all_toxic + all_other, toxic + other
    cells = [(toxic, all_toxic, held), (other, all_other, held), (all_toxic - toxic, all_toxic, total - held), (all_other - other, all_other, total - held)]
    return np.maximum(0, 2 * sum(n * np.log(np.where(n > 0, n * total, 1) / np.where(n > 0, row * column, 1)) for n, row, column in cells))


def build_index(examples: list[tuple[int, str | Counter | None, int]], prior: float, neighbours: int = 40) -> ExampleIndex:
    """Index examples and calibrate their votes, each example judged by the others.

    An example is an id, a text or its word counts, and a label.

    ``prior`` is the share of toxic documents where the examples come from.
    """
    bags = [text if isinstance(text, Counter) else count_words(text) for _, text, _ in examples]
    labels = np.array([label for *_, label in examples], np.float64)
    held = [Counter(), Counter()]
    for bag, label in zip(bags, labels, strict=True):
        held[int(label)].update(bag.keys())
    toxic, other = labels.sum(), len(labels) - labels.sum()
    terms = {word: t for t, word in enumerate(sorted(held[0].keys() | held[1].keys(), key=lambda w: (-held[0][w] - held[1][w], w)))}
    a, b = (np.array([held[label][w] for w in terms], np.float64) for label in (1, 0))
    worth = np.log((len(labels) + 1) / np.maximum(1, a + b)) * (1 + separation(a, b, toxic, other))
    vectors = [tuple(sorted((terms[w], n) for w, n in bag.items())) for bag in bags]
    pairs = [np.array(v, np.int64).reshape(-1, 2) for v in vectors]
    term = np.concatenate([p[:, 0] for p in pairs] or [np.zeros(0, np.int64)])
    at = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    weight = np.concatenate([_weights(p, worth) for p in pairs if len(p)] or [np.zeros(0)])
    common, first = np.zeros((len(pairs), min(COMMON, len(terms)))), term < COMMON
    common[at[first], term[first]] = weight[first]
    by_term = np.argsort(term, kind="stable")
    postings = np.searchsorted(term[by_term], np.arange(len(terms) + 1))
    index = ExampleIndex(terms, worth, [key for key, *_ in examples], labels, common, postings, at[by_term], weight[by_term], neighbours, prior)
    rate = max(1e-3, min(1 - 1e-3, toxic / max(1, len(labels))))
    share = np.where(index.labels > 0.5, prior / rate, (1 - prior) / (1 - rate))
    found = list(index.search_all(vectors, range(len(vectors)), copies=False))
    voted = np.array([bool(near) for near in found], bool)
    if voted.any():
        votes = np.array([[index.vote(near)] for near in found if near])
        index.scale = calibrate(votes, index.labels[voted], share[voted])
    index.without = float((share[~voted] @ index.labels[~voted] + prior) / (share[~voted].sum() + 1))
    return index


def _counts(texts: pa.Array) -> pa.Array:
    return pa.array([list(count_words(t.as_py()).items()) for t in texts], pa.map_(pa.string(), pa.int32()))


def fit(df: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", per_class: int = 2000) -> ExampleIndex:
    """Index at most ``per_class`` documents of each class (1 toxic, 0 not); null labels are left out.

    Only their word counts are fetched, not their texts.
    """
    share = labels.agg(F.avg((F.col(label) == 1).cast("int"))).first()[0]
    chosen = rows_per_label(labels.select(key, label), label, key, per_class).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_y"))
    counted = F.arrow_udf(_counts, "map<string, int>")(F.col("text"))
    wanted = df.select(key, "text").join(F.broadcast(chosen), F.col(key) == F.col("_key")).select("_key", "text", "_y")
    rows = wanted.select("_key", counted.alias("words"), "_y").collect()
    examples = sorted(((r["_key"], Counter(r["words"]), int(r["_y"] == 1)) for r in rows), key=lambda r: (r[0], r[1].total(), min(r[1], default="")))
    return build_index(examples, min(0.999, max(0.001, share if share is not None else 0.5)))


def score(df: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence``: the three nearest examples with label and cosine.

    Columns of these names are replaced; all others stay.  A text without any of the index's words,
    null and empty ones too, has no evidence and gets the rate of such examples.
    """
    shared = df.sparkSession.sparkContext.broadcast(index)
    evidence = pa.list_(pa.struct([("id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))

    @F.arrow_udf("struct<score: double, evidence: array<struct<id: bigint, toxic: int, cosine: double>>>")
    def rate(texts: pa.Array) -> pa.Array:
        known = shared.value
        found = []
        for start in range(0, len(texts), TOGETHER):
            for near in known.search_all([known.vector(t.as_py()) for t in texts[start : start + TOGETHER]], copies=False):
                found.append((known.score(near), [{"id": known.ids[e], "toxic": int(known.labels[e]), "cosine": s} for s, e in near[:3]]))
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], evidence)], ["score", "evidence"]
        )

    rest = [F.col(f"`{c}`") for c in df.columns if c not in ("toxicity", "evidence")]
    rated = df.select(*rest, rate(F.col(text)).alias("_rated"))
    return rated.select(*rest, F.col("_rated.score").alias("toxicity"), F.col("_rated.evidence").alias("evidence"))
