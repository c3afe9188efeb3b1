"""Quality classification by co-training two views of a document.

One classifier sees only which words a text holds, the other only facts about the page: source,
language, length and layout.  Starting from labelled documents, each marks the unlabelled ones it is
surest of for the other to learn from, over several rounds.  Both are then calibrated on labelled
documents that neither has seen, and their log-odds are combined into one score.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.logistic import Linear, calibrate, fit_logistic
from lexigraph.llm.sampling import rows_per_label

#: Columns that ``score`` adds.
SCORES = ("text_score", "page_score", "quality_score")
#: Words are hashed into so many features.
WORD_FEATURES = 2048
#: Hashed features for source and language, after the layout's.
SOURCE_FEATURES, LANG_FEATURES = 32, 16
#: Distinct words whose feature a task remembers.
REMEMBERED = 100_000
#: Documents scored at a time, which bounds a task's memory.
TOGETHER = 256

#: Kinds of bytes: 1 white space, 2 line end, 3 upper case, 4 digit, 5 other ASCII sign, 6 beyond ASCII, 0 lower case.
_KINDS = np.array(
    [
        2 if b == 10 else 1 if b <= 32 else 3 if 65 <= b <= 90 else 4 if 48 <= b <= 57 else 0 if 97 <= b <= 122 else 6 if b > 127 else 5
        for b in range(256)
    ],
    np.uint8,
)
LAYOUT_FEATURES = 9


class _WordFeature(dict):
    """The feature of each word, remembered while there is room."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        feature = self[word] = crc32(word.encode("utf-8", "surrogatepass")) % WORD_FEATURES
        return feature


_features = _WordFeature()


def word_features(text: str | None) -> set[int]:
    """The hashed words of a text, as written."""
    return set(map(_features.__getitem__, set((text or "").split())))


def page_features(texts: list[str | None], langs: list[str | None], sources: list[str | None]) -> np.ndarray:
    """One row per page: length, layout and repetition, then source and language as hashed indicators."""
    out = np.zeros((len(texts), LAYOUT_FEATURES + SOURCE_FEATURES + LANG_FEATURES), np.float32)
    for row, text, lang, source in zip(out, texts, langs, sources, strict=True):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        size = max(1, len(data))
        row[:7] = np.bincount(_KINDS[data], minlength=7) / size
        row[7] = np.log(max(200, len(data))) / 10
        words = (text or "").split()
        row[8] = len(set(words)) / len(words) if words else 1
        row[LAYOUT_FEATURES + crc32(repr(source).encode()) % SOURCE_FEATURES] = 1
        row[LAYOUT_FEATURES + SOURCE_FEATURES + crc32(repr(lang).encode()) % LANG_FEATURES] = 1
    return out


@dataclass(frozen=True)
class QualityModel:
    """Both views' classifiers, their calibrations and how they combine."""

    text: Linear
    page: Linear
    text_scale: Linear
    page_scale: Linear
    both: Linear
    spread: np.ndarray

    def scores(self, words: list[set[int]], pages: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of good quality: by text, by page, and by both."""
        weights = self.text.weights.tolist()
        sums = np.array([sum(map(weights.__getitem__, w)) / max(1, len(w)) ** 0.5 for w in words]) + self.text.bias
        text = self.text_scale.odds(sums[:, None])
        page = self.page_scale.odds(self.page.odds(pages / self.spread)[:, None])
        odds = np.stack([text, page, self.both.odds(np.stack([text, page], axis=1))], axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _matrix(words: list[set[int]]) -> np.ndarray:
    x = np.zeros((len(words), WORD_FEATURES), np.float32)
    for row, w in zip(x, words, strict=True):
        row[list(w)] = 1 / max(1, len(w)) ** 0.5
    return x


def co_train(words, pages, labels, pool_words, pool_pages, prior: float = 0.5, rounds: int = 4, share: float = 0.1, sure: float = 0.9) -> QualityModel:
    """Co-train on labelled and unlabelled documents.

    Each round, either view hands the other at most ``share`` of the unlabelled documents of each
    class: those of which it is surest, and at least ``sure``.  A quarter of the labelled documents
    is kept for calibration, weighted so that good ones make up ``prior``.  With labels of one class only, every score is near that class.
    """
    y = np.asarray(labels, np.float32)
    spread = np.maximum(pages.std(axis=0), 0.02).astype(np.float32) * np.float32(pages.shape[1] ** 0.5)
    kept = np.arange(len(y)) % 4 == 3
    if len(set(y[kept])) < 2 or len(set(y[~kept])) < 2:
        kept = np.zeros(len(y), bool)
    held = kept if kept.any() else ~kept
    views = [(_matrix(words), _matrix(pool_words)), (pages / spread, pool_pages / spread)]
    taught = [np.full(len(pool_pages), np.nan, np.float32) for _ in views]
    models: list[Linear] = []
    for turn in range(rounds + 1):
        models = [
            fit_logistic(np.concatenate([x[~kept], pool[~np.isnan(t)]]), np.concatenate([y[~kept], t[~np.isnan(t)]]))
            for (x, pool), t in zip(views, taught, strict=True)
        ]
        if turn == rounds or not len(pool_pages):
            break
        for me, other in ((0, 1), (1, 0)):
            odds = models[me].odds(views[me][1])
            order = np.argsort(odds, kind="stable")
            few = int(share * len(order))
            bound = np.log(sure / (1 - sure))
            for label, best in ((0, order[:few]), (1, order[::-1][:few])):
                best = best[(odds[best] >= bound) if label else (odds[best] <= -bound)]
                taught[other][best[np.isnan(taught[other][best])]] = label
    good = max(1e-3, min(1 - 1e-3, float(y[held].mean())))
    weight = np.where(y[held] > 0.5, prior / good, (1 - prior) / (1 - good))
    odds = [m.odds(x[held])[:, None] for m, (x, _) in zip(models, views, strict=True)]
    scales = [calibrate(o, y[held], weight) for o in odds]
    both = calibrate(np.stack([s.odds(o) for s, o in zip(scales, odds, strict=True)], axis=1), y[held], weight)
    return QualityModel(*models, *scales, both, spread)


def fit(
    df: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", per_class: int = 1500, unlabelled: int = 3000
) -> QualityModel:
    """Fit on documents with ``text``, ``lang`` and ``source`` and a table of labels (1 good, 0 bad).

    At most ``per_class`` labelled documents of each class and ``unlabelled`` others are fetched, as
    features, not texts.  Null labels are left out; null texts count as empty.
    """
    shares = labels.agg(F.avg((F.col(label) == 1).cast("int"))).first()
    prior = min(0.999, max(0.001, shares[0] if shares[0] is not None else 0.5))
    chosen = rows_per_label(labels.select(key, label), label, key, per_class).select(F.col(key).alias("_key"), F.col(label).alias("_y"))
    others = rows_per_label(df.select(key, F.lit(1).alias("_all")), "_all", key, unlabelled).select(F.col(key).alias("_key"), F.lit(None).cast("int").alias("_y"))
    wanted = chosen.unionByName(others.join(F.broadcast(chosen.select("_key")), "_key", "left_anti")).groupBy("_key").agg(F.max("_y").alias("_y"))

    @F.arrow_udf("struct<words: array<int>, page: array<float>>")
    def features(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        texts = text.to_pylist()
        pages = page_features(texts, lang.to_pylist(), source.to_pylist())
        kinds = [pa.list_(pa.int32()), pa.list_(pa.float32())]
        return pa.StructArray.from_arrays(
            [pa.array([sorted(word_features(t)) for t in texts], kinds[0]), pa.array(pages.tolist(), kinds[1])], ["words", "page"]
        )

    found = df.select(key, "text", "lang", "source").join(F.broadcast(wanted), F.col(key) == F.col("_key")).select("_key", "_y", features("text", F.col("lang").cast("string"), F.col("source").cast("string")).alias("f"))
    rows = sorted(found.collect(), key=lambda r: (crc32(str(r["_key"]).encode()), str(r["_key"]), r["f"]["words"]))
    known, pool = [r for r in rows if r["_y"] is not None], [r for r in rows if r["_y"] is None]
    width = LAYOUT_FEATURES + SOURCE_FEATURES + LANG_FEATURES
    if not known:
        flat = Linear(np.zeros(1), 0.0)
        return QualityModel(Linear(np.zeros(WORD_FEATURES), 0.0), Linear(np.zeros(width), 0.0), flat, flat, Linear(np.zeros(2), 0.0), np.ones(width))
    pages = [np.array([r["f"]["page"] for r in part], np.float32).reshape(-1, width) for part in (known, pool)]
    return co_train([set(r["f"]["words"]) for r in known], pages[0], [r["_y"] for r in known], [set(r["f"]["words"]) for r in pool], pages[1], prior)


def score(df: DataFrame, model: QualityModel) -> DataFrame:
    """Add each document's probability of good quality by text, by page and by both.

    Columns of these names are replaced; all others stay.  Null texts count as empty; null sources
    and languages are values of their own.
    """

    @F.arrow_udf("struct<text: double, page: double, both: double>")
    def rate(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        scores = [np.zeros((0, 3))]
        for at in range(0, len(text), TOGETHER):
            texts, langs, sources = (column.slice(at, TOGETHER).to_pylist() for column in (text, lang, source))
            scores.append(model.scores([word_features(t) for t in texts], page_features(texts, langs, sources)))
        return pa.StructArray.from_arrays([pa.array(s) for s in np.concatenate(scores).T], ["text", "page", "both"])

    rest = [F.col(f"`{c}`") for c in df.columns if c not in SCORES]
    rated = df.select(*rest, rate("text", F.col("lang").cast("string"), F.col("source").cast("string")).alias("_rated"))
    return rated.select(*rest, *[F.col(f"_rated.{a}").alias(b) for a, b in zip(("text", "page", "both"), SCORES, strict=True)])
