"""Language identification by cross-parsing against labelled text.

A text is cut into phrases, each the longest string that also occurs somewhere in a language's
sample text.  Text of that language needs few, long phrases; foreign text needs many short ones.
A suffix automaton of the sample finds the phrases in one pass over the text.  The number of
phrases times the bits that name a place in the sample, per letter, estimates the cross-entropy;
the language with the lowest value wins.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.sampling import rows_per_label

#: The label of texts without a letter.
UNDETERMINED = "und"
#: Texts are parsed in blocks of so many letters, many blocks at a time; a block's end ends a phrase.
BLOCK = 256
#: Characters parsed at a time, which bounds a task's memory.
SLICE = 500_000
#: How far a bit of shorter description counts as evidence; neighbouring phrases aren't independent.
EVIDENCE = 0.25

#: Letters that may have a code each; of more letters, so many keep one, and the others have two codes.
ALPHABET, ALONE = 256, 64

_PAD, _SPACE, _OTHER = 0, 1, 2
#: Where a letter's second code begins, in bits.
_SECOND = 16


@dataclass(frozen=True)
class LanguageModel:
    """Sample text per language; small enough to travel with each task."""

    samples: tuple[tuple[str, str], ...]


def fit(labelled: DataFrame, text: str, lang: str, key: str, documents: int = 200, characters: int = 16_000) -> LanguageModel:
    """Gather sample text for each language of ``labelled``.

    At most ``documents`` rows per language are fetched, the first eighth of ``characters`` of each.
    All of them count: a language's sample of ``characters`` takes an equal share from the beginning of
    each text, and more from long ones where others are shorter.  Rows whose text or language is null are
    left out.
    """
    rows = rows_per_label(labelled.select(key, lang).filter(F.col(text).isNotNull()), lang, key, documents)
    wanted = rows.select(F.col(key).alias("_key")).distinct()
    found = (
        labelled.join(F.broadcast(wanted), F.col(key) == F.col("_key"))
        .filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.col(lang).alias("lang"), F.xxhash64(key).alias("draw"), F.left(text, F.lit(characters // 8)).alias("text"))
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(found, key=lambda r: (r.lang, r.draw, r.text)):
        texts.setdefault(row.lang, []).append(row.text)
    samples = {k: sample(v, characters) for k, v in texts.items()}
    return LanguageModel(tuple(sorted((k, v) for k, v in samples.items() if any(map(str.isalpha, v)))))


def sample(texts: list[str], characters: int) -> str:
    """The beginnings of all texts, cut at one length so that they and the spaces before them fit ``characters``."""
    left, share = characters, 0
    for i, size in enumerate(sorted(len(t) + 1 for t in texts)):
        share = left // (len(texts) - i)
        if size > share:
            break
        left -= size
        share = size
    return "".join(f" {t}"[:share] for t in texts)


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    Columns of these names are replaced; all others stay.  A null text, or one without a letter,
    gets ``und`` and score 0, as does every text if the model knows no language.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def parse(texts: pa.Array) -> pa.Array:
        found = [x for part in _slices(t.as_py() for t in texts) for x in classify(part, model)]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    rest = [F.col(f"`{c}`") for c in df.columns if c not in ("lang_pred", "lang_score")]
    found = df.select(*rest, parse(F.col(text)).alias("_parsed"))
    return found.select(*rest, F.col("_parsed.lang").alias("lang_pred"), F.col("_parsed.score").alias("lang_score"))


def _slices(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Cut texts into runs of about ``SLICE`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def classify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """The winning language and its score for each text."""
    if not model.samples:
        return [(UNDETERMINED, 0.0)] * len(texts)
    parser = _parser(model)
    letters, phrases = parser.parse(texts)
    bits = phrases * parser.bits
    gain = np.exp2(-EVIDENCE * (bits - bits.min(axis=1, keepdims=True)))
    best = bits.argmin(axis=1)
    score = gain.max(axis=1) / gain.sum(axis=1)
    names = [k for k, _ in model.samples]
    return [(names[b], float(s)) if n else (UNDETERMINED, 0.0) for b, s, n in zip(best, score, letters, strict=True)]


@lru_cache(maxsize=1)
def _parser(model: LanguageModel) -> Parser:
    return Parser([text for _, text in model.samples])


class Parser:
    """Suffix automata of several samples in one transition table, run over many blocks at once.

    A table entry holds the next state's offset, shifted left by one; the lowest bit says that the
    match broke and a new phrase began with this character.  Letters beyond a usual alphabet are written
    with two codes from a small set, so that the table's width grows with the root of their number.
    """

    def __init__(self, samples: list[str]):
        letters = sorted({c for text in samples for c in text.lower() if c.isalpha()})
        alone = len(letters) if len(letters) <= ALPHABET else ALONE
        side = math.isqrt(max(0, len(letters) - alone - 1)) + 1
        self.width = 3 + alone + (side if alone < len(letters) else 0)
        self.codes = np.array([_OTHER if chr(c).isalpha() else _SPACE for c in range(sys.maxunicode + 1)], np.int32)
        high, low = np.divmod(np.arange(len(letters) - alone), side)
        pairs = (3 + alone + high) | (3 + alone + low) << _SECOND
        self.codes[[ord(c) for c in letters]] = np.concatenate([np.arange(3, 3 + alone), pairs])
        automata = [self._automaton(self.encode([text])[0].tolist()) for text in samples]
        starts = np.cumsum([0] + [len(moves) * self.width for moves in automata])
        kind = np.int32 if starts[-1] < 1 << 30 else np.int64  # a worker keeps the table for its whole life
        self.table, self.roots = np.empty(starts[-1], kind), (starts[:-1] << 1).astype(kind)
        for moves, begin, end in zip(automata, starts.tolist(), starts[1:].tolist(), strict=False):
            self._fill(self.table[begin:end].reshape(-1, self.width), moves, begin)
        self.bits = np.log2([max(2, len(text)) for text in samples])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Letter codes of all texts in a row, runs of anything else as one space, and each text's length."""
        lowered = [(t or "").lower() for t in texts]
        raw = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.codes[raw]
        ends = np.cumsum([len(t) for t in lowered])
        keep = codes != _SPACE
        keep[1:] |= codes[:-1] != _SPACE
        second = codes >> _SECOND
        times = keep.astype(np.int8) + (second > 0)
        kept = np.concatenate([[0], np.cumsum(times)])
        spelt = np.repeat(codes & ((1 << _SECOND) - 1), times)
        spelt[kept[1:][second > 0] - 1] = second[second > 0]
        return spelt, np.diff(kept[ends], prepend=0)

    @staticmethod
    def _automaton(codes: list[int]) -> list[dict[int, int]]:
        """The suffix automaton of ``codes``: for each state, the next one by code."""
        moves, link, length, last = [{}], [-1], [0], 0
        for c in codes:
            new, at = len(moves), last
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and c not in moves[at]:
                moves[at][c] = new
                at = link[at]
            if at >= 0:
                to = moves[at][c]
                if length[to] != length[at] + 1:
                    clone = len(moves)
                    moves.append(dict(moves[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at >= 0 and moves[at].get(c) == to:
                        moves[at][c] = clone
                        at = link[at]
                    link[to] = clone
                    to = clone
                link[new] = to
            last = new
        return moves

    def _fill(self, table: np.ndarray, moves: list[dict[int, int]], base: int) -> None:
        """Write an automaton as a complete table whose states begin at ``base``."""
        table[:] = (base << 1) | 1
        for c, to in moves[0].items():
            table[:, c] = ((base + to * self.width) << 1) | 1
        for at, known in enumerate(moves):
            for c, to in known.items():
                table[at, c] = (base + to * self.width) << 1
        table[:, _PAD] = (base + np.arange(len(moves)) * self.width) << 1

    def parse(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text its number of letter codes, and its phrases by language."""
        codes, sizes = self.encode(texts)
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        starts = np.cumsum(sizes) - sizes
        grid = np.zeros(int(blocks.sum()) * BLOCK, np.int32)
        grid[np.arange(len(codes)) + np.repeat(first * BLOCK - starts, sizes)] = codes
        columns = np.ascontiguousarray(grid.reshape(-1, BLOCK).T)
        state = np.repeat(self.roots[:, None], columns.shape[1], axis=1)
        broken = np.ones(state.shape, np.int64)
        for column in columns:
            state >>= 1
            state += column
            state = self.table.take(state)
            broken += state & 1
        counted = np.concatenate([np.zeros((len(self.roots), 1), np.int64), np.cumsum(broken, axis=1)], axis=1)
        phrases = (counted[:, first + blocks] - counted[:, first]).T
        letter = np.concatenate([[0], np.cumsum(codes != _SPACE)])
        return letter[starts + sizes] - letter[starts], phrases
