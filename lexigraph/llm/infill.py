"""Fill-in-the-middle documents: text rearranged so that a model learns to write what is missing.

A document is cut twice between tokens, a token being a word with the white space before it.  The
places are found in the text's UTF-8 bytes, eight at a time: arithmetic on 64-bit words marks each
byte that ends a token, a running count of the marks finds the word that holds a wanted token's end,
and the byte is then picked out within the word.  Only counts and places leave the Python workers;
the text itself is put together by Spark.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the three parts of a rearranged document.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text handled at a time, unless one text is longer.
SLICE = 4_000_000

_ONES, _HIGH, _LOW = (np.uint64(b * 0x0101010101010101) for b in (0x01, 0x80, 0x7F))
_7, _8, _56 = np.uint64(7), np.uint64(8), np.uint64(56)


def white_space(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is a space or U+0009 to U+000D, in words of eight bytes."""
    low = words & _LOW
    from_tab, past_return = low + np.uint64(0x80 - 0x09) * _ONES, low + np.uint64(0x80 - 0x0E) * _ONES
    other_than_space = (low ^ np.uint64(0x20) * _ONES) + _LOW
    return (from_tab & ~past_return | ~other_than_space) & ~words & _HIGH


def token_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words with the high bit set in each byte that ends a token, for texts that end before ``ends``."""
    padded = np.full(-(-len(data) // 8) * 8 + 8, 0x20, np.uint8)
    padded[: len(data)] = data
    space = white_space(padded.view("<u8"))
    following = (space[:-1] >> _8) | (space[1:] << _56)
    marks = ~space[:-1] & following & _HIGH
    marks.view(np.uint8)[ends - 1] = 0x80
    return marks


def places(marks: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the ``wanted`` marks are, numbered from 1; ``counts`` are the marks up to each word's end."""
    word = np.searchsorted(counts, wanted)
    bits = marks[word] >> _7
    before = counts[word] - np.bitwise_count(bits)
    # Each byte of the product counts the marks up to it; those that fall short come before the wanted one.
    reached = ((bits * _ONES) | _HIGH) - (wanted - before).astype(np.uint64) * _ONES
    return word * 8 + 8 - np.bitwise_count(reached & _HIGH)


def cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token count of each text, and the bytes before its two cuts, the earlier cut first.

    The cuts come after ``first`` and ``second`` tokens, each modulo the token count plus one.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    full = ends > starts
    marks = token_ends(data, ends[full])
    counts = np.cumsum(np.bitwise_count(marks), dtype=np.int64)
    word, byte = np.divmod(ends[full] - 1, 8)
    later = marks[word] >> (byte * 8).astype(np.uint64) >> _8
    through = np.zeros(len(texts), np.int64)
    through[full] = counts[word] - np.bitwise_count(later)
    through = np.maximum.accumulate(through)
    n = np.diff(through, prepend=0)

    found = []
    for after in np.sort([first % (n + 1), second % (n + 1)], axis=0):
        at, inside = np.zeros(len(texts), np.int64), after > 0
        at[inside] = places(marks, counts, (through - n + after)[inside]) + 1 - starts[inside]
        found.append(at)
    return n, *found


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    texts = texts.fill_null("").cast(pa.large_string())
    draws = first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    parts, at = [(np.empty(0, np.int64),) * 3], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
        parts.append(cuts(texts.slice(at, to - at), *(d[at:to] for d in draws)))
        at = to
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["n", "first", "second"])


def rearrange(df: DataFrame, key: str = "doc_id", text: str = "text", rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Add ``n``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` to documents.

    ``n`` counts the text's tokens.  Of 100 documents, ``rate`` are rearranged, and of 100 of those
    ``suffix_first`` begin with the suffix (form ``spm``), the others with the prefix (``psm``).  The
    rest, empty texts and those that hold a mark stay as they are: form ``plain``, no part lengths.
    All is drawn from a hash of ``seed`` and the key, so every run agrees.  A null text counts as empty
    and a null key as an empty one; columns of the same names are replaced.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(drawn, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    at = F.arrow_udf(_cuts, "n long, first long, second long")(whole, h[0], h[1])
    found = df.select(F.struct("*").alias("row"), whole.alias("whole"), h[2].alias("h3"), h[3].alias("h4"), at.alias("at"))

    marked = F.contains("whole", F.lit(PREFIX)) | F.contains("whole", F.lit(SUFFIX)) | F.contains("whole", F.lit(MIDDLE))
    plain = (F.col("whole") == "") | marked | (F.col("h3") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    bounds = [F.lit(0), F.col("at.first").cast("int"), F.col("at.second").cast("int"), F.octet_length("whole")]
    parts = [F.substring(F.col("whole").cast("binary"), start + 1, end - start).cast("string") for start, end in itertools.pairwise(bounds)]
    parted = found.select("row", "whole", F.col("at.n").alias("n"), form.alias("form"), *[part.alias(name) for part, name in zip(parts, ("prefix", "middle", "suffix"), strict=True)])

    output = (
        F.when(F.col("form") == "plain", F.col("whole"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
    )
    length = lambda part: F.when(F.col("form") != "plain", F.length(part).cast("long"))
    added = {"n": F.col("n"), "form": F.col("form"), "output": output, "prefix_chars": length("prefix"), "middle_chars": length("middle")}
    return parted.select(*[F.col("row")[c].alias(c) for c in df.columns if c not in added], *[c.alias(name) for name, c in added.items()])


def restore(output: str | Column, form: str | Column) -> Column:
    """The text behind a rearranged document of form ``plain``, ``psm`` or ``spm``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    between = lambda start, end: F.substring_index(F.substring_index(output, start, -1), end, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
