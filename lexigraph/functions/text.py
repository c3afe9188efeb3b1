"""Column expressions for text: tokenizers and string cleaning.

Everything here returns a ``Column`` built from JVM-side functions, so it
stays inside whole-stage code generation and works on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_SPACE = " \\t\\n\\x0B\\f\\r"

# Characters the normalising tokenizer keeps: ASCII lower-case letters,
# digits and the six ASCII whitespace characters.  Everything else is deleted.
NORMALISED_DELETE = f"[^a-z0-9{ASCII_SPACE}]"
NORMALISED_SPLIT = f"[{ASCII_SPACE}]+"

# Unicode White_Space characters plus the information separators
# U+001C..U+001F, which Python's str.split() also treats as whitespace.
UNICODE_SPACE_SPLIT = (
    "[\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)

# Characters up to and including U+0020, the set Java's String.trim() strips.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Whitespace runs collapsed inside display names: space, tab, CR, LF.
NAME_SPACE = "[ \\t\\r\\n]+"


def _tokens(arr: Column) -> Column:
    """Drop empty strings from a token array."""
    return F.filter(arr, lambda t: t != F.lit(""))


def normalised_tokens(line: Column) -> Column:
    """Array of normalised words of a line.

    Lower-cases, deletes everything but a-z, 0-9 and ASCII whitespace, then
    splits on whitespace runs.  Hyphenated words fuse ('Re-run' -> 'rerun')
    and non-ASCII letters vanish.  A null line gives null, which explodes to
    no rows.
    """
    cleaned = F.regexp_replace(F.lower(line), NORMALISED_DELETE, "")
    return _tokens(F.split(cleaned, NORMALISED_SPLIT, -1))


def whitespace_tokens(line: Column) -> Column:
    """Array of lower-cased tokens split on Unicode whitespace; punctuation stays."""
    return _tokens(F.split(F.lower(line), UNICODE_SPACE_SPLIT, -1))


def ascii_whitespace_tokens(line: Column) -> Column:
    """Array of lower-cased tokens split on ASCII whitespace only.

    No-break and other Unicode spaces stay inside tokens.
    """
    return _tokens(F.split(F.lower(line), NORMALISED_SPLIT, -1))


TOKENIZERS = {
    "normalised": normalised_tokens,
    "whitespace": whitespace_tokens,
    "ascii_whitespace": ascii_whitespace_tokens,
}


def tokenizer(name: str):
    """Look up a tokenizer by name: 'normalised', 'whitespace' or 'ascii_whitespace'."""
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; choose one of {sorted(TOKENIZERS)}") from None


def strip_control(c: Column) -> Column:
    """Strip characters up to U+0020 from both ends (Java ``String.trim``)."""
    return F.trim(c, F.lit(CONTROL_AND_SPACE))


def clean_name(c: Column) -> Column:
    """Collapse runs of space, tab, CR and LF to one space and trim."""
    return F.trim(F.regexp_replace(c, NAME_SPACE, " "))


def is_blank(c: Column) -> Column:
    """True when a string is null or holds only whitespace."""
    return c.isNull() | (F.regexp_replace(c, UNICODE_SPACE_SPLIT, "") == F.lit(""))
