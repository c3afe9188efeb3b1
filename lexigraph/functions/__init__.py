"""Column-level building blocks shared by batch and streaming jobs."""

from lexigraph.functions.parse import (
    anchor_weight,
    comma_links,
    csv_fields,
    edge_tokens,
    rank_fields,
    unquote,
)
from lexigraph.functions.text import (
    ascii_whitespace_tokens,
    clean_name,
    is_blank,
    normalised_tokens,
    strip_control,
    tokenizer,
    whitespace_tokens,
)

__all__ = [
    "anchor_weight",
    "ascii_whitespace_tokens",
    "clean_name",
    "comma_links",
    "csv_fields",
    "edge_tokens",
    "is_blank",
    "normalised_tokens",
    "rank_fields",
    "strip_control",
    "tokenizer",
    "unquote",
    "whitespace_tokens",
]
