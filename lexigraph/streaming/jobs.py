"""Streaming word-count jobs.

Each job takes a streaming DataFrame of lines (from any source in
``lexigraph.streaming.sources``), an output folder and a checkpoint folder,
starts its query and returns it.  ``trigger=None`` processes everything
available and stops (use ``sinks.finish`` to wait); an interval such as
``'10 seconds'`` keeps the query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexigraph.operators.text import top_words
from lexigraph.streaming import sinks
from lexigraph.streaming.trending import trending_words
from lexigraph.streaming.wordcount import (
    SLIDE,
    WINDOW,
    ranked,
    ranked_windows,
    running_counts,
    top_per_window,
    windowed_counts,
)


def running_wordcount(
    lines: DataFrame, out: str, checkpoint: str, name: str = "running_wordcount", how: str = "normalised", trigger: str | None = None
) -> StreamingQuery:
    """Running totals of tokens, the full table written each trigger in count order."""
    return sinks.snapshots(running_counts(lines, how), out, checkpoint, name, transform=ranked, trigger=trigger)


def live_console(
    lines: DataFrame, out: str, checkpoint: str, name: str = "live_console", rows: int = 20, how: str = "normalised", trigger: str | None = "10 seconds"
) -> StreamingQuery:
    """Print the ``rows`` leading words of all input so far at each trigger, until the query is stopped.

    ``sinks.run_until_stopped`` stops it on request; started again on its checkpoint, it goes on where it was.
    """
    return sinks.printed_snapshots(running_counts(lines, how), out, checkpoint, name, lambda counts: top_words(counts, rows), trigger)


def window_wordcount(
    lines: DataFrame,
    time_col: str,
    out: str,
    checkpoint: str,
    name: str = "window_wordcount",
    size: str = WINDOW,
    slide: str | None = SLIDE,
    how: str = "normalised",
    trigger: str | None = None,
) -> StreamingQuery:
    """Counts per sliding (or tumbling) window, written each trigger ordered by window then count."""
    counts = windowed_counts(lines, time_col, size, slide, how)
    return sinks.snapshots(counts, out, checkpoint, name, transform=ranked_windows, trigger=trigger)


def window_top_words(
    lines: DataFrame,
    time_col: str,
    out: str,
    checkpoint: str,
    name: str = "window_top_words",
    k: int = 10,
    size: str = WINDOW,
    slide: str | None = SLIDE,
    how: str = "normalised",
    trigger: str | None = None,
) -> StreamingQuery:
    """The ``k`` most frequent words per window, recomputed from the full windowed table each trigger."""
    counts = windowed_counts(lines, time_col, size, slide, how)
    return sinks.snapshots(counts, out, checkpoint, name, transform=lambda b: top_per_window(b, k), trigger=trigger)


def upserted_counts(
    lines: DataFrame, out: str, checkpoint: str, name: str = "upserted_counts", how: str = "normalised", trigger: str | None = None
) -> StreamingQuery:
    """Running totals kept as a table merged by word: each trigger emits only the changed words."""
    return sinks.upserts(running_counts(lines, how), ["word"], out, checkpoint, name, trigger=trigger)


def upserted_window_counts(
    lines: DataFrame,
    time_col: str,
    out: str,
    checkpoint: str,
    name: str = "upserted_window_counts",
    size: str = WINDOW,
    slide: str | None = None,
    how: str = "normalised",
    trigger: str | None = None,
) -> StreamingQuery:
    """Window counts on a data time column, kept as a table merged by (window, word).

    No watermark: a late row still updates its window, and only the windows
    it changes are emitted.
    """
    counts = windowed_counts(lines, time_col, size, slide, how)
    return sinks.upserts(counts, ["window_start", "word"], out, checkpoint, name, trigger=trigger)


def appended_window_counts(
    lines: DataFrame,
    time_col: str,
    out: str,
    checkpoint: str,
    watermark: str = "10 minutes",
    name: str = "appended_window_counts",
    size: str = WINDOW,
    slide: str | None = None,
    how: str = "normalised",
    trigger: str | None = None,
) -> StreamingQuery:
    """Window counts emitted once per window when the watermark passes its end; later rows are dropped."""
    counts = windowed_counts(lines, time_col, size, slide, how, watermark=watermark)
    return sinks.append_files(counts, out, checkpoint, name, trigger=trigger)


def word_alerts(
    lines: DataFrame, time_col: str, out: str, checkpoint: str, name: str = "word_alerts", least: int = 5, factor: int = 3, trigger: str | None = None
) -> StreamingQuery:
    """Alerts for words much more frequent than over the last day, each written once as soon as it is due."""
    return sinks.append_files(trending_words(lines, time_col, least, factor), out, checkpoint, name, trigger=trigger)
