"""Alerts for words that suddenly become frequent in a stream of text.

Each word has a small state of its own: its count in each hour of the last day.  An alert is raised when
an hour's count reaches a limit that follows from the day before it, so no alert waits for its hour to
end.  A word not seen for a day is forgotten.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexigraph.operators.text import explode_words

HOUR, DAY = 3_600_000_000, 24
ALERTS = "word string, hour timestamp, before bigint, alerted_at timestamp"


def count_hours(arrivals: Counter, past: dict[int, int], least: int, factor: int) -> list[tuple[int, int, int]]:
    """Add arrivals (count by microsecond) to ``past`` (count by hour); alerts as (hour, count of the day before, microsecond).

    Arrivals are no older than the last hour of ``past``.  Hours over a day old are dropped from it.
    """
    alerts = []
    for at in sorted(arrivals):
        hour = at // HOUR
        for old in [h for h in past if h < hour - DAY]:
            del past[old]
        before = sum(n for h, n in past.items() if h < hour)
        limit = max(least, -(-factor * before // DAY))
        seen = past.get(hour, 0)
        past[hour] = seen + arrivals[at]
        if seen < limit <= past[hour]:
            alerts.append((hour, before, at))
    return alerts


def trending_words(lines: DataFrame, time_col: str = "arrived_at", least: int = 5, factor: int = 3, how: str = "normalised") -> DataFrame:
    """Alerts ``(word, hour, before, alerted_at)`` from a stream of lines that come in the order of ``time_col``.

    ``before`` counts the word in the 24 clock hours before ``hour``.  The alert comes with the occurrence
    that makes the hour's count at least ``least`` and at least ``factor`` times the hourly mean of those
    24 hours.  Lines without a time are left out; lines over an hour older than the newest of earlier
    batches are too late to count.
    """
    timed = lines.where(F.col(time_col).isNotNull()).withWatermark(time_col, "1 hour").withColumn("at", F.unix_micros(time_col))
    words = explode_words(timed, "value", how, keep=[time_col, "at"])

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        arrivals: Counter = Counter()
        for part in parts:
            arrivals.update(part["at"].tolist())
        past = dict(zip(*state.get, strict=True)) if state.exists else {}
        alerts = count_hours(arrivals, past, least, factor)
        state.update((list(past), list(past.values())))
        state.setTimeoutTimestamp((max(past) + DAY + 1) * HOUR // 1000)
        if alerts:
            yield pd.DataFrame(alerts, columns=["hour", "before", "at"]).assign(word=key[0])[["word", "hour", "before", "at"]]

    kept, found = "hours array<bigint>, counts array<bigint>", "word string, hour bigint, before bigint, at bigint"
    alerts = words.groupBy("word").applyInPandasWithState(update, found, kept, "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("word", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), "before", F.timestamp_micros("at").alias("alerted_at"))
