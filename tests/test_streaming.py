"""Streaming word counts over small made-up files equal their batch counterparts."""

from __future__ import annotations

import collections
import datetime
import math
import os
import random

from pyspark.sql import functions as F

from lexigraph.operators.text import word_counts
from lexigraph.streaming import jobs, sinks
from lexigraph.streaming.sources import table_file_stream, text_file_stream
from lexigraph.streaming.wordcount import running_counts, windowed_counts

SCHEMA = "value string, ts timestamp"
BASE = datetime.datetime(2024, 3, 4, 0, 0, 0)

# Made-up lines standing in for files arriving in an incoming folder.
FILES = [
    ["Re-run, RE-RUN café 42!", "data data"],
    ["tab\tseparated\r", ""],
    ["Data, data DATA.", "late line"],
]


def _stage(spark, folder, batch, offset_s):
    rows = [(v, BASE + datetime.timedelta(seconds=offset_s + i * 20)) for i, v in enumerate(batch)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _as_dict(df, *keys):
    return {tuple(r[k] for k in keys): r["count"] for r in df.collect()}


def test_running_counts_resume_from_checkpoint(spark, tmp_dir):
    incoming, out, ckpt = tmp_dir + "/in", tmp_dir + "/out", tmp_dir + "/ckpt"
    _stage(spark, incoming, FILES[0], 0)
    sinks.finish(jobs.running_wordcount(table_file_stream(spark, incoming, SCHEMA), out, ckpt, "t_running"))
    for i, batch in enumerate(FILES[1:]):
        _stage(spark, incoming, batch, 100 * (i + 1))
    sinks.finish(jobs.running_wordcount(table_file_stream(spark, incoming, SCHEMA), out, ckpt, "t_running"))
    batch_df = spark.read.parquet(incoming)
    expected = _as_dict(word_counts(batch_df), "word")
    assert _as_dict(sinks.latest_snapshot(spark, out), "word") == expected
    assert sinks.all_snapshots(spark, out).select("batch").distinct().count() == 3


def test_windows_match_batch(spark, tmp_dir):
    incoming = tmp_dir + "/in"
    for i, batch in enumerate(FILES):
        _stage(spark, incoming, batch, 45 * i)
    batch_df = spark.read.parquet(incoming)
    for slide in ("30 seconds", None):
        out, ckpt = tmp_dir + f"/out{slide}", tmp_dir + f"/ckpt{slide}"
        sinks.finish(jobs.window_wordcount(table_file_stream(spark, incoming, SCHEMA), "ts", out, ckpt, "t_win", slide=slide))
        expected = _as_dict(windowed_counts(batch_df, "ts", slide=slide), "window_start", "word")
        assert _as_dict(sinks.latest_snapshot(spark, out), "window_start", "word") == expected
    sliding = windowed_counts(batch_df, "ts").groupBy("word").agg(F.sum("count").alias("n"))
    total = word_counts(batch_df)
    assert {r["word"]: r["n"] for r in sliding.collect()} == {r["word"]: 2 * r["count"] for r in total.collect()}


def test_upserts_merge_by_key(spark, tmp_dir):
    incoming, out, ckpt = tmp_dir + "/in", tmp_dir + "/out", tmp_dir + "/ckpt"
    for i, batch in enumerate(FILES):
        _stage(spark, incoming, batch, 30 * i)
    sinks.finish(jobs.upserted_counts(table_file_stream(spark, incoming, SCHEMA), out, ckpt, "t_upsert"))
    merged = sinks.latest_snapshot(spark, out)
    for table in os.listdir(out):  # each table, not only the last, has one row per word
        kept = spark.read.parquet(f"{out}/{table}")
        assert kept.count() == kept.select("word").distinct().count()
    assert _as_dict(merged, "word") == _as_dict(word_counts(spark.read.parquet(incoming)), "word")


def test_append_mode_emits_closed_windows_once(spark, tmp_dir):
    incoming, out, ckpt = tmp_dir + "/in", tmp_dir + "/out", tmp_dir + "/ckpt"
    for i, batch in enumerate(FILES):
        _stage(spark, incoming, batch, 600 * i)
    query = jobs.appended_window_counts(table_file_stream(spark, incoming, SCHEMA), "ts", out, ckpt, watermark="1 minute")
    sinks.finish(query)
    written = spark.read.parquet(out)
    assert written.count() == written.select("window_start", "word").distinct().count()
    latest = spark.read.parquet(incoming).agg(F.max("ts")).first()[0]
    assert written.where(F.col("window_end") > F.lit(latest)).count() == 0


def test_text_file_source(spark, tmp_dir):
    os.makedirs(tmp_dir + "/txt")
    with open(tmp_dir + "/txt/data_1.txt", "w") as f:
        f.write("Hello world\nhello\n")
    out, ckpt = tmp_dir + "/out", tmp_dir + "/ckpt"
    sinks.finish(jobs.running_wordcount(text_file_stream(spark, tmp_dir + "/txt"), out, ckpt, "t_text", how="ascii_whitespace"))
    assert _as_dict(sinks.latest_snapshot(spark, out), "word") == {("hello",): 2, ("world",): 1}


def test_arrival_stamp_and_socket_source_build(spark, tmp_dir):
    from lexigraph.streaming.sources import socket_stream, stamp_arrival

    incoming = tmp_dir + "/in"
    _stage(spark, incoming, ["a b"], 0)
    stamped = stamp_arrival(table_file_stream(spark, incoming, SCHEMA).select("value"))
    assert stamped.isStreaming and stamped.columns == ["value", "timestamp"]
    out, ckpt = tmp_dir + "/out", tmp_dir + "/ckpt"
    sinks.finish(jobs.window_wordcount(stamped, "timestamp", out, ckpt, "t_arrival"))
    got = sinks.latest_snapshot(spark, out).groupBy("word").agg(F.sum("count").alias("n")).collect()
    assert {r["word"]: r["n"] for r in got} == {"a": 2, "b": 2}
    # Building the socket source connects to nothing until a query starts.
    assert socket_stream(spark, "localhost", 9).isStreaming


def test_preview_prints_untruncated(spark, capsys):
    from lexigraph.sources.tables import preview

    preview(spark.createDataFrame([("x" * 40,)], "value string"), 1)
    assert "x" * 40 in capsys.readouterr().out


def test_console_at_an_interval_stops_and_resumes(spark, tmp_dir):
    incoming, ckpt, totals = tmp_dir + "/in", tmp_dir + "/ckpt", []
    for i, word in enumerate(("early", "late")):
        _stage(spark, incoming, [word], 30 * i)
        query = sinks.console(running_counts(table_file_stream(spark, incoming, SCHEMA)), "t_console", ckpt, trigger="1 second")
        query.processAllAvailable()
        query.stop()
        done = [p for p in query.recentProgress if p["numInputRows"]]
        totals.append((done[-1]["batchId"], done[-1]["stateOperators"][0]["numRowsTotal"]))
    assert totals == [(0, 1), (1, 2)]


def test_live_console_stops_on_request_and_resumes(spark, tmp_dir, capsys):
    """The second file arrives while the query runs, the third after it was stopped by a file."""
    incoming, out, ckpt, stop = (f"{tmp_dir}/{name}" for name in ("in", "out", "ckpt", "stop"))
    start = lambda: jobs.live_console(table_file_stream(spark, incoming, SCHEMA), out, ckpt, "t_console", rows=3, trigger="200 milliseconds")
    _stage(spark, incoming, FILES[0], 0)
    query = start()
    query.processAllAvailable()
    _stage(spark, incoming, FILES[1], 100)
    query.processAllAvailable()
    open(stop, "w").close()
    sinks.run_until_stopped(query, stop, poll=0.1)
    assert not query.isActive
    _stage(spark, incoming, FILES[2], 200)
    query = start()
    query.processAllAvailable()
    query.stop()
    words = collections.Counter("rerun rerun caf 42 data data tab separated data data data late line".split())
    best = sorted(words.items(), key=lambda w: (-w[1], w[0]))[:3]
    assert [tuple(r) for r in sinks.latest_snapshot(spark, out).orderBy("position").collect()] == [(i, *w) for i, w in enumerate(best, 1)]
    assert sinks.all_snapshots(spark, out).select("batch").distinct().count() == 3
    assert "t_console, batch 2\n" in capsys.readouterr().out


def test_word_alerts_match_a_replay(spark, tmp_dir):
    """Two days of made-up arrivals in three runs that resume each other, against a count over the whole log."""
    draw, log, at = random.Random(4), [], BASE
    for i in range(1200):
        at += datetime.timedelta(seconds=draw.choice([0, 20, 90, 300]))
        burst = ["storm"] * 3 if 500 < i < 520 or i > 1190 else []
        log.append((" ".join([*draw.choices(["rain", "sun", f"w{i // 9}"], k=3), *burst]), at))
    incoming, out, ckpt = tmp_dir + "/in", tmp_dir + "/out", tmp_dir + "/ckpt"
    for start in (0, 510, 900):
        rows = log[start : {0: 510, 510: 900, 900: 1200}[start]]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(incoming)
        sinks.finish(jobs.word_alerts(table_file_stream(spark, incoming, SCHEMA, max_files_per_trigger=None), "ts", out, ckpt, "t_alerts"))

    seen = [(w, t.replace(minute=0, second=0), t) for line, t in log for w in line.split()]
    times = collections.defaultdict(list)
    for word, hour, t in seen:
        times[word, hour].append(t)
    expected = set()
    for (word, hour), found in times.items():
        before = sum(len(times.get((word, hour - datetime.timedelta(hours=h)), ())) for h in range(1, 25))
        limit = max(5, math.ceil(3 * before / 24))
        if len(found) >= limit:
            expected.add((word, hour, before, sorted(found)[limit - 1]))
    alerts = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert len(alerts) == len(set(alerts)) and set(alerts) == expected
    assert {word for word, *_ in expected} >= {"storm", "rain"}
