"""File listings, dataset ingest and append, checked on small made-up listings."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from lexigraph.plans import files as file_plans
from lexigraph.sources import files
from tests.helpers import FS_SCHEMA, LINES_SCHEMA, write_table

T = datetime.datetime(2024, 1, 1)


def _entry(path, is_dir, length=0):
    return (path, is_dir, length, T, None if is_dir else 3, None if is_dir else 128, "hdfs", "drwxr-xr-x" if is_dir else "-rw-r--r--")


# A made-up file-system listing with markers, checksums and odd names.
LISTING = [
    _entry("/", True),
    _entry("/warehouse", True),
    _entry("/warehouse/sales", True),
    _entry("/warehouse/sales/part-0.parquet", False, 100),
    _entry("/warehouse/sales/_SUCCESS", False, 0),
    _entry("/warehouse/sales/.part-0.parquet.crc", False, 12),
    _entry("/warehouse/sales/_temporary", True),
    _entry("/warehouse/sales/_temporary/part-9", False, 50),
    _entry("/warehouse/empty.txt", False, 0),
    _entry("/warehouse/naïve name, v2.csv", False, 7),
    _entry("/tmp", True),
]


def test_inventory_summary_and_listing(spark, tmp_dir):
    write_table(spark, tmp_dir, "fs_entries", LISTING, FS_SCHEMA)
    inventory = {r["path"]: r["length"] for r in file_plans.file_inventory(spark, tmp_dir).collect()}
    assert inventory == {"/warehouse/sales/part-0.parquet": 100, "/warehouse/naïve name, v2.csv": 7}
    summary = {r["path"]: (r["dirs"], r["files"], r["bytes"]) for r in file_plans.directory_summary(spark, tmp_dir).collect()}
    assert summary["/"] == (5, 6, 169)
    assert summary["/warehouse/sales"] == (2, 4, 162)
    assert summary["/warehouse/sales/_temporary"] == (1, 1, 50)
    assert summary["/tmp"] == (1, 0, 0)
    listing = {r["path"]: r["depth"] for r in file_plans.directory_listing_job(spark, tmp_dir).collect()}
    assert listing["/warehouse/sales"] == 1 and listing["/warehouse/sales/_temporary/part-9"] == 3
    assert "/warehouse" not in listing and "/tmp" not in listing
    totals = files.listing_totals(file_plans.directory_listing_job(spark, tmp_dir)).first().asDict()
    assert totals == {"items": 8, "files": 6, "directories": 2}


def test_ingest_modes(spark, tmp_dir):
    rows = [("a.txt", 1, "x"), ("a.txt", 2, None)]
    write_table(spark, tmp_dir + "/data", "corpus_lines", rows, LINES_SCHEMA)
    target = tmp_dir + "/deep/new/folder"
    got = file_plans.dataset_ingest_job(spark, tmp_dir + "/data", target, "create")
    assert sorted(tuple(r) for r in got.collect()) == [("a.txt", 1, "x"), ("a.txt", 2, None)]
    with pytest.raises(Exception):
        file_plans.dataset_ingest_job(spark, tmp_dir + "/data", target, "create")
    assert file_plans.dataset_ingest_job(spark, tmp_dir + "/data", target, "append").count() == 4
    assert file_plans.dataset_ingest_job(spark, tmp_dir + "/data", target, "overwrite").count() == 2


def test_append_at_either_end(spark, tmp_dir):
    rows = [
        ("corpus/archive/all-volumes.txt", 2, "t2"),
        ("corpus/archive/all-volumes.txt", 1, "t1"),
        ("corpus/letters/b.txt", 1, "b1"),
        ("corpus/letters/a.txt", 2, "a2"),
        ("corpus/letters/a.txt", 1, "a1"),
        ("corpus/other/c.txt", 1, "c1"),
    ]
    write_table(spark, tmp_dir + "/data", "corpus_lines", rows, LINES_SCHEMA)
    start = file_plans.dataset_append_job(spark, tmp_dir + "/data", "start", tmp_dir + "/s")
    assert [r["value"] for r in start.orderBy("line_no").collect()] == ["a1", "a2", "b1", "t1", "t2"]
    assert [r["line_no"] for r in start.orderBy("line_no").collect()] == [1, 2, 3, 4, 5]
    end = file_plans.dataset_append_job(spark, tmp_dir + "/data", "end", tmp_dir + "/e")
    assert [r["value"] for r in end.orderBy("line_no").collect()] == ["t1", "t2", "a1", "a2", "b1"]


@pytest.mark.parametrize("fails_at", ["staging", "replacement"])
def test_failed_append_leaves_the_old_dataset(spark, tmp_dir, monkeypatch, fails_at):
    target, staging = tmp_dir + "/target", tmp_dir + "/staging"
    spark.createDataFrame([(1, "old")], "line_no long, value string").write.parquet(target)
    added = spark.createDataFrame([("a", 1, "new")], LINES_SCHEMA)
    if fails_at == "staging":
        added = added.withColumn("value", F.raise_error(F.lit("made to fail")).cast("string"))
    else:
        rename = files._rename

        def refuse(spark, old, new):
            if old == staging:
                raise OSError("made to fail")
            rename(spark, old, new)

        monkeypatch.setattr(files, "_rename", refuse)
    with pytest.raises(Exception, match="made to fail"):
        files.extend_dataset(spark, target, added, "end", staging)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(1, "old")]


def test_scan_files_reads_only_metadata(spark, tmp_dir):
    import os

    os.makedirs(tmp_dir + "/tree/sub")
    with open(tmp_dir + "/tree/sub/one.txt", "w") as f:
        f.write("hello\n")
    with open(tmp_dir + "/tree/_SUCCESS", "w") as f:
        f.write("")
    found = [(r["path"].rsplit("/", 1)[-1], r["length"]) for r in files.scan_files(spark, tmp_dir + "/tree").collect()]
    assert found == [("one.txt", 6)]


def test_compaction_plan(spark, tmp_dir):
    rows = [_entry(p, False, n) for p, n in [("/d/a", 10), ("/d/b", 10), ("/d/_SUCCESS", 5), ("/d/x.crc", 5), ("/d/e/c", 10), ("/top", 60), ("/top2", 60)]]
    write_table(spark, tmp_dir, "fs_entries", rows, FS_SCHEMA)
    got = {tuple(r) for r in file_plans.compaction_plan_job(spark, tmp_dir, block_size=100).collect()}
    assert got == {("/d", 2, 20, 1)}
