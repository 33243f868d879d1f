"""The file-to-file report job and the CSV reader and writer."""

from __future__ import annotations

import gzip
import os

import pytest

from trend_helpers import spark_rows
from test_reports import GOLDEN_LINES
from trendscope.operators import ingest
from trendscope.sources.csv import read_trend_csv, roundtrip_trend_rows, write_trend_lines


def _split_input(folder: str) -> str:
    src = os.path.join(folder, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_LINES[:6]) + "\n")
    with gzip.open(os.path.join(src, "b.csv.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_LINES[6:]) + "\n")
    return src


def test_roundtrip_keeps_awkward_text(spark, scratch_dir):
    # Made-up rows with commas, quotes, blanks, a leading '#', non-ASCII and long text.
    rows = [
        ('a,b "quoted"', " Boston ", "2025-03-01", 1, 2, 3),
        ("#tag", "İstanbul", None, None, None, None),
        ("x" * 400, "ΟΔΟΣ ς", "2025-03-02", -1, 24, 2147483647),
        ("back\\slash", "東京 🎉", "03/07/2025", 0, 1, 0),
        (None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "Trend_Name string, Location string, Date string, Hour int, Rank int, Tweet_Volume int")
    back = roundtrip_trend_rows(spark, df, os.path.join(scratch_dir, "rt"))
    assert spark_rows(back) == spark_rows(df)


def test_headerless_gzip_lines_read_back(spark, scratch_dir):
    typed = ingest.normalize_trends(read_trend_csv(spark, _split_input(scratch_dir)))
    path = os.path.join(scratch_dir, "lines")
    write_trend_lines(typed, path)
    assert any(f.endswith(".gz") for f in os.listdir(path))
    assert spark_rows(ingest.normalize_trends(read_trend_csv(spark, path))) == spark_rows(typed)


def test_quarantine_split_counts(spark, scratch_dir):
    raw = read_trend_csv(spark, _split_input(scratch_dir))
    counts = ingest.split_trend_lines(raw, os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine"))
    assert counts == {"accepted": len(GOLDEN_LINES), "rejected": 0}


def test_merged_rankings_are_published_as_a_whole(spark, scratch_dir):
    from pyspark.sql import functions as F

    from trendscope.operators import snapshots
    from trendscope.sources.csv import TYPED_TREND_SCHEMA
    from trendscope.sources.tables import publish_table

    # Made-up rankings rows for the test, over two dates plus null and empty dates.
    base = spark.createDataFrame(
        [("A", "P", "2025-03-01", 1, 1, 10), ("B", "P", "2025-03-01", 1, 2, 5), ("C", "Q", "2025-03-01", 1, 1, 7),
         ("D", None, "2025-03-01", 1, 1, 1), ("E", "P", "2025-03-02", 3, 1, 2), ("F", "P", None, 3, 1, 2),
         ("G", "P", "", 3, 1, 2), ("H", "P", "03/07/2025", 3, 1, 2)],
        TYPED_TREND_SCHEMA,
    )
    updates = spark.createDataFrame([("Z", "P", "2025-03-01", 1, 1, 99)], TYPED_TREND_SCHEMA)
    publish_table(base, "published_test", scratch_dir)
    reader = spark.table("published_test")
    snapshots.publish_merged_rankings("published_test", updates, scratch_dir)
    slot = (F.col("Location") == "P") & (F.col("Date") == "2025-03-01") & (F.col("Hour") == 1)
    merged = spark_rows(base.where(~F.coalesce(slot, F.lit(False))).unionByName(updates))
    assert spark_rows(spark.table("published_test")) == merged
    # A reader that began before the merge still sees the whole old version.
    assert spark_rows(reader) == spark_rows(base)
    snapshots.publish_merged_rankings("published_test", updates, scratch_dir)
    assert spark_rows(spark.table("published_test")) == merged
    # A run that fails leaves the published version in place.
    with pytest.raises(Exception, match="made up failure"):
        snapshots.publish_merged_rankings("published_test", updates.withColumn("Location", F.raise_error(F.lit("made up failure"))), scratch_dir)
    assert spark_rows(spark.table("published_test")) == merged


def test_run_any_warehouse_query_by_name(spark, scratch_dir):
    from trend_helpers import data_dir
    from trendscope.plans import run_query, warehouse

    names = run_query.available()
    assert {"average_rank", "trend_longest_streak", "stream_late_poll_counts", "volume_forecast"} <= set(names)
    assert "typed_trends" not in names and "_slot_store" not in names
    assert run_query.main(["no_such_query", "a", "b"]) == 2
    assert run_query.main(["average_rank", "only-two"]) == 2
    out = os.path.join(scratch_dir, "streaks")
    run_query.run(spark, "trend_longest_streak", data_dir("sf0.001"), out)
    expected = warehouse.trend_longest_streak(spark, data_dir("sf0.001"))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)
    csv_out = os.path.join(scratch_dir, "places")
    run_query.run(spark, "location_summary", data_dir("sf0.001"), csv_out, "csv")
    assert spark.read.option("header", "true").csv(csv_out).count() == warehouse.location_summary(
        spark, data_dir("sf0.001")
    ).count()


def test_outputs_never_replace_existing_folders(spark, scratch_dir):
    from trendscope.plans import run_query

    taken = os.path.join(scratch_dir, "taken")
    os.makedirs(taken)
    with open(os.path.join(taken, "keep.txt"), "w", encoding="utf-8") as fh:
        fh.write("made up content that must survive\n")
    raw = read_trend_csv(spark, _split_input(scratch_dir))
    with pytest.raises(Exception):
        ingest.split_trend_lines(raw, taken, os.path.join(scratch_dir, "q"))
    from trend_helpers import data_dir

    with pytest.raises(Exception):
        run_query.run(spark, "location_summary", data_dir("sf0.001"), taken)
    assert os.path.exists(os.path.join(taken, "keep.txt"))


def test_checkpoint_is_skipped_without_a_shared_folder(spark, monkeypatch):
    from trendscope.sources import tables

    df = spark.range(5)

    def no_folder(_spark):
        raise RuntimeError("no shared folder")

    monkeypatch.setattr(tables, "shared_dir", no_folder)
    assert tables.checkpoint_if_possible(df) is df
    monkeypatch.undo()
    assert tables.checkpoint_if_possible(df).count() == 5
