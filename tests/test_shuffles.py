"""What the plans of heavy queries may not hold: repeated shuffles, multiplied rows, large sketches."""

from __future__ import annotations

import re

import pytest

from trendscope.functions.convert import calendar_hour
from trendscope.functions.text import fold_case
from trendscope.operators import analytics, graph, ingest, snapshots


@pytest.fixture(scope="module")
def trends(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plans") / "trends")
    rows = [("a", "X", "2025-03-01", h, 1, 5) for h in (0, 1, 1, 24, -1, None)] + [(None, None, None, 3, 1, 0)]
    spark.createDataFrame(rows, "Trend_Name string, Location string, Date string, Hour int, Rank int, Tweet_Volume int").write.parquet(path)
    return spark.read.parquet(path)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> int:
    return len(re.findall(r"Exchange \w+partitioning", plan(df)))


def test_rows_of_a_listing_are_shuffled_once(trends):
    assert shuffles(ingest.listing_conflicts(trends)) == 1


def test_distinct_rows_stay_dealt_out_by_listing(trends):
    slot = list(ingest.LISTING_FIELDS)
    assert shuffles(ingest.dedupe_trend_rows(trends).groupBy(*slot).count()) == 1


def test_the_change_feed_shuffles_each_side_once(trends):
    assert shuffles(snapshots.rankings_change_feed(ingest.dedupe_trend_rows(trends), trends)) == 2


def test_pairs_take_one_shuffle_of_listings_and_one_of_pairs(trends):
    assert shuffles(graph.co_trending_pairs(trends)) == 2


def test_hourly_groups_are_shuffled_once_for_windows(trends):
    assert shuffles(analytics.rank_movement(trends)) == 1


def test_daily_summary_counts_faulty_hours_without_multiplying_rows(trends):
    summary = analytics.trend_daily_summary(trends)
    assert "Expand" not in plan(summary)
    assert [r["hours"] for r in summary.collect()] == [4]


def test_names_are_folded_within_generated_code(trends):
    steps = plan(trends.select(fold_case("Trend_Name").alias("folded"))).splitlines()
    assert [line for line in steps if "Project" in line and "*(" in line]


def test_a_calendar_hour_reads_its_hour_once():
    assert str(calendar_hour("Date", "Hour")).count("Hour") == 1


def test_the_hourly_series_shuffles_its_rows_once(trends):
    assert shuffles(analytics.trend_hourly_series(trends)) == 1


def test_pairs_are_dealt_out_by_hour(trends):
    assert re.search(r"Exchange hashpartitioning\(Date#\d+, Hour#\d+, \d+\)", plan(graph.co_trending_pairs(trends)))


def test_polls_of_a_slot_are_shuffled_once(spark, tmp_path):
    polls = "snapshot_id long, place_id long, as_of timestamp, fetched_at timestamp, http_status int, trends array<struct<name string, tweet_volume long>>"
    spark.createDataFrame([], polls).write.parquet(str(tmp_path / "polls"))
    assert shuffles(snapshots.latest_snapshot_per_hour(spark.read.parquet(str(tmp_path / "polls")))) == 1


def test_a_name_paired_with_itself_has_the_number_of_its_listings(spark):
    rows = [(n, "X", "2025-03-01", h) for h in range(3) for n in ("a", "b")[: 2 - h % 2]]
    trends = spark.createDataFrame(rows + rows[:1], "Trend_Name string, Location string, Date string, Hour int")
    found = {(r["trend_a"], r["trend_b"]): r["shared"] for r in graph.shared_listings(trends, 1).collect()}
    assert found == {("a", "a"): 3, ("a", "b"): 2, ("b", "b"): 2}
    assert graph.listing_count(trends) == 3
