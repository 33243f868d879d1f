"""Physical plan shapes: one scan, pruned columns, few shuffles, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from trend_helpers import data_dir
from trendscope.plans import warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


# (query, hash/range exchanges in the plan before adaptive re-planning)
SHAPES = [
    ("top_trends", 1),
    ("top_trends_for_location", 1),
    ("trend_timeline", 1),
    ("average_rank", 2),
    ("tweet_volume", 2),
    ("tweet_volume_for_trend", 2),
    ("hours_trending", 3),
    ("invalid_rows", 0),
    ("normalize_trends", 0),
]

NO_PYTHON = [
    "normalize_trends", "average_rank", "peak_rank", "hours_trending", "tweet_volume", "top_trends",
    "trend_timeline", "trend_hourly_series", "rank_movement", "location_summary", "country_trend_volume",
    "watchlist_timeline", "latest_snapshot_per_hour", "flatten_snapshots", "co_trending_pairs",
]


@pytest.mark.parametrize("name,exchanges", SHAPES)
def test_report_shapes(spark, name, exchanges):
    plan = _plan(getattr(warehouse, name)(spark, data_dir("sf0.01")))
    assert plan.count("raw_trends.parquet") == 1
    assert _exchanges(plan) == exchanges


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(warehouse, name)(spark, data_dir("sf0.01")))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(warehouse.tweet_volume(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"Trend_Name", "Tweet_Volume"}


def test_peak_rank_broadcasts_a_small_best_rank_table(spark):
    plan = _plan(warehouse.peak_rank(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("raw_trends.parquet") == 1


def test_peak_rank_with_many_keys_shuffles_only_candidates(spark, monkeypatch):
    from trendscope.operators import reports

    monkeypatch.setattr(reports, "BEST_BROADCAST_ROWS", 0)
    plan = _plan(warehouse.peak_rank(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_country_rollups_scan_trends_once(spark):
    for name in ("country_trend_volume", "volume_rollup"):
        assert _plan(getattr(warehouse, name)(spark, data_dir("sf0.01"))).count("raw_trends.parquet") == 1
