"""Outbreaks, survival, restatements, suggestions and the analysis table, with results worked out by hand.

All rankings and polls here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from trendscope.operators import snapshots
from trendscope.operators.ingest import normalize_trends


def test_the_change_feed_turns_the_old_table_into_the_new(spark):
    schema = "Trend_Name string, Location string, Date string, Hour int, Rank int, Tweet_Volume int"
    base = spark.createDataFrame([("a", "P", "d", 1, 1, 5), ("b", "P", "d", 1, 2, None), ("c", "Q", "d", 1, 1, 5)], schema)
    updates = spark.createDataFrame([("a", "P", "d", 1, 1, 9), ("b", "P", "d", 1, 2, None)], schema)
    changes = snapshots.rankings_change_feed(base, updates)
    assert sorted((r.Trend_Name, r.Tweet_Volume, r.change, r.copies) for r in changes.collect()) == [("a", 5, "removed", 1), ("a", 9, "added", 1)]
    assert snapshots.rankings_change_feed(snapshots.merge_into_rankings(base, updates), updates).isEmpty()
