"""Stream jobs give the batch answer whatever the batch boundaries, across a restart."""

from __future__ import annotations

import gzip
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trend_helpers import data_dir
from trendscope.plans import warehouse
from trendscope.streaming import rankings

PARTS = 6


@pytest.fixture(scope="module")
def poll_parts(spark, tmp_path_factory):
    """The sf0.01 polls split into files in arrival (fetched_at) order."""
    folder = data_dir("sf0.01")
    polls = warehouse.trend_snapshots(spark, folder)
    ordered = polls.withColumn("part", F.ntile(PARTS).over(Window.orderBy("fetched_at", "snapshot_id")))
    root = tmp_path_factory.mktemp("polls")
    paths = []
    for i in range(1, PARTS + 1):
        path = str(root / f"part{i}")
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return polls, paths


def _land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    at = datetime(2025, 3, 1, 5, tzinfo=timezone.utc)
    batch = lambda i, name: spark.createDataFrame([(1, at, i, at, at, [(name, None, 5)])], rankings.LISTINGS[:6])
    store = str(tmp_path / "store")
    rankings.update_rankings(batch(1, "a"), store, 0)
    for _ in range(2):
        rankings.update_rankings(batch(2, "b"), store, 1)
        assert [tuple(r) for r in rankings.read_volumes(spark, store).collect()] == [("b", 1, 5)]


def test_a_batch_is_computed_once_and_an_empty_one_writes_nothing(spark, tmp_path):
    at = datetime(2025, 3, 1, 5, tzinfo=timezone.utc)
    computed = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    rows = spark.createDataFrame([(1, at, 1, at, at, [("a", None, 5)])], rankings.LISTINGS[:6])
    batch = rows.mapInArrow(count, rows.schema)
    rankings.update_rankings(batch, str(tmp_path), 0)
    assert computed.value == 1
    rankings.update_rankings(batch.where("place_id = 2"), str(tmp_path), 1)
    assert not list(tmp_path.glob("*/batch_id=1"))


def test_a_batch_reads_only_its_own_days(spark, tmp_path):
    at = datetime(2025, 3, 1, 5, tzinfo=timezone.utc)
    rows = [(place, at, place, at, at, [("a", None, 5)]) for place in (1, 2)]
    batches = [spark.createDataFrame([row], rankings.LISTINGS[:6]) for row in rows]
    rankings.update_rankings(batches[0], str(tmp_path), 0)
    # A damaged file made up for the test: reading this day would fail.
    other_day = tmp_path / "listings" / "batch_id=0" / "day=7"
    other_day.mkdir()
    (other_day / "part-0.parquet").write_text("damaged")
    rankings.update_rankings(batches[1], str(tmp_path), 1)
    assert [tuple(r) for r in rankings.read_volumes(spark, str(tmp_path)).collect()] == [("a", 2, 10)]
    assert [r.places for r in rankings.read_number_ones(spark, str(tmp_path)).collect()] == [2]


def test_volumes_of_listings_with_missing_and_repeated_names(spark):
    """Made-up listings: a name counts at its first position, also when it has no volume there."""
    schema = "place_id long, hour_start timestamp, trends array<struct<name string, query string, tweet_volume long>>"
    at = datetime(2025, 3, 1, 5, tzinfo=timezone.utc)
    added = [(1, at, [(None, None, 3), ("a", None, None), ("a", None, 9), ("A", None, 4)]), (None, at, [("a", None, 2)]), (3, at, [])]
    replaced = [(1, at, [("b", None, 7), ("a", None, 1), ("b", None, 8)])]
    changes = rankings.volume_changes(spark.createDataFrame(added, schema), spark.createDataFrame(replaced, schema))
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in changes.collect()) == [("A", 1, 1, 4), ("a", 1, 0, 1), ("b", -1, -1, -7)]
