"""Relations the reports must keep with each other, on the odd tables and any partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trend_helpers import data_dir, spark_rows
from trendscope.operators import reports
from trendscope.plans import warehouse


@pytest.fixture(scope="module")
def typed(spark):
    return warehouse.typed_trends(spark, data_dir("odd"))


def test_named_top_trends_are_rank_one_peaks(typed):
    # Dirty ranks 0 and -1 put some names' best rank below 1; the relation holds
    # for the names whose ranks are all 1 or more.
    clean = typed.groupBy("Trend_Name").agg(F.min("Rank").alias("m")).where(F.col("m") >= 1).select("Trend_Name")
    named_top = reports.top_trends(typed).join(clean, "Trend_Name").select(*reports.OBSERVATION_COLUMNS)
    peaks = (
        reports.peak_rank(typed)
        .where(F.col("Highest_trending_rank") == 1)
        .join(clean, "Trend_Name")
        .select(*reports.OBSERVATION_COLUMNS)
    )
    assert named_top.count() > 0
    assert spark_rows(named_top) == spark_rows(peaks)


def test_average_rank_counts_cover_named_rows(typed):
    total = reports.average_rank(typed).agg(F.sum("Total_hours_trending")).first()[0]
    assert total == typed.where(F.col("Trend_Name").isNotNull()).count()


def test_peak_rank_covers_every_ranked_name(typed):
    ranked = typed.where(F.col("Trend_Name").isNotNull() & F.col("Rank").isNotNull()).select("Trend_Name").distinct()
    peaks = reports.peak_rank(typed)
    assert peaks.select("Trend_Name").distinct().count() == ranked.count()
    worse = peaks.join(
        typed.groupBy("Trend_Name").agg(F.min("Rank").alias("m")), "Trend_Name"
    ).where(F.col("Rank") != F.col("m"))
    assert worse.count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(typed, parts):
    shuffled = typed.repartition(parts)
    for report in (reports.average_rank, reports.peak_rank, reports.tweet_volume, reports.top_trends):
        assert [tuple(r) for r in report(shuffled).collect()] == [tuple(r) for r in report(typed).collect()]
