"""Golden rows, in order, for every report over a small hand-made trend file."""

from __future__ import annotations

import pytest

from trend_helpers import make_raw
from trendscope.operators import ingest, reports

# Made-up ranking lines for the tests: case variants, a tie, a repeat, a quoted
# comma, a leading '#', non-ASCII text and a volume total past 2**31.
GOLDEN_LINES = [
    "Gucci,Houston,2020-10-01,9,5,1200",
    "Gucci,Boston,2020-10-01,9,1,1200",
    "Gucci,Boston,2020-10-01,10,1,1500",
    "Gucci,Boston,2020-10-02,9,2,0",
    "GUCCI,Houston,2020-10-01,10,3,300",
    "#Vote,Houston,2020-10-01,9,1,2000000000",
    "#Vote,Houston,2020-10-01,10,1,2000000000",
    '"Rain, again",boston,2020-10-02,9,1,0',
    "Café,Boston,2020-10-01,9,4,50",
    "Café,Boston,2020-10-01,9,4,50",
    "Derby,Houston,2020-10-02,23,5,700",
    "Derby,Boston,2020-10-02,0,1,800",
]


@pytest.fixture(scope="module")
def golden(spark):
    return ingest.normalize_trends(make_raw(spark, GOLDEN_LINES))


def rows(df):
    return [list(r) for r in df.collect()]


def test_average_rank(golden):
    assert rows(reports.average_rank(golden)) == [
        ["#Vote", 1.0, 2], ["Rain, again", 1.0, 1], ["Gucci", 2.25, 4],
        ["Derby", 3.0, 2], ["GUCCI", 3.0, 1], ["Café", 4.0, 2],
    ]


def test_peak_rank(golden):
    assert rows(reports.peak_rank(golden)) == [
        ["#Vote", "Houston", "2020-10-01", 9, 1, 2000000000, "#Vote", 1],
        ["#Vote", "Houston", "2020-10-01", 10, 1, 2000000000, "#Vote", 1],
        ["Derby", "Boston", "2020-10-02", 0, 1, 800, "Derby", 1],
        ["Gucci", "Boston", "2020-10-01", 9, 1, 1200, "Gucci", 1],
        ["Gucci", "Boston", "2020-10-01", 10, 1, 1500, "Gucci", 1],
        ["Rain, again", "boston", "2020-10-02", 9, 1, 0, "Rain, again", 1],
        ["GUCCI", "Houston", "2020-10-01", 10, 3, 300, "GUCCI", 3],
        ["Café", "Boston", "2020-10-01", 9, 4, 50, "Café", 4],
        ["Café", "Boston", "2020-10-01", 9, 4, 50, "Café", 4],
    ]


def test_hours_trending(golden):
    assert rows(reports.hours_trending(golden, "gucci")) == [["GUCCI", 1], ["Gucci", 2]]
    assert rows(reports.hours_trending_calendar(golden, "gucci")) == [["GUCCI", 1], ["Gucci", 3]]


def test_tweet_volume(golden):
    assert rows(reports.tweet_volume(golden)) == [
        ["#Vote", 4000000000], ["Gucci", 3900], ["Derby", 1500],
        ["GUCCI", 300], ["Café", 100], ["Rain, again", 0],
    ]
    assert rows(reports.tweet_volume_for_trend(golden, "gucci")) == [["Gucci", 3900], ["GUCCI", 300]]


def test_top_trends(golden):
    expected = [
        ["Gucci", "Boston", "2020-10-01", 9, 1],
        ["Gucci", "Boston", "2020-10-01", 10, 1],
        ["Derby", "Boston", "2020-10-02", 0, 1],
        ["#Vote", "Houston", "2020-10-01", 9, 1],
        ["#Vote", "Houston", "2020-10-01", 10, 1],
        ["Rain, again", "boston", "2020-10-02", 9, 1],
    ]
    assert rows(reports.top_trends(golden)) == expected
    assert rows(reports.top_trends_for_location(golden, "BOSTON")) == [
        r for r in expected if r[1].lower() == "boston"
    ]


def test_trend_timeline(golden):
    assert rows(reports.trend_timeline(golden, "gucci")) == [
        ["Gucci", "Boston", "2020-10-01", 9, 1],
        ["Gucci", "Houston", "2020-10-01", 9, 5],
        ["GUCCI", "Houston", "2020-10-01", 10, 3],
        ["Gucci", "Boston", "2020-10-01", 10, 1],
        ["Gucci", "Boston", "2020-10-02", 9, 2],
    ]


def test_filters_are_literal_and_untrimmed(golden):
    assert reports.rows_for_trend(golden, "%").count() == 0
    assert reports.rows_for_trend(golden, ".*").count() == 0
    assert reports.rows_for_trend(golden, " gucci").count() == 0
    assert reports.rows_for_location(golden, "BOSTON").count() == 7


def test_half_even_rounding(spark):
    lines = [f"A,P,2020-10-01,{h},{r},1" for h, r in enumerate([1, 1, 1, 1, 1, 1, 1, 2])]
    lines += [f"B,P,2020-10-01,{h},{r},1" for h, r in enumerate([1, 1, 1, 1, 1, 2, 2, 2])]
    lines += [f"C,P,2020-10-01,{h % 24},{r},1" for h, r in enumerate([1] * 31 + [2] * 9)]
    out = dict(
        (r[0], r[1]) for r in reports.average_rank(ingest.normalize_trends(make_raw(spark, lines))).collect()
    )
    assert out == {"A": 1.12, "B": 1.38, "C": 1.22}


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_peak_rank_paths_agree(spark, monkeypatch, limit):
    from trend_helpers import data_dir, spark_rows
    from trendscope.plans import warehouse

    typed = warehouse.typed_trends(spark, data_dir("odd"))
    monkeypatch.setattr(reports, "BEST_BROADCAST_ROWS", limit)
    got = [tuple(r) for r in reports.peak_rank(typed).collect()]
    monkeypatch.setattr(reports, "BEST_BROADCAST_ROWS", 1 - limit if limit == 0 else 0)
    other = [tuple(r) for r in reports.peak_rank(typed).collect()]
    assert got == other
    assert spark_rows(reports.peak_rank_folded(typed)) is not None


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_peak_rank_with_one_trend_holding_a_third_of_rows(spark, monkeypatch, limit):
    import random

    from pyspark.sql import functions as F

    # Made-up rows: trend "hot" holds a third of them, with ties at its best rank,
    # spread over many partitions; the other trends are small.
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        name = "hot" if i % 3 == 0 else f"t{i % 97}"
        rows.append((name, f"P{i % 13}", f"2025-03-{1 + i % 28:02d}", i % 24, 1 + rng.randrange(5), i))
    df = spark.createDataFrame(rows, "Trend_Name string, Location string, Date string, Hour int, Rank int, Tweet_Volume int")
    df = df.repartition(16)
    monkeypatch.setattr(reports, "BEST_BROADCAST_ROWS", limit)
    got = sorted(tuple(r) for r in reports.peak_rank(df).collect())
    best = {}
    for r in rows:
        best[r[0]] = min(best.get(r[0], 99), r[4])
    expected = sorted(r + (r[0], best[r[0]]) for r in rows if r[4] == best[r[0]])
    assert got == expected
    assert df.where(F.col("Trend_Name") == "hot").count() == 2000
