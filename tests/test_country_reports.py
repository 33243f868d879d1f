"""Country charts, travel, gaps, adoption and communities with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from trend_helpers import data_dir, make_raw
from trendscope.operators import adoption, communities
from trendscope.operators.ingest import normalize_trends
from trendscope.operators.places import place_listings
from trendscope.plans import warehouse


@pytest.fixture(scope="module")
def places(spark):
    rows = [(1, "Aton", 10, "AA"), (2, "Bton", 10, "AA"), (3, "Cton", 20, "BB"), (4, "Dton", None, None), (5, "Twin", 20, "BB"), (6, "twin ", 20, "BB")]
    return spark.createDataFrame(rows, "place_id long, name string, country_id long, country_code string")


def trends_of(spark, rows):
    """Made-up rankings: (name, place, first hour since 2025-03-01, number of hours)."""
    lines = [f"{name},{place},2025-03-{1 + h // 24:02d},{h % 24},1,5" for name, place, first, n in rows for h in range(first, first + n)]
    return normalize_trends(make_raw(spark, lines))


def test_candidates_are_ranked_by_country_and_spread(spark, places):
    rows = [("old", "Aton", 0, 1), ("near", "Bton", 0, 1), ("wide", "Cton", 0, 1), ("wide", "Dton", 0, 1), ("late", "Bton", 24 * 9, 1), ("far", "Dton", 0, 1)]
    find = lambda wanted: adoption.adoption_candidates(trends_of(spark, rows), places, "2025-03-01", "2025-03-09", wanted)
    got = {}
    for r in sorted(find(20).collect(), key=lambda r: r.position):
        got.setdefault(r.place_id, []).append(r.folded)
    assert got == {1: ["near", "wide", "far"], 2: ["old", "wide", "far"], 3: ["far", "near", "old"], 4: ["near", "old"]}
    assert {(r.place_id, r.folded) for r in find(1).collect()} == {(1, "near"), (2, "old"), (3, "far"), (4, "near")}


def test_positions_run_on_across_tasks(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("v"), "id")
    got = adoption.with_position(rows.repartition(7), "g", F.desc("v"), F.col("id")).toPandas().sort_values(["g", "v", "id"], ascending=[True, False, True])
    assert (got["position"] == got.groupby("g").cumcount() + 1).all() and len(got) == 5000


def test_predictions_beat_the_most_widespread_trends(spark):
    """Hits in the week that was held back, against the same number of the most widespread unseen trends."""
    folder = data_dir("sf0.01")
    listings = place_listings(warehouse.typed_trends(spark, folder), warehouse.read_table(spark, folder, "places")).toPandas()
    cut = (datetime(2025, 3, 22) - datetime(1970, 1, 1)).days * 24
    past, later = listings[listings.h < cut], listings[listings.h >= cut]
    seen, coming = set(zip(past.place_id, past.folded)), set(zip(later.place_id, later.folded))
    spread = past.groupby("folded").place_id.nunique().reset_index().sort_values(["place_id", "folded"], ascending=[False, True])
    widest = [(p, f) for p in past.place_id.unique() for f in [f for f in spread.folded if (p, f) not in seen][:20]]
    predicted = {(r.place_id, r.folded) for r in warehouse.trend_adoption_prediction(spark, folder).collect()}
    assert not predicted & seen and len(predicted) == len(widest)
    assert len(predicted & coming) >= 0.95 * len(set(widest) & coming) > 0


def test_two_groups_with_one_common_trend_come_apart(spark):
    edges = [(f"{g}{i}", f"{g}{j}", 1.0) for g in "ab" for i in range(8) for j in range(i)]
    edges += [("common", f"{g}{i}", 1.0) for g in "ab" for i in range(8)]
    found = communities.modularity_communities(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()
    of = {r.node: r.community for r in found}
    assert len(of) == 17
    assert len({of[f"a{i}"] for i in range(8)}) == len({of[f"b{i}"] for i in range(8)}) == 1 and of["a0"] != of["b0"]
    empty = spark.createDataFrame([], "src string, dst string, weight double")
    assert communities.modularity_communities(empty).count() == 0


def test_no_community_holds_most_trends(spark):
    found = warehouse.trend_communities(spark, data_dir("sf0.01")).toPandas()
    sizes = found.groupby("community").size()
    assert sizes.max() < 0.5 * len(found) and len(sizes) > 2
    assert (found["size"] == found["community"].map(sizes)).all()
