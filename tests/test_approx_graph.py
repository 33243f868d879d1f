"""Approximate and graph queries against exact brute-force answers on small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from trend_helpers import data_dir
from trendscope.operators import graph, ingest
from trendscope.plans import warehouse


@pytest.fixture(scope="module")
def rows(spark):
    folder = data_dir("sf0.01")
    typed = warehouse.typed_trends(spark, folder)
    return typed, [tuple(r) for r in typed.collect()]


def test_components_match_union_find(spark, rows):
    typed, _ = rows
    pairs = [(a, b) for a, b, _ in graph.co_trending_pairs(typed, 20).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r[0]: (r[1], r[2]) for r in graph.co_trending_components(typed, 20).collect()}
    assert got == expected


def test_minhash_estimate_recall_and_precision(spark, rows):
    typed, _ = rows
    exact = {(r[0], r[1]): r[3] for r in graph.location_similarity(typed, 0.0).collect()}
    est = {(r[0], r[1]): r[2] for r in graph.similar_locations_estimate(typed).collect()}
    high = [p for p, j in exact.items() if j >= 0.4]
    assert sum(p in est for p in high) >= 0.95 * len(high)
    assert all(exact.get(p, 0.0) >= 0.2 for p in est)
    assert sum(abs(v - exact.get(p, 0.0)) <= 0.1 for p, v in est.items()) >= 0.99 * len(est)


def test_components_on_made_up_edges(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("c", "a")], "src string, dst string")
    got = {r[0]: r[1] for r in graph.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_label_propagation_splits_two_cliques(spark):
    def clique(names):
        return [(a, b, 1.0) for i, a in enumerate(names) for b in names[i + 1:]]

    edges = clique(list("abcd")) + clique(list("wxyz")) + [("d", "w", 0.1)]
    labels = {r[0]: r[1] for r in graph.label_propagation(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    assert len({labels[c] for c in "abcd"}) == 1 and len({labels[c] for c in "wxyz"}) == 1
    assert labels["a"] != labels["w"]


def test_ingest_keeps_every_row(spark, rows):
    typed, data = rows
    assert ingest.dedupe_trend_rows(typed).count() == len(set(data))


def test_components_of_a_long_chain(spark):
    edges = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    apart = spark.createDataFrame([(500, 400), (400, 450), (700, 700)], "src long, dst long")
    got = {r[0]: r[1] for r in graph.connected_components(edges.unionByName(apart)).collect()}
    assert got == {**dict.fromkeys(range(151), 0), 400: 400, 450: 400, 500: 400, 700: 700}


@pytest.fixture()
def few_places_in_a_block(monkeypatch):
    monkeypatch.setattr(graph, "PLACES_PER_BLOCK", 3)
    monkeypatch.setattr(graph, "TOKENS_AT_ONCE", 4)


def listed_sets(spark):
    """Twenty places whose names are made up, each with a stretch of the same trends."""
    sets = {f"p{i}" if i % 2 else f"ö{i}": {f"t{k}" for k in range(i // 2, i // 2 + 4 + i % 5)} for i in range(20)}
    lines = [(name, place) for place, names in sets.items() for name in names]
    return sets, spark.createDataFrame(lines, "Trend_Name string, Location string")


def test_similar_places_meet_once_in_blocks(spark, few_places_in_a_block):
    sets, trends = listed_sets(spark)
    expected = {(a, b, len(sets[a] & sets[b])) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.3 * len(sets[a] | sets[b])}
    got = [tuple(r) for r in graph.location_similarity(trends).collect()]
    assert len(got) == len(expected) and {r[:3] for r in got} == expected
    assert all(j == n / len(sets[a] | sets[b]) for a, b, n, j in got)
    assert graph.location_similarity(trends.limit(0)).count() == 0


def test_estimated_places_meet_once_in_blocks(spark, few_places_in_a_block):
    sets, trends = listed_sets(spark)
    got = [tuple(r) for r in graph.similar_locations_estimate(trends, threshold=0.0).collect()]
    pairs = {r[:2] for r in got}
    assert len(pairs) == len(got) and all(a < b for a, b in pairs)
    assert {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.5 * len(sets[a] | sets[b])} <= pairs
    assert graph.similar_locations_estimate(trends.limit(0)).count() == 0
