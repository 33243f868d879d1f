"""Ranked search against scores computed one document at a time. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendscope.llm import search

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> Counter:
    return Counter(TERMS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")))


def plain_ranks(documents: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    bags = [(doc, terms(text)) for doc, text in documents]
    bags = [(doc, bag) for doc, bag in bags if bag]
    total = sum(bag.total() for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    joint: dict = {}
    for item, text in queries:
        joint.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in joint.items():
        scores = []
        for doc, bag in bags:
            m = 50 + 50 * bag.total() * len(bags) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in wanted if t in bag)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Ünïcode", "日本", "x1", "THE"]
    make = lambda n: " ".join(rng.choices(words, range(len(words), 0, -1), k=n)) + rng.choice(["", ".", "-tail", "\n"])
    documents = [(i, make(rng.choice([1, 5, 30, 200]))) for i in range(150)]
    # Groups of copies, also with other word order and punctuation, a repeated row, and odd texts.
    documents += [(1000 - i, documents[i % 3][1].replace(" ", "; ")) for i in range(90)]
    documents += [documents[7], (500, None), (501, ""), (502, "?! \t"), (None, "w1 w2"), (503, "w1 " * 70_000)]
    queries = [(i, make(6)) for i in range(12)] + [(3, "w2 w59"), (20, None), (21, "..."), (22, "nowhere"), (None, "w5 W6")]
    return documents, queries


@pytest.mark.parametrize(("top", "block", "pairs"), [(5, 200_000, 1 << 20), (50, 20, 7), (1000, 50, 100)])
def test_ranks_equal_plain_scoring(spark, monkeypatch, tables, top, block, pairs):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    monkeypatch.setattr(search, "SCORE_BLOCK", pairs)
    documents, queries = tables
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    items = spark.createDataFrame(queries, "item_id long, text string")
    extra = {name: F.lit("extra") for name in ("score", "rank", "terms", "m", "n", "first")}
    found = search.rank_documents(docs.withColumns(extra), items.withColumns(extra), top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_ranks(documents, queries, top)


def test_empty_tables_match_nothing(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
