"""SimHash groups against brute force over all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from trendscope.llm import simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= simhash.MAX_DISTANCE:
                group = [group[j] if g == group[i] else g for g in group]
    first: dict[int, int] = {}
    for (doc, _), g in zip(rows, group, strict=True):
        if doc is not None:
            first[g] = min(first.get(g, doc), doc)
    return [(doc, f"{p:016x}", first.get(g)) for (doc, _), p, g in zip(rows, prints, group, strict=True)]


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def test_groups_equal_brute_force_on_near_copies_and_odd_texts(spark):
    rng = random.Random(11)
    texts = [None, "", " \t\n", "one", "One  two", "É\x0bß 日本 x y", "a b c d", "a b c d e", "x " * 50, "w" * 5000]
    for _ in range(6):
        base = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(rng.choice([40, 400, 1500]))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            words = base[:]
            for at in rng.sample(range(len(words)), edits):
                words[at] = f"Edit{at}"
            texts.append(" ".join(words))
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    # A repeated row, one id with two texts, and texts without an id.
    rows += [rows[12], (1000, "another text"), (None, "no id at all here"), (None, texts[20])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    clashing = frame.withColumns({name: F.lit("extra") for name in ("bits", "key", "component", "first", "fingerprint")})
    found = simhash.similar_fingerprints(clashing)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert in_order(found.collect()) == in_order(plain_groups(rows))


def test_a_crowded_key_is_compared_whole(spark, monkeypatch):
    """Chains of fingerprints in which neighbours differ in four bits, all with common blocks."""
    monkeypatch.setattr(simhash, "PART_ROWS", 3)
    chains = [[start << 40 | (1 << 4 * k) - 1 for k in range(7)] for start in (0, 0x3FF, 0xFFC00)]
    points = spark.createDataFrame([(p, 1) for chain in chains for p in chain], "bits long, component long")
    points = points.withColumn("component", F.col("bits"))
    keys = simhash._with_keys(points, simhash.block_masks(100_000))
    found = {frozenset(row) for row in simhash._links_between_groups(keys).collect()}
    every = [p for chain in chains for p in chain]
    assert found == {frozenset((a, b)) for a in every for b in every if a != b and (a ^ b).bit_count() <= 4}


def test_every_close_pair_agrees_on_a_mask():
    rng = random.Random(5)
    for size in (1, 5000, 10**6, 10**9, 10**12):
        masks = simhash.block_masks(size)
        for _ in range(300):
            apart = sum(1 << bit for bit in rng.sample(range(64), simhash.MAX_DISTANCE))
            assert any(not apart & mask for mask in masks)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"word{i * i % 97}" for i in range(3000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr("trendscope.llm.words.PIECE_BYTES", 5)
    assert simhash.fingerprint(text.encode()) % 2**64 == whole % 2**64 == plain_fingerprint(text)
    assert simhash.fingerprint(b"ab cd") % 2**64 == plain_fingerprint("ab cd")


def test_an_empty_table_has_no_groups(spark):
    assert simhash.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
