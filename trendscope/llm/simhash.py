"""Near-duplicate texts by SimHash fingerprints and shared blocks of bits.

A text's fingerprint has 64 bits: bit by bit, the majority among the hashes of its
shingles. Similar texts have fingerprints that differ in few bits. If two fingerprints
differ in at most d bits and are cut into b blocks, at least b - d blocks are equal. So
fingerprints are joined on every choice of b - d blocks, and pairs that meet are verified
by their Hamming distance. The larger the table, the more blocks are taken: the joint
blocks then have more bits, and few fingerprints meet by chance.

Only distinct fingerprints take part, and pairs within a group are not all formed. First,
every fingerprint is compared with the most frequent one of each of its keys, which links
most near copies. Then only fingerprints of different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize
from trendscope.llm.words import BLANKS, word_lists
from trendscope.operators.graph import connected_components

SHINGLE_WORDS = 4
HASH_SEED = 42
BITS = 64
#: Fingerprints are linked if they differ in so many bits at most.
MAX_DISTANCE = 4
#: A key that many fingerprints share is compared in parts of about this many.
PART_ROWS = 1000


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text as a signed 64-bit number; zero for a text without words.

    Letters A to Z count as lower case. Shingles are four words joined by blanks, repeats
    included; a text with fewer words is one shingle.
    """
    ones, count, last = np.zeros(BITS, np.int64), 0, []
    for words in word_lists(text, BLANKS):
        words = last + words
        if len(words) >= SHINGLE_WORDS:
            hashes = _shingle_hashes(words, SHINGLE_WORDS)
            ones, count = ones + _bit_counts(hashes), count + len(hashes)
            words = words[-SHINGLE_WORDS + 1 :]
        last = words
    if last and not count:
        ones, count = _bit_counts(_shingle_hashes(last, len(last))), 1
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _shingle_hashes(words: list[bytes], width: int) -> list[int]:
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    return [xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, starts[width:], strict=False)]


def _bit_counts(hashes: list[int]) -> np.ndarray:
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
    return bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "bits"])


def block_masks(fingerprints: int) -> list[int]:
    """Bit masks, one of which any two linked fingerprints agree on.

    So many blocks that a mask has more bits than it takes to number the fingerprints.
    """
    for blocks in range(MAX_DISTANCE + 1, BITS):
        common = blocks - MAX_DISTANCE
        if BITS * common // blocks >= fingerprints.bit_length():
            break
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, common)]


def _with_keys(points: DataFrame, masks: list[int]) -> DataFrame:
    """A row for every fingerprint and mask; fingerprints that agree on a mask get the same key."""
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = [F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(mask).cast("long"))) for k, mask in enumerate(signed)]
    return points.withColumn("key", F.explode(F.array(*keys)))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _links_to_frequent(keys: DataFrame) -> DataFrame:
    """Links between fingerprints and the most frequent fingerprint of one of their keys."""
    hubs = keys.groupBy("key").agg(F.max_by("bits", "copies").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = keys.join(hubs, "key").where(_distance("bits", "hub").between(1, MAX_DISTANCE))
    return near.select(F.col("bits").alias("src"), F.col("hub").alias("dst")).distinct()


def _links_between_groups(keys: DataFrame) -> DataFrame:
    """Pairs of groups that hold fingerprints with a common key and a small distance.

    Of each key, the fingerprints outside its largest group are compared with all others.
    A key with many of them is split into parts, each of which gets the others once.
    """
    sizes = keys.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (
        sizes.groupBy("key")
        .agg(F.max_by("component", "n").alias("largest"), (F.sum("n") - F.max("n")).alias("outside"))
        .where("outside > 0")
        .select("key", "largest", F.ceil(F.col("outside") / PART_ROWS).alias("parts"))
    )
    members = keys.select("key", "bits", "component").join(mixed, "key")
    outside = members.where("component <> largest").select(
        "key", F.pmod(F.xxhash64("bits"), "parts").alias("part"), F.col("bits").alias("a"), F.col("component").alias("src")
    )
    others = members.select(
        "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("bits").alias("b"), F.col("component").alias("dst")
    )
    near = outside.join(others, ["key", "part"]).where((F.col("src") != F.col("dst")) & (_distance("a", "b") <= MAX_DISTANCE))
    return near.select("src", "dst").distinct()


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """The fingerprint of every text and its group of linked fingerprints.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that links lead to. Null texts and texts without words have the fingerprint
    zero and are linked like others. Each row is judged by its own text, so repeated rows
    of a doc_id are returned as often as they come. A null doc_id is never the smallest.
    An empty table gives an empty result; further columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = materialize(texts.mapInArrow(_fingerprint_rows, "doc_id long, bits long"), "fingerprints")
    points = rows.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    points = materialize(points, "distinct_fingerprints")
    masks = block_masks(points.count())

    links = materialize(_links_to_frequent(_with_keys(points.drop("first"), masks)), "frequent_links")
    groups = materialize(_join_groups(points, connected_components(links), "bits"), "fingerprint_groups")
    links = materialize(_links_between_groups(_with_keys(groups.select("bits", "component"), masks)), "group_links")
    groups = _join_groups(groups, connected_components(links), "component")

    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = materialize(groups.join(firsts, "component").select("bits", "component_id"), "final_groups")
    return rows.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), BITS // 4, "0").alias("fingerprint"), "component_id"
    )


def _join_groups(points: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """Each fingerprint with the group that `column` now belongs to, or else `column` itself."""
    moved = found.select(F.col("node").alias(column), F.col("component").alias("group"))
    return points.join(moved, column, "left").select("bits", "first", F.coalesce("group", column).alias("component"))
