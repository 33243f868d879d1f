"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by side.
Exact byte counts below a set of probe keys are taken in parallel, and only the
intervals that still hold a shard boundary are probed again, more finely, until every
boundary lies within the tolerance. Then the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize

#: Each round splits an interval of keys into this many parts.
PROBE_BITS = 12
#: Largest distance of a boundary from its target, as a share of a shard's bytes.
TOLERANCE = 0.005
#: Rows that one task numbers at a time.
ROWS_PER_BLOCK = 100_000
#: Both key columns are hashes of this many bits.
KEY_BITS = 60


def with_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, size in bytes (UTF-8 text plus one), text_crc32 and the two sort keys.

    `major` depends on the text alone; `minor` orders equal texts among themselves.
    A null text counts as the empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    low = F.lit((1 << KEY_BITS) - 1)
    return documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).bitwiseAND(low).alias("major"),
        F.xxhash64(F.lit(7), "doc_id").bitwiseAND(low).alias("minor"),
    )


def _bytes_per_part(rows: DataFrame, key: str, starts: list[tuple], bits: int) -> dict[tuple, int]:
    """Exact bytes of each part of the given key intervals.

    The result has 2 ** PROBE_BITS entries per interval at most, whatever the input.
    """
    parts = F.shiftright(F.col(key), bits)
    if key == "major":
        wide = bits + PROBE_BITS
        inside = reduce(
            Column.__or__, (F.shiftright(F.col("major"), wide) == start >> wide for _, start in starts)
        )
        rows = rows.where(inside).groupBy(F.lit(0).cast("long").alias("text"), parts.alias("part"))
    else:
        wide = bits + PROBE_BITS
        inside = reduce(
            Column.__or__,
            (
                (F.col("major") == text) & (F.shiftright(F.col("minor"), wide) == start >> wide)
                for text, start in starts
            ),
        )
        rows = rows.where(inside).groupBy(F.col("major").alias("text"), parts.alias("part"))
    return {(r["text"], r["part"] << bits): r["bytes"] for r in rows.agg(F.sum("size").alias("bytes")).collect()}


def find_splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The (major, minor) keys at which shards 1, 2, ... begin.

    A boundary falls between two texts where the tolerance allows it. Only where one
    group of equal texts reaches too far over a boundary is the group itself divided.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    found: dict[int, tuple[int, int]] = {}
    # target -> (key column, text whose copies are divided, start of interval, bytes before it)
    open_targets = {i: ("major", 0, 0, 0) for i in range(1, shards)} if total else {}
    bits = KEY_BITS
    level = "major"
    while open_targets:
        bits -= PROBE_BITS
        starts = sorted({(text, start) for _, text, start, _ in open_targets.values()})
        counts = _bytes_per_part(rows, level, starts, bits)
        for i, (_, text, start, before) in list(open_targets.items()):
            target = total * i / shards
            width = 1 << (bits + PROBE_BITS)
            parts = sorted(k for k in counts if k[0] == text and start <= k[1] < start + width)
            for part in parts:
                after = before + counts[part]
                if after >= target:
                    break
                before = after
            near, key = min((abs(before - target), part[1]), (abs(after - target), part[1] + (1 << bits)))
            if near <= allowed or (level == "minor" and bits == 0):
                found[i] = (key, 0) if level == "major" else (text, key)
                del open_targets[i]
            else:
                open_targets[i] = (level, text, part[1], before)
        if bits == 0 and level == "major":
            # What is left lies inside single texts: divide their copies.
            level, bits = "minor", KEY_BITS
            open_targets = {i: ("minor", start, 0, before) for i, (_, _, start, before) in open_targets.items()}
    return [found.get(i, (1 << KEY_BITS, 0)) for i in range(1, shards)]


def balanced_shards(
    documents: DataFrame, shards: int = 8, tolerance: float = TOLERANCE, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Deal documents into shards whose sizes in bytes are near equal.

    Returns doc_id, size, text_crc32, law ("bytes"), shard, slot (0, 1, ... within the
    shard, without gaps) and grown_shard (null: these shards do not grow in place).
    Null texts count as empty ones, repeated rows each get a slot, an empty table gives
    an empty result, and further columns of the input are ignored.
    """
    rows = materialize(with_sizes(documents), "shard_keys")
    splitters = find_splitters(rows, shards, tolerance)
    shard = reduce(
        Column.__add__,
        (
            F.when((F.col("major") > a) | ((F.col("major") == a) & (F.col("minor") >= b)), 1).otherwise(0)
            for a, b in splitters
        ),
        F.lit(0),
    )
    # Slots are numbered in blocks by both keys, so that neither a large shard nor a
    # large group of equal texts has to pass through one task.
    blocks = max(1, rows.count() // rows_per_block)
    dealt = rows.withColumn("shard", shard.cast("int")).withColumn(
        "block", F.pmod(F.col("minor"), F.lit(blocks)).cast("long")
    )
    sizes = dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("held"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("major", "minor", "doc_id")
    return (
        dealt.withColumn("place", F.row_number().over(within))
        .join(offsets, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def shard_of_key(key: tuple[int, int], splitters: list[tuple[int, int]]) -> int:
    """The shard of one (major, minor) key, for callers that route single rows."""
    return bisect_right(splitters, key)
