"""Near-duplicate texts by a parity-sketch join on word shingles.

A text's set of shingles is hashed into a bit sketch: every shingle flips one bit. Bits
that two sketches differ in come from shingles that only one text has, so the Hamming
distance never exceeds the symmetric difference. The sketch comes in two forms:

* short, with about two bits for each shingle, to turn down candidate pairs;
* long and sparse, in segments, each kept as the XOR of its shingles' hashes. Two similar
  texts can differ in a third of a text's shingles at most, hence in no more segments.
  If a text's segments are put in a fixed order, one more than that many must hold a
  segment that both have. Texts are joined on those.

Segments depend on the size of a set, so sets are joined within bands of sizes, and sets
near the top of a band also take part in the next. Candidates are verified on the sets.

Copies are merged first, and a first join on a few segments links most near copies. The
full join then has to look only at segments that texts of different groups share. Many
texts can share a segment without being similar enough. They are dealt into cells of
bounded size, and only pairs whose sketches are close leave a cell. The segments are
joined in slices, one after the other, so that storage holds one slice's rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize
from trendscope.llm.wordarrays import mix, text_blocks, windows
from trendscope.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Two texts are linked when this percentage of their joint shingles is common to both.
#: The bounds below (a third, a seventh) follow from it.
MIN_PERCENT = 75
#: A band reaches from one power of four to the next.
BAND_RATIO = 4
#: Segments per text, from each band, that the first join uses.
QUICK_SEGMENTS = 8
#: A segment is frequent if it occurs so often in a sample of so many texts.
SAMPLE_TEXTS = 20_000
SAMPLE_TIMES = 4
MAX_FREQUENT = 200_000
#: Fewest and most bits of the sketch that is compared within cells. It has at least two bits for
#: each shingle, or hardly any long texts would be told apart; beyond the most, texts are rare.
CELL_BITS = 512
MAX_CELL_BITS = 1 << 14
#: Texts on either side of a cell, on average.
CELL_TEXTS = 512
#: In segments of so few texts, pairs are compared by their full sketches later: their number
#: grows with the texts, and most segments are small, so their rows need no sketch.
FEW_TEXTS = 8
#: Pairs of a cell compared at a time, and whole numbers of their sketches.
PAIR_BLOCK = 1 << 16
SKETCH_BLOCK = 1 << 20
#: Slices of the segment keys that are joined one after the other; a power of two.
KEY_SLICES = 4
#: Texts that a task holds the shingles of at a time.
TEXTS_AT_ONCE = 2000

SKETCH_SCHEMA = """doc_id long, n_shingles long, sum_hash long, xor_hash long,
    sketch array<long>, cell_sketch array<long>, quick array<long>"""


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    for block in text_blocks(texts):
        words = block.hashes(block.word_start, block.word_end, lower=True)
        hashes, at = windows(words, block.first_word, SHINGLE_WORDS)
        first = block.first_word
        for i in range(len(first) - 1):
            if at[i] < at[i + 1]:
                yield np.unique(hashes[at[i] : at[i + 1]])
            elif first[i] < first[i + 1]:
                short = words[first[i] : first[i + 1]]
                yield windows(short, np.array([0, len(short)]), len(short))[0]
            else:
                yield short_set()


def short_set() -> np.ndarray:
    return np.zeros(0, np.uint64)


def _band(size: int) -> int:
    return (int(size).bit_length() - 1) // 2


def segment_keys(
    shingles: np.ndarray, frequent: np.ndarray | None = None, every: bool = False
) -> list[np.ndarray]:
    """Keys of the segments to join on, for each band that the set takes part in.

    Of a set's segments, a third of its size plus one are kept: those that are not among
    the `frequent` keys first, then those with the smallest keys. Two linked sets differ
    in fewer, so they share at least one that both keep, whatever `frequent` holds. `every` keeps all.
    """
    size = len(shingles)
    own = _band(size)
    bands = [own] if 4 * size < 3 * BAND_RATIO ** (own + 1) else [own, own + 1]
    out = []
    for band in bands:
        # So many segments that a set of the band always fills more than a third of its
        # size; small sets have a segment for every shingle.
        count = BAND_RATIO ** (band + 1) // 2 if band > 2 else 1 << 62
        segment = shingles % np.uint64(count)
        order = np.argsort(segment, kind="stable")
        starts = np.flatnonzero(np.diff(segment[order], prepend=np.uint64(count)))
        parity = np.bitwise_xor.reduceat(mix(shingles)[order], starts)
        keys = mix(parity + np.uint64(band))
        if len(keys) <= size // 3:
            raise ArithmeticError("a set fills too few segments")
        keys.sort()
        if frequent is not None and len(frequent):
            at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
            keys = keys[np.argsort(frequent[at] == keys, kind="stable")]
        out.append(keys[: None if every else size // 3 + 1].view(np.int64))
    return out


def _sketch(shingles: np.ndarray, bits: int | None = None) -> np.ndarray:
    """The short sketch as whole numbers of 64 bits. By default, its length depends on the band."""
    bits = bits or max(64, 2 * BAND_RATIO ** (_band(max(len(shingles), 1)) + 1))
    odd = np.bincount((shingles >> np.uint64(24)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _cell_bits(size: int) -> int:
    return min(max(CELL_BITS, 2 << int(size).bit_length()), MAX_CELL_BITS)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        rows = {"n": [], "sum": [], "xor": [], "sketch": [], "cell_sketch": [], "quick": []}
        for found in shingle_sets(batch.column("text")):
            rows["n"].append(len(found))
            rows["sum"].append(found.sum(dtype=np.uint64))
            rows["xor"].append(np.bitwise_xor.reduce(mix(found)) if len(found) else np.uint64(0))
            rows["sketch"].append(_sketch(found))
            rows["cell_sketch"].append(_sketch(found, _cell_bits(len(found))))
            rows["quick"].append(
                np.concatenate([k[:QUICK_SEGMENTS] for k in segment_keys(found)]) if len(found) else short_set().view(np.int64)
            )
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(rows["n"], pa.int64()),
                    pa.array(np.array(rows["sum"], np.uint64).view(np.int64)),
                    pa.array(np.array(rows["xor"], np.uint64).view(np.int64)),
                    _lists(rows["sketch"]),
                    _lists(rows["cell_sketch"]),
                    _lists(rows["quick"]),
                ],
                names=["doc_id", "n_shingles", "sum_hash", "xor_hash", "sketch", "cell_sketch", "quick"],
            )


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))


def _key_rows(texts: DataFrame, frequent: np.ndarray | None = None, every: bool = False) -> DataFrame:
    """doc_id and the keys of its segments as an array for each slice of the keys."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            found = [
                np.concatenate(segment_keys(x, frequent, every)) if len(x) else short_set().view(np.int64)
                for x in shingle_sets(batch.column("text"))
            ]
            for k in range(KEY_SLICES if found else 0):
                own = _lists([x[x & (KEY_SLICES - 1) == k] for x in found])
                number = pa.array(np.full(len(found), k, np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), own, number], names=["doc_id", "keys", "slice"])

    return texts.select("doc_id", "text").mapInArrow(keys, "doc_id long, keys array<long>, slice int")


def _close_in_slice(keys: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that share a segment and have close sketches."""
    keys = keys.join(groups, "doc_id").select("doc_id", "component", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    shared = materialize(shared.where("low < high").select("key"), "shared_segments")
    members = materialize(keys.join(shared, "key"), "segment_members")
    cells = _in_cells(members, texts).repartition("cell").sortWithinPartitions("cell")
    return materialize(cells.mapInArrow(_close_pairs, "a long, b long").distinct(), "close_pairs")


def _frequent_keys(documents: DataFrame, texts: DataFrame) -> np.ndarray:
    """Keys of segments that many texts share, such as those of a common passage.

    They come from a sample of bounded size. Texts are joined on other segments first,
    so the sample decides how much work the join is, not what it finds.
    """
    sample = texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS)
    keys = _key_rows(documents.join(F.broadcast(sample), "doc_id"), every=True).select(F.explode("keys").alias("key"))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= SAMPLE_TIMES)
    top = counts.orderBy(F.desc("n"), "key").limit(MAX_FREQUENT).toPandas()["key"]
    return np.sort(top.to_numpy(np.int64).view(np.uint64))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        sets = [found.tobytes() for found in shingle_sets(batch.column("text"))]
        if sets:
            columns = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sets, pa.binary())], names=[*columns, "shingles"]
            )


def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    """Sizes of the intersections of sorted sets."""
    read = lambda x: np.frombuffer(x, np.uint64)
    return pd.Series([len(np.intersect1d(read(x), read(y), assume_unique=True)) for x, y in zip(a, b, strict=True)], dtype="int64")


def _in_cells(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The members of each segment, dealt into cells in which they are to be compared.

    The members outside a segment's largest group (the others) have to be compared with all
    its members. Both are split into blocks, and each pair of blocks is a cell. `role` is 0
    for members to compare with, 1 for the others to be compared, and 2 for others that are
    both, in a segment of a single cell.
    """
    sizes = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    segments = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.sum("n").alias("total"),
        F.ceil(F.sum("n") / CELL_TEXTS).alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / CELL_TEXTS).alias("other_blocks"),
    )
    cells = F.expr("""
        if(blocks = 1, array(struct(0L as i, 0L as j, if(component = largest, 0, 2) as role)), concat(
            transform(sequence(0L, other_blocks - 1), i -> struct(i, pmod(xxhash64(doc_id), blocks) as j, 0 as role)),
            if(component = largest, array(), transform(
                sequence(0L, blocks - 1), j -> struct(pmod(xxhash64(doc_id), other_blocks) as i, j, 1 as role)))))""")
    # Empty sketches are never apart.
    sketch = F.when(F.col("total") > FEW_TEXTS, F.col("cell_sketch")).otherwise(F.array().cast("array<long>"))
    return (
        members.join(segments, "key")
        .join(texts.select("doc_id", "n_shingles", "cell_sketch"), "doc_id")
        .withColumn("at", F.explode(cells))
        .select(F.xxhash64("key", "at.i", "at.j").alias("cell"), "at.role", "doc_id", "component", "n_shingles", sketch.alias("cell_sketch"))
    )


def _apart(sketches: pa.ListArray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bits the sketches of the rows `x` differ from those of the rows `y`.

    A sketch of twice the other's length is folded. Sizes that allow a link lead to no other lengths.
    """
    offsets = sketches.offsets.to_numpy()
    first, length = offsets[:-1] - offsets[0], np.diff(offsets)
    values = sketches.flatten().to_numpy().view(np.uint64)

    def folded(rows: np.ndarray, n: int) -> np.ndarray:
        at = first[rows][:, None] + np.arange(n)
        words, long = values[at], length[rows] > n
        words[long] ^= values[at[long] + n]
        return words

    shorter = np.minimum(length[x], length[y])
    apart = np.zeros(len(x), np.int64)
    for n in np.unique(shorter[shorter > 0]):
        pairs = np.flatnonzero(shorter == n)
        for at in range(0, len(pairs), SKETCH_BLOCK // n):
            some = pairs[at : at + SKETCH_BLOCK // n]
            apart[some] = np.bitwise_count(folded(x[some], n) ^ folded(y[some], n)).sum(axis=1, dtype=np.int64)
    return apart


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts in one cell, but of different groups, that sizes and sketches allow.

    Rows come sorted by cell; the last cell of a batch waits for the next batch.
    """
    rest = None
    for batch in chain(batches, [None]):
        rows = pa.concat_batches([x for x in (rest, batch) if x is not None]) if rest or batch else None
        if not rows:
            continue
        cell, role, doc, group, size = (rows.column(i).to_numpy() for i in range(5))
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        if batch is not None:
            rest = rows.slice(starts[-1])
            starts, end = starts[:-1], starts[-1]
        else:
            end = len(cell)
        length = np.diff(starts, append=end)
        first, count = np.repeat(starts, length), np.repeat(length, length)
        left = np.flatnonzero(role[:end] > 0)
        total = np.cumsum(count[left])
        while len(left):
            take = max(1, int(np.searchsorted(total, total[0] - count[left[0]] + PAIR_BLOCK)))
            x, left, total = left[:take], left[take:], total[take:]
            n = count[x]
            y = np.arange(n.sum()) + np.repeat(first[x] - np.cumsum(n) + n, n)
            x = np.repeat(x, n)
            keep = (group[x] != group[y]) & ((role[y] == 0) | ((role[y] == 2) & (x < y)))
            x, y = x[keep], y[keep]
            keep = 100 * np.minimum(size[x], size[y]) >= MIN_PERCENT * np.maximum(size[x], size[y])
            x, y = x[keep], y[keep]
            keep = 7 * _apart(rows.column(5), x, y) <= size[x] + size[y]
            a, b = doc[x[keep]], doc[y[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _sizes_allow(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _promising(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sizes and short sketches allow a link."""
    side = lambda s: texts.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    # A longer sketch is folded to the length of a shorter one, which keeps the bound.
    short = "least(size(sketch_a), size(sketch_b))"
    fold = lambda x: f"""if(size({x}) = {short}, {x}, aggregate(
        sequence(1, greatest(1, size({x}) div {short} - 1)), slice({x}, 1, {short}),
        (s, k) -> zip_with(s, slice({x}, k * {short} + 1, {short}), (p, q) -> p ^ q)))"""
    apart = F.expr(
        f"aggregate(zip_with({fold('sketch_a')}, {fold('sketch_b')}, (x, y) -> bit_count(x ^ y)), 0, (s, d) -> s + d)"
    )
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(_sizes_allow("n_a", "n_b"))
        .where(7 * apart <= F.col("n_a") + F.col("n_b"))
        .select("a", "b", "n_a", "n_b")
    )


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, counted on the sets themselves."""
    texts = documents.select("doc_id", "text")
    # Few texts stand on the left of many pairs; each text on the right is read once a pair.
    left = texts.join(pairs.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
    left = left.mapInArrow(_set_rows, "doc_id long, shingles binary").select(
        F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")
    )
    right = texts.join(pairs.withColumnRenamed("b", "doc_id"), "doc_id").select("a", "doc_id", "n_a", "n_b", "text")
    right = right.mapInArrow(_set_rows, "a long, doc_id long, n_a long, n_b long, shingles binary")
    both = F.pandas_udf(_common, "long")("set_a", "shingles")
    return (
        right.join(left, "a")
        .select("a", F.col("doc_id").alias("b"), "n_a", "n_b", both.alias("common"))
        .where(100 * F.col("common") >= MIN_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("common")))
        .select("a", "b")
    )


def _components(links: DataFrame, texts: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component for every text, also those without a link."""
    found = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return (
        texts.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of texts linked by similar sets of word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    Letters A to Z count as lower case. Null texts and texts without words have no
    shingles and no links. Repeated rows of a doc_id are returned as often as they come;
    an empty table gives an empty result; further columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    rows = materialize(documents.mapInArrow(_sketch_rows, SKETCH_SCHEMA), "sketches")
    filled = rows.where("n_shingles > 0")
    same = ["n_shingles", "sum_hash", "xor_hash"]
    copies = materialize(filled.groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct_sets")
    texts = filled.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = materialize(texts, "distinct_texts")

    # Each text is compared with the first text of every quick segment it has.
    quick = texts.select("doc_id", F.explode("quick").alias("key"))
    hubs = quick.groupBy("key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = quick.join(hubs, "key").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    pairs = materialize(_promising(pairs, texts), "quick_pairs")
    links = materialize(_verified(pairs, documents), "quick_links")
    groups = materialize(_components(links, texts), "quick_groups")

    # Segments that texts of different groups share may hide a link between the groups.
    keys = _key_rows(documents, _frequent_keys(documents, texts))
    keys = materialize(keys, "segment_keys", by="slice")
    groups = groups.drop("n_shingles")
    slices = [_close_in_slice(keys.where(F.col("slice") == k), groups, texts) for k in range(KEY_SLICES)]
    pairs = reduce(DataFrame.unionByName, slices).distinct()
    pairs = materialize(_promising(pairs, texts), "segment_pairs")
    more = materialize(_verified(pairs, documents), "segment_links")
    groups = _components(links.unionByName(more), texts)

    firsts = copies.join(groups.select(F.col("doc_id").alias("first"), "component"), "first").drop("first")
    return rows.join(firsts, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
