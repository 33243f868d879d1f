"""Co-occurrence and similarity graphs over trends and places.

* :func:`co_trending_pairs` counts, per pair of trend names, the place-hour
  listings they share.  A listing holds one ranking (ranks 1..k), so the pairs
  generated per listing are bounded by the ranking length, not by the data.
* :func:`connected_components` labels each node with the smallest node reachable
  from it, by contracting the graph until no edge is left.
* :func:`location_similarity` finds place pairs with Jaccard similarity of
  their trend sets at or above a threshold, exactly.  Most places of a region
  share many trends, so nearly all pairs are similar, and a join on common
  trends would make many rows for each pair.  Places are split into blocks
  instead, and every two blocks are compared in one task of bounded size.
* :func:`similar_locations_estimate` does the same search approximately with
  MinHash signatures and banded locality-sensitive hashing.  Its blocks hold
  signatures, whose length does not depend on the sets.
* :func:`trend_spread_influence` scores places with PageRank over the walk
  "a place that adopted a trend points at the places where it first appeared",
  computed through the place-trend incidence table so no place-to-place edge
  list is materialised.
* :func:`label_propagation` labels nodes by their neighbours' votes.

Iterative algorithms checkpoint their state every round into the session's
checkpoint folder, so lineage and recomputation after a lost executor stay
bounded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.text import fold_case, trim_blanks
from trendscope.operators.analytics import with_calendar_hour

#: One listing is the ranking of one place in one hour.
LISTING = ("Location", "Date", "Hour")
#: Places in a block, on average, and the fewest blocks, so that few places keep several tasks busy.
PLACES_PER_BLOCK = 1024
MIN_BLOCKS = 4
#: Tokens of a cell compared at a time.
TOKENS_AT_ONCE = 2048


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def listing_count(trends: DataFrame) -> int:
    """Number of listings (Location, Date, Hour) that hold a named trend."""
    return trends.where(_not_null("Trend_Name", *LISTING)).select(*LISTING).distinct().count()


def shared_listings(trends: DataFrame, min_shared: int = 5) -> DataFrame:
    """(trend_a, trend_b, shared) for names that share at least ``min_shared`` listings, trend_a <= trend_b.

    A name paired with itself has the number of its own listings.  Places list much the same
    trends at one time, so rows are dealt out by hour: each task then adds up the pairs of
    many places before they are shuffled.
    """
    rows = trends.where(_not_null(*LISTING, "Trend_Name")).select(*LISTING, "Trend_Name").repartition("Date", "Hour")
    listings = rows.groupBy(*LISTING).agg(F.collect_set("Trend_Name").alias("names"))
    pairs = listings.select("names", F.explode("names").alias("trend_a")).select("trend_a", F.explode("names").alias("trend_b"))
    pairs = pairs.where(F.col("trend_a") <= F.col("trend_b"))
    return (
        pairs.groupBy("trend_a", "trend_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
    )


def co_trending_pairs(trends: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of trend names sharing at least ``min_shared`` listings (trend_a < trend_b)."""
    return shared_listings(trends, min_shared).where(F.col("trend_a") < F.col("trend_b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected ``src``/``dst`` edge list.

    The component label is the smallest node of the component.  In each round
    every node points at its smallest neighbour, the pointers are followed to
    their ends by pointer jumping, and the edges are redrawn between those
    ends.  That at least halves a long chain each round, and the loop ends
    when no edge is left.
    """
    edges = edges.select("src", "dst")
    links = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    found = links.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    links = links.where(F.col("src") != F.col("dst"))
    while not links.isEmpty():
        ends = _pointer_ends(links.groupBy("src").agg(F.least("src", F.min("dst")).alias("end")).checkpoint())
        found = (
            found.join(ends.withColumnRenamed("src", "component"), "component", "left")
            .select("node", F.coalesce("end", "component").alias("component"))
            .checkpoint()
        )
        links = (
            links.join(ends, "src")
            .select(F.col("end").alias("from"), F.col("dst").alias("src"))
            .join(ends, "src")
            .select(F.col("from").alias("src"), F.col("end").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct()
            .checkpoint()
        )
    return found


def _pointer_ends(pointers: DataFrame) -> DataFrame:
    """Follow ``src`` -> ``end`` pointers, which lead to smaller nodes, to their ends."""
    while True:
        onward = pointers.select(F.col("src").alias("end"), F.col("end").alias("next"))
        jumped = pointers.join(onward, "end").select("src", "end", "next").checkpoint()
        pointers = jumped.select("src", F.col("next").alias("end"))
        if jumped.where(F.col("end") != F.col("next")).isEmpty():
            return pointers


def co_trending_components(trends: DataFrame, min_shared: int = 20) -> DataFrame:
    """Connected components of the co-trending graph with edges sharing >= ``min_shared`` listings."""
    edges = co_trending_pairs(trends, min_shared).select(F.col("trend_a").alias("src"), F.col("trend_b").alias("dst"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("Trend_Name"), "component", "size")


def place_trend_sets(trends: DataFrame) -> DataFrame:
    """Distinct (place, token): place = folded trimmed Location, token = folded name."""
    return (
        trends.where(_not_null("Location", "Trend_Name"))
        .select(fold_case(trim_blanks("Location")).alias("place"), fold_case("Trend_Name").alias("token"))
        .distinct()
    )


def _block_pairs(places: DataFrame) -> DataFrame:
    """Rows of `places` (one per place), dealt out so that every two of them meet in one `cell`.

    Places are split into blocks of bounded size. A cell holds two blocks (`side` 0 and 1),
    or a single one to be compared with itself (`side` 2).
    """
    blocks = max(MIN_BLOCKS, -(-places.count() // PLACES_PER_BLOCK))
    dealt = places.withColumn("own", F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    cell = F.least("own", "other") * F.lit(blocks) + F.greatest("own", "other")
    dealt = dealt.select(*places.columns, cell.alias("cell"), side.alias("side"))
    return dealt.repartition(blocks * (blocks + 1) // 2, "cell")


def _sides(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows on the two sides of a cell."""
    side = cell["side"].to_numpy()
    return np.flatnonzero(side != 1), np.flatnonzero(side != 0)


def _named_pairs(cell: pa.Table, keep: np.ndarray, left: np.ndarray, right: np.ndarray, **values: np.ndarray) -> pa.Table:
    """The pairs marked in `keep`, each once, with the names in code point order."""
    i, j = np.nonzero(keep)
    a, b = left[i], right[j]
    once = (a < b) | (cell["side"].to_numpy()[a] != 2)
    i, j, a, b = i[once], j[once], a[once], b[once]
    names = cell["place"].combine_chunks()
    order = sorted(range(len(names)), key=[x.encode() for x in names.to_pylist()].__getitem__)
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    swap = rank[a] > rank[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    columns = {name: pa.array(value[i, j]) for name, value in values.items()}
    return pa.table({"location_a": names.take(pa.array(a)), "location_b": names.take(pa.array(b)), **columns})


def _similar_sets(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(cell: pa.Table) -> pa.Table:
        left, right = _sides(cell)
        sets = cell["tokens"].combine_chunks()
        row = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
        tokens, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(code, kind="stable")
        row, code = row[order], code[order]
        shared = np.zeros((len(left), len(right)), np.float32)
        for first in range(0, len(tokens), TOKENS_AT_ONCE):
            at = slice(*np.searchsorted(code, [first, first + TOKENS_AT_ONCE]))
            holds = np.zeros((len(sets), TOKENS_AT_ONCE), np.float32)
            holds[row[at], code[at] - first] = 1
            shared += holds[left] @ holds[right].T
        size = cell["size"].to_numpy()
        shared = shared.astype(np.int64)
        jaccard = shared / (size[left][:, None] + size[right] - shared)
        return _named_pairs(cell, (shared > 0) & (jaccard >= threshold), left, right, shared=shared, jaccard=jaccard)

    return compare


def location_similarity(trends: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Place pairs whose trend sets have exact Jaccard similarity >= ``threshold``."""
    sets = place_trend_sets(trends).checkpoint()
    # A token of a single place is in no intersection. Numbers stand for the others.
    tokens = sets.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1").select("token")
    tokens = tokens.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    places = sets.join(tokens, "token", "left").groupBy("place").agg(
        F.count(F.lit(1)).alias("size"), F.collect_list("number").alias("tokens")
    )
    return _block_pairs(places.checkpoint()).groupBy("cell").applyInArrow(
        _similar_sets(threshold), "location_a string, location_b string, shared long, jaccard double"
    )


def _partial_minhash(num_hashes: int, seed: int, flush_keys: int):
    """Per-partition MinHash partials: numpy over Arrow batches, merged per key in the task."""
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(seed)
    mult = rng.integers(1, 2**63, size=num_hashes, dtype=np.uint64) | np.uint64(1)
    add = rng.integers(0, 2**63, size=num_hashes, dtype=np.uint64)
    shift = np.uint64(32)

    def emit(acc):
        return pd.DataFrame({"key": list(acc.keys()), "sig": [v.tolist() for v in acc.values()]})

    def run(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            base = pdf["h"].to_numpy(dtype=np.int64).view(np.uint64)
            with np.errstate(over="ignore"):
                hashed = ((base[:, None] * mult[None, :] + add[None, :]) >> shift).astype(np.int64)
            codes, uniques = pd.factorize(pdf["key"])
            order = np.argsort(codes, kind="stable")
            sorted_codes = codes[order]
            starts = np.flatnonzero(np.r_[True, sorted_codes[1:] != sorted_codes[:-1]])
            mins = np.minimum.reduceat(hashed[order], starts, axis=0)
            for code, row in zip(sorted_codes[starts], mins):
                key = uniques[code]
                prev = acc.get(key)
                acc[key] = row if prev is None else np.minimum(prev, row)
            if len(acc) >= flush_keys:
                yield emit(acc)
                acc = {}
        if acc:
            yield emit(acc)

    return run


def minhash_signatures(
    sets: DataFrame, key: str, token: str, num_hashes: int, seed: int = 17, flush_keys: int = 20_000
) -> DataFrame:
    """Per ``key``: array of ``num_hashes`` MinHash values of its ``token`` set.

    Tokens are hashed once on the JVM; each task derives ``num_hashes``
    multiply-shift hashes with numpy and keeps a running minimum per key, so
    only one partial signature per key and task is shuffled.  Partials are
    merged with an element-wise minimum.
    """
    hashed = sets.select(F.col(key).cast("string").alias("key"), F.xxhash64(F.col(token)).alias("h"))
    partial = hashed.mapInPandas(
        _partial_minhash(num_hashes, seed, flush_keys), schema="key string, sig array<bigint>"
    )
    merged = (
        partial.select("key", F.posexplode("sig").alias("i", "h"))
        .groupBy("key", "i")
        .agg(F.min("h").alias("h"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("i", "h"))).alias("sig"))
    )
    return merged.select(F.col("key").alias(key), F.transform("sig", lambda e: e["h"]).alias("sig"))


def similar_locations_estimate(
    trends: DataFrame,
    threshold: float = 0.3,
    num_hashes: int = 256,
    rows_per_band: int = 2,
    bands: int = 40,
) -> DataFrame:
    """Approximate place pairs with high Jaccard similarity, with estimated similarity.

    Places whose signatures agree on every row of some band are candidates;
    a candidate is kept when the fraction of agreeing MinHash values reaches
    ``threshold``.  With 2-row bands and 40 bands a pair at similarity 0.4 is
    a candidate with probability above 0.99, and the 256-value estimate has a
    standard error near 0.03.
    """
    sets = place_trend_sets(trends)
    sigs = minhash_signatures(sets, "place", "token", num_hashes).checkpoint()

    def compare(cell: pa.Table) -> pa.Table:
        left, right = _sides(cell)
        signatures = cell["sig"].combine_chunks().flatten().to_numpy().reshape(len(cell), num_hashes).T.astype(np.uint32)
        agree = np.zeros((len(left), len(right)), np.int32)
        candidate = np.zeros(agree.shape, bool)
        in_band = None
        for i, values in enumerate(signatures):
            same = values[left][:, None] == values[right]
            agree += same
            if i < bands * rows_per_band:
                in_band = same if i % rows_per_band == 0 else in_band & same
                if (i + 1) % rows_per_band == 0:
                    candidate |= in_band
        estimate = agree / num_hashes
        return _named_pairs(cell, candidate & (estimate >= threshold), left, right, est_jaccard=estimate)

    return _block_pairs(sigs).groupBy("cell").applyInArrow(
        compare, "location_a string, location_b string, est_jaccard double"
    )


def spread_incidence(trends: DataFrame) -> DataFrame:
    """Per (folded trend, place): first calendar hour and whether the place was an origin."""
    seen = with_calendar_hour(trends.where(_not_null("Trend_Name", "Location"))).where(_not_null("hour_index"))
    first = seen.groupBy(
        fold_case("Trend_Name").alias("trend"), fold_case(trim_blanks("Location")).alias("place")
    ).agg(F.min("hour_index").alias("first_index"))
    start = first.groupBy("trend").agg(F.min("first_index").alias("start_index"))
    return first.join(start, "trend").select(
        "trend", "place", "first_index", (F.col("first_index") == F.col("start_index")).alias("origin")
    )


def trend_spread_influence(
    trends: DataFrame, damping: float = 0.85, rounds: int = 20, checkpoint_every: int = 5
) -> DataFrame:
    """PageRank of places over 'adopter place -> trend -> origin places' walks.

    A place that listed a trend after it first appeared elsewhere passes its
    score, split over the trends it adopted, to the places where those trends
    first appeared.  Places rank high when trends tend to start there and are
    picked up by other influential places.

    Uses the linear-system form of PageRank: iterate
    ``x <- damping * P^T x + (1 - damping) / n`` and normalise at the end, which
    equals PageRank with the mass of places that adopted nothing spread
    uniformly, without a driver round trip per round.  State is checkpointed
    every ``checkpoint_every`` rounds to keep lineage short.
    """
    inc = spread_incidence(trends).checkpoint()
    places = inc.select("place").distinct().checkpoint()
    n = places.count()
    if n == 0:
        return places.select(
            F.col("place").alias("Location"), F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("originated")
        )
    adopted = inc.where(~F.col("origin")).select("place", "trend")
    origins = inc.where(F.col("origin")).select("trend", F.col("place").alias("origin"))
    spread_trends = adopted.select("trend").distinct()
    origins = origins.join(spread_trends, "trend")
    out_deg = adopted.groupBy("place").agg(F.count(F.lit(1)).alias("deg"))
    n_origins = origins.groupBy("trend").agg(F.count(F.lit(1)).alias("k"))
    walk_a = adopted.join(out_deg, "place").select("place", "trend", (1.0 / F.col("deg")).alias("w1")).checkpoint()
    walk_b = origins.join(n_origins, "trend").select("trend", "origin", (1.0 / F.col("k")).alias("w2")).checkpoint()
    scores = places.withColumn("score", F.lit(1.0 / n))
    for i in range(1, rounds + 1):
        to_trend = walk_a.join(scores, "place").groupBy("trend").agg(F.sum(F.col("score") * F.col("w1")).alias("m"))
        to_place = walk_b.join(to_trend, "trend").groupBy(F.col("origin").alias("place")).agg(
            F.sum(F.col("m") * F.col("w2")).alias("inflow")
        )
        scores = places.join(to_place, "place", "left").select(
            "place",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
        )
        if i % checkpoint_every == 0 or i == rounds:
            scores = scores.checkpoint()
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    originated = origins.groupBy(F.col("origin").alias("place")).agg(F.count(F.lit(1)).alias("originated"))
    ranked = scores.join(originated, "place", "left").select(
        F.col("place").alias("Location"),
        (F.col("score") / F.lit(total)).alias("score"),
        F.coalesce(F.col("originated"), F.lit(0)).cast("bigint").alias("originated"),
    )
    return ranked.orderBy(F.desc("score"), F.asc("Location"))


def label_propagation(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Weighted label propagation on undirected ``src``/``dst``/``weight`` edges.

    Each round every node adopts the label carrying the largest total edge
    weight among its neighbours (ties to the smallest label), keeping its own
    label when that is among the best.  Stops early when nothing changes.
    """
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    ).checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(rounds):
        votes = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"), "label")
            .agg(F.sum("weight").alias("w"))
        )
        best = votes.groupBy("node").agg(F.max("w").alias("best_w"))
        chosen = (
            votes.join(best, "node")
            .where(F.col("w") == F.col("best_w"))
            .join(labels.withColumnRenamed("label", "own"), "node")
            .groupBy("node")
            .agg(
                F.min(F.when(F.col("label") == F.col("own"), F.col("label"))).alias("keep"),
                F.min("label").alias("smallest"),
            )
            .select("node", F.coalesce("keep", "smallest").alias("label"))
            .checkpoint()
        )
        changed = chosen.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = chosen
        if changed.isEmpty():
            break
    return labels
