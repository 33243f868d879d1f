"""Quality rules: plain limits on a text, and robust multivariate outliers.

Every document gets a vector of transformed text statistics. For each language and
source, a minimum-covariance-determinant estimate describes the bulk of its documents. It
is drawn towards the estimate of the language, and that towards the one of all documents,
the more the fewer documents a group has. Documents too far from their group's estimate by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize
from trendscope.llm.wordarrays import TextBlock, text_blocks, windows

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

#: The vector's features, each with the least spread that the estimate assumes. It keeps
#: a feature that is constant in the bulk of a group from rejecting harmless deviations.
FEATURES = {
    "word_length": 0.08,
    "symbols": 0.10,
    "duplicate_lines": 0.25,
    "repeated_words": 0.25,
    "capitals": 0.08,
    "digits": 0.20,
    "punctuation": 0.10,
    "distinct_words": 0.05,
}
#: Share of a group that the estimate must describe.
COVERAGE = 0.75
#: A group of this many documents counts as much as the wider group that it is drawn towards.
PRIOR_DOCUMENTS = 50
#: Squared Mahalanobis distance, per feature, beyond which a document is rejected.
CUTOFF_PER_FEATURE = 1.25
#: Concentration steps end when no determinant shrinks by this share any more.
SETTLED = 0.02

#: Name of the group of all documents.
ALL = "all"
#: Most groups whose estimates are sent to every executor, about 1 KB each.
MAX_BROADCAST_GROUPS = 10_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS) + ", stats array<double>"


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


IS_SYMBOL = _flags(SYMBOLS)
IS_CAPITAL = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
IS_DIGIT = _flags("0123456789")
IS_PUNCTUATION = _flags("!?.,;:")
IS_LINE_FEED = _flags("\n")


def _per_text(flagged: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flagged, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def _duplicate_lines(block: TextBlock) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    feeds = np.flatnonzero(IS_LINE_FEED[block.data])
    texts = len(block.text_at) - 1
    start = np.concatenate([block.text_at[:-1], feeds + 1])
    end = np.concatenate([feeds, block.text_at[1:]])
    start.sort()
    end.sort()
    text = np.searchsorted(block.text_at[1:], end, "left")
    # A text that ends with a line feed still has its last, empty line.
    words = np.searchsorted(block.word_start, end) > np.searchsorted(block.word_start, start)
    start, end, text = start[words], end[words], text[words]
    found = np.rec.fromarrays([text, block.hashes(start, end)])
    distinct = np.unique(found)
    return np.bincount(text, minlength=texts) - np.bincount(distinct.f0, minlength=texts)


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside a window that occurs at least twice in it."""
    hashes, at = windows(words, first, REPEAT_WINDOW)
    out = np.zeros(len(first) - 1, np.int64)
    for i in np.flatnonzero(np.diff(at) > 1):
        own = hashes[at[i] : at[i + 1]]
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]
        if same.any():
            again = np.zeros(len(own), bool)
            again[order[1:][same]] = True
            again[order[:-1][same]] = True
            cover = np.zeros(len(own) + REPEAT_WINDOW, np.int64)
            cover[np.flatnonzero(again)] += 1
            cover[np.flatnonzero(again) + REPEAT_WINDOW] -= 1
            out[i] = np.count_nonzero(np.cumsum(cover))
    return out


def block_statistics(block: TextBlock) -> tuple[list[np.ndarray], np.ndarray]:
    """The COUNTS columns and the matrix of FEATURES for every text of a block."""
    first = block.first_word
    n_words = np.diff(first)
    starts_character = (block.data & 0xC0) != 0x80
    in_word = np.zeros(len(block.data) + 1, np.int8)
    in_word[block.word_start] += 1
    np.subtract.at(in_word, block.word_end, 1)
    inside = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    word_chars = block.count(starts_character & inside)
    symbols = block.count(IS_SYMBOL[block.data])
    hashes = block.hashes(block.word_start, block.word_end)
    repeated = _repeated_words(hashes, first)
    duplicates = _duplicate_lines(block)
    lines = block.count(IS_LINE_FEED[block.data]) + 1
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)], np.int64)
    chars, words = np.maximum(word_chars, 1), np.maximum(n_words, 1)
    share = lambda part, whole: np.sqrt(part / whole)
    features = np.stack(
        [
            np.log(chars / words),
            share(symbols, chars + symbols),
            share(duplicates, lines),
            share(repeated, words),
            share(block.count(IS_CAPITAL[block.data]), chars),
            share(block.count(IS_DIGIT[block.data]), chars),
            share(block.count(IS_PUNCTUATION[block.data]), chars),
            np.log1p(distinct) / np.log1p(words),
        ],
        axis=1,
    )
    return [n_words, word_chars, symbols, duplicates, repeated], features


def text_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow step: doc_id, lang, source, text -> SCHEMA."""
    for batch in batches:
        if not batch.num_rows:
            continue
        counts, features = zip(*(block_statistics(b) for b in text_blocks(batch.column("text"))), strict=True)
        matrix = np.concatenate(features)
        offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "lang", "source")]
            + [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*counts, strict=True)]
            + [pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))],
            names=["doc_id", "lang", "source", *COUNTS, "stats"],
        )


ESTIMATE = "n double, mean array<double>, covariance array<double>, inverse array<double>, log_det double"


def _described(n: float, mean: np.ndarray, cov: np.ndarray) -> tuple:
    """A row of ESTIMATE."""
    return float(n), mean.tolist(), cov.ravel().tolist(), np.linalg.inv(cov).ravel().tolist(), float(np.linalg.slogdet(cov)[1])


def _estimates(rows: DataFrame, group: str, weight) -> DataFrame:
    """ESTIMATE per group, from sums over its rows.

    The sums have a fixed size per group and are combined before the shuffle.
    """
    width = len(FEATURES)
    x = [F.col("stats")[i] for i in range(width)]
    use = F.when(weight, 1.0)
    sums = rows.groupBy(group).agg(
        F.sum(use).alias("n"),
        F.array(*[F.sum(use * v) for v in x]).alias("first"),
        F.array(*[F.sum(use * x[i] * x[j]) for i in range(width) for j in range(i + 1)]).alias("second"),
    )
    floor = np.diag(np.square(list(FEATURES.values())))

    def solve(batches):
        for table in batches:
            out = []
            for name, n, first, second in zip(table[group], table["n"], table["first"], table["second"], strict=True):
                mean = np.asarray(first, float) / n
                cov = np.zeros((width, width))
                cov[np.tril_indices(width)] = np.asarray(second, float) / n
                cov = cov + np.tril(cov, -1).T - np.outer(mean, mean) + floor
                out.append((name, *_described(n, mean, cov)))
            yield pd.DataFrame(out, columns=[group, *names])

    kind = dict(sums.dtypes)[group]
    names = [field.split()[0] for field in ESTIMATE.split(", ")]
    return sums.where("n > 0").mapInPandas(solve, f"{group} {kind}, {ESTIMATE}")


def drawn_towards(own: tuple, wider: tuple) -> tuple:
    """Blend a group's (n, mean, covariance) with those of a wider group, which counts as PRIOR_DOCUMENTS.

    The gap between both means widens the covariance. So a small group of another style than
    its language is not rejected as a whole.
    """
    n, mean, cov = own
    share, gap = n / (n + PRIOR_DOCUMENTS), mean - wider[1]
    blend = share * cov + (1 - share) * wider[2] + share * (1 - share) * np.outer(gap, gap)
    return n, wider[1] + share * gap, blend


def group_estimates(estimates: DataFrame, groups: DataFrame) -> DataFrame:
    """The blended estimate of every group, from the levels `own`, `language` and ALL."""
    width = len(FEATURES)
    levels = ("own", "language", "everything")
    rows = groups.withColumn("everything", F.lit(ALL))
    for level in levels:
        found = estimates.select(F.col("level").alias(level), F.struct("n", "mean", "covariance").alias(f"{level}_estimate"))
        rows = rows.join(found, level)

    def blend(batches):
        for table in batches:
            out = []
            for _, row in table.iterrows():
                own, language, everything = (
                    (e["n"], np.asarray(e["mean"]), np.asarray(e["covariance"]).reshape(width, width))
                    for e in (row[f"{level}_estimate"] for level in levels)
                )
                out.append((row["own"], *_described(*drawn_towards(own, drawn_towards(language, everything)))))
            yield pd.DataFrame(out, columns=["own", *names])

    names = [field.split()[0] for field in ESTIMATE.split(", ")]
    return rows.mapInPandas(blend, f"own string, {ESTIMATE}")


def _to_all(estimates: DataFrame, groups: int) -> DataFrame:
    """Broadcast a table with one row per group if there are few groups, so that a large group stays spread."""
    return F.broadcast(estimates) if groups <= MAX_BROADCAST_GROUPS else estimates


def _distance():
    """Squared Mahalanobis distance of `stats` from `mean` under `inverse`."""
    width = len(FEATURES)
    d = [F.col("stats")[i] - F.col("mean")[i] for i in range(width)]
    total = F.lit(0.0)
    for i in range(width):
        row = F.lit(0.0)
        for j in range(width):
            row = row + F.col("inverse")[i * width + j] * d[j]
        total = total + d[i] * row
    return total


def robust_estimates(rows: DataFrame, group: str) -> DataFrame:
    """Minimum-covariance-determinant estimates per value of `group`, over all rows.

    Each concentration step keeps the share COVERAGE of a group's rows that lie nearest
    to the present estimate and computes the estimate anew from them, which never
    enlarges the determinant. The first estimate is taken from the rows nearest to the
    median of every feature. `rows` need `group` and `stats`.
    """
    width = len(FEATURES)
    spread = F.array(*[F.lit(float(v)) for v in FEATURES.values()])
    middle = rows.groupBy(group).agg(
        *[F.percentile_approx(F.col("stats")[i], 0.5, 1000).alias(f"m{i}") for i in range(width)]
    )
    mean = materialize(middle.select(group, F.array(*[f"m{i}" for i in range(width)]).alias("mean")), "robust_middle")
    groups = mean.count()
    start = rows.join(_to_all(mean, groups), group).withColumn(
        "distance",
        F.aggregate(
            F.zip_with(F.zip_with("stats", "mean", lambda a, b: a - b), spread, lambda d, s: (d / s) * (d / s)),
            F.lit(0.0),
            lambda a, b: a + b,
        ),
    )
    found = materialize(_nearest(start, group, groups), "robust_start")
    while True:
        step = rows.join(_to_all(found.select(group, "mean", "inverse"), groups), group).withColumn("distance", _distance())
        better = materialize(_nearest(step, group, groups), "robust_step")
        shrunk = better.join(found.select(group, F.col("log_det").alias("before")), group).where(
            F.col("log_det") < F.col("before") - SETTLED
        )
        if shrunk.isEmpty():
            return found
        found = better


def _nearest(rows: DataFrame, group: str, groups: int) -> DataFrame:
    limits = rows.groupBy(group).agg(F.percentile_approx("distance", COVERAGE, 1000).alias("limit"))
    return _estimates(rows.join(_to_all(limits, groups), group), group, F.col("distance") <= F.col("limit"))


def _level(*columns: str) -> Column:
    """A name for a group by the given columns, in which nulls are values too."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def quality_verdicts(documents: DataFrame, cutoff: float = CUTOFF_PER_FEATURE) -> DataFrame:
    """Counts, rule verdict and outlier verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance (squared Mahalanobis; null if the plain rules fail) and kept.
    Null texts count as empty and fail the plain rules; null languages and sources are
    groups of their own; repeated rows each get a verdict; an empty table gives an empty
    result. Further columns are ignored.
    """
    columns = documents.select("doc_id", "lang", "source", "text")
    rows = materialize(columns.mapInArrow(text_statistics, SCHEMA), "text_statistics")
    rows = rows.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    rows = rows.withColumn("own", _level("lang", "source"))
    good = rows.where("not base_failed")
    language = _level("lang")
    groups = good.select("own", language.alias("language")).distinct()
    pool = reduce(
        DataFrame.unionByName,
        (good.select(level.alias("level"), "stats") for level in (F.col("own"), language, F.lit(ALL))),
    )
    levels = robust_estimates(materialize(pool, "quality_pool"), "level")
    estimates = materialize(group_estimates(levels, groups).select("own", "mean", "inverse"), "quality_groups")
    failed = F.col("base_failed")
    graded = rows.join(_to_all(estimates, estimates.count()), "own", "left").withColumn("distance", F.when(~failed, _distance()))
    near = F.col("distance") <= cutoff * len(FEATURES)
    return graded.select(
        "doc_id", *COUNTS, "base_failed", "distance", (~failed & F.coalesce(near, F.lit(True))).alias("kept")
    )
