"""The trend reports: lazy ``DataFrame -> DataFrame`` functions over typed rows.

Each report takes the typed trend table (see
:func:`trendscope.operators.ingest.normalize_trends`) and, where needed, a trend
or place name matched case-insensitively.  Grouping is always by the exact
stored text, so differently cased spellings stay separate rows.

Every sort ends with extra tie-breaking columns.  Besides making the order
deterministic, they let the range partitioner of a global sort split one hot
trend's rows over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.text import equals_ignore_case, fold_case
from trendscope.sources.tables import checkpoint_if_possible

OBSERVATION_COLUMNS = ("Trend_Name", "Location", "Date", "Hour", "Rank")

# Sort keys of each report as (column, direction), shared by the report and the
# CSV writer.  Ascending puts nulls first and descending puts them last.
AVERAGE_RANK_ORDER = (
    ("Average_rank_while_trending", "asc"),
    ("Total_hours_trending", "desc"),
    ("Trend_Name", "asc"),
)
PEAK_RANK_ORDER = (
    ("Highest_trending_rank", "asc"),
    ("Trend_Name", "asc"),
    ("Location", "asc"),
    ("Date", "asc"),
    ("Hour", "asc"),
    ("Tweet_Volume", "asc"),
)
HOURS_TRENDING_ORDER = (("Trend_Name", "asc"),)
TWEET_VOLUME_ORDER = (("Total_number_of_tweets", "desc"), ("Trend_Name", "asc"))
TOP_TRENDS_ORDER = (("Location", "asc"), ("Date", "asc"), ("Hour", "asc"), ("Trend_Name", "asc"))
TIMELINE_ORDER = (
    ("Date", "asc"),
    ("Hour", "asc"),
    ("Trend_Name", "asc"),
    ("Location", "asc"),
    ("Rank", "asc"),
)


def order_columns(spec: tuple[tuple[str, str], ...]) -> list[Column]:
    """Sort columns for a (column, direction) spec."""
    return [F.asc_nulls_first(c) if d == "asc" else F.desc_nulls_last(c) for c, d in spec]


def _named(trends: DataFrame) -> DataFrame:
    return trends.where(F.col("Trend_Name").isNotNull())


def filter_trend(trends: DataFrame, trend: str) -> DataFrame:
    """Rows whose Trend_Name equals ``trend`` ignoring case (no trimming, no patterns)."""
    return trends.where(equals_ignore_case("Trend_Name", trend))


def filter_location(trends: DataFrame, location: str) -> DataFrame:
    """Rows whose Location equals ``location`` ignoring case (no trimming, no patterns)."""
    return trends.where(equals_ignore_case("Location", location))


def average_rank(trends: DataFrame) -> DataFrame:
    """Per trend name: mean rank rounded half-even to 2 decimals, and its row count.

    Rows with a null name are dropped.  ``Total_hours_trending`` counts every row
    of the name (repeats and null ranks included); the average covers non-null
    ranks only and is null when there are none.  One partial/final aggregation.
    """
    return (
        _named(trends)
        .groupBy("Trend_Name")
        .agg(
            F.bround(F.avg("Rank"), 2).alias("Average_rank_while_trending"),
            F.count(F.lit(1)).alias("Total_hours_trending"),
        )
        .orderBy(*order_columns(AVERAGE_RANK_ORDER))
    )


# Salt groups per trend for the best-rank search: a hot trend's rows are spread
# over this many window partitions.
PEAK_SALT_BUCKETS = 64

# Largest number of per-key best ranks joined by broadcast (about 100 MB of
# hash table); more keys take the salted candidate search.
BEST_BROADCAST_ROWS = 1_000_000


def best_rank_rows(rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` at the lowest non-null Rank of their ``key``, ties and repeats kept.

    The best rank per key comes from a two-column partial aggregate, which is
    checkpointed (when a shared folder is configured) and counted.  When it has at most ``BEST_BROADCAST_ROWS``
    keys it is broadcast and joined to the rows where they are, so the rows
    are never shuffled or sorted.  With more keys, rows are first ranked within
    (key, salt) groups, the salt being a hash of the row's place, time and
    volume: a ``rank() == 1`` filter keeps only each task's locally best rows
    before the shuffle, the salt spreads a hot key over many tasks, and only
    those candidates are joined to the best ranks.  Adds
    ``Highest_trending_rank``.
    """
    ranked = rows.where(F.col(key).isNotNull() & F.col("Rank").isNotNull())
    best = checkpoint_if_possible(
        ranked.groupBy(F.col(key).alias("_best_key")).agg(F.min("Rank").alias("Highest_trending_rank"))
    )
    if best.count() <= BEST_BROADCAST_ROWS:
        candidates, best_side = ranked, F.broadcast(best)
    else:
        salt = F.pmod(F.xxhash64("Location", "Date", "Hour", "Tweet_Volume"), F.lit(PEAK_SALT_BUCKETS))
        w = Window.partitionBy(key, "salt").orderBy("Rank")
        candidates = (
            ranked.withColumn("salt", salt)
            .withColumn("local_rank", F.rank().over(w))
            .where(F.col("local_rank") == 1)
            .drop("salt", "local_rank")
        )
        best_side = best
    joined = candidates.join(
        best_side,
        (candidates[key] == best_side["_best_key"]) & (candidates["Rank"] == best_side["Highest_trending_rank"]),
        "inner",
    )
    return joined.drop("_best_key")


def peak_rank(trends: DataFrame) -> DataFrame:
    """Every row at which a trend held its own best (lowest) rank, ties and repeats kept.

    See :func:`best_rank_rows` for how the best rows are found without
    shuffling full rows or piling a hot trend into one task.
    """
    best = best_rank_rows(trends, "Trend_Name")
    return best.select(
        *trends.columns, F.col("Trend_Name").alias("Name"), "Highest_trending_rank"
    ).orderBy(*order_columns(PEAK_RANK_ORDER))


def peak_rank_folded(trends: DataFrame) -> DataFrame:
    """The peak-rank report with spellings that differ only in case merged into one trend.

    Every row whose folded name reaches the folded trend's best rank, with the
    stored spelling kept in Trend_Name.
    """
    folded = trends.where(F.col("Trend_Name").isNotNull()).withColumn("folded", fold_case("Trend_Name"))
    best = best_rank_rows(folded, "folded")
    return best.select("folded", *trends.columns, "Highest_trending_rank").orderBy(
        F.asc("Highest_trending_rank"), F.asc("folded"), *order_columns(PEAK_RANK_ORDER[1:])
    )


def hours_trending(trends: DataFrame, trend: str, calendar: bool = False) -> DataFrame:
    """For one trend (any case): distinct hours at which each stored spelling trended.

    By default hours of day are counted and the date is ignored, so the value is
    at most 24.  With ``calendar`` distinct (Date, Hour) pairs are counted.
    Places are ignored either way; no match gives no rows.
    """
    counted = F.count_distinct("Date", "Hour") if calendar else F.count_distinct("Hour")
    return (
        filter_trend(trends, trend)
        .groupBy("Trend_Name")
        .agg(counted.alias("Hours_trending"))
        .orderBy(*order_columns(HOURS_TRENDING_ORDER))
    )


def hours_trending_calendar(trends: DataFrame, trend: str) -> DataFrame:
    """Distinct calendar hours (date and hour together) per matching spelling."""
    return hours_trending(trends, trend, calendar=True)


def _volume_totals(trends: DataFrame) -> DataFrame:
    return (
        trends.groupBy("Trend_Name")
        .agg(F.sum(F.col("Tweet_Volume").cast("bigint")).alias("Total_number_of_tweets"))
        .orderBy(*order_columns(TWEET_VOLUME_ORDER))
    )


def tweet_volume(trends: DataFrame) -> DataFrame:
    """Per trend name: total tweet volume as a 64-bit sum, largest first.

    Null names form their own group; null volumes are skipped, so a total is
    null only when all of a group's volumes are null (it sorts last).
    """
    return _volume_totals(trends)


def tweet_volume_for_trend(trends: DataFrame, trend: str) -> DataFrame:
    """:func:`tweet_volume` restricted to the spellings of one trend (any case)."""
    return _volume_totals(filter_trend(trends, trend))


def top_trends(trends: DataFrame) -> DataFrame:
    """Every rank-1 row, by place, date and hour; repeats and null names kept."""
    return (
        trends.where(F.col("Rank") == 1)
        .select(*OBSERVATION_COLUMNS)
        .orderBy(*order_columns(TOP_TRENDS_ORDER))
    )


def top_trends_for_location(trends: DataFrame, location: str) -> DataFrame:
    """Rank-1 rows of one place given in any case; its spellings all appear."""
    return (
        trends.where((F.col("Rank") == 1) & equals_ignore_case("Location", location))
        .select(*OBSERVATION_COLUMNS)
        .orderBy(*order_columns(TOP_TRENDS_ORDER))
    )


def trend_timeline(trends: DataFrame, trend: str) -> DataFrame:
    """Every row of one trend (any case) in time order: where and at what rank."""
    return filter_trend(trends, trend).select(*OBSERVATION_COLUMNS).orderBy(*order_columns(TIMELINE_ORDER))


def rows_for_trend(trends: DataFrame, trend: str) -> DataFrame:
    """All typed rows of one trend given in any case, every column kept."""
    return filter_trend(trends, trend)


def rows_for_location(trends: DataFrame, location: str) -> DataFrame:
    """All typed rows of one place given in any case, every column and rank kept."""
    return filter_location(trends, location)


def sort_keys(report: str) -> list[Column]:
    """Sort keys of a named report, for writers that re-sort within one file."""
    spec = {
        "average_rank": AVERAGE_RANK_ORDER,
        "average_rank_folded": (),
        "peak_rank": PEAK_RANK_ORDER,
        "hours_trending": HOURS_TRENDING_ORDER,
        "hours_trending_calendar": HOURS_TRENDING_ORDER,
        "tweet_volume": TWEET_VOLUME_ORDER,
        "tweet_volume_for_trend": TWEET_VOLUME_ORDER,
        "top_trends": TOP_TRENDS_ORDER,
        "top_trends_for_location": TOP_TRENDS_ORDER,
        "trend_timeline": TIMELINE_ORDER,
    }.get(report, ())
    return order_columns(spec)
