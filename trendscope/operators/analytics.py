"""Descriptive analytics over the typed trend table.

All functions take the typed trend table (see
:func:`trendscope.operators.ingest.normalize_trends`) and return a lazy
DataFrame.  Names and places are compared exactly unless a function says it
merges spellings by their case fold.

Scale notes: every aggregation here is algebraic or first collapses the data
to distinct keys, so Spark combines on the map side and a hot trend costs no
more than any other key after the partial aggregate.  Windows are only
partitioned by (trend, place) or by date, whose groups are bounded by the
number of hours or of names in a day, never by the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.convert import HOURS_PER_DAY, calendar_hour, hour_index_date, hour_index_hour
from trendscope.functions.text import fold_case

RANK_BUCKETS = range(1, 11)


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _volume_sum(col: str = "Tweet_Volume"):
    return F.sum(F.col(col).cast("bigint"))


def with_calendar_hour(trends: DataFrame, name: str = "hour_index") -> DataFrame:
    """Add the calendar-hour index; null when Date is not a real date or Hour not 0..23."""
    return trends.withColumn(name, calendar_hour("Date", "Hour"))


def trend_location_spread(trends: DataFrame) -> DataFrame:
    """Per trend name: distinct places, distinct dates and row count."""
    per_key = (
        trends.where(_not_null("Trend_Name"))
        .groupBy("Trend_Name", "Location", "Date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_key.groupBy("Trend_Name").agg(
        F.count_distinct("Location").alias("places"),
        F.count_distinct("Date").alias("dates"),
        F.sum("n").alias("rows"),
    )


def trend_first_last_seen(trends: DataFrame) -> DataFrame:
    """Per trend name: first and last calendar hour seen anywhere, and the span in hours."""
    seen = with_calendar_hour(trends.where(_not_null("Trend_Name"))).where(_not_null("hour_index"))
    agg = seen.groupBy("Trend_Name").agg(F.min("hour_index").alias("lo"), F.max("hour_index").alias("hi"))
    return agg.select(
        "Trend_Name",
        hour_index_date("lo").alias("first_date"),
        hour_index_hour("lo").alias("first_hour"),
        hour_index_date("hi").alias("last_date"),
        hour_index_hour("hi").alias("last_hour"),
        (F.col("hi") - F.col("lo")).cast("bigint").alias("span_hours"),
    )


def _distinct_pair_hours(trends: DataFrame) -> DataFrame:
    seen = with_calendar_hour(trends.where(_not_null("Trend_Name", "Location")))
    hours = seen.where(_not_null("hour_index")).select("Trend_Name", "Location", "hour_index")
    return hours.distinct()


def trend_longest_streak(trends: DataFrame) -> DataFrame:
    """Per (trend, place): longest run of consecutive listed hours and its first hour.

    Gaps and islands: within a (trend, place) the distinct hours minus their row
    number is constant along a run.  Ties between equal runs go to the earliest.
    """
    hours = _distinct_pair_hours(trends)
    w = Window.partitionBy("Trend_Name", "Location").orderBy("hour_index")
    islands = hours.withColumn("island", F.col("hour_index") - F.row_number().over(w))
    runs = islands.groupBy("Trend_Name", "Location", "island").agg(
        F.count(F.lit(1)).alias("len"), F.min("hour_index").alias("start")
    )
    best = runs.groupBy("Trend_Name", "Location").agg(
        F.max(F.struct(F.col("len"), (-F.col("start")).alias("neg_start"))).alias("b")
    )
    return best.select(
        "Trend_Name",
        "Location",
        F.col("b.len").cast("bigint").alias("longest_streak_hours"),
        hour_index_date(-F.col("b.neg_start")).alias("start_date"),
        hour_index_hour(-F.col("b.neg_start")).alias("start_hour"),
    )


def hourly_groups(trends: DataFrame) -> DataFrame:
    """One row per (trend, place, calendar hour) with the best rank in it."""
    seen = with_calendar_hour(trends.where(_not_null("Trend_Name", "Location", "Rank")))
    hours = seen.where(_not_null("hour_index")).select("Trend_Name", "Location", "hour_index", "Rank")
    # Dealt out by trend and place, the groups need no second shuffle for windows over
    # their hours. Repeated rows collapse before a window sees them.
    return hours.repartition("Trend_Name", "Location").groupBy("Trend_Name", "Location", "hour_index").agg(F.min("Rank").alias("Rank"))


def rank_movement(trends: DataFrame) -> DataFrame:
    """Per (trend, place, hour): best rank, the rank one hour earlier and the change."""
    groups = hourly_groups(trends)
    w = Window.partitionBy("Trend_Name", "Location").orderBy("hour_index")
    prev_index = F.lag("hour_index").over(w)
    prev_rank = F.lag("Rank").over(w)
    moved = groups.select(
        "Trend_Name",
        "Location",
        "hour_index",
        "Rank",
        F.when(prev_index == F.col("hour_index") - 1, prev_rank).alias("prev_rank"),
    )
    return moved.select(
        "Trend_Name",
        "Location",
        hour_index_date("hour_index").alias("Date"),
        hour_index_hour("hour_index").alias("Hour"),
        "Rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("Rank")).alias("rank_change"),
    )


def location_summary(trends: DataFrame) -> DataFrame:
    """Per place text: listings (date-hours), rows, distinct trends and total volume."""
    return trends.where(_not_null("Location")).groupBy("Location").agg(
        F.count_distinct("Date", "Hour").alias("listings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Trend_Name").alias("trends"),
        _volume_sum().alias("total_volume"),
    )


def number_one_counts_per_location(trends: DataFrame) -> DataFrame:
    """Per place text: rank-1 rows, distinct trends at rank 1 and distinct rank-1 hours."""
    per_key = (
        trends.where((F.col("Rank") == 1) & _not_null("Location"))
        .groupBy("Location", "Date", "Hour", "Trend_Name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_key.groupBy("Location").agg(
        F.sum("n").alias("rank1_rows"),
        F.count_distinct("Trend_Name").alias("rank1_trends"),
        F.count_distinct("Date", "Hour").alias("rank1_hours"),
    )


def daily_top_trends_by_volume(trends: DataFrame, top: int = 10) -> DataFrame:
    """Per date, the names whose total volume ranks in the top ``top``, ties at the cut kept.

    A ``rank() <= top`` filter lets Spark keep only each partition's local top
    rows before the shuffle by date.
    """
    totals = (
        trends.where(_not_null("Date", "Trend_Name"))
        .groupBy("Date", "Trend_Name")
        .agg(_volume_sum().alias("total_volume"))
        .where(_not_null("total_volume"))
    )
    w = Window.partitionBy("Date").orderBy(F.desc("total_volume"))
    return (
        totals.withColumn("day_rank", F.rank().over(w))
        .where(F.col("day_rank") <= top)
        .select("Date", "Trend_Name", "total_volume", F.col("day_rank").cast("int"))
    )


def hourly_volume_profile(trends: DataFrame) -> DataFrame:
    """Per hour of day: rows, recorded rows (volume above 0), total and mean recorded volume."""
    hours = trends.where((F.col("Hour") >= 0) & (F.col("Hour") <= 23))
    recorded = F.col("Tweet_Volume") > 0
    agg = hours.groupBy("Hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(recorded, F.lit(1))).alias("recorded_rows"),
        _volume_sum().alias("total_volume"),
        F.sum(F.when(recorded, F.col("Tweet_Volume").cast("bigint"))).alias("recorded_volume"),
    )
    return agg.select(
        "Hour",
        "rows",
        "recorded_rows",
        "total_volume",
        F.when(F.col("recorded_rows") > 0, F.col("recorded_volume") / F.col("recorded_rows"))
        .cast("double")
        .alias("mean_recorded_volume"),
    )


def trend_rank_histogram(trends: DataFrame) -> DataFrame:
    """Per trend name: rows at each rank 1..10 pivoted into columns, plus all other rows."""
    rank = F.col("Rank")
    buckets = [F.count(F.when(rank == k, F.lit(1))).alias(f"rank_{k}") for k in RANK_BUCKETS]
    other = F.count(F.when(rank.isNull() | (rank < 1) | (rank > 10), F.lit(1))).alias("rank_other")
    return trends.where(_not_null("Trend_Name")).groupBy("Trend_Name").agg(*buckets, other)


def with_folded_name(trends: DataFrame) -> DataFrame:
    return trends.where(_not_null("Trend_Name")).withColumn("folded", fold_case("Trend_Name"))


def trend_spellings(trends: DataFrame) -> DataFrame:
    """Names grouped by case fold: number of spellings, rows and the sorted spelling list.

    Rows are first collapsed to (folded, name), so the list gathered per group
    holds one entry per distinct spelling.
    """
    per_name = with_folded_name(trends).groupBy("folded", "Trend_Name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("folded").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("rows"),
        F.sort_array(F.collect_list("Trend_Name")).alias("spelling_list"),
    )


def average_rank_folded(trends: DataFrame) -> DataFrame:
    """The average-rank report with case-variant spellings merged into one trend."""
    return with_folded_name(trends).groupBy("folded").agg(
        F.bround(F.avg("Rank"), 2).alias("Average_rank_while_trending"),
        F.count(F.lit(1)).alias("Total_hours_trending"),
        F.count_distinct("Trend_Name").alias("spellings"),
    )


def _named_hours(trends: DataFrame) -> DataFrame:
    return with_calendar_hour(with_folded_name(trends)).where(_not_null("hour_index"))


def hourly_totals(trends: DataFrame) -> DataFrame:
    """:func:`trend_hourly_series` without the places, whose rows are added up before they are shuffled."""
    return _named_hours(trends).groupBy("folded", "Date", "Hour").agg(
        F.min("Rank").alias("best_rank"), F.count(F.lit(1)).alias("rows"), _volume_sum().alias("total_volume")
    )


def trend_hourly_series(trends: DataFrame) -> DataFrame:
    """Per (folded trend, calendar hour): places listing it, best rank, rows and volume."""
    # Nearly every row has a place of its own, so counting places before the shuffle would
    # save nothing and cost a second one.
    return _named_hours(trends).repartition("folded", "Date", "Hour").groupBy("folded", "Date", "Hour").agg(
        F.count_distinct("Location").alias("places"),
        F.min("Rank").alias("best_rank"),
        F.count(F.lit(1)).alias("rows"),
        _volume_sum().alias("total_volume"),
    )


def volume_spikes(
    trends: DataFrame, window_hours: int = 24, factor: float = 3.0, min_history: int = 3
) -> DataFrame:
    """Hours where a (trend, place)'s recorded volume exceeds ``factor`` times its recent mean.

    Volume of an hour is the largest recorded (positive) volume of the pair in
    it.  The baseline is the mean over the pair's hours with a volume in the
    ``window_hours`` hours before, and at least ``min_history`` of them are needed.
    """
    seen = with_calendar_hour(trends.where(_not_null("Trend_Name", "Location") & (F.col("Tweet_Volume") > 0)))
    hours = seen.where(_not_null("hour_index")).select("Trend_Name", "Location", "hour_index", "Tweet_Volume")
    hourly = hours.groupBy("Trend_Name", "Location", "hour_index").agg(
        F.max("Tweet_Volume").alias("volume")
    )
    w = Window.partitionBy("Trend_Name", "Location").orderBy("hour_index").rangeBetween(-window_hours, -1)
    scored = hourly.select(
        "Trend_Name",
        "Location",
        "hour_index",
        "volume",
        F.avg("volume").over(w).alias("baseline"),
        F.count("volume").over(w).alias("history"),
    )
    return scored.where(
        (F.col("history") >= min_history) & (F.col("volume") > F.lit(factor) * F.col("baseline"))
    ).select(
        "Trend_Name",
        "Location",
        hour_index_date("hour_index").alias("Date"),
        hour_index_hour("hour_index").alias("Hour"),
        F.col("volume").cast("int"),
        F.col("baseline").cast("double"),
    )


def rank_median_per_trend(trends: DataFrame) -> DataFrame:
    """Per trend name: exact median of its non-null ranks and their number.

    Spark's exact ``percentile`` keeps a value-to-count map per group, which
    stays tiny for ranks and merges across partitions.
    """
    ranked = trends.where(_not_null("Trend_Name", "Rank"))
    return ranked.groupBy("Trend_Name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("Rank"), F.lit(0.5)).cast("double").alias("median_rank"),
    )


def trend_spread_order(trends: DataFrame) -> DataFrame:
    """Per (folded trend, place): first calendar hour, and its dense order among the places.

    The order is ranked over the distinct first hours of each trend, at most one
    per hour of history however many places list the trend, and joined back to
    the places; no task ever holds all places of a widespread trend.
    """
    seen = with_calendar_hour(with_folded_name(trends.where(_not_null("Location")))).where(_not_null("hour_index"))
    first = seen.groupBy("folded", "Location").agg(F.min("hour_index").alias("first_index"))
    # Aggregating over every column of ``first`` keeps both branches on the
    # same exchange, so Spark reuses it instead of scanning the table twice.
    hours = first.groupBy("folded", "first_index").agg(F.count("Location").alias("places_then"))
    w = Window.partitionBy("folded").orderBy("first_index")
    ordered = hours.select("folded", "first_index", F.dense_rank().over(w).cast("int").alias("spread_order"))
    return first.join(ordered, ["folded", "first_index"]).select(
        "folded",
        "Location",
        hour_index_date("first_index").alias("first_date"),
        hour_index_hour("first_index").alias("first_hour"),
        "spread_order",
    )


def trend_daily_summary(trends: DataFrame) -> DataFrame:
    """Per (date, trend name): places, hours, best rank, rows and total volume that day."""
    named = trends.where(_not_null("Date", "Trend_Name"))
    # Counting two columns' distinct values at once would multiply the rows. Hours of the day
    # fit into the bits of a number; the few faulty ones are counted apart.
    in_day = F.col("Hour").between(0, HOURS_PER_DAY - 1)
    bits = F.bit_or(F.when(in_day, F.expr("shiftleft(1, Hour)")))
    days = named.groupBy("Date", "Trend_Name").agg(
        F.count_distinct("Location").alias("places"),
        F.coalesce(F.bit_count(bits), F.lit(0)).alias("hours"),
        F.min("Rank").alias("best_rank"),
        F.count(F.lit(1)).alias("rows"),
        _volume_sum().alias("total_volume"),
    )
    faulty = named.where(~in_day).groupBy("Date", "Trend_Name").agg(F.count_distinct("Hour").alias("faulty"))
    hours = F.col("hours") + F.coalesce("faulty", F.lit(0))
    return days.join(faulty, ["Date", "Trend_Name"], "left").withColumn("hours", hours.cast("long")).drop("faulty")
