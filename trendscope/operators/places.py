"""Places and countries: resolving place names, place hierarchies, country rollups.

Trend rows name their place only by text, in any case and sometimes with
stray blanks.  A name resolves to a known place when exactly one place has the
same case-folded, blank-trimmed name.

Scale notes: the trend table is first collapsed to one row per distinct
place text (and trend, where needed) before it meets the places table, so the
joins see aggregates, not raw rows.  The hierarchy walk is a loop of joins over
the places table whose length is the depth of the deepest chain; each step's
result is checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.convert import calendar_hour, hour_index_date, hour_index_hour
from trendscope.functions.text import fold_case, trim_blanks


def place_key(col: str):
    """Matching key of a place name: blanks trimmed at both ends, then case-folded."""
    return fold_case(trim_blanks(col))


def resolve_place_names(location_counts: DataFrame, places: DataFrame) -> DataFrame:
    """Resolve distinct place texts (column ``Location``, with ``rows``) to place ids."""
    keyed_places = (
        places.select(place_key("name").alias("key"), "place_id")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("place_id").alias("only_id"))
    )
    keyed = location_counts.withColumn("key", place_key("Location"))
    joined = keyed.join(keyed_places, "key", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return joined.select(
        "Location",
        matches.alias("matches"),
        F.when(matches == 1, F.col("only_id")).alias("place_id"),
        F.when(matches == 1, "unique").when(matches == 0, "unknown").otherwise("ambiguous").alias("status"),
        "rows",
    )


def place_name_resolution(trends: DataFrame, places: DataFrame) -> DataFrame:
    """Per distinct non-null place text in trend rows: matches, place id, status and rows."""
    counts = (
        trends.where(F.col("Location").isNotNull())
        .groupBy("Location")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return resolve_place_names(counts, places)


def key_countries(places: DataFrame, countries: DataFrame) -> DataFrame:
    """Per place-name key held by exactly one place: its country_id and country_code.

    Built from the places table alone (one row per key), so trend rows can be
    matched to countries with one join on the key of their place text.
    """
    keyed = places.select(place_key("name").alias("key"), "place_id", "country_id")
    unique = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("matches"), F.min("country_id").alias("country_id")
    ).where((F.col("matches") == 1) & F.col("country_id").isNotNull())
    return unique.join(countries.select("country_id", "country_code"), "country_id", "left").select(
        "key", "country_id", "country_code"
    )


def with_country(rows: DataFrame, places: DataFrame, countries: DataFrame) -> DataFrame:
    """Add country_id and country_code to rows with a ``Location`` text (null when unresolved)."""
    keyed = rows.withColumn("key", place_key("Location"))
    return keyed.join(key_countries(places, countries), "key", "left").drop("key")


def country_trend_volume(trends: DataFrame, places: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (country, trend name): rows and total volume; unresolved rows share a null country."""
    per_place = trends.groupBy("Location", "Trend_Name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("Tweet_Volume").cast("bigint")).alias("v")
    )
    located = with_country(per_place, places, countries)
    return located.groupBy("country_id", "country_code", "Trend_Name").agg(
        F.sum("n").alias("rows"), F.sum("v").alias("total_volume")
    )


def volume_rollup(trends: DataFrame, places: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows and volume at (country, place, date), (country, place), country and overall levels."""
    per_day = trends.groupBy("Location", "Date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("Tweet_Volume").cast("bigint")).alias("v")
    )
    located = with_country(per_day, places, countries)
    rolled = located.rollup("country_code", "Location", "Date").agg(
        F.sum("n").alias("rows"),
        F.sum("v").alias("total_volume"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "country_location_date")
        .when(F.col("gid") == 1, "country_location")
        .when(F.col("gid") == 3, "country")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "country_code", "Location", "Date", "rows", "total_volume")


def key_places(places: DataFrame) -> DataFrame:
    """Per place-name key held by exactly one place: that place's id."""
    return (
        places.select(place_key("name").alias("key"), "place_id")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("place_id").alias("place_id"))
        .where(F.col("matches") == 1)
        .drop("matches")
    )


def trend_country_spread(trends: DataFrame, places: DataFrame, countries: DataFrame) -> DataFrame:
    """Per folded trend and country: first calendar hour there and the order countries picked it up.

    Rows are matched to countries through their place name (unique matches
    only).  ``hours_after_start`` counts from the trend's first hour in any
    country; ``country_order`` is the dense order of first hours, so countries
    reached in the same hour share an order.  The order is ranked over the
    trend's distinct first hours (at most one per hour of history) and joined
    back, so no task holds all countries of every trend at once.
    """
    seen = trends.where(F.col("Trend_Name").isNotNull() & F.col("Location").isNotNull()).select(
        fold_case("Trend_Name").alias("folded"), "Location", calendar_hour("Date", "Hour").alias("h")
    ).where(F.col("h").isNotNull())
    per_place = seen.groupBy("folded", "Location").agg(F.min("h").alias("h"))
    located = with_country(per_place, places, countries).where(F.col("country_id").isNotNull())
    first = located.groupBy("folded", "country_id", "country_code").agg(F.min("h").alias("first_h"))
    hours = first.groupBy("folded", "first_h").agg(F.count("country_id").alias("countries_then"))
    w = Window.partitionBy("folded").orderBy("first_h")
    ordered = hours.select(
        "folded",
        "first_h",
        F.dense_rank().over(w).cast("int").alias("country_order"),
        F.min("first_h").over(Window.partitionBy("folded")).alias("start_h"),
    )
    return first.join(ordered, ["folded", "first_h"]).select(
        "folded",
        "country_id",
        "country_code",
        hour_index_date("first_h").alias("first_date"),
        hour_index_hour("first_h").alias("first_hour"),
        (F.col("first_h") - F.col("start_h")).cast("bigint").alias("hours_after_start"),
        "country_order",
    )


def place_daily_number_ones(trends: DataFrame, places: DataFrame) -> DataFrame:
    """Per resolved place, date and trend name: hours of that day the trend held rank 1.

    Place texts in any case or with stray blanks count for the one place they
    name; rows whose place text names no place or several are left out.
    """
    rank1 = trends.where(
        (F.col("Rank") == 1) & F.col("Location").isNotNull() & F.col("Date").isNotNull() & F.col("Hour").isNotNull()
    )
    per_text = rank1.groupBy("Location", "Date", "Trend_Name", "Hour").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_text.withColumn("key", place_key("Location")).join(key_places(places), "key")
    return keyed.groupBy("place_id", "Date", "Trend_Name").agg(
        F.count_distinct("Hour").alias("hours_at_number_one"), F.sum("n").alias("rows")
    )


def place_hierarchy_paths(places: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Per place: its chain of enclosing places up to the root, with depth and root id.

    A breadth-first walk: each step joins the open chains to the parent of their
    last place.  A chain stops at a place without a (known) parent, or before a
    place already on it.  The loop ends when no chain is open, or after
    ``max_depth`` steps when given.
    """
    parents = places.select(F.col("place_id").alias("at"), F.col("parent_id").alias("next"))
    chains = places.select(
        "place_id",
        F.array(F.col("place_id")).alias("path"),
        F.col("place_id").alias("at"),
        F.lit(True).alias("open"),
    )
    step = 0
    while max_depth is None or step < max_depth:
        stepped = chains.join(parents, "at", "left").join(
            places.select(F.col("place_id").alias("next")).withColumn("known", F.lit(True)), "next", "left"
        )
        extend = (
            F.col("open")
            & F.col("next").isNotNull()
            & F.col("known").isNotNull()
            & ~F.array_contains(F.col("path"), F.col("next"))
        )
        chains = stepped.select(
            "place_id",
            F.when(extend, F.concat(F.col("path"), F.array(F.col("next")))).otherwise(F.col("path")).alias("path"),
            F.when(extend, F.col("next")).otherwise(F.col("at")).alias("at"),
            extend.alias("open"),
        ).checkpoint()
        step += 1
        if chains.where(F.col("open")).isEmpty():
            break
    return chains.select(
        "place_id",
        F.col("at").alias("root_id"),
        (F.size("path") - 1).cast("int").alias("depth"),
        F.col("path").cast("array<bigint>").alias("path"),
    )


def place_rows(trends: DataFrame, places: DataFrame) -> DataFrame:
    """(place_id, folded, h) of every row: a place listed a trend, case merged, at an hour.

    Rows without a name or calendar hour, and rows whose place text names no place or
    several, are left out.
    """
    rows = trends.where(F.col("Trend_Name").isNotNull() & F.col("Location").isNotNull()).select(
        fold_case("Trend_Name").alias("folded"), place_key("Location").alias("key"), calendar_hour("Date", "Hour").alias("h")
    )
    return rows.where(F.col("h").isNotNull()).join(key_places(places), "key").select("place_id", "folded", "h")


def place_listings(trends: DataFrame, places: DataFrame) -> DataFrame:
    """The distinct rows of :func:`place_rows`: each hour at which a place listed a trend, once."""
    return place_rows(trends, places).distinct()


def hourly_volume_profile_local(trends: DataFrame, places: DataFrame, place_geo: DataFrame) -> DataFrame:
    """Rows, recorded rows and volume per hour of day in the local time of the place.

    Hours are stored in UTC. Rows whose place text names no place or several, or a place
    without a known offset, share a null hour.
    """
    volume, recorded = F.col("Tweet_Volume").cast("bigint"), F.col("Tweet_Volume") > 0
    per_place = trends.where(F.col("Hour").between(0, 23)).groupBy("Location", "Hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(recorded, 1)).alias("recorded_rows"),
        F.sum(volume).alias("total_volume"),
        F.sum(F.when(recorded, volume)).alias("recorded_volume"),
    )
    offsets = key_places(places).join(place_geo.select("place_id", "utc_offset_minutes"), "place_id")
    located = per_place.withColumn("key", place_key("Location")).join(offsets, "key", "left")
    local_hour = F.pmod(F.floor((F.col("Hour") * 60 + F.col("utc_offset_minutes")) / 60), F.lit(24)).cast("int")
    totals = located.groupBy(local_hour.alias("local_hour")).agg(
        *[F.sum(c).alias(c) for c in ("rows", "recorded_rows", "total_volume", "recorded_volume")]
    )
    mean = F.when(F.col("recorded_rows") > 0, F.col("recorded_volume") / F.col("recorded_rows"))
    return totals.select("local_hour", "rows", "recorded_rows", "total_volume", mean.alias("mean_recorded_volume"))
