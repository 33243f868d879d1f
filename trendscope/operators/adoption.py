"""Which trends will reach a place next.

A trend is the likelier to arrive the more places list it already, above all places of the
same country. Its score in a country is the share of the country's places that listed it,
drawn towards the share of all places: a country with few places says little by itself.

All places of a country share one ranking, and a place's candidates are its first entries
that the place has not listed yet. So a place only has to look at as many entries as it
has listed trends, plus the number wanted, and pairs of all places and trends are never
formed. Of the trends unknown in a country, only the most widespread can enter its ranking,
and they are found the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.convert import HOURS_PER_DAY
from trendscope.operators.places import place_listings

CANDIDATES = 20
#: The share of all places counts like that of so many places of the country.
PRIOR_PLACES = 3


def with_position(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """Number the rows of each group from 1 in the given order, however large a group is.

    Rows are sorted across tasks, each task numbers its own, and the sizes of the tasks'
    shares give the offsets. `rows` needs unique sort keys.
    """
    dealt = rows.orderBy(group, *order).withColumn("task", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy(group, "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy(group, "task").orderBy(*order))
    numbered = dealt.withColumn("own", own).join(offsets, [group, "task"])
    return numbered.withColumn("position", F.col("own") + F.col("offset")).drop("own", "offset", "task")


def _up_to(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(1).cast("long"), count)).alias("position")


def adoption_candidates(
    trends: DataFrame, places: DataFrame, first_date: str, last_date: str, wanted: int = CANDIDATES
) -> DataFrame:
    """Per place, the `wanted` trends likeliest to be listed there next: place_id, folded, position.

    Listings from `first_date` to `last_date` count. Candidates are trends that were
    listed in other places in that time but not in this one; a place with fewer gets all.
    Equal scores go by the number of places, then by the trend's text. A place without a
    country is ranked like a country of its own.
    """
    hours = [F.unix_date(F.lit(day).cast("date")) * HOURS_PER_DAY for day in (first_date, last_date)]
    listed = place_listings(trends, places).where((F.col("h") >= hours[0]) & (F.col("h") < hours[1] + HOURS_PER_DAY))
    listed = listed.select("place_id", "folded").distinct()
    # Ids of places and countries may overlap, so a lone place gets a key of another form.
    country = F.coalesce(F.concat(F.lit("country "), F.col("country_id")), F.concat(F.lit("place "), F.col("place_id")))
    listed = listed.join(places.select("place_id", country.alias("country")), "place_id").checkpoint()

    per_place = listed.groupBy("place_id", "country").agg(F.count(F.lit(1)).alias("known"))
    per_country = per_place.groupBy("country").agg(F.count(F.lit(1)).alias("country_places"))
    total = per_place.count()
    spread = listed.groupBy("folded").agg(F.count(F.lit(1)).alias("spread"))

    local = listed.groupBy("country", "folded").agg(F.count(F.lit(1)).alias("local"))
    widest = with_position(spread.withColumn("all", F.lit(0)), "all", F.desc("spread"), F.col("folded")).drop("all")
    known = local.groupBy("country").agg((F.count(F.lit(1)) + wanted).alias("seen"))
    foreign = known.select("country", _up_to(F.col("seen"))).join(widest, "position").join(local, ["country", "folded"], "left_anti")
    first = F.row_number().over(Window.partitionBy("country").orderBy("position"))
    foreign = foreign.withColumn("first", first).where(F.col("first") <= wanted)

    entries = local.join(spread, "folded").select("country", "folded", "local", "spread")
    entries = entries.unionByName(foreign.select("country", "folded", F.lit(0).cast("long").alias("local"), "spread"))
    score = (F.col("local") + PRIOR_PLACES * F.col("spread") / max(total, 1)) / (F.col("country_places") + PRIOR_PLACES)
    entries = entries.join(per_country, "country").select("country", "folded", "spread", score.alias("score"))
    ranked = with_position(entries, "country", F.desc("score"), F.desc("spread"), F.col("folded"))

    looked_at = per_place.select("place_id", "country", _up_to(F.col("known") + wanted))
    unseen = looked_at.join(ranked, ["country", "position"]).join(listed, ["place_id", "folded"], "left_anti")
    place = F.row_number().over(Window.partitionBy("place_id").orderBy("position"))
    return unseen.select("place_id", "folded", place.alias("position")).where(F.col("position") <= wanted)
