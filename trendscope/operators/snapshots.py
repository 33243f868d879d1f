"""Hourly polls of the trends service: de-duplication, upsert view and flattening.

A poll (one ``snapshot_id``) holds a ranked list of entries for one place.  Polls
can be delivered twice (identical rows), fail (status other than 200 or no
list), arrive late, or be repeated later for the same place and hour with a
revised list.  The slot of a poll is (place_id, hour_start), hour_start being
``as_of`` truncated to the whole UTC hour.

Hours are computed from epoch seconds, so results never depend on the session
time zone.  Per-slot choices use ``max_by``/``min_by`` over a unique ordering
key, which Spark combines partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.convert import HOURS_PER_DAY, hour_index_date, hour_index_hour
from trendscope.sources.tables import checkpoint_if_possible, publish_table

SECONDS_PER_HOUR = 3600
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def hour_index_of(ts: Column | str) -> Column:
    """Whole UTC hours since the epoch of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(t) / SECONDS_PER_HOUR).cast("bigint")


def hour_start_of(ts: Column | str) -> Column:
    """The timestamp truncated to its whole UTC hour."""
    return F.timestamp_seconds(hour_index_of(ts) * SECONDS_PER_HOUR)


def is_valid_poll() -> Column:
    return (F.col("http_status") == 200) & F.col("trends").isNotNull()


def snapshot_dedupe(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id; redelivered copies are identical, so any copy is kept."""
    return snapshots.dropDuplicates(["snapshot_id"])


def valid_polls(snapshots: DataFrame) -> DataFrame:
    """Distinct successful polls with their slot (place_id, hour_start)."""
    return (
        snapshot_dedupe(snapshots)
        .where(is_valid_poll())
        .withColumn("hour_start", hour_start_of("as_of"))
    )


def failed_polls(snapshots: DataFrame) -> DataFrame:
    """Distinct failed polls, flagged ``retried`` when the same slot has a valid poll."""
    polls = snapshot_dedupe(snapshots).withColumn("hour_index", hour_index_of("as_of"))
    failed = polls.where(~is_valid_poll())
    succeeded = (
        polls.where(is_valid_poll())
        .select("place_id", "hour_index")
        .distinct()
        .withColumn("retried", F.lit(True))
    )
    return failed.join(succeeded, ["place_id", "hour_index"], "left").select(
        "snapshot_id",
        "place_id",
        "as_of",
        "fetched_at",
        "http_status",
        F.coalesce(F.col("retried"), F.lit(False)).alias("retried"),
    )


def latest_snapshot_per_hour(snapshots: DataFrame) -> DataFrame:
    """Per slot, the valid poll fetched last (ties to the larger id) and the poll count."""
    # Copies of a poll have the same slot, so polls dealt out by slot are shuffled once.
    slot = ["place_id", "hour_start"]
    polls = snapshots.where(is_valid_poll()).withColumn("hour_start", hour_start_of("as_of"))
    polls = polls.repartition(*slot).dropDuplicates([*slot, "snapshot_id"])
    order = F.struct("fetched_at", "snapshot_id")
    kept = F.struct("snapshot_id", "as_of", "fetched_at", "trends")
    agg = polls.groupBy(*slot).agg(
        F.max_by(kept, order).alias("k"), F.count(F.lit(1)).alias("polls")
    )
    return agg.select(
        "place_id",
        "hour_start",
        F.col("k.snapshot_id").alias("snapshot_id"),
        F.col("k.as_of").alias("as_of"),
        F.col("k.fetched_at").alias("fetched_at"),
        "polls",
        F.col("k.trends").alias("trends"),
    )


def entry_volume_as_int(volume: Column) -> Column:
    """Unrecorded (null) volume becomes 0; values outside 32 bits become null."""
    v = F.coalesce(volume, F.lit(0))
    return F.when(v.between(INT_MIN, INT_MAX), v.cast("int"))


def flatten_listings(latest: DataFrame, places: DataFrame) -> DataFrame:
    """Six-field trend rows from kept listings: one row per list entry, rank = position."""
    entries = latest.select(
        "place_id",
        hour_index_of("hour_start").alias("hour_index"),
        F.posexplode("trends").alias("pos", "entry"),
    )
    names = places.select("place_id", F.col("name").alias("Location"))
    return entries.join(names, "place_id", "left").select(
        F.col("entry.name").alias("Trend_Name"),
        "Location",
        hour_index_date("hour_index").alias("Date"),
        hour_index_hour("hour_index").alias("Hour"),
        (F.col("pos") + 1).cast("int").alias("Rank"),
        entry_volume_as_int(F.col("entry.tweet_volume")).alias("Tweet_Volume"),
    )


def flatten_snapshots(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Kept hourly polls as the trend rows the report jobs read."""
    return flatten_listings(latest_snapshot_per_hour(snapshots), places)


SLOT_COLUMNS = ("Location", "Date", "Hour")


def publish_merged_rankings(table: str, updates: DataFrame, folder: str) -> str:
    """Merge ``updates`` into the catalog's rankings ``table`` and publish the result.

    The new version is written under ``folder`` (see
    :func:`trendscope.sources.tables.publish_table`).  Merging the same updates
    again gives the same table.
    """
    updates = checkpoint_if_possible(updates)
    return publish_table(merge_into_rankings(updates.sparkSession.table(table), updates), table, folder)


def merge_into_rankings(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace every (Location, Date, Hour) slot present in ``updates`` by its update rows.

    Base rows of other slots, including slots with a null part, stay as they
    are.  The anti-join key set is the distinct update slots; adaptive
    execution broadcasts it when it is measured small.
    """
    slots = updates.select(*SLOT_COLUMNS).where(
        F.col("Location").isNotNull() & F.col("Date").isNotNull() & F.col("Hour").isNotNull()
    ).distinct()
    kept = base.join(slots, list(SLOT_COLUMNS), "left_anti")
    return kept.select(*base.columns).unionByName(updates.select(*base.columns))


def rankings_change_feed(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows that :func:`merge_into_rankings` removes from and adds to ``base``, with their number.

    Copies of the table apply them instead of loading it again.  Rows that the
    merge puts back unchanged are absent.  Only the rows of updated slots are compared.

    Both sides are dealt out by slot, so finding the updated slots and comparing
    their rows need no further shuffle, and ``updates`` is computed once.
    """
    complete = F.lit(True)
    for c in SLOT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    before = base.where(complete).repartition(*SLOT_COLUMNS).select(*base.columns, F.lit(-1).alias("n"))
    after = updates.repartition(*SLOT_COLUMNS).select(*base.columns, F.lit(1).alias("n"))
    updated = F.max("n").over(Window.partitionBy(*SLOT_COLUMNS)) == 1
    both = before.unionByName(after).withColumn("updated", updated).where("updated")
    changes = both.groupBy(*base.columns).agg(F.sum("n").alias("n")).where("n <> 0")
    return changes.select(
        *base.columns, F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies")
    )


def number_one_restatements(snapshots: DataFrame) -> DataFrame:
    """Place-hours whose number one, as known at the end of the UTC day, was changed by later polls.

    ``reason`` is 'late' if the day ended without any valid poll of the hour, else 'revised'.
    """
    hour = hour_index_of("as_of")
    day_end = F.timestamp_seconds((F.floor(hour / HOURS_PER_DAY) + 1) * HOURS_PER_DAY * SECONDS_PER_HOUR)
    order = F.struct("fetched_at", "snapshot_id")
    first = F.struct(F.get(F.col("trends"), 0)["name"].alias("name"))
    slots = snapshots.where(is_valid_poll()).groupBy("place_id", hour_start_of("as_of").alias("hour_start")).agg(
        F.max_by(first, F.when(F.col("fetched_at") < day_end, order)).alias("reported"),
        F.max_by(first, order).alias("final"),
        F.max("fetched_at").alias("corrected_at"),
    )
    return slots.where(~F.col("reported.name").eqNullSafe(F.col("final.name"))).select(
        "place_id",
        "hour_start",
        F.col("reported.name").alias("reported_name"),
        F.col("final.name").alias("final_name"),
        F.when(F.col("reported").isNull(), "late").otherwise("revised").alias("reason"),
        "corrected_at",
    )


def snapshot_volume_revisions(snapshots: DataFrame) -> DataFrame:
    """Rank and volume changes of each name between the first and last valid poll of a slot."""
    polls = valid_polls(snapshots)
    order = F.struct("fetched_at", "snapshot_id")
    lst = F.struct("snapshot_id", "trends")
    slots = (
        polls.groupBy("place_id", "hour_start")
        .agg(
            F.min_by(lst, order).alias("first"),
            F.max_by(lst, order).alias("last"),
            F.count(F.lit(1)).alias("polls"),
        )
        .where(F.col("polls") >= 2)
    )

    def first_positions(side: str) -> DataFrame:
        exploded = slots.select(
            "place_id", "hour_start", F.posexplode(f"{side}.trends").alias("pos", "entry")
        ).where(F.col("entry.name").isNotNull())
        return exploded.groupBy("place_id", "hour_start", F.col("entry.name").alias("name")).agg(
            F.min_by(F.struct("pos", "entry.tweet_volume"), F.col("pos")).alias(side)
        )

    joined = first_positions("first").join(first_positions("last"), ["place_id", "hour_start", "name"])
    return joined.select(
        "place_id",
        "hour_start",
        "name",
        (F.col("first.pos") + 1).cast("int").alias("first_rank"),
        (F.col("last.pos") + 1).cast("int").alias("last_rank"),
        F.col("first.tweet_volume").alias("first_volume"),
        F.col("last.tweet_volume").alias("last_volume"),
        (F.col("last.tweet_volume") - F.col("first.tweet_volume")).alias("volume_change"),
    )


def poll_latency_by_place(snapshots: DataFrame) -> DataFrame:
    """Per place: polls, failures, late arrivals, worst delay and re-fetched slots."""
    polls = snapshot_dedupe(snapshots).withColumn(
        "delay", F.unix_micros("fetched_at") - F.unix_micros("as_of")
    )
    per_place = polls.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(~is_valid_poll(), F.lit(1))).alias("failed"),
        F.count(F.when(F.col("delay") > SECONDS_PER_HOUR * 1_000_000, F.lit(1))).alias("late"),
        F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )
    refetched = (
        polls.where(is_valid_poll())
        .groupBy("place_id", hour_index_of("as_of").alias("h"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("place_id")
        .agg(F.count(F.when(F.col("n") > 1, F.lit(1))).alias("refetched_slots"))
    )
    return per_place.join(refetched, "place_id", "left").select(
        "place_id",
        "polls",
        "failed",
        "late",
        "max_delay_seconds",
        F.coalesce(F.col("refetched_slots"), F.lit(0)).cast("bigint").alias("refetched_slots"),
    )
