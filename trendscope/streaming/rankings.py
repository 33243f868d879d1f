"""Hourly rankings kept current by a stream of polls, with two summaries of them.

The stream's state holds, per place and UTC hour, the valid poll fetched last (ties to the
larger id). So a re-fetched or late poll replaces the hour's listing, and a redelivered
copy changes nothing. The watermark drops hours that no accepted poll can still change.

Every micro-batch brings three tables under the store up to date:

* ``listings``, stored by UTC day. A batch writes the days it touches anew, with its own
  listings in place of earlier ones; the other days stay as they are.
* ``number_ones``: for each hour that the batch touches, the trends at number one and their
  number of places, counted anew.
* ``volumes``: what the batch changed in each trend's totals. A replaced listing is taken
  off, so the sum of all changes counts every place and hour once.

A batch reads only what earlier batches wrote, so repeating it after a failure gives the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendscope.functions.convert import HOURS_PER_DAY
from trendscope.operators.snapshots import flatten_listings, hour_index_of, is_valid_poll
from trendscope.streaming.polls import LATENESS, start_writer
from trendscope.streaming.sources import BATCH_COLUMN, POLL_SCHEMA, current_view, newest_batch, read_store, write_batch

SLOT = ["place_id", "hour_start"]
DAY = "day"

LISTINGS = (
    T.StructType()
    .add("place_id", "long")
    .add("hour_start", "timestamp")
    .add("snapshot_id", "long")
    .add("as_of", "timestamp")
    .add("fetched_at", "timestamp")
    .add("trends", POLL_SCHEMA["trends"].dataType)
    .add("changed", "boolean")
    .add(DAY, "long")
)
NUMBER_ONES = T.StructType().add("hour_start", "timestamp").add("Trend_Name", "string").add("places", "long")
VOLUMES = (
    T.StructType().add("name", "string").add("listed_slots", "long").add("recorded", "long").add("total_volume", "long")
)


def latest_listings(polls: DataFrame) -> DataFrame:
    """Streaming state per place and UTC hour: its valid poll fetched last."""
    valid = polls.where(is_valid_poll()).withWatermark("as_of", LATENESS)
    kept = F.struct("snapshot_id", "as_of", "fetched_at", "trends")
    slots = valid.groupBy("place_id", F.window("as_of", "1 hour").alias("slot")).agg(
        F.max_by(kept, F.struct("fetched_at", "snapshot_id")).alias("kept")
    )
    return slots.select("place_id", F.col("slot.start").alias("hour_start"), "kept.*")


def number_one_counts(listings: DataFrame) -> DataFrame:
    """Per hour and first name, the number of places. Listings without a first name count under null."""
    first = F.get(F.col("trends"), 0)["name"]
    return listings.groupBy("hour_start", first.alias("Trend_Name")).agg(F.count_distinct("place_id").alias("places"))


def volume_changes(added: DataFrame, replaced: DataFrame) -> DataFrame:
    """What replacing some listings by others changes in the totals of each name.

    A name listed twice counts once, at its first position.
    """
    listings = added.select("trends", F.lit(1).alias("sign")).unionByName(
        replaced.select("trends", F.lit(-1).alias("sign"))
    )
    entries = listings.select("sign", F.col("trends.name").alias("names"), F.posexplode("trends").alias("position", "entry"))
    first = entries.where(F.array_position("names", F.col("entry.name")) == F.col("position") + 1).select(
        "sign", "entry.name", F.col("entry.tweet_volume").alias("volume")
    )
    return first.groupBy("name").agg(
        F.sum("sign").alias("listed_slots"),
        F.sum(F.when(F.col("volume").isNotNull(), F.col("sign")).otherwise(0)).alias("recorded"),
        F.coalesce(F.sum(F.col("sign") * F.col("volume")), F.lit(0)).alias("total_volume"),
    )


def update_rankings(batch: DataFrame, store: str, batch_id: int) -> None:
    """Bring the three tables under `store` up to date with one micro-batch of listings."""
    spark = batch.sparkSession
    day = F.floor(hour_index_of("hour_start") / HOURS_PER_DAY)
    # All three tables need the batch. It is kept until they are written, or its state would be computed again.
    batch = batch.withColumn("changed", F.lit(True)).withColumn(DAY, day).persist()
    first_day, last_day = batch.agg(F.min(DAY), F.max(DAY)).first()
    if first_day is not None:
        # Days are folders of the table, so those outside the batch's range are not read.
        written = read_store(spark, f"{store}/listings", LISTINGS).where(F.col(DAY).between(first_day, last_day))
        before = newest_batch(written.where(F.col(BATCH_COLUMN) < batch_id), DAY, few_keys=True)
        before = before.join(F.broadcast(batch.select(DAY).distinct()), DAY, "left_semi")
        unchanged = before.join(batch.select(*SLOT), SLOT, "left_anti").withColumn("changed", F.lit(False))
        write_batch(batch.unionByName(unchanged), f"{store}/listings", batch_id, DAY)

        # The batch's own part of the table holds all listings of the days it touched.
        now = read_store(spark, f"{store}/listings", LISTINGS).where(F.col(BATCH_COLUMN) == batch_id)
        revised = now.join(batch.select("hour_start").distinct(), "hour_start", "left_semi")
        write_batch(number_one_counts(revised), f"{store}/number_ones", batch_id)
        replaced = before.join(batch.select(*SLOT), SLOT, "left_semi")
        write_batch(volume_changes(batch, replaced), f"{store}/volumes", batch_id)
    batch.unpersist()


def start_rankings_stream(
    polls: DataFrame, store: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the rankings and their summaries current in `store`. Polls up to 72 hours late count."""
    writer = latest_listings(polls).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: update_rankings(batch, store, batch_id)
    )
    return start_writer(writer, checkpoint, available_now, processing_time)


def read_rankings(spark: SparkSession, store: str, places: DataFrame) -> DataFrame:
    """The current listings as six-field trend rows."""
    return flatten_listings(current_view(spark, f"{store}/listings", LISTINGS, [DAY], few_keys=True), places)


def read_number_ones(spark: SparkSession, store: str) -> DataFrame:
    """Per hour and trend, the places where it is number one."""
    return current_view(spark, f"{store}/number_ones", NUMBER_ONES, ["hour_start"]).where("Trend_Name is not null")


def read_volumes(spark: SparkSession, store: str) -> DataFrame:
    """Per trend, the places and hours that list it and its volume there, null if none was recorded."""
    totals = read_store(spark, f"{store}/volumes", VOLUMES).groupBy("name").agg(
        *[F.sum(c).alias(c) for c in ("listed_slots", "recorded", "total_volume")]
    )
    volume = F.when(F.col("recorded") > 0, F.col("total_volume"))
    return totals.where("listed_slots > 0").select("name", "listed_slots", volume.alias("total_volume"))
