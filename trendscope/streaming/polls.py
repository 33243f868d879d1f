"""Streams of alerts and of delay counts over trend polls.

``start_alert_stream`` emits one alert per (place, name) the first time the
name heads a valid poll there.  The pairs alerted are kept as keyed state in
the stream's checkpoint, so a restart never alerts twice.

``start_late_poll_stream`` counts polls per hour, each poll once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendscope.operators.snapshots import SECONDS_PER_HOUR, is_valid_poll
from trendscope.streaming.sources import BATCH_COLUMN, current_view, read_store, write_batch

LATENESS = "72 hours"

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("as_of", T.TimestampType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

LATE_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType(), True),
        T.StructField("polls", T.LongType(), True),
        T.StructField("late", T.LongType(), True),
        T.StructField("failed", T.LongType(), True),
    ]
)


def start_writer(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def first_number_ones(polls: DataFrame) -> DataFrame:
    """Streaming alerts: one row per (place, name), when the name first heads a valid poll there.

    Of the polls in that batch, the one fetched first is taken; polls without a time come last.
    The state holds when the first and the latest batch that showed the pair began. Batches
    never begin at the same time, so the two are equal only when the pair is new.
    """
    poll = F.struct(
        F.col("fetched_at").isNull().alias("untimed"),
        "fetched_at",
        F.col("snapshot_id").isNull().alias("unnumbered"),
        "snapshot_id",
        "as_of",
    )
    heads = polls.where(is_valid_poll()).select(
        "place_id",
        F.get(F.col("trends.name"), 0).alias("name"),
        poll.alias("poll"),
        F.current_timestamp().alias("batch_start"),
    )
    pairs = heads.where(F.col("name").isNotNull()).groupBy("place_id", "name").agg(
        F.min("poll").alias("poll"),
        F.min("batch_start").alias("first_batch"),
        F.max("batch_start").alias("latest_batch"),
    )
    return pairs.where(F.col("first_batch") == F.col("latest_batch")).select(
        "place_id", "name", "poll.snapshot_id", "poll.as_of", "poll.fetched_at"
    )


def start_alert_stream(
    polls: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write an alert to ``store`` once per (place, name) that ever heads a valid poll."""
    writer = first_number_ones(polls).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, store, batch_id)
    )
    return start_writer(writer, checkpoint, available_now, processing_time)


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, store, ALERT_SCHEMA).drop(BATCH_COLUMN)


def late_poll_counts(polls: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Streaming per-hour counts of distinct polls, late arrivals and failures.

    However late a poll comes, it counts.  So there is no watermark, and the
    stream's state keeps one id for every poll.
    """
    distinct = polls.dropDuplicates(["snapshot_id"])
    late = (F.unix_micros("fetched_at") - F.unix_micros("as_of")) > late_after_seconds * 1_000_000
    agg = distinct.groupBy(F.window("as_of", "1 hour").alias("slot")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.count(F.when(~is_valid_poll(), F.lit(1))).alias("failed"),
    )
    return agg.select(F.col("slot.start").alias("hour_start"), "polls", "late", "failed")


def start_late_poll_stream(
    polls: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)

    writer = late_poll_counts(polls).writeStream.outputMode("update").foreachBatch(sink)
    return start_writer(writer, checkpoint, available_now, processing_time)


def read_late_poll_counts(spark: SparkSession, store: str) -> DataFrame:
    return current_view(spark, store, LATE_SCHEMA, ["hour_start"])
