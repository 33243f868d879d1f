"""Typing, validation and clean-up of raw trend rows.

Every report starts from :func:`normalize_trends`: the six raw text fields get
their names, and hour, rank and volume become integers.  The other functions
here inspect or clean that table without changing what a report computes.
All are narrow transformations or one aggregation; none collects data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.convert import iso_date, lenient_int
from trendscope.sources.csv import TREND_FIELDS, write_csv

TEXT_FIELDS = ("Trend_Name", "Location", "Date")
NUMBER_FIELDS = ("Hour", "Rank", "Tweet_Volume")
#: One listing is the ranking of one place in one hour.
LISTING_FIELDS = ("Location", "Date", "Hour")
REQUIRED_FIELDS = ("Trend_Name", "Location", "Hour", "Rank")


def normalize_trends(raw: DataFrame) -> DataFrame:
    """Name the six positional fields and convert hour, rank and volume to int.

    ``raw`` holds six text columns in trend order (by name or by position).
    Text columns are copied unchanged; numbers are converted leniently (see
    :func:`trendscope.functions.convert.lenient_int`).  Row count is unchanged.
    """
    cols = raw.columns
    if list(cols[:6]) != list(TREND_FIELDS):
        raw = raw.select(*cols[:6]).toDF(*TREND_FIELDS)
    return raw.select(
        *[F.col(c).cast("string").alias(c) for c in TEXT_FIELDS],
        *[lenient_int(F.col(c).cast("string")).alias(c) for c in NUMBER_FIELDS],
    )


def invalid_rows(trends: DataFrame) -> DataFrame:
    """Typed rows lacking a name, place, hour or rank (repeats kept).

    Empty text is not null; a number that failed to convert is.  Date and
    volume may be null in a valid row.
    """
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    return trends.where(missing)


def valid_rows(trends: DataFrame) -> DataFrame:
    """Complement of :func:`invalid_rows`."""
    present = F.lit(True)
    for c in REQUIRED_FIELDS:
        present = present & F.col(c).isNotNull()
    return trends.where(present)


def dedupe_trend_rows(trends: DataFrame) -> DataFrame:
    """One copy of each distinct typed row; nulls compare equal.

    Rows are dealt out by place and hour, so equal rows meet, and later steps that
    work on whole listings need no further shuffle.
    """
    return trends.repartition(*LISTING_FIELDS).dropDuplicates(list(TREND_FIELDS))


def listing_conflicts(trends: DataFrame) -> DataFrame:
    """Place-hour rank slots holding more than one distinct (name, volume) pair.

    A slot is (Location, Date, Hour, Rank), all non-null and compared exactly.
    ``variants`` counts distinct (Trend_Name, Tweet_Volume) pairs with nulls equal;
    ``rows`` counts the slot's rows.  Slots with identical rows are absent.
    """
    slot = ["Location", "Date", "Hour", "Rank"]
    keyed = trends.where(
        F.col("Location").isNotNull() & F.col("Date").isNotNull()
        & F.col("Hour").isNotNull() & F.col("Rank").isNotNull()
    )
    # Both steps work within one listing, so rows are shuffled once.
    per_pair = keyed.repartition(*LISTING_FIELDS).groupBy(*slot, "Trend_Name", "Tweet_Volume").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy(*slot)
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") > 1)
    )


# Quarantine rules, in the order they are checked, with their codes.
QUARANTINE_REASONS = (
    "header",
    "no_name",
    "no_location",
    "bad_date",
    "bad_hour",
    "bad_rank",
    "bad_volume",
)


def _blank(c):
    return c.isNull() | (F.btrim(c, F.lit(" ")) == "")


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a raw text line breaks, or null when clean.

    Rules in order: a stray header line; a null or blank name; a null or blank
    place; a date that is not a real yyyy-MM-dd date; an hour that does not
    convert to 0..23; a rank that does not convert to 1 or more; a present
    volume that does not convert or is negative.
    """
    name, loc = F.col("Trend_Name"), F.col("Location")
    hour, rank, vol = lenient_int("Hour"), lenient_int("Rank"), lenient_int("Tweet_Volume")
    reason = (
        F.when((name == "Trend_Name") & (F.col("Rank") == "Rank"), "header")
        .when(_blank(name), "no_name")
        .when(_blank(loc), "no_location")
        .when(iso_date("Date").isNull(), "bad_date")
        .when(hour.isNull() | (hour < 0) | (hour > 23), "bad_hour")
        .when(rank.isNull() | (rank < 1), "bad_rank")
        .when(F.col("Tweet_Volume").isNotNull() & (vol.isNull() | (vol < 0)), "bad_volume")
    )
    return raw.select(*TREND_FIELDS, reason.alias("reason"))


def quarantine_trend_rows(raw: DataFrame) -> DataFrame:
    """Rejected raw lines with their six texts and the first rule they break."""
    return quarantine_reason(raw).where(F.col("reason").isNotNull())


def accepted_trend_rows(raw: DataFrame) -> DataFrame:
    """Raw lines that pass every quarantine rule, converted like normalize_trends."""
    clean = quarantine_reason(raw).where(F.col("reason").isNull()).drop("reason")
    return normalize_trends(clean)


def split_trend_lines(raw: DataFrame, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Write accepted lines (typed) and rejected lines (raw text and reason); return counts.

    Both output folders must not exist yet.

    The raw input is classified once and the classification is checkpointed, so
    both outputs come from the same pass and a lost executor recomputes from
    the checkpoint, not from the input.
    """
    spark: SparkSession = raw.sparkSession
    from trendscope.sources.tables import shared_dir

    shared_dir(spark)
    classified = quarantine_reason(raw).checkpoint()
    rejected = classified.where(F.col("reason").isNotNull())
    accepted = normalize_trends(classified.where(F.col("reason").isNull()).drop("reason"))
    accepted.write.mode("errorifexists").parquet(clean_path)
    write_csv(rejected, quarantine_path, mode="errorifexists")
    counts = classified.agg(
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
    ).first()
    return {"accepted": int(counts["accepted"]), "rejected": int(counts["rejected"])}
