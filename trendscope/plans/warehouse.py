"""Queries over a trend warehouse folder: ``(spark, tables_dir) -> DataFrame``.

Each function reads the Parquet tables it needs from ``tables_dir`` (see
:mod:`trendscope.sources.tables`), runs one library operator over the whole
table and returns the lazy result.  Filter arguments default to the most
listed trend or place (see :mod:`trendscope.plans.parameters`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendscope.operators import (
    adoption,
    analytics,
    approx,
    charts,
    communities,
    facts,
    graph,
    ingest,
    models,
    places,
    reports,
    snapshots,
    surges,
    watchlist,
)
from trendscope.plans import jobs, nightly
from trendscope.plans.parameters import default_location, default_trend
from trendscope.sources.csv import roundtrip_trend_rows
from trendscope.sources.tables import fresh_dir, publish_table, read_table, shared_dir, table_path
from trendscope.streaming import board, rankings, sessions
from trendscope.streaming import ingest as stream_ingest
from trendscope.streaming import polls as stream_polls
from trendscope.streaming.sources import poll_stream, raw_trend_stream, table_stream_path


# The weeks that the prediction queries cover: three to learn from, the last to predict.
FOUR_WEEKS = ("2025-03-01", "2025-03-28")
#: The weeks that the adoption query learns from; it predicts the week after.
THREE_WEEKS = ("2025-03-01", "2025-03-21")
#: The period of the gap query, up to but excluding its end.
GAP_PERIOD = ("2025-03-01 00:00:00", "2025-03-29 00:00:00")


def raw_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw six-text-field trend rows of a warehouse folder."""
    return read_table(spark, tables_dir, "raw_trends")


def typed_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trend rows converted as every report reads them."""
    return ingest.normalize_trends(raw_trends(spark, tables_dir))


def normalize_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trend rows with named columns and integer hour, rank and volume."""
    return typed_trends(spark, tables_dir)


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows lacking a name, place, hour or rank (repeats kept)."""
    return ingest.invalid_rows(typed_trends(spark, tables_dir))


def dedupe_trend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct typed row; nulls compare equal."""
    return ingest.dedupe_trend_rows(typed_trends(spark, tables_dir))


def listing_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place-hour rank slots holding more than one distinct (name, volume) pair."""
    return ingest.listing_conflicts(typed_trends(spark, tables_dir))


def quarantine_trend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw lines with their six texts and the first rule they break."""
    return ingest.quarantine_trend_rows(raw_trends(spark, tables_dir))


def average_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend name: mean rank rounded half-even to 2 decimals, and its row count."""
    return reports.average_rank(typed_trends(spark, tables_dir))


def peak_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row at which a trend held its own best (lowest) rank, ties and repeats kept."""
    return reports.peak_rank(typed_trends(spark, tables_dir))


def hours_trending(spark: SparkSession, tables_dir: str, trend: str | None = None) -> DataFrame:
    """For one trend (any case): distinct hours at which each stored spelling trended."""
    trends = typed_trends(spark, tables_dir)
    return reports.hours_trending(trends, default_trend(trends) if trend is None else trend)


def hours_trending_calendar(spark: SparkSession, tables_dir: str, trend: str | None = None) -> DataFrame:
    """Distinct calendar hours (date and hour together) per matching spelling."""
    trends = typed_trends(spark, tables_dir)
    return reports.hours_trending_calendar(trends, default_trend(trends) if trend is None else trend)


def tweet_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend name: total tweet volume as a 64-bit sum, largest first."""
    return reports.tweet_volume(typed_trends(spark, tables_dir))


def tweet_volume_for_trend(spark: SparkSession, tables_dir: str, trend: str | None = None) -> DataFrame:
    """:func:`tweet_volume` restricted to the spellings of one trend (any case)."""
    trends = typed_trends(spark, tables_dir)
    return reports.tweet_volume_for_trend(trends, default_trend(trends) if trend is None else trend)


def top_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rank-1 row, by place, date and hour; repeats and null names kept."""
    return reports.top_trends(typed_trends(spark, tables_dir))


def top_trends_for_location(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Rank-1 rows of one place given in any case; its spellings all appear."""
    trends = typed_trends(spark, tables_dir)
    place = default_location(trends) if location is None else location
    return reports.top_trends_for_location(trends, place)


def trend_timeline(spark: SparkSession, tables_dir: str, trend: str | None = None) -> DataFrame:
    """Every row of one trend (any case) in time order: where and at what rank."""
    trends = typed_trends(spark, tables_dir)
    return reports.trend_timeline(trends, default_trend(trends) if trend is None else trend)


def rows_for_trend(spark: SparkSession, tables_dir: str, trend: str | None = None) -> DataFrame:
    """All typed rows of one trend given in any case, every column kept."""
    trends = typed_trends(spark, tables_dir)
    return reports.rows_for_trend(trends, default_trend(trends) if trend is None else trend)


def rows_for_location(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """All typed rows of one place given in any case, every column and rank kept."""
    trends = typed_trends(spark, tables_dir)
    place = default_location(trends) if location is None else location
    return reports.rows_for_location(trends, place)


# Descriptive analytics over the typed trend table.


def trend_location_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend name: distinct places, distinct dates and row count."""
    return analytics.trend_location_spread(typed_trends(spark, tables_dir))


def trend_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend name: first and last calendar hour seen anywhere, and the span in hours."""
    return analytics.trend_first_last_seen(typed_trends(spark, tables_dir))


def trend_longest_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (trend, place): longest run of consecutive listed hours and its first hour."""
    return analytics.trend_longest_streak(typed_trends(spark, tables_dir))


def rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (trend, place, hour): best rank, the rank one hour earlier and the change."""
    return analytics.rank_movement(typed_trends(spark, tables_dir))


def location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place text: listings (date-hours), rows, distinct trends and total volume."""
    return analytics.location_summary(typed_trends(spark, tables_dir))


def number_one_counts_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place text: rank-1 rows, distinct trends at rank 1 and distinct rank-1 hours."""
    return analytics.number_one_counts_per_location(typed_trends(spark, tables_dir))


def daily_top_trends_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the names whose total volume ranks in the top ``top``, ties at the cut kept."""
    return analytics.daily_top_trends_by_volume(typed_trends(spark, tables_dir))


def hourly_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day: rows, recorded rows (volume above 0), total and mean recorded volume."""
    return analytics.hourly_volume_profile(typed_trends(spark, tables_dir))


def trend_rank_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend name: rows at each rank 1..10 pivoted into columns, plus all other rows."""
    return analytics.trend_rank_histogram(typed_trends(spark, tables_dir))


def trend_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names grouped by case fold: number of spellings, rows and the sorted spelling list."""
    return analytics.trend_spellings(typed_trends(spark, tables_dir))


def average_rank_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average-rank report with case-variant spellings merged into one trend."""
    return analytics.average_rank_folded(typed_trends(spark, tables_dir))


def trend_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (folded trend, calendar hour): places listing it, best rank, rows and volume."""
    return analytics.trend_hourly_series(typed_trends(spark, tables_dir))


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours where a (trend, place)'s recorded volume exceeds ``factor`` times its recent mean."""
    return analytics.volume_spikes(typed_trends(spark, tables_dir))


def rank_median_per_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend name: exact median of its non-null ranks and their number."""
    return analytics.rank_median_per_trend(typed_trends(spark, tables_dir))


def trend_spread_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (folded trend, place): first calendar hour, and its dense order among the places."""
    return analytics.trend_spread_order(typed_trends(spark, tables_dir))


def trend_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (date, trend name): places, hours, best rank, rows and total volume that day."""
    return analytics.trend_daily_summary(typed_trends(spark, tables_dir))


# Hourly polls of the trends service.


def trend_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw polls of the trends service."""
    return read_table(spark, tables_dir, "trend_snapshots")


def snapshot_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot_id; redelivered copies are identical, so any copy is kept."""
    return snapshots.snapshot_dedupe(trend_snapshots(spark, tables_dir))


def failed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct failed polls, flagged ``retried`` when the same slot has a valid poll."""
    return snapshots.failed_polls(trend_snapshots(spark, tables_dir))


def latest_snapshot_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot, the valid poll fetched last (ties to the larger id) and the poll count."""
    return snapshots.latest_snapshot_per_hour(trend_snapshots(spark, tables_dir))


def flatten_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept hourly polls as the trend rows the report jobs read."""
    return snapshots.flatten_snapshots(trend_snapshots(spark, tables_dir), read_table(spark, tables_dir, "places"))


def merge_snapshots_into_rankings(
    spark: SparkSession, tables_dir: str, table: str = "merged_rankings"
) -> DataFrame:
    """Publish the distinct typed rows as a catalog table, then merge the latest poll of every place-hour into it."""
    folder = fresh_dir(spark, "rankings")
    publish_table(ingest.dedupe_trend_rows(typed_trends(spark, tables_dir)), table, folder)
    snapshots.publish_merged_rankings(table, flatten_snapshots(spark, tables_dir), folder)
    return spark.table(table)


def snapshot_volume_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank and volume changes of each name between the first and last valid poll of a slot."""
    return snapshots.snapshot_volume_revisions(trend_snapshots(spark, tables_dir))


def poll_latency_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place: polls, failures, late arrivals, worst delay and re-fetched slots."""
    return snapshots.poll_latency_by_place(trend_snapshots(spark, tables_dir))


# Places and countries.


def place_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct non-null place text in trend rows: matches, place id, status and rows."""
    return places.place_name_resolution(typed_trends(spark, tables_dir), read_table(spark, tables_dir, "places"))


def place_hierarchy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place: its chain of enclosing places up to the root, with depth and root id."""
    shared_dir(spark)
    return places.place_hierarchy_paths(read_table(spark, tables_dir, "places"))


def country_trend_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (country, trend name): rows and total volume; unresolved rows share a null country."""
    return places.country_trend_volume(
        typed_trends(spark, tables_dir),
        read_table(spark, tables_dir, "places"),
        read_table(spark, tables_dir, "countries"),
    )


def volume_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and volume at (country, place, date), (country, place), country and overall levels."""
    return places.volume_rollup(
        typed_trends(spark, tables_dir),
        read_table(spark, tables_dir, "places"),
        read_table(spark, tables_dir, "countries"),
    )


# Watchlist runs.


def watchlist_hours_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (watch entry, matching spelling): distinct hours of day it trended."""
    return watchlist.watchlist_hours_trending(typed_trends(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))


def watchlist_tweet_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (watch entry, matching spelling): total tweet volume (64-bit)."""
    return watchlist.watchlist_tweet_volume(typed_trends(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))


def watchlist_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every watched trend, tagged with its watch entry, in time order per entry."""
    return watchlist.watchlist_timeline(typed_trends(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))


def watchlist_location_top_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-1 rows of every watched place, tagged with its watch entry."""
    return watchlist.watchlist_location_top_trends(
        typed_trends(spark, tables_dir), read_table(spark, tables_dir, "watchlist")
    )


# Files in and out.


def trend_rows_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trend rows written as CSV with a header into a fresh shared folder and read back."""
    return roundtrip_trend_rows(spark, typed_trends(spark, tables_dir), fresh_dir(spark, "roundtrip"))


def report_runner(spark: SparkSession, tables_dir: str, report: str = "average_rank") -> DataFrame:
    """Run a named report job from the raw trend table to a fresh folder; read its output back."""
    argv = [report]
    if jobs.REPORTS[report].argument == "trend":
        argv.append(default_trend(typed_trends(spark, tables_dir)))
    elif jobs.REPORTS[report].argument == "location":
        argv.append(default_location(typed_trends(spark, tables_dir)))
    argv += [table_path(tables_dir, "raw_trends"), fresh_dir(spark, f"report-{report}")]
    return jobs.run_report(spark, jobs.parse_args(argv))


# Approximate summaries.


def approx_distinct_trends_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact place text: estimated number of distinct trend names."""
    return approx.approx_distinct_trends_per_location(typed_trends(spark, tables_dir))


def approx_distinct_places_per_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case-folded trend: estimated number of distinct place texts."""
    return approx.approx_distinct_places_per_trend(typed_trends(spark, tables_dir))


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend name: exact count of ranks and approximate median and 90th percentile."""
    return approx.approx_rank_quantiles(typed_trends(spark, tables_dir))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend names holding at least ``share`` of the rows with a name, with their row counts."""
    shared_dir(spark)
    return approx.approx_heavy_hitters(typed_trends(spark, tables_dir))


def approx_top_trends_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: the ``top`` most listed names with their row counts (ties by name)."""
    return approx.approx_top_trends_per_day(typed_trends(spark, tables_dir))


def sampled_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: rows kept by an independent ``fraction`` sample and the scaled volume."""
    return approx.sampled_daily_volume(typed_trends(spark, tables_dir))


# Co-occurrence and similarity graphs (iterative ones checkpoint into the shared folder).


def co_trending_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of trend names sharing at least ``min_shared`` listings (trend_a < trend_b)."""
    shared_dir(spark)
    return graph.co_trending_pairs(typed_trends(spark, tables_dir))


def co_trending_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the co-trending graph with edges sharing >= ``min_shared`` listings."""
    shared_dir(spark)
    return graph.co_trending_components(typed_trends(spark, tables_dir))


def location_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place pairs whose trend sets have exact Jaccard similarity >= ``threshold``."""
    shared_dir(spark)
    return graph.location_similarity(typed_trends(spark, tables_dir))


def similar_locations_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate place pairs with high Jaccard similarity, with estimated similarity."""
    shared_dir(spark)
    return graph.similar_locations_estimate(typed_trends(spark, tables_dir))


def trend_spread_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of places over 'adopter place -> trend -> origin places' walks."""
    shared_dir(spark)
    return graph.trend_spread_influence(typed_trends(spark, tables_dir))


def trend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of trends that are listed together, found by modularity."""
    shared_dir(spark)
    return communities.trend_communities(typed_trends(spark, tables_dir))


# Stream jobs.  Each run streams the table as it stands (an available-now
# trigger), keeps its state and progress under a fresh folder of the shared
# scratch area, and returns the resulting table.


def _stream_run_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return f"{base}/store", f"{base}/checkpoint"


def stream_raw_trends_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw trend table into a typed Parquet table, exactly once; return that table."""
    table, checkpoint = _stream_run_dirs(spark, "ingest")
    source = raw_trend_stream(spark, table_stream_path(tables_dir, "raw_trends"), fmt="parquet")
    stream_ingest.start_trend_ingest(source, table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def _streamed_rankings(spark: SparkSession, tables_dir: str) -> str:
    """Stream the polls table into rankings and their summaries; return the store folder."""
    store, checkpoint = _stream_run_dirs(spark, "rankings")
    polls = poll_stream(spark, table_stream_path(tables_dir, "trend_snapshots"))
    rankings.start_rankings_stream(polls, store, checkpoint).awaitTermination()
    return store


def stream_snapshots_to_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rankings rows kept current by the poll stream: the latest poll per place-hour, flattened."""
    store = _streamed_rankings(spark, tables_dir)
    return rankings.read_rankings(spark, store, read_table(spark, tables_dir, "places"))


def stream_hourly_number_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and trend, the places whose current listing it heads, from the poll stream."""
    return rankings.read_number_ones(spark, _streamed_rankings(spark, tables_dir))


def stream_running_trend_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend name, current listings holding it and their volume, from the poll stream."""
    return rankings.read_volumes(spark, _streamed_rankings(spark, tables_dir))


def stream_trend_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trending episodes per place and trend, split by gaps over two hours, from the poll stream."""
    store, checkpoint = _stream_run_dirs(spark, "sessions")
    polls = poll_stream(spark, table_stream_path(tables_dir, "trend_snapshots"))
    sessions.start_session_stream(polls, store, checkpoint).awaitTermination()
    return sessions.read_sessions(spark, store).drop("closed")


def stream_watchlist_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each watched trend is listed now, and at what rank, from the poll stream."""
    store, checkpoint = _stream_run_dirs(spark, "board")
    polls = poll_stream(spark, table_stream_path(tables_dir, "trend_snapshots"))
    board.start_board_stream(polls, read_table(spark, tables_dir, "watchlist"), store, checkpoint).awaitTermination()
    return board.read_board(spark, store)


def stream_first_number_one_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert once per (place, name) when the name first heads a valid poll there."""
    store, checkpoint = _stream_run_dirs(spark, "alerts")
    polls = poll_stream(spark, table_stream_path(tables_dir, "trend_snapshots"))
    stream_polls.start_alert_stream(polls, store, checkpoint).awaitTermination()
    return stream_polls.read_alerts(spark, store)


def stream_late_poll_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: polls, late arrivals and failures, counted from the poll stream."""
    store, checkpoint = _stream_run_dirs(spark, "late")
    polls = poll_stream(spark, table_stream_path(tables_dir, "trend_snapshots"))
    stream_polls.start_late_poll_stream(polls, store, checkpoint).awaitTermination()
    return stream_polls.read_late_poll_counts(spark, store)


# Forecasts and predictions (models checkpoint their training tables).


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hourly total volume of busy trends (case merged) for the last ``horizon_days`` days."""
    shared_dir(spark)
    return models.volume_forecast(models.within_dates(typed_trends(spark, tables_dir), *FOUR_WEEKS))


def number_one_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a below-number-one listing is number one one hour later."""
    shared_dir(spark)
    return models.number_one_prediction(models.within_dates(typed_trends(spark, tables_dir), *FOUR_WEEKS))


def trend_trajectory_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster trends by trajectory shape and name each cluster by its centre."""
    shared_dir(spark)
    return models.trend_trajectory_clusters(typed_trends(spark, tables_dir))


def unrecorded_volume_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored with volume 0 (unrecorded) with an estimated volume and the level used."""
    shared_dir(spark)
    return models.unrecorded_volume_imputation(typed_trends(spark, tables_dir))


def trend_lifetime_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict, when a trend appears in a place, how many further consecutive hours it stays listed."""
    shared_dir(spark)
    return models.trend_lifetime_prediction(models.within_dates(typed_trends(spark, tables_dir), *FOUR_WEEKS))


# Further reports on the same tables.


def peak_rank_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The peak-rank report with spellings that differ only in case merged into one trend."""
    return reports.peak_rank_folded(typed_trends(spark, tables_dir))


def trend_country_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folded trend and country: first calendar hour there and the order countries picked it up."""
    return places.trend_country_spread(
        typed_trends(spark, tables_dir),
        read_table(spark, tables_dir, "places"),
        read_table(spark, tables_dir, "countries"),
    )


def place_daily_number_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resolved place, date and trend name: hours of that day the trend held rank 1."""
    return places.place_daily_number_ones(typed_trends(spark, tables_dir), read_table(spark, tables_dir, "places"))


def trend_adoption_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place, the 20 trends new to it that are likeliest to be listed there next."""
    shared_dir(spark)
    return adoption.adoption_candidates(
        typed_trends(spark, tables_dir), read_table(spark, tables_dir, "places"), *THREE_WEEKS
    )


def trend_travel_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, case merged, how far from its first place it was listed, in all and within a day."""
    return charts.trend_travel_distance(
        typed_trends(spark, tables_dir),
        read_table(spark, tables_dir, "places"),
        read_table(spark, tables_dir, "place_geo"),
    )


def country_signature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trends listed in one country at least three times as often as in all others together."""
    shared_dir(spark)
    return charts.country_signature_trends(typed_trends(spark, tables_dir), read_table(spark, tables_dir, "places"))


def weekly_country_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly top 40 of every country, with each trend's history on the chart."""
    return charts.weekly_country_chart(
        typed_trends(spark, tables_dir),
        read_table(spark, tables_dir, "places"),
        read_table(spark, tables_dir, "countries"),
    )


def ranking_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place, the runs of hours without a ranking in the table or the polls."""
    return charts.ranking_gaps(
        typed_trends(spark, tables_dir),
        read_table(spark, tables_dir, "trend_snapshots"),
        read_table(spark, tables_dir, "places"),
        *GAP_PERIOD,
    )


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw lines, merge the polls, publish rankings and reports; return what was written."""
    return nightly.nightly_refresh(
        raw_trends(spark, tables_dir),
        read_table(spark, tables_dir, "trend_snapshots"),
        read_table(spark, tables_dir, "places"),
        fresh_dir(spark, "nightly"),
    )


def hourly_volume_profile_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, recorded rows and volume per hour of day in the local time of the place."""
    return places.hourly_volume_profile_local(
        typed_trends(spark, tables_dir), read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "place_geo")
    )


def volume_spikes_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a trend's volume over all places jumped above three times its mean of the day before."""
    return surges.volume_spikes_folded(typed_trends(spark, tables_dir))


def local_outbreaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trends that on one day were listed in several places close together and nowhere else."""
    return surges.local_outbreaks(
        typed_trends(spark, tables_dir), read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "place_geo")
    )


def trend_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rank of entry, the share of trends still listed after each number of hours."""
    return surges.trend_survival_curve(typed_trends(spark, tables_dir))


def number_one_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place-hours whose number one, as known at the end of the day, was changed by later polls."""
    return snapshots.number_one_restatements(trend_snapshots(spark, tables_dir))


def rankings_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that merging the polls removes from and adds to the rankings table."""
    base = ingest.dedupe_trend_rows(typed_trends(spark, tables_dir))
    return snapshots.rankings_change_feed(base, flatten_snapshots(spark, tables_dir))


def watchlist_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For watch entries that match nothing, the closest names or places in the table."""
    return watchlist.watchlist_suggestions(typed_trends(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))


def ranking_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table, built and published by date: one clean row per place, hour and trend."""
    table = facts.publish_ranking_facts(
        raw_trends(spark, tables_dir), read_table(spark, tables_dir, "places"), fresh_dir(spark, "facts")
    )
    return table.drop("utc_date")
