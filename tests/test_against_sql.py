"""Each warehouse query against its expected-result SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from trend_helpers import data_dir, duckdb_rows, spark_rows
from trendscope.operators import analytics_sql, charts_sql, graph_sql, reports_sql, sources_sql, surges_sql
from trendscope.plans import nightly_sql, warehouse
from trendscope.streaming import streams_sql

TABLES = ("raw_trends", "trend_snapshots", "places", "place_geo", "countries", "watchlist")

CASES = [
    ("hourly_volume_profile_local", surges_sql.HOURLY_VOLUME_PROFILE_LOCAL_SQL),
    ("volume_spikes_folded", surges_sql.VOLUME_SPIKES_FOLDED_SQL),
    ("trend_survival_curve", surges_sql.TREND_SURVIVAL_CURVE_SQL),
    ("number_one_restatements", surges_sql.NUMBER_ONE_RESTATEMENTS_SQL),
    ("rankings_change_feed", surges_sql.RANKINGS_CHANGE_FEED_SQL),
    ("ranking_facts", surges_sql.RANKING_FACTS_SQL),
    ("stream_watchlist_board", streams_sql.STREAM_WATCHLIST_BOARD_SQL),
    ("trend_travel_distance", charts_sql.TREND_TRAVEL_DISTANCE_SQL),
    ("country_signature_trends", charts_sql.COUNTRY_SIGNATURE_TRENDS_SQL),
    ("weekly_country_chart", charts_sql.WEEKLY_COUNTRY_CHART_SQL),
    ("ranking_gaps", charts_sql.RANKING_GAPS_SQL),
    ("nightly_refresh", nightly_sql.NIGHTLY_REFRESH_SQL),
    ("peak_rank_folded", reports_sql.PEAK_RANK_FOLDED_SQL),
    ("trend_country_spread", sources_sql.TREND_COUNTRY_SPREAD_SQL),
    ("place_daily_number_ones", sources_sql.PLACE_DAILY_NUMBER_ONES_SQL),
    ("stream_raw_trends_ingest", streams_sql.STREAM_RAW_TRENDS_INGEST_SQL),
    ("stream_snapshots_to_rankings", streams_sql.STREAM_SNAPSHOTS_TO_RANKINGS_SQL),
    ("stream_hourly_number_ones", streams_sql.STREAM_HOURLY_NUMBER_ONES_SQL),
    ("stream_first_number_one_alerts", streams_sql.STREAM_FIRST_NUMBER_ONE_ALERTS_SQL),
    ("stream_running_trend_volume", streams_sql.STREAM_RUNNING_TREND_VOLUME_SQL),
    ("stream_trend_sessions", streams_sql.STREAM_TREND_SESSIONS_SQL),
    ("stream_late_poll_counts", streams_sql.STREAM_LATE_POLL_COUNTS_SQL),
    ("co_trending_pairs", graph_sql.CO_TRENDING_PAIRS_SQL),
    ("location_similarity", graph_sql.LOCATION_SIMILARITY_SQL),
    ("normalize_trends", reports_sql.NORMALIZE_TRENDS_SQL),
    ("invalid_rows", reports_sql.INVALID_ROWS_SQL),
    ("average_rank", reports_sql.AVERAGE_RANK_SQL),
    ("peak_rank", reports_sql.PEAK_RANK_SQL),
    ("hours_trending", reports_sql.HOURS_TRENDING_SQL),
    ("hours_trending_calendar", reports_sql.HOURS_TRENDING_CALENDAR_SQL),
    ("tweet_volume", reports_sql.TWEET_VOLUME_SQL),
    ("tweet_volume_for_trend", reports_sql.TWEET_VOLUME_FOR_TREND_SQL),
    ("top_trends", reports_sql.TOP_TRENDS_SQL),
    ("top_trends_for_location", reports_sql.TOP_TRENDS_FOR_LOCATION_SQL),
    ("trend_timeline", reports_sql.TREND_TIMELINE_SQL),
    ("rows_for_trend", reports_sql.ROWS_FOR_TREND_SQL),
    ("rows_for_location", reports_sql.ROWS_FOR_LOCATION_SQL),
    ("dedupe_trend_rows", reports_sql.DEDUPE_TREND_ROWS_SQL),
    ("listing_conflicts", reports_sql.LISTING_CONFLICTS_SQL),
    ("trend_location_spread", analytics_sql.TREND_LOCATION_SPREAD_SQL),
    ("trend_first_last_seen", analytics_sql.TREND_FIRST_LAST_SEEN_SQL),
    ("trend_longest_streak", analytics_sql.TREND_LONGEST_STREAK_SQL),
    ("rank_movement", analytics_sql.RANK_MOVEMENT_SQL),
    ("location_summary", analytics_sql.LOCATION_SUMMARY_SQL),
    ("number_one_counts_per_location", analytics_sql.NUMBER_ONE_COUNTS_PER_LOCATION_SQL),
    ("daily_top_trends_by_volume", analytics_sql.DAILY_TOP_TRENDS_BY_VOLUME_SQL),
    ("hourly_volume_profile", analytics_sql.HOURLY_VOLUME_PROFILE_SQL),
    ("trend_rank_histogram", analytics_sql.TREND_RANK_HISTOGRAM_SQL),
    ("trend_spellings", analytics_sql.TREND_SPELLINGS_SQL),
    ("average_rank_folded", analytics_sql.AVERAGE_RANK_FOLDED_SQL),
    ("trend_hourly_series", analytics_sql.TREND_HOURLY_SERIES_SQL),
    ("volume_spikes", analytics_sql.VOLUME_SPIKES_SQL),
    ("rank_median_per_trend", analytics_sql.RANK_MEDIAN_PER_TREND_SQL),
    ("trend_spread_order", analytics_sql.TREND_SPREAD_ORDER_SQL),
    ("trend_daily_summary", analytics_sql.TREND_DAILY_SUMMARY_SQL),
    ("snapshot_dedupe", sources_sql.SNAPSHOT_DEDUPE_SQL),
    ("failed_polls", sources_sql.FAILED_POLLS_SQL),
    ("latest_snapshot_per_hour", sources_sql.LATEST_SNAPSHOT_PER_HOUR_SQL),
    ("flatten_snapshots", sources_sql.FLATTEN_SNAPSHOTS_SQL),
    ("merge_snapshots_into_rankings", sources_sql.MERGE_SNAPSHOTS_INTO_RANKINGS_SQL),
    ("snapshot_volume_revisions", sources_sql.SNAPSHOT_VOLUME_REVISIONS_SQL),
    ("poll_latency_by_place", sources_sql.POLL_LATENCY_BY_PLACE_SQL),
    ("place_name_resolution", sources_sql.PLACE_NAME_RESOLUTION_SQL),
    ("place_hierarchy_paths", sources_sql.PLACE_HIERARCHY_PATHS_SQL),
    ("country_trend_volume", sources_sql.COUNTRY_TREND_VOLUME_SQL),
    ("volume_rollup", sources_sql.VOLUME_ROLLUP_SQL),
    ("watchlist_hours_trending", sources_sql.WATCHLIST_HOURS_TRENDING_SQL),
    ("watchlist_tweet_volume", sources_sql.WATCHLIST_TWEET_VOLUME_SQL),
    ("watchlist_timeline", sources_sql.WATCHLIST_TIMELINE_SQL),
    ("watchlist_location_top_trends", sources_sql.WATCHLIST_LOCATION_TOP_TRENDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    got = spark_rows(getattr(warehouse, name)(spark, folder))
    want = duckdb_rows(sql, folder, TABLES)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_local_outbreaks_match_sql(spark, scale):
    """Several places can be the centre, so the SQL leaves it out."""
    got = spark_rows(warehouse.local_outbreaks(spark, data_dir(scale)).drop("centre_place_id"))
    assert got == duckdb_rows(surges_sql.LOCAL_OUTBREAKS_SQL, data_dir(scale), TABLES)
