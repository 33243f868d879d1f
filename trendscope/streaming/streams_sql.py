"""Expected-result SQL (DuckDB dialect) for the final results of the stream jobs.

A stream job's final table, after the whole input has streamed through, must
equal these batch statements over the same polls, whatever the batch
boundaries.
"""

from __future__ import annotations

from trendscope.operators.reports_sql import NORMALIZE_TRENDS_SQL, fold_sql
from trendscope.operators.sources_sql import _DEDUP, _LATEST, _VALID, FLATTEN_SNAPSHOTS_SQL, LATEST_SNAPSHOT_PER_HOUR_SQL

STREAM_RAW_TRENDS_INGEST_SQL = NORMALIZE_TRENDS_SQL

STREAM_SNAPSHOTS_TO_RANKINGS_SQL = FLATTEN_SNAPSHOTS_SQL

STREAM_HOURLY_NUMBER_ONES_SQL = f"""
SELECT hour_start, trends[1].name AS Trend_Name, count(DISTINCT place_id) AS places
FROM {_LATEST} WHERE len(trends) > 0 AND trends[1].name IS NOT NULL
GROUP BY 1, 2
"""

_FIRSTS = f"""(SELECT place_id, hour_start, e.entry.name AS name, min(e.pos) AS pos,
                      arg_min(e.entry.tweet_volume, e.pos) AS volume
               FROM {_LATEST} l, LATERAL (SELECT unnest(l.trends) AS entry,
                                                 generate_subscripts(l.trends, 1) AS pos) e
               WHERE e.entry.name IS NOT NULL GROUP BY ALL)"""

STREAM_RUNNING_TREND_VOLUME_SQL = f"""
SELECT name, count(*) AS listed_slots, CAST(sum(volume) AS BIGINT) AS total_volume
FROM {_FIRSTS} GROUP BY name
"""

STREAM_TREND_SESSIONS_SQL = f"""
WITH f AS (SELECT place_id, name, CAST(epoch(hour_start) / 3600 AS BIGINT) AS h, pos FROM {_FIRSTS}),
g AS (SELECT *, CASE WHEN h - lag(h) OVER (PARTITION BY place_id, name ORDER BY h) <= 2 THEN 0 ELSE 1 END AS new
      FROM f),
s AS (SELECT *, sum(new) OVER (PARTITION BY place_id, name ORDER BY h ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT place_id, name, to_timestamp(min(h) * 3600) AS session_start, to_timestamp((max(h) + 1) * 3600) AS session_end,
       count(*) AS hours, CAST(min(pos) AS INTEGER) AS best_rank
FROM s GROUP BY place_id, name, session
"""

STREAM_FIRST_NUMBER_ONE_ALERTS_SQL = f"""
SELECT place_id, trends[1].name AS name,
       arg_min(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
       arg_min(as_of, (fetched_at, snapshot_id)) AS as_of,
       min(fetched_at) AS fetched_at
FROM {_DEDUP} WHERE {_VALID} AND len(trends) > 0 AND trends[1].name IS NOT NULL
GROUP BY 1, 2
"""

STREAM_LATE_POLL_COUNTS_SQL = f"""
SELECT to_timestamp(CAST(floor(epoch(as_of) / 3600) AS BIGINT) * 3600) AS hour_start, count(*) AS polls,
       count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(as_of) > 3600000000) AS late,
       count(*) FILTER (WHERE NOT {_VALID}) AS failed
FROM {_DEDUP} GROUP BY 1
"""

STREAM_WATCHLIST_BOARD_SQL = f"""
WITH now AS (SELECT place_id, hour_start, trends FROM
               (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY hour_start DESC) AS k FROM ({LATEST_SNAPSHOT_PER_HOUR_SQL}))
             WHERE k = 1),
entries AS (SELECT place_id, hour_start, unnest(trends) AS e, unnest(range(1, len(trends) + 1)) AS rank FROM now),
hits AS (SELECT watch_id, term, place_id, hour_start, e.name AS name, rank, e.tweet_volume AS tweet_volume,
                row_number() OVER (PARTITION BY watch_id, place_id ORDER BY rank) AS k
         FROM entries JOIN watchlist ON kind = 'trend' AND {fold_sql('term')} = {fold_sql('e.name')})
SELECT watch_id, term, place_id, hour_start, name, rank, tweet_volume FROM hits WHERE k = 1
"""
