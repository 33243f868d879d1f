"""Expected-result SQL (DuckDB dialect) for the poll, place and watchlist queries.

Statements read the tables ``raw_trends``, ``trend_snapshots``, ``places``,
``countries`` and ``watchlist`` under those names.  Hours are whole UTC hours
computed from epoch seconds, like :mod:`trendscope.operators.snapshots`.
"""

from __future__ import annotations

from trendscope.operators.reports_sql import TYPED_TRENDS_SQL, fold_sql

_DEDUP = "(SELECT DISTINCT ON (snapshot_id) * FROM trend_snapshots)"
_HOUR = "CAST(floor(epoch(as_of) / 3600) AS BIGINT)"
_VALID = "(http_status = 200 AND trends IS NOT NULL)"
_LATEST = f"""(SELECT place_id, hour_start, k.snapshot_id AS snapshot_id, k.as_of AS as_of,
                      k.fetched_at AS fetched_at, polls, k.trends AS trends
               FROM (SELECT place_id, to_timestamp({_HOUR} * 3600) AS hour_start,
                            arg_max({{'snapshot_id': snapshot_id, 'as_of': as_of,
                                      'fetched_at': fetched_at, 'trends': trends}},
                                    (fetched_at, snapshot_id)) AS k,
                            count(*) AS polls
                     FROM {_DEDUP} WHERE {_VALID} GROUP BY place_id, {_HOUR}))"""

SNAPSHOT_DEDUPE_SQL = f"SELECT * FROM {_DEDUP}"

FAILED_POLLS_SQL = f"""
SELECT d.snapshot_id, d.place_id, d.as_of, d.fetched_at, d.http_status,
       EXISTS (SELECT 1 FROM trend_snapshots s
               WHERE s.place_id = d.place_id AND s.http_status = 200 AND s.trends IS NOT NULL
                 AND CAST(floor(epoch(s.as_of) / 3600) AS BIGINT) = CAST(floor(epoch(d.as_of) / 3600) AS BIGINT)
       ) AS retried
FROM {_DEDUP} d WHERE NOT {_VALID.replace('http_status', 'd.http_status').replace('trends', 'd.trends')}
"""

LATEST_SNAPSHOT_PER_HOUR_SQL = f"SELECT * FROM {_LATEST}"

_FLATTEN = f"""(SELECT e.entry.name AS Trend_Name, p.name AS Location,
                      strftime(l.hour_start AT TIME ZONE 'UTC', '%Y-%m-%d') AS Date,
                      CAST(hour(l.hour_start AT TIME ZONE 'UTC') AS INTEGER) AS Hour,
                      CAST(e.pos AS INTEGER) AS Rank,
                      TRY_CAST(coalesce(e.entry.tweet_volume, 0) AS INTEGER) AS Tweet_Volume
               FROM {_LATEST} l
               CROSS JOIN LATERAL (SELECT unnest(l.trends) AS entry,
                                          generate_subscripts(l.trends, 1) AS pos) e
               LEFT JOIN places p ON p.place_id = l.place_id)"""

FLATTEN_SNAPSHOTS_SQL = f"SELECT * FROM {_FLATTEN}"

MERGE_SNAPSHOTS_INTO_RANKINGS_SQL = f"""
WITH base AS (SELECT DISTINCT * FROM ({TYPED_TRENDS_SQL})), upd AS (SELECT * FROM {_FLATTEN})
SELECT * FROM base b
WHERE NOT EXISTS (SELECT 1 FROM upd u
                  WHERE u.Location = b.Location AND u.Date = b.Date AND u.Hour = b.Hour)
UNION ALL SELECT * FROM upd
"""

SNAPSHOT_VOLUME_REVISIONS_SQL = f"""
WITH v AS (SELECT *, {_HOUR} AS h FROM {_DEDUP} WHERE {_VALID}),
s AS (SELECT place_id, h, arg_min(trends, (fetched_at, snapshot_id)) AS ft,
             arg_max(trends, (fetched_at, snapshot_id)) AS lt
      FROM v GROUP BY place_id, h HAVING count(*) >= 2),
f AS (SELECT place_id, h, e.entry.name AS name, min(e.pos) AS pos FROM s,
      LATERAL (SELECT unnest(ft) AS entry, generate_subscripts(ft, 1) AS pos) e
      WHERE e.entry.name IS NOT NULL GROUP BY ALL),
l AS (SELECT place_id, h, e.entry.name AS name, min(e.pos) AS pos FROM s,
      LATERAL (SELECT unnest(lt) AS entry, generate_subscripts(lt, 1) AS pos) e
      WHERE e.entry.name IS NOT NULL GROUP BY ALL)
SELECT f.place_id, to_timestamp(f.h * 3600) AS hour_start, f.name,
       CAST(f.pos AS INTEGER) AS first_rank, CAST(l.pos AS INTEGER) AS last_rank,
       s.ft[f.pos].tweet_volume AS first_volume, s.lt[l.pos].tweet_volume AS last_volume,
       s.lt[l.pos].tweet_volume - s.ft[f.pos].tweet_volume AS volume_change
FROM f JOIN l USING (place_id, h, name) JOIN s USING (place_id, h)
"""

POLL_LATENCY_BY_PLACE_SQL = f"""
WITH d AS (SELECT *, epoch_us(fetched_at) - epoch_us(as_of) AS delay FROM {_DEDUP}),
r AS (SELECT place_id, count(*) FILTER (WHERE n > 1) AS refetched_slots
      FROM (SELECT place_id, {_HOUR} AS h, count(*) AS n FROM d WHERE {_VALID} GROUP BY ALL) GROUP BY place_id)
SELECT d.place_id, count(*) AS polls, count(*) FILTER (WHERE NOT {_VALID}) AS failed,
       count(*) FILTER (WHERE delay > 3600000000) AS late,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds,
       coalesce(max(r.refetched_slots), 0) AS refetched_slots
FROM d LEFT JOIN r USING (place_id) GROUP BY d.place_id
"""

_PLACE_KEYS = f"""(SELECT {fold_sql("trim(name, ' ')")} AS key, count(*) AS matches, min(place_id) AS only_id
                  FROM places GROUP BY 1)"""
_RESOLVED = f"""(SELECT c.Location, coalesce(k.matches, 0) AS matches,
                        CASE WHEN k.matches = 1 THEN k.only_id END AS place_id,
                        CASE WHEN k.matches = 1 THEN 'unique' WHEN k.matches IS NULL THEN 'unknown'
                             ELSE 'ambiguous' END AS status, c.rows
                 FROM (SELECT Location, count(*) AS rows FROM raw_trends WHERE Location IS NOT NULL
                       GROUP BY Location) c
                 LEFT JOIN {_PLACE_KEYS} k ON k.key = {fold_sql("trim(c.Location, ' ')")})"""

PLACE_NAME_RESOLUTION_SQL = f"SELECT * FROM {_RESOLVED}"

_LOC_COUNTRY = f"""(SELECT r.Location, p.country_id, c.country_code FROM {_RESOLVED} r
                    JOIN places p ON p.place_id = r.place_id
                    LEFT JOIN countries c ON c.country_id = p.country_id
                    WHERE r.status = 'unique')"""

COUNTRY_TREND_VOLUME_SQL = f"""
WITH t AS ({TYPED_TRENDS_SQL})
SELECT lc.country_id, CASE WHEN lc.country_id IS NOT NULL THEN lc.country_code END AS country_code,
       t.Trend_Name, count(*) AS rows, CAST(sum(t.Tweet_Volume) AS BIGINT) AS total_volume
FROM t LEFT JOIN {_LOC_COUNTRY} lc ON lc.Location = t.Location
GROUP BY 1, 2, 3
"""

VOLUME_ROLLUP_SQL = f"""
WITH t AS (SELECT t.*, CASE WHEN lc.country_id IS NOT NULL THEN lc.country_code END AS cc
           FROM ({TYPED_TRENDS_SQL}) t LEFT JOIN {_LOC_COUNTRY} lc ON lc.Location = t.Location)
SELECT CASE grouping(cc, Location, Date) WHEN 0 THEN 'country_location_date'
            WHEN 1 THEN 'country_location' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       cc AS country_code, Location, Date, count(*) AS rows,
       CAST(sum(Tweet_Volume) AS BIGINT) AS total_volume
FROM t GROUP BY ROLLUP (cc, Location, Date)
"""

PLACE_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE walk(place_id, cur, path) AS (
  SELECT place_id, place_id, [place_id] FROM places
  UNION ALL
  SELECT w.place_id, p.parent_id, list_append(w.path, p.parent_id)
  FROM walk w JOIN places p ON p.place_id = w.cur
  JOIN places q ON q.place_id = p.parent_id
  WHERE NOT list_contains(w.path, p.parent_id)
)
SELECT place_id, arg_max(cur, len(path)) AS root_id, CAST(max(len(path)) - 1 AS INTEGER) AS depth,
       arg_max(path, len(path)) AS path
FROM walk GROUP BY place_id
"""

_WATCH_TRENDS = f"(SELECT watch_id, term, {fold_sql('term')} AS key FROM watchlist WHERE kind = 'trend')"
_WATCH_PLACES = f"(SELECT watch_id, term, {fold_sql('term')} AS key FROM watchlist WHERE kind = 'location')"

WATCHLIST_HOURS_TRENDING_SQL = f"""
WITH t AS ({TYPED_TRENDS_SQL})
SELECT w.watch_id, w.term, t.Trend_Name, count(DISTINCT t.Hour) AS Hours_trending
FROM t JOIN {_WATCH_TRENDS} w ON {fold_sql('t.Trend_Name')} = w.key GROUP BY 1, 2, 3
"""

WATCHLIST_TWEET_VOLUME_SQL = f"""
WITH t AS ({TYPED_TRENDS_SQL})
SELECT w.watch_id, w.term, t.Trend_Name, CAST(sum(t.Tweet_Volume) AS BIGINT) AS Total_number_of_tweets
FROM t JOIN {_WATCH_TRENDS} w ON {fold_sql('t.Trend_Name')} = w.key GROUP BY 1, 2, 3
"""

WATCHLIST_TIMELINE_SQL = f"""
WITH t AS ({TYPED_TRENDS_SQL})
SELECT w.watch_id, t.Trend_Name, t.Location, t.Date, t.Hour, t.Rank
FROM t JOIN {_WATCH_TRENDS} w ON {fold_sql('t.Trend_Name')} = w.key
"""

WATCHLIST_LOCATION_TOP_TRENDS_SQL = f"""
WITH t AS ({TYPED_TRENDS_SQL})
SELECT w.watch_id, t.Trend_Name, t.Location, t.Date, t.Hour, t.Rank
FROM t JOIN {_WATCH_PLACES} w ON {fold_sql('t.Location')} = w.key WHERE t.Rank = 1
"""

_TYPED = f"({TYPED_TRENDS_SQL})"
_UNIQUE_KEYS = f"""(SELECT {fold_sql("trim(name, ' ')")} AS key, min(place_id) AS place_id, min(country_id) AS country_id
                   FROM places GROUP BY 1 HAVING count(*) = 1)"""
_VALID_HIDX = (
    "CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND strftime(TRY_STRPTIME(Date, '%Y-%m-%d'), '%Y-%m-%d') = Date AND Hour BETWEEN 0 AND 23 THEN "
    "CAST(date_diff('day', DATE '1970-01-01', CAST(TRY_STRPTIME(Date, '%Y-%m-%d') AS DATE)) AS BIGINT) * 24 + Hour END"
)

TREND_COUNTRY_SPREAD_SQL = f"""
WITH s AS (SELECT {fold_sql('Trend_Name')} AS folded, Location, {_VALID_HIDX} AS h FROM {_TYPED} t
           WHERE Trend_Name IS NOT NULL AND Location IS NOT NULL),
f AS (SELECT s.folded, k.country_id, c.country_code, min(s.h) AS first_h
      FROM s JOIN {_UNIQUE_KEYS} k ON k.key = {fold_sql("trim(s.Location, ' ')")}
      LEFT JOIN countries c ON c.country_id = k.country_id
      WHERE s.h IS NOT NULL AND k.country_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT folded, country_id, country_code,
       strftime(DATE '1970-01-01' + CAST(floor(first_h / 24) AS INTEGER), '%Y-%m-%d') AS first_date,
       CAST(first_h % 24 AS INTEGER) AS first_hour,
       first_h - min(first_h) OVER (PARTITION BY folded) AS hours_after_start,
       CAST(dense_rank() OVER (PARTITION BY folded ORDER BY first_h) AS INTEGER) AS country_order
FROM f
"""

PLACE_DAILY_NUMBER_ONES_SQL = f"""
SELECT k.place_id, t.Date, t.Trend_Name, count(DISTINCT t.Hour) AS hours_at_number_one, count(*) AS rows
FROM {_TYPED} t JOIN {_UNIQUE_KEYS} k ON k.key = {fold_sql("trim(t.Location, ' ')")}
WHERE t.Rank = 1 AND t.Location IS NOT NULL AND t.Date IS NOT NULL AND t.Hour IS NOT NULL
GROUP BY 1, 2, 3
"""
