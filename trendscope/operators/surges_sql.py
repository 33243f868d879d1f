"""Expected-result SQL (DuckDB dialect) for surges, survival, restatements and facts."""

from __future__ import annotations

from trendscope.operators.analytics_sql import CALENDAR_HOUR
from trendscope.operators.charts_sql import _KEY, _LISTED
from trendscope.operators.reports_sql import TYPED_TRENDS_SQL, fold_sql
from trendscope.operators.sources_sql import _VALID, MERGE_SNAPSHOTS_INTO_RANKINGS_SQL
from trendscope.plans.nightly_sql import _ACCEPTED

_DATE = "strftime(DATE '1970-01-01' + CAST({0} // 24 AS INTEGER), '%Y-%m-%d')"
_ROWS = f"""
WITH t AS ({TYPED_TRENDS_SQL}),
rows_ AS (SELECT * FROM (SELECT {fold_sql('Trend_Name')} AS folded, {_KEY.format('Location')} AS key, {CALENDAR_HOUR} AS h,
                                Rank, Tweet_Volume FROM t WHERE Location IS NOT NULL) WHERE h IS NOT NULL)
"""
_PLACE_KEYS = f"""(SELECT {_KEY.format('name')} AS key, count(*) AS matches, min(place_id) AS place_id, min(country_id) AS country_id
                   FROM places GROUP BY 1)"""

HOURLY_VOLUME_PROFILE_LOCAL_SQL = f"""
WITH t AS ({TYPED_TRENDS_SQL})
SELECT CAST(((CAST(floor((Hour * 60 + utc_offset_minutes) / 60) AS INTEGER) % 24) + 24) % 24 AS INTEGER) AS local_hour,
       count(*) AS rows, count(*) FILTER (WHERE Tweet_Volume > 0) AS recorded_rows, sum(Tweet_Volume) AS total_volume,
       avg(Tweet_Volume) FILTER (WHERE Tweet_Volume > 0) AS mean_recorded_volume
FROM t LEFT JOIN {_PLACE_KEYS} k ON k.key = {_KEY.format('Location')} AND k.matches = 1 LEFT JOIN place_geo USING (place_id)
WHERE Hour BETWEEN 0 AND 23 GROUP BY 1
"""

VOLUME_SPIKES_FOLDED_SQL = f"""{_ROWS},
v AS (SELECT folded, h, count(*) AS places, CAST(sum(v) AS BIGINT) AS volume
      FROM (SELECT folded, h, key, max(Tweet_Volume) AS v FROM rows_
            WHERE Tweet_Volume > 0 AND folded IS NOT NULL GROUP BY ALL) GROUP BY ALL),
b AS (SELECT a.folded, a.h, a.places, a.volume, sum(p.volume) AS past, count(*) AS known
      FROM v a JOIN v p ON p.folded = a.folded AND p.h BETWEEN a.h - 24 AND a.h - 1 GROUP BY ALL)
SELECT folded, {_DATE.format('h')} AS Date, h % 24 AS Hour, places, volume, past / known AS baseline
FROM b WHERE known >= 3 AND volume * known > 3 * past
"""

#: Without centre_place_id, since several places can be the centre.
LOCAL_OUTBREAKS_SQL = f"""{_LISTED},
p AS (SELECT folded, h // 24 AS day, place_id, min(h) AS h, any_value(latitude) AS lat, any_value(longitude) AS lon
      FROM listed JOIN place_geo USING (place_id)
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
far AS (SELECT a.folded, a.day, a.place_id, count(*) AS places, min(b.h) AS h,
               max(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))) AS km
        FROM p a JOIN p b USING (folded, day) GROUP BY ALL)
SELECT folded, {_DATE.format('min(h)')} AS Date, min(places) AS places, min(h) % 24 AS first_hour, min(km) AS radius_km
FROM far GROUP BY folded, day HAVING min(places) >= 3 AND min(km) <= 200
"""

TREND_SURVIVAL_CURVE_SQL = f"""{_ROWS},
listed AS (SELECT key, folded, h, min(Rank) AS r FROM rows_ WHERE folded IS NOT NULL GROUP BY ALL),
runs AS (SELECT key, min(h) AS a, max(h) AS b, arg_min_null(r, h) AS start_rank
         FROM (SELECT *, h - row_number() OVER (PARTITION BY key, folded ORDER BY h) AS g FROM listed) GROUP BY key, folded, g),
seen AS (SELECT start_rank, b - a + 1 AS n, EXISTS (SELECT 1 FROM rows_ x WHERE x.key = r.key AND x.h = r.b + 1) AS done
         FROM runs r WHERE EXISTS (SELECT 1 FROM rows_ x WHERE x.key = r.key AND x.h = r.a - 1)),
steps AS (SELECT start_rank, unnest(range(1, max(n) + 1)) AS hours FROM seen GROUP BY 1),
risk AS (SELECT s.start_rank, hours, count(*) FILTER (WHERE n > hours OR (n = hours AND done)) AS at_risk,
                count(*) FILTER (WHERE n = hours AND done) AS ended
         FROM steps s JOIN seen r ON r.start_rank IS NOT DISTINCT FROM s.start_rank GROUP BY ALL)
SELECT start_rank, hours, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY start_rank ORDER BY hours) AS survival
FROM risk WHERE at_risk > 0
"""

NUMBER_ONE_RESTATEMENTS_SQL = f"""
WITH p AS (SELECT *, CAST(floor(epoch(as_of) / 3600) AS BIGINT) AS h,
                  epoch(fetched_at) < (floor(epoch(as_of) / 86400) + 1) * 86400 AS early
           FROM trend_snapshots WHERE {_VALID}),
last AS (SELECT *, row_number() OVER (PARTITION BY place_id, h ORDER BY fetched_at DESC, snapshot_id DESC) AS k FROM p),
known AS (SELECT *, row_number() OVER (PARTITION BY place_id, h ORDER BY fetched_at DESC, snapshot_id DESC) AS k FROM p WHERE early)
SELECT l.place_id, to_timestamp(l.h * 3600) AS hour_start, e.trends[1].name AS reported_name, l.trends[1].name AS final_name,
       CASE WHEN e.h IS NULL THEN 'late' ELSE 'revised' END AS reason, l.fetched_at AS corrected_at
FROM last l LEFT JOIN known e ON e.place_id = l.place_id AND e.h = l.h AND e.k = 1
WHERE l.k = 1 AND e.trends[1].name IS DISTINCT FROM l.trends[1].name
"""

RANKINGS_CHANGE_FEED_SQL = f"""
WITH before AS (SELECT DISTINCT * FROM ({TYPED_TRENDS_SQL})), after AS ({MERGE_SNAPSHOTS_INTO_RANKINGS_SQL}),
removed AS (SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)),
added AS (SELECT *, 'added' AS change FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before))
SELECT *, count(*) AS copies FROM (SELECT * FROM removed UNION ALL SELECT * FROM added) GROUP BY ALL
"""

RANKING_FACTS_SQL = f"""
WITH t AS (SELECT *, {CALENDAR_HOUR} AS h, {fold_sql('Trend_Name')} AS folded FROM ({TYPED_TRENDS_SQL} WHERE {_ACCEPTED})),
l AS (SELECT t.*, k.place_id, k.country_id FROM t JOIN {_PLACE_KEYS} k ON k.key = {_KEY.format('Location')} AND matches = 1),
names AS (SELECT folded, Trend_Name AS name FROM
            (SELECT folded, Trend_Name, row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, Trend_Name) AS k FROM l GROUP BY folded, Trend_Name)
          WHERE k = 1)
SELECT place_id, country_id, to_timestamp(h * 3600) AS hour_start, folded, name, min(Rank) AS rank,
       max(Tweet_Volume) FILTER (WHERE Tweet_Volume > 0) AS volume, count(*) AS lines
FROM l JOIN names USING (folded) GROUP BY ALL
"""
