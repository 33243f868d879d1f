"""Expected-result SQL (DuckDB dialect) for the country charts, travel distances and gaps."""

from __future__ import annotations

from trendscope.operators.analytics_sql import CALENDAR_HOUR
from trendscope.operators.reports_sql import TYPED_TRENDS_SQL, fold_sql

_KEY = fold_sql("trim({0}, ' ')")
_LISTED = f"""
WITH t AS ({TYPED_TRENDS_SQL}),
named AS (SELECT {fold_sql('Trend_Name')} AS folded, {_KEY.format('Location')} AS key, {CALENDAR_HOUR} AS h
          FROM t WHERE Trend_Name IS NOT NULL),
keys AS (SELECT {_KEY.format('name')} AS key, min(place_id) AS place_id FROM places GROUP BY 1 HAVING count(*) = 1),
listed AS (SELECT DISTINCT k.place_id, folded, h, country_id
           FROM named JOIN keys k USING (key) JOIN places p ON p.place_id = k.place_id WHERE h IS NOT NULL)
"""

COUNTRY_SIGNATURE_TRENDS_SQL = f"""{_LISTED},
own AS (SELECT country_id, folded, count(*) AS n FROM listed WHERE country_id IS NOT NULL GROUP BY ALL),
hours AS (SELECT country_id, count(DISTINCT (place_id, h)) AS hours FROM listed WHERE country_id IS NOT NULL GROUP BY 1),
both_sides AS (SELECT o.country_id, folded, n, hours,
                      (SELECT sum(n) FROM own x WHERE x.folded = o.folded) - n AS n_other,
                      (SELECT sum(hours) FROM hours) - hours AS hours_other
               FROM own o JOIN hours USING (country_id))
SELECT country_id, folded, n AS listings, n / hours AS share, n_other / hours_other AS share_elsewhere
FROM both_sides WHERE n >= 20 AND hours_other > 0 AND n * hours_other >= 3 * n_other * hours
"""

WEEKLY_COUNTRY_CHART_SQL = f"""{_LISTED},
weeks AS (SELECT country_id, CAST(date_trunc('week', DATE '1970-01-01' + CAST(h // 24 AS INTEGER)) AS DATE) AS week_start,
                 folded, count(*) AS listed_hours
          FROM listed WHERE country_id IS NOT NULL GROUP BY ALL),
chart AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY country_id, week_start ORDER BY listed_hours DESC) AS position
                         FROM weeks) WHERE position <= 40)
SELECT country_id, (SELECT country_code FROM countries x WHERE x.country_id = c.country_id) AS country_code,
       week_start, folded, position, listed_hours,
       (SELECT position FROM chart b WHERE b.country_id = c.country_id AND b.folded = c.folded
                                       AND b.week_start = c.week_start - 7) AS last_position,
       (SELECT min(position) FROM chart b WHERE b.country_id = c.country_id AND b.folded = c.folded
                                            AND b.week_start <= c.week_start) AS peak_position,
       (SELECT count(*) FROM chart b WHERE b.country_id = c.country_id AND b.folded = c.folded
                                       AND b.week_start <= c.week_start) AS weeks_on_chart
FROM chart c
"""

TREND_TRAVEL_DISTANCE_SQL = f"""{_LISTED},
first AS (SELECT folded, l.place_id, min(h) AS h, any_value(latitude) AS lat, any_value(longitude) AS lon
          FROM listed l JOIN place_geo g USING (place_id)
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2),
origin AS (SELECT folded, place_id AS o, h AS oh, lat AS olat, lon AS olon
           FROM (SELECT *, row_number() OVER (PARTITION BY folded ORDER BY h, place_id) AS k FROM first) WHERE k = 1),
far AS (SELECT folded, o, h - oh AS later,
               2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - olat) / 2), 2)
                 + cos(radians(lat)) * cos(radians(olat)) * pow(sin(radians(lon - olon) / 2), 2)))) AS km
        FROM first JOIN origin USING (folded))
SELECT folded, any_value(o) AS origin_place_id, count(*) AS places, max(km) AS farthest_km,
       max(km) FILTER (WHERE later <= 24) AS first_day_km
FROM far GROUP BY folded
"""

#: The gaps from 2025-03-01 up to 2025-03-29.
RANKING_GAPS_SQL = f"""
WITH t AS ({TYPED_TRENDS_SQL}),
period AS (SELECT unnest(range(CAST(epoch(TIMESTAMP '2025-03-01') / 3600 AS BIGINT),
                               CAST(epoch(TIMESTAMP '2025-03-29') / 3600 AS BIGINT))) AS h),
polls AS (SELECT DISTINCT snapshot_id, place_id, CAST(floor(epoch(as_of) / 3600) AS BIGINT) AS h,
                 http_status = 200 AND trends IS NOT NULL AS valid FROM trend_snapshots),
covered AS (SELECT place_id, h FROM (SELECT DISTINCT {_KEY.format('Location')} AS key, {CALENDAR_HOUR} AS h FROM t)
            JOIN (SELECT place_id, {_KEY.format('name')} AS key FROM places) USING (key)
            UNION SELECT place_id, h FROM polls WHERE valid),
missing AS (SELECT place_id, h, h - row_number() OVER (PARTITION BY place_id ORDER BY h) AS run
            FROM (SELECT place_id, h FROM places, period EXCEPT SELECT place_id, h FROM covered)),
failed AS (SELECT place_id, h, count(*) AS n FROM polls GROUP BY ALL)
SELECT m.place_id, to_timestamp(min(m.h) * 3600) AS gap_start, count(*) AS hours, coalesce(sum(f.n), 0) AS failed_polls
FROM missing m LEFT JOIN failed f ON f.place_id = m.place_id AND f.h = m.h GROUP BY m.place_id, run
"""
