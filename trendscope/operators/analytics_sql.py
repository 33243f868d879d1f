"""Expected-result SQL (DuckDB dialect) for the descriptive analytics, used to test them.

Statements read ``raw_trends`` and convert it as the reports do (see
:mod:`trendscope.operators.reports_sql`).  ``hidx`` is the calendar-hour index:
hours since 1970-01-01 for a real yyyy-MM-dd date and an hour 0 to 23.
"""

from __future__ import annotations

from trendscope.operators.reports_sql import TYPED_TRENDS_SQL, fold_sql

_VALID_DATE = (
    "(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND strftime(TRY_STRPTIME(Date, '%Y-%m-%d'), '%Y-%m-%d') = Date)"
)
CALENDAR_HOUR = (
    f"CASE WHEN {_VALID_DATE} AND Hour BETWEEN 0 AND 23 THEN "
    "CAST(date_diff('day', DATE '1970-01-01', CAST(TRY_STRPTIME(Date, '%Y-%m-%d') AS DATE)) AS BIGINT) * 24 + Hour END"
)
_WITH = f"""WITH trends AS ({TYPED_TRENDS_SQL}),
cal AS (SELECT *, {CALENDAR_HOUR} AS hidx, {fold_sql('Trend_Name')} AS folded FROM trends)"""


def _date(expr: str) -> str:
    return f"strftime(DATE '1970-01-01' + CAST(floor(({expr}) / 24) AS INTEGER), '%Y-%m-%d')"


def _hour(expr: str) -> str:
    return f"CAST(({expr}) % 24 AS INTEGER)"


TREND_LOCATION_SPREAD_SQL = f"""{_WITH}
SELECT Trend_Name, count(DISTINCT Location) AS places, count(DISTINCT Date) AS dates,
       count(*) AS rows
FROM trends WHERE Trend_Name IS NOT NULL GROUP BY Trend_Name
"""

TREND_FIRST_LAST_SEEN_SQL = f"""{_WITH}
SELECT Trend_Name, {_date('min(hidx)')} AS first_date, {_hour('min(hidx)')} AS first_hour,
       {_date('max(hidx)')} AS last_date, {_hour('max(hidx)')} AS last_hour,
       max(hidx) - min(hidx) AS span_hours
FROM cal WHERE Trend_Name IS NOT NULL AND hidx IS NOT NULL GROUP BY Trend_Name
"""

TREND_LONGEST_STREAK_SQL = f"""{_WITH},
h AS (SELECT DISTINCT Trend_Name, Location, hidx FROM cal
      WHERE Trend_Name IS NOT NULL AND Location IS NOT NULL AND hidx IS NOT NULL),
i AS (SELECT *, hidx - row_number() OVER (PARTITION BY Trend_Name, Location ORDER BY hidx) AS isl FROM h),
r AS (SELECT Trend_Name, Location, count(*) AS len, min(hidx) AS start FROM i
      GROUP BY Trend_Name, Location, isl),
b AS (SELECT *, row_number() OVER (PARTITION BY Trend_Name, Location ORDER BY len DESC, start) AS k FROM r)
SELECT Trend_Name, Location, len AS longest_streak_hours, {_date('start')} AS start_date,
       {_hour('start')} AS start_hour
FROM b WHERE k = 1
"""

RANK_MOVEMENT_SQL = f"""{_WITH},
g AS (SELECT Trend_Name, Location, hidx, min(Rank) AS Rank FROM cal
      WHERE Trend_Name IS NOT NULL AND Location IS NOT NULL AND Rank IS NOT NULL AND hidx IS NOT NULL
      GROUP BY Trend_Name, Location, hidx)
SELECT g.Trend_Name, g.Location, {_date('g.hidx')} AS Date, {_hour('g.hidx')} AS Hour, g.Rank,
       p.Rank AS prev_rank, p.Rank - g.Rank AS rank_change
FROM g LEFT JOIN g p
  ON p.Trend_Name = g.Trend_Name AND p.Location = g.Location AND p.hidx = g.hidx - 1
"""

LOCATION_SUMMARY_SQL = f"""{_WITH}
SELECT Location,
       count(DISTINCT (Date, Hour)) FILTER (WHERE Date IS NOT NULL AND Hour IS NOT NULL) AS listings,
       count(*) AS rows, count(DISTINCT Trend_Name) AS trends,
       CAST(sum(Tweet_Volume) AS BIGINT) AS total_volume
FROM trends WHERE Location IS NOT NULL GROUP BY Location
"""

NUMBER_ONE_COUNTS_PER_LOCATION_SQL = f"""{_WITH}
SELECT Location, count(*) AS rank1_rows, count(DISTINCT Trend_Name) AS rank1_trends,
       count(DISTINCT (Date, Hour)) FILTER (WHERE Date IS NOT NULL AND Hour IS NOT NULL) AS rank1_hours
FROM trends WHERE Rank = 1 AND Location IS NOT NULL GROUP BY Location
"""

DAILY_TOP_TRENDS_BY_VOLUME_SQL = f"""{_WITH},
t AS (SELECT Date, Trend_Name, CAST(sum(Tweet_Volume) AS BIGINT) AS total_volume FROM trends
      WHERE Date IS NOT NULL AND Trend_Name IS NOT NULL GROUP BY Date, Trend_Name
      HAVING sum(Tweet_Volume) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY Date ORDER BY total_volume DESC) AS INTEGER) AS day_rank FROM t)
SELECT Date, Trend_Name, total_volume, day_rank FROM r WHERE day_rank <= 10
"""

HOURLY_VOLUME_PROFILE_SQL = f"""{_WITH}
SELECT Hour, count(*) AS rows, count(*) FILTER (WHERE Tweet_Volume > 0) AS recorded_rows,
       CAST(sum(Tweet_Volume) AS BIGINT) AS total_volume,
       CAST(sum(Tweet_Volume) FILTER (WHERE Tweet_Volume > 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE Tweet_Volume > 0), 0) AS mean_recorded_volume
FROM trends WHERE Hour BETWEEN 0 AND 23 GROUP BY Hour
"""

TREND_RANK_HISTOGRAM_SQL = f"""{_WITH}
SELECT Trend_Name,
       {", ".join(f"count(*) FILTER (WHERE Rank = {k}) AS rank_{k}" for k in range(1, 11))},
       count(*) FILTER (WHERE Rank IS NULL OR Rank < 1 OR Rank > 10) AS rank_other
FROM trends WHERE Trend_Name IS NOT NULL GROUP BY Trend_Name
"""

TREND_SPELLINGS_SQL = f"""{_WITH}
SELECT folded, count(DISTINCT Trend_Name) AS spellings, count(*) AS rows,
       list_sort(list(DISTINCT Trend_Name)) AS spelling_list
FROM cal WHERE Trend_Name IS NOT NULL GROUP BY folded
"""

AVERAGE_RANK_FOLDED_SQL = f"""{_WITH}
SELECT folded,
       CAST(q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 = 1) THEN 1 ELSE 0 END
            AS DOUBLE) / 100 AS Average_rank_while_trending,
       Total_hours_trending, spellings
FROM (SELECT folded, count(Rank) AS n, count(*) AS Total_hours_trending,
             count(DISTINCT Trend_Name) AS spellings,
             (100 * sum(Rank)) // nullif(count(Rank), 0) AS q,
             (100 * sum(Rank)) % nullif(count(Rank), 0) AS r
      FROM cal WHERE Trend_Name IS NOT NULL GROUP BY folded)
"""

TREND_HOURLY_SERIES_SQL = f"""{_WITH}
SELECT folded, Date, Hour, count(DISTINCT Location) AS places, min(Rank) AS best_rank,
       count(*) AS rows, CAST(sum(Tweet_Volume) AS BIGINT) AS total_volume
FROM cal WHERE Trend_Name IS NOT NULL AND hidx IS NOT NULL GROUP BY folded, Date, Hour
"""

VOLUME_SPIKES_SQL = f"""{_WITH},
v AS (SELECT Trend_Name, Location, hidx, max(Tweet_Volume) AS volume FROM cal
      WHERE Trend_Name IS NOT NULL AND Location IS NOT NULL AND hidx IS NOT NULL AND Tweet_Volume > 0
      GROUP BY Trend_Name, Location, hidx),
s AS (SELECT a.Trend_Name, a.Location, a.hidx, a.volume, avg(b.volume) AS baseline, count(b.volume) AS history
      FROM v a JOIN v b ON a.Trend_Name = b.Trend_Name AND a.Location = b.Location
       AND b.hidx BETWEEN a.hidx - 24 AND a.hidx - 1
      GROUP BY a.Trend_Name, a.Location, a.hidx, a.volume)
SELECT Trend_Name, Location, {_date('hidx')} AS Date, {_hour('hidx')} AS Hour, volume,
       CAST(baseline AS DOUBLE) AS baseline
FROM s WHERE history >= 3 AND volume > 3 * baseline
"""

RANK_MEDIAN_PER_TREND_SQL = f"""{_WITH}
SELECT Trend_Name, count(*) AS n, CAST(median(Rank) AS DOUBLE) AS median_rank
FROM trends WHERE Trend_Name IS NOT NULL AND Rank IS NOT NULL GROUP BY Trend_Name
"""

TREND_SPREAD_ORDER_SQL = f"""{_WITH},
f AS (SELECT folded, Location, min(hidx) AS fi FROM cal
      WHERE Trend_Name IS NOT NULL AND Location IS NOT NULL AND hidx IS NOT NULL GROUP BY folded, Location)
SELECT folded, Location, {_date('fi')} AS first_date, {_hour('fi')} AS first_hour,
       CAST(dense_rank() OVER (PARTITION BY folded ORDER BY fi) AS INTEGER) AS spread_order
FROM f
"""

TREND_DAILY_SUMMARY_SQL = f"""{_WITH}
SELECT Date, Trend_Name, count(DISTINCT Location) AS places, count(DISTINCT Hour) AS hours,
       min(Rank) AS best_rank, count(*) AS rows, CAST(sum(Tweet_Volume) AS BIGINT) AS total_volume
FROM trends WHERE Date IS NOT NULL AND Trend_Name IS NOT NULL GROUP BY Date, Trend_Name
"""
