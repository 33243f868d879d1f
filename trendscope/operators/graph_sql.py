"""Expected-result SQL (DuckDB dialect) for the exact graph queries, used to test them.

The similarity statement compares every pair of places directly, which is
fine for test-sized tables; the library uses prefix filtering instead.
"""

from __future__ import annotations

from trendscope.operators.reports_sql import TYPED_TRENDS_SQL, fold_sql

_MEMBERS = f"""(SELECT DISTINCT Location, Date, Hour, Trend_Name FROM ({TYPED_TRENDS_SQL})
               WHERE Trend_Name IS NOT NULL AND Location IS NOT NULL AND Date IS NOT NULL AND Hour IS NOT NULL)"""

CO_TRENDING_PAIRS_SQL = f"""
WITH m AS {_MEMBERS}
SELECT a.Trend_Name AS trend_a, b.Trend_Name AS trend_b, count(*) AS shared
FROM m a JOIN m b ON a.Location = b.Location AND a.Date = b.Date AND a.Hour = b.Hour
WHERE a.Trend_Name < b.Trend_Name
GROUP BY 1, 2 HAVING count(*) >= 5
"""

LOCATION_SIMILARITY_SQL = f"""
WITH s AS (SELECT DISTINCT {fold_sql("trim(Location, ' ')")} AS place, {fold_sql('Trend_Name')} AS token
           FROM raw_trends WHERE Location IS NOT NULL AND Trend_Name IS NOT NULL),
n AS (SELECT place, count(*) AS size FROM s GROUP BY place),
x AS (SELECT a.place AS location_a, b.place AS location_b, count(*) AS shared
      FROM s a JOIN s b ON a.token = b.token AND a.place < b.place GROUP BY 1, 2)
SELECT location_a, location_b, shared,
       CAST(shared AS DOUBLE) / (na.size + nb.size - shared) AS jaccard
FROM x JOIN n na ON na.place = x.location_a JOIN n nb ON nb.place = x.location_b
WHERE CAST(shared AS DOUBLE) / (na.size + nb.size - shared) >= 0.3
"""
