"""Expected-result SQL (DuckDB dialect) for the summary of the nightly run."""

from __future__ import annotations

from trendscope.operators.reports_sql import TYPED_TRENDS_SQL
from trendscope.operators.sources_sql import FLATTEN_SNAPSHOTS_SQL

_REAL_DATE = "coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(TRY_STRPTIME(Date, '%Y-%m-%d'), '%Y-%m-%d') = Date, false)"
_INTEGER = r"TRY_CAST(regexp_extract({0}, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER)"
_ACCEPTED = f"""(coalesce(trim(Trend_Name, ' '), '') <> '' AND coalesce(trim(Location, ' '), '') <> '' AND {_REAL_DATE}
  AND coalesce({_INTEGER.format('Hour')} BETWEEN 0 AND 23, false) AND coalesce({_INTEGER.format('Rank')} >= 1, false)
  AND (Tweet_Volume IS NULL OR coalesce({_INTEGER.format('Tweet_Volume')} >= 0, false)))"""

NIGHTLY_REFRESH_SQL = f"""
WITH base AS (SELECT DISTINCT * FROM ({TYPED_TRENDS_SQL} WHERE {_ACCEPTED})),
new AS ({FLATTEN_SNAPSHOTS_SQL}),
r AS (SELECT * FROM base b WHERE NOT EXISTS (SELECT 1 FROM new n
        WHERE n.Location = b.Location AND n.Date = b.Date AND n.Hour = b.Hour)
      UNION ALL SELECT Trend_Name, Location, Date, Hour, Rank, Tweet_Volume FROM new),
best AS (SELECT Trend_Name, min(Rank) AS b FROM r GROUP BY 1)
SELECT 'rejected' AS output, count(*) AS rows, count(DISTINCT Trend_Name) AS names FROM raw_trends WHERE NOT {_ACCEPTED}
UNION ALL SELECT 'rankings', count(*), count(DISTINCT Trend_Name) FROM r
UNION ALL SELECT 'average_rank', count(DISTINCT Trend_Name), count(DISTINCT Trend_Name) FROM r
UNION ALL SELECT 'tweet_volume', count(DISTINCT Trend_Name), count(DISTINCT Trend_Name) FROM r
UNION ALL SELECT 'peak_rank', count(*), count(DISTINCT Trend_Name) FROM r JOIN best USING (Trend_Name) WHERE Rank = b
UNION ALL SELECT 'top_trends', count(*), count(DISTINCT Trend_Name) FROM r WHERE Rank = 1
"""
