"""Expected-result SQL (DuckDB dialect) for the trend reports, used to test them.

Every statement reads the raw text table ``raw_trends`` and converts it the way
:func:`trendscope.operators.ingest.normalize_trends` does.  Filter arguments are
the defaults of :mod:`trendscope.plans.parameters`: the most listed name in
lower case and the most listed place in upper case.  The case fold is the same
character translation as :func:`trendscope.functions.text.fold_case`.

The mean rank is rounded half-even with integer arithmetic (quotient and
remainder of 100 * sum by count), since DuckDB's own rounding of doubles differs.
"""

from __future__ import annotations

from trendscope.functions.text import simple_lower, simple_upper

FINAL_SIGMA = "ς"
SMALL_SIGMA = "σ"


def fold_exceptions() -> tuple[str, str]:
    """Characters whose per-character key differs from their full lower case.

    Derived from the Unicode case tables for the Basic Multilingual Plane:
    ``c`` is listed when ``simple_lower(simple_upper(c))`` differs from
    ``c.lower()``.  Returned as the two argument strings of ``translate``.
    """
    src, dst = [], []
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        key = simple_lower(simple_upper(ch))
        if key != ch.lower():
            src.append(ch)
            dst.append(key)
    return "".join(src), "".join(dst)


_SRC, _DST = fold_exceptions()


def fold_sql(expr: str) -> str:
    """DuckDB expression folding ``expr`` like :func:`fold_case`."""
    return f"translate(lower(translate({expr}, '{_SRC}', '{_DST}')), '{FINAL_SIGMA}', '{SMALL_SIGMA}')"


_INT = r"TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER)"

TYPED_TRENDS_SQL = f"""
SELECT Trend_Name, Location, Date,
       {_INT.format(c='Hour')} AS Hour,
       {_INT.format(c='Rank')} AS Rank,
       {_INT.format(c='Tweet_Volume')} AS Tweet_Volume
FROM raw_trends
"""

_WITH = f"WITH trends AS ({TYPED_TRENDS_SQL})"

_TOP_NAME = (
    "(SELECT Trend_Name FROM raw_trends WHERE Trend_Name IS NOT NULL "
    "GROUP BY Trend_Name ORDER BY count(*) DESC, Trend_Name LIMIT 1)"
)
_TOP_PLACE = (
    "(SELECT Location FROM raw_trends WHERE Location IS NOT NULL "
    "GROUP BY Location ORDER BY count(*) DESC, Location LIMIT 1)"
)
_MATCH_NAME = f"{fold_sql('Trend_Name')} = {fold_sql(_TOP_NAME)}"
_MATCH_PLACE = f"{fold_sql('Location')} = {fold_sql(_TOP_PLACE)}"

NORMALIZE_TRENDS_SQL = f"{_WITH} SELECT * FROM trends"

INVALID_ROWS_SQL = f"""{_WITH}
SELECT * FROM trends
WHERE Trend_Name IS NULL OR Location IS NULL OR Hour IS NULL OR Rank IS NULL
"""

AVERAGE_RANK_SQL = f"""{_WITH}
SELECT Trend_Name,
       CAST(q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 = 1) THEN 1 ELSE 0 END
            AS DOUBLE) / 100 AS Average_rank_while_trending,
       Total_hours_trending
FROM (SELECT Trend_Name, count(Rank) AS n, count(*) AS Total_hours_trending,
             (100 * sum(Rank)) // nullif(count(Rank), 0) AS q,
             (100 * sum(Rank)) % nullif(count(Rank), 0) AS r
      FROM trends WHERE Trend_Name IS NOT NULL GROUP BY Trend_Name)
"""

PEAK_RANK_SQL = f"""{_WITH}
SELECT t.*, b.Name, b.Highest_trending_rank
FROM trends t
JOIN (SELECT Trend_Name AS Name, min(Rank) AS Highest_trending_rank
      FROM trends WHERE Trend_Name IS NOT NULL GROUP BY Trend_Name) b
  ON t.Trend_Name = b.Name AND t.Rank = b.Highest_trending_rank
"""

HOURS_TRENDING_SQL = f"""{_WITH}
SELECT Trend_Name, count(DISTINCT Hour) AS Hours_trending
FROM trends WHERE {_MATCH_NAME} GROUP BY Trend_Name
"""

HOURS_TRENDING_CALENDAR_SQL = f"""{_WITH}
SELECT Trend_Name,
       count(DISTINCT (Date, Hour)) FILTER (WHERE Date IS NOT NULL AND Hour IS NOT NULL)
         AS Hours_trending
FROM trends WHERE {_MATCH_NAME} GROUP BY Trend_Name
"""

TWEET_VOLUME_SQL = f"""{_WITH}
SELECT Trend_Name, CAST(sum(Tweet_Volume) AS BIGINT) AS Total_number_of_tweets
FROM trends GROUP BY Trend_Name
"""

TWEET_VOLUME_FOR_TREND_SQL = f"""{_WITH}
SELECT Trend_Name, CAST(sum(Tweet_Volume) AS BIGINT) AS Total_number_of_tweets
FROM trends WHERE {_MATCH_NAME} GROUP BY Trend_Name
"""

TOP_TRENDS_SQL = f"""{_WITH}
SELECT Trend_Name, Location, Date, Hour, Rank FROM trends WHERE Rank = 1
"""

TOP_TRENDS_FOR_LOCATION_SQL = f"""{_WITH}
SELECT Trend_Name, Location, Date, Hour, Rank FROM trends
WHERE Rank = 1 AND {_MATCH_PLACE}
"""

TREND_TIMELINE_SQL = f"""{_WITH}
SELECT Trend_Name, Location, Date, Hour, Rank FROM trends WHERE {_MATCH_NAME}
"""

ROWS_FOR_TREND_SQL = f"{_WITH} SELECT * FROM trends WHERE {_MATCH_NAME}"

ROWS_FOR_LOCATION_SQL = f"{_WITH} SELECT * FROM trends WHERE {_MATCH_PLACE}"

DEDUPE_TREND_ROWS_SQL = f"{_WITH} SELECT DISTINCT * FROM trends"

LISTING_CONFLICTS_SQL = f"""{_WITH}
SELECT Location, Date, Hour, Rank,
       count(DISTINCT (Trend_Name, Tweet_Volume)) AS variants, count(*) AS rows
FROM trends
WHERE Location IS NOT NULL AND Date IS NOT NULL AND Hour IS NOT NULL AND Rank IS NOT NULL
GROUP BY Location, Date, Hour, Rank
HAVING count(DISTINCT (Trend_Name, Tweet_Volume)) > 1
"""

PEAK_RANK_FOLDED_SQL = f"""{_WITH},
f AS (SELECT {fold_sql('Trend_Name')} AS folded, * FROM trends WHERE Trend_Name IS NOT NULL)
SELECT f.*, b.Highest_trending_rank
FROM f JOIN (SELECT folded, min(Rank) AS Highest_trending_rank FROM f GROUP BY folded) b
  ON f.folded = b.folded AND f.Rank = b.Highest_trending_rank
"""
