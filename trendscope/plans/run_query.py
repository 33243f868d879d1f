"""Run any warehouse query by name and write its result.

Usage (for example under ``spark-submit``)::

    python -m trendscope.plans.run_query trend_longest_streak /warehouse /out/streaks
    python -m trendscope.plans.run_query --format csv location_summary /warehouse /out/places

``/warehouse`` is a folder holding the Parquet tables (``raw_trends.parquet``,
``trend_snapshots.parquet``, ``places.parquet``, ...).  Parquet output keeps
nested columns; CSV output is for flat results.  The query name and argument
count are checked before a Spark session is created; the output folder must
not exist yet.
"""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendscope.plans import warehouse
from trendscope.sources.csv import write_csv

NOT_QUERIES = {"raw_trends", "typed_trends", "trend_snapshots"}


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Warehouse queries by name: public functions taking (spark, tables_dir)."""
    found = {}
    for name, fn in vars(warehouse).items():
        if name.startswith("_") or name in NOT_QUERIES or not inspect.isfunction(fn):
            continue
        if fn.__module__ != warehouse.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def parse_args(argv: Sequence[str]) -> tuple[str, str, str, str]:
    args = list(argv)
    fmt = "parquet"
    if args[:1] == ["--format"]:
        if len(args) < 2 or args[1] not in ("parquet", "csv"):
            raise ValueError("--format takes parquet or csv")
        fmt, args = args[1], args[2:]
    queries = available()
    if len(args) != 3 or args[0] not in queries:
        raise ValueError(f"usage: [--format parquet|csv] QUERY TABLES_DIR OUTPUT; QUERY one of {', '.join(sorted(queries))}")
    return args[0], args[1], args[2], fmt


def run(spark: SparkSession, name: str, tables_dir: str, output: str, fmt: str = "parquet") -> None:
    result = available()[name](spark, tables_dir)
    if fmt == "csv":
        write_csv(result, output, mode="errorifexists")
    else:
        result.write.mode("errorifexists").parquet(output)


def main(argv: Sequence[str] | None = None) -> int:
    try:
        name, tables_dir, output, fmt = parse_args(sys.argv[1:] if argv is None else argv)
    except ValueError as err:
        print(err, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"trendscope-{name}").getOrCreate()
    run(spark, name, tables_dir, output, fmt)
    return 0


if __name__ == "__main__":
    sys.exit(main())
