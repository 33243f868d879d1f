"""Commands that keep a trend warehouse's stored data current.

``quarantine INPUT CLEAN REJECTED``
    Split trend lines into accepted rows (Parquet) and rejected lines (CSV), and print the counts.
``poll-lines TABLES OUTPUT``
    Write the latest poll of every place and hour as headerless gzip trend lines.
``merge-polls TABLES RANKINGS FOLDER``
    Merge those polls into the catalog's table RANKINGS; its new version is written under FOLDER.

TABLES is a warehouse folder. New output folders must not exist yet.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendscope.operators.ingest import split_trend_lines
from trendscope.operators.snapshots import flatten_snapshots, publish_merged_rankings
from trendscope.plans.jobs import read_input
from trendscope.sources.csv import TREND_FIELDS, write_csv
from trendscope.sources.tables import read_table


def quarantine(spark: SparkSession, input_path: str, clean_path: str, rejected_path: str) -> None:
    counts = split_trend_lines(read_input(spark, input_path), clean_path, rejected_path)
    print(f"accepted {counts['accepted']}, rejected {counts['rejected']}")


def poll_lines(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    rows = flatten_snapshots(read_table(spark, tables_dir, "trend_snapshots"), read_table(spark, tables_dir, "places"))
    write_csv(rows.select(*TREND_FIELDS), output_path, header=False, compression="gzip", mode="errorifexists")


def merge_polls(spark: SparkSession, tables_dir: str, table: str, folder: str) -> None:
    rows = flatten_snapshots(read_table(spark, tables_dir, "trend_snapshots"), read_table(spark, tables_dir, "places"))
    publish_merged_rankings(table, rows, folder)


COMMANDS = {"quarantine": (quarantine, 3), "poll-lines": (poll_lines, 2), "merge-polls": (merge_polls, 3)}


def main(argv: Sequence[str] | None = None) -> int:
    name, *paths = (sys.argv[1:] if argv is None else argv) or [""]
    command, expected = COMMANDS.get(name, (None, 0))
    if command is None or len(paths) != expected:
        print(__doc__, file=sys.stderr)
        return 2
    command(SparkSession.builder.appName(f"trendscope-{name}").getOrCreate(), *paths)
    return 0


if __name__ == "__main__":
    sys.exit(main())
