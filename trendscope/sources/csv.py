"""Comma-separated trend files: the headerless input and the report output.

Input lines carry six positional fields and no header.  They are read as text
with an explicit schema (no inference, no comment character, so hashtags
survive), missing trailing fields become null and extra fields are ignored.
Quoted fields follow RFC 4180: a quote inside a quoted field is doubled, the
way common CSV tools and this module's writer produce it.  An empty field
reads as null.
The same reader handles a single file or a folder of plain and gzip files on
any Hadoop file system; the codec is chosen by file extension.

Reports are written with a header line.  Blanks at either end of a value are
kept, and quotes are escaped by doubling, so text survives a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

TREND_FIELDS = ("Trend_Name", "Location", "Date", "Hour", "Rank", "Tweet_Volume")

RAW_TREND_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in TREND_FIELDS])

TYPED_TREND_SCHEMA = T.StructType(
    [
        T.StructField("Trend_Name", T.StringType(), True),
        T.StructField("Location", T.StringType(), True),
        T.StructField("Date", T.StringType(), True),
        T.StructField("Hour", T.IntegerType(), True),
        T.StructField("Rank", T.IntegerType(), True),
        T.StructField("Tweet_Volume", T.IntegerType(), True),
    ]
)

# Options shared by the writer and the reader of report files.
_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


# Reader options for headerless trend lines, shared by batch and stream readers.
TREND_LINE_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_DIALECT,
}


def read_trend_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read headerless six-field trend lines as six nullable text columns."""
    return (
        spark.read.schema(RAW_TREND_SCHEMA)
        .options(**TREND_LINE_OPTIONS)
        .csv(path if isinstance(path, str) else list(path))
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
    header: bool = True,
    compression: str | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as comma-separated text into ``path``, replacing earlier output.

    With ``mode="errorifexists"`` an existing folder is left alone and the
    write fails instead.

    By default every partition writes its own part file, so the last stage stays
    parallel; a globally sorted frame keeps its order across part files.  With
    ``single_file`` the rows are gathered into one part file, sorted within it by
    ``order_by`` (upstream work still runs in parallel).
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    writer = (
        out.write.mode(mode)
        .option("header", "true" if header else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**_DIALECT)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


# The writer leaves nulls unquoted-empty and quotes empty text.  Reading with a
# null marker that never occurs in text keeps the two apart.
_NULL_MARKER = "\u0000"


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with an explicit schema.

    Empty text comes back as empty text and nulls as nulls.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", _NULL_MARKER)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**_DIALECT)
        .csv(path)
    )


def write_trend_lines(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write six-field trend rows as headerless comma-separated lines (gzip by default).

    The folder can be read back by :func:`read_trend_csv` and by the report jobs.
    """
    write_csv(df.select(*TREND_FIELDS), path, header=False, compression=compression)


def roundtrip_trend_rows(spark: SparkSession, trends: DataFrame, path: str) -> DataFrame:
    """Write typed trend rows with a header into ``path`` and read them back typed."""
    write_csv(trends.select(*TREND_FIELDS), path)
    return read_report_csv(spark, path, TYPED_TREND_SCHEMA)
