"""Web archives: a Spark data source that reads WARC files, and a writer for page tables.

`spark.read.format("warc").load(folder)` plans one partition per archive file. Record
headers are parsed first. Filters on the record type and on header columns are pushed
into the reader, and the payload of a record that a filter rejects, or that the
`payload` option leaves out, is skipped without being decoded.

The writer stores equal payloads once: the copy with the smallest page id becomes a
`response` record and the others become `revisit` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    LessThan,
    LessThanOrEqual,
)

from trendscope.sources.tables import fresh_dir

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes long, payload string"
)
#: Output column -> header field it is read from.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
ROWS_PER_BATCH = 1000
READ_BUFFER = 1 << 20


class ArchiveFile(InputPartition):
    def __init__(self, path: str, size: int) -> None:
        super().__init__((path, size))
        self.path = path


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The storage behind a URI (local, HDFS, S3, GCS) and the path within it."""
    if "://" in path or path.startswith("file:"):
        if path.startswith("file:"):
            return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _test(found: Filter):
    """A predicate over one record's header columns for a pushed filter, or None."""
    if len(found.attribute if hasattr(found, "attribute") else ()) != 1:
        return None
    column = found.attribute[0]
    if column not in HEADER_COLUMNS and column != "payload_bytes":
        return None
    if isinstance(found, IsNotNull):
        return lambda r: r[column] is not None
    value = getattr(found, "value", None)
    compare = {
        EqualTo: lambda x: x == value,
        In: lambda x: x in value,
        GreaterThan: lambda x: x > value,
        GreaterThanOrEqual: lambda x: x >= value,
        LessThan: lambda x: x < value,
        LessThanOrEqual: lambda x: x <= value,
    }.get(type(found))
    return compare and (lambda r: r[column] is not None and compare(r[column]))


def _headers(stream) -> dict[str, str] | None:
    """The fields of the next header block by lower-case name; None at the end."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    fields = {"": first.decode("utf-8").strip()}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _skip(stream, count: int) -> None:
    while count > 0:
        got = len(stream.read(min(count, READ_BUFFER)))
        if not got:
            raise EOFError("the archive ends inside a record")
        count -= got


class WarcReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.tests: list = []

    def pushFilters(self, filters: list[Filter]):
        """Take filters on header columns; Spark applies the others itself."""
        for found in filters:
            test = _test(found)
            if test is None:
                yield found
            else:
                self.tests.append(found)

    def partitions(self) -> list[ArchiveFile]:
        system, path = _file_system(self.path)
        info = system.get_file_info(path)
        if info.type == pafs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        found = [info] if info.type == pafs.FileType.File else system.get_file_info(pafs.FileSelector(path, recursive=True))
        files = [f for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        return [ArchiveFile(f.path, f.size) for f in sorted(files, key=lambda f: (-f.size, f.path))]

    def _records(self, stream) -> Iterator[dict]:
        tests = [_test(f) for f in self.tests]
        while (fields := _headers(stream)) is not None:
            if not fields[""].startswith("WARC/"):
                raise ValueError(f"not a WARC record: {fields[''][:80]}")
            left = int(fields["content-length"])
            record = {column: fields.get(name) for column, name in HEADER_COLUMNS.items()}
            if record["payload_digest"]:
                record["payload_digest"] = record["payload_digest"].rpartition(":")[2]
            record |= {"payload_bytes": left, "payload": None}
            http = "application/http" in fields.get("content-type", "")
            if http:
                # The HTTP header block is small; it tells the full payload's length.
                before = stream.tell()
                inner = _headers(stream) or {}
                left -= stream.tell() - before
                record["payload_bytes"] = int(inner.get("content-length", left))
            wanted = all(test(record) for test in tests)
            if wanted and self.with_payload and record["record_type"] != "revisit":
                record["payload"] = stream.read(left).decode("utf-8", "replace")
            else:
                _skip(stream, left)
            if wanted:
                yield record

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.path)
        kind = "gzip" if partition.path.endswith(".gz") else None
        schema = pa.schema(
            [(c.split()[0], pa.int64() if c.split()[1] == "long" else pa.string()) for c in SCHEMA.split(",")]
        )
        with system.open_input_stream(partition.path, compression=kind, buffer_size=READ_BUFFER) as raw:
            stream = Counted(io.BufferedReader(raw, READ_BUFFER))
            rows: list[dict] = []
            held = 0
            for record in self._records(stream):
                rows.append(record)
                held += len(record["payload"] or "")
                if len(rows) >= ROWS_PER_BATCH or held >= 16 * READ_BUFFER:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


class Counted:
    """A byte stream that knows how far it has been read, compressed or not."""

    def __init__(self, stream) -> None:
        self.stream = stream
        self.at = 0

    def tell(self) -> int:
        return self.at

    def read(self, count: int) -> bytes:
        out = self.stream.read(count)
        self.at += len(out)
        return out

    def readline(self) -> bytes:
        out = self.stream.readline()
        self.at += len(out)
        return out


class WarcSource(DataSource):
    """The `warc` format. Option `payload`: false to read headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the `warc` format known to a session, with filter push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def payload_digest(payload: pd.Series) -> pd.Series:
    """Base32 SHA-1 of each payload in UTF-8, as WARC headers write it."""
    return payload.map(lambda x: base64.b32encode(hashlib.sha1(x.encode("utf-8")).digest()).decode("ascii"))


def _page_uri(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_pages(pages: DataFrame, path: str, revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write one WARC record per row of `pages` (page_id, url, html) below `path`.

    Of payloads that are equal and at least `revisit_bytes` long, the one with the
    smallest page id is a response and the others revisit it. A null html is an empty
    payload and a null url an empty one. Further columns are ignored, and an empty
    table gives an archive without records. Line breaks in a url become blanks, since
    a header field is one line. A row without a page id is a response.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", " ").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
    )
    rows = rows.withColumn("digest", F.pandas_udf(payload_digest, "string")("payload"))
    first = rows.groupBy("digest", "size").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("first_id") != F.col("page_id")) & (F.col("size") >= revisit_bytes)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _line("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _page_uri("page_id")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(_line("WARC-Refers-To", _page_uri("first_id")), _line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    rows.join(first, ["digest", "size"]).select(record.alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", compression
    ).text(path)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below `path`, one row each; see SCHEMA for the columns."""
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def _page_id(column: str) -> Column:
    return F.regexp_extract(column, r"page:(-?\d+)>", 1).try_cast("long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to a new archive in shared storage and describe the records read back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    spark = pages.sparkSession
    path = fresh_dir(spark, "archive")
    write_pages(pages, path)
    return read_archive(spark, path, payload=False).select(
        _page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", _page_id("refers_to")).alias("refers_to"),
    )
