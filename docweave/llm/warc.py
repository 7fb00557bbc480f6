"""WARC archives of web pages: writing, reading, and joining the records of each capture.

Every capture has a request, a response and a metadata record. The request and
the metadata name the response in `WARC-Concurrent-To`, and `captures` joins
them through it. A payload that another capture already has is not stored
again: that capture holds a revisit record, which keeps the HTTP headers and
names the full response.

Spark's own committer writes the files, gzip-compressed, so lost tasks leave no
partial archive. Reading unpacks one archive at a time, as a stream.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import saved

# Shorter payloads are always stored; a revisit record would not be smaller.
LEAST_REVISIT_BYTES = 100
CRLF = "\r\n"
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, url string, date string, "
    "http string, payload_bytes long, payload_digest string, fields map<string,string>, payload binary"
)


def _record(kind: str, record: Column, url: Column, date: str, block: Column, **headers: Column | str) -> Column:
    """One WARC record as a string whose bytes go into the file as they are."""
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}{CRLF}WARC-Record-ID: "), record, F.lit(f"{CRLF}WARC-Date: {date}")]
    lines += [F.lit(f"{CRLF}WARC-Target-URI: "), url]
    for name, value in headers.items():
        lines += [F.lit(f"{CRLF}{name.replace('_', '-')}: "), F.lit(value) if isinstance(value, str) else value]
    size = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit(f"{CRLF}Content-Length: "), size, F.lit(CRLF + CRLF), block)


def _record_id(capture: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), capture, F.lit(f":{kind}>"))


def write_archives(pages: DataFrame, location: str, date: str, records_per_file: int = 9000) -> None:
    """Write the captures of `page_id`, `url`, `html` (text or bytes) as WARC files below `location`.

    Of captures with equal payloads of at least 100 bytes, the one with the
    smallest `page_id` is stored in full and the others refer to it. A null
    payload is an empty one, a null URL is empty, and line ends in a URL are
    written `%0A`. Rows equal in all three columns are captures of their own.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), "[\r\n]", "%0A")
    rows = pages.select("page_id", url.alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    rows = rows.withColumn("capture", F.md5(F.concat_ws("\n", page, "digest", "url")))

    order = F.struct(F.col("page_id").isNull(), "page_id", "capture")
    repeated = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
    repeated = repeated.agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Equal rows get numbers, so that each has its own record ids. They are counted first, as few tables have any.
    equal = saved(rows.groupBy("capture").agg(F.count("*").alias("times")).where("times > 1"), "equal-pages")
    copies = rows.join(equal, "capture").dropDuplicates(["capture"])
    copies = copies.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    numbered = F.when(F.col("number") == 1, F.col("capture")).otherwise(F.concat_ws("-", "capture", F.col("number").cast("string")))
    copies = copies.withColumn("capture", numbered).select(*rows.columns)
    rows = rows.join(equal, "capture", "left_anti").select(*rows.columns).union(copies)
    rows = rows.join(repeated.select("digest", F.col("first.capture").alias("original")), "digest", "left")

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(CRLF + CRLF),
    )
    host, path = F.regexp_extract("url", "^[^:/]+://([^/?#]*)", 1), F.regexp_extract("url", "^[^:/]+://[^/?#]*([^#]*)", 1)
    ask = F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF + CRLF))
    about = F.when(F.col("page_id").isNull(), "").otherwise(F.concat(F.lit("page-id: "), page, F.lit(CRLF)))
    main, link, digest = _record_id(F.col("capture"), "response"), F.col("url"), F.concat(F.lit("sha256:"), "digest")
    full = _record("response", main, link, date, F.concat(http, "payload"), WARC_Payload_Digest=digest, Content_Type="application/http; msgtype=response")
    again = _record(
        "revisit",
        main,
        link,
        date,
        http,
        WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        WARC_Refers_To=_record_id(F.col("original"), "response"),
        WARC_Payload_Digest=digest,
        Content_Type="application/http; msgtype=response",
    )
    records = F.array(
        _record("request", _record_id(F.col("capture"), "request"), link, date, ask, WARC_Concurrent_To=main, Content_Type="application/http; msgtype=request"),
        F.when(F.col("original") != F.col("capture"), again).otherwise(full),
        _record("metadata", _record_id(F.col("capture"), "metadata"), link, date, about, WARC_Concurrent_To=main, Content_Type="application/warc-fields"),
    )
    writer = rows.select(F.explode(records).alias("record")).write.option("lineSep", CRLF + CRLF)
    writer.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(location)


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the blank line, by lower-case name."""
    found = {}
    for line in iter(lambda: next(lines, b"").rstrip(b"\r\n"), b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_archive(content: bytes, keep_payload: bool) -> Iterator[tuple]:
    """The records of a gzip-compressed WARC file as rows of `RECORD_SCHEMA`."""
    with gzip.open(io.BytesIO(content)) as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                if version.strip():
                    raise ValueError("a record does not begin with its WARC version")
                continue
            head = _headers(iter(file.readline, b""))
            block = file.read(int(head["content-length"]))
            kind, http, payload, size, digest, fields = head["warc-type"], None, None, None, None, None
            if kind == "metadata":
                fields = list(_headers(iter(io.BytesIO(block).readline, b"")).items())
            else:
                start = block.index(b"\r\n\r\n") + 4
                http = block[:start].decode("utf-8", "replace")
                if kind == "response":
                    payload = block[start:]
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                elif kind == "revisit":
                    size = int(_headers(iter(io.BytesIO(block).readline, b"")).get("content-length", 0))
                    digest = head["warc-payload-digest"].removeprefix("sha256:")
            links = head.get("warc-concurrent-to"), head.get("warc-refers-to")
            about = head.get("warc-target-uri"), head.get("warc-date"), http
            yield head["warc-record-id"], kind, *links, *about, size, digest, fields, payload if keep_payload else None


def read_records(spark: SparkSession, location: str, keep_payload: bool = True) -> DataFrame:
    """All records of the archives below `location`. Sizes and digests are those of the full payload."""
    types = [pa.string()] * 7 + [pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for content in files["content"]:
                rows: list[tuple] = []
                for row in parse_archive(content.as_py(), keep_payload):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(location)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with the request and metadata that name it.

    Columns: `record_id`, `url`, `date`, `response` (type, http, payload and its
    size and digest, refers_to), `request` (http), `metadata` (fields). A missing
    request or metadata record is null; of several, one is taken. Records that
    name no stored response belong to no capture. Repeated records count once.
    """
    main = records.where("type in ('response', 'revisit')").dropDuplicates(["record_id"])
    content = F.struct("type", "http", "payload_bytes", "payload_digest", "refers_to", "payload").alias("response")
    main = main.select("record_id", "url", "date", content)
    request = records.where("type = 'request'").groupBy(F.col("concurrent_to").alias("record_id"))
    request = request.agg(F.min(F.struct("http")).alias("request"))
    about = records.where("type = 'metadata'").groupBy(F.col("concurrent_to").alias("record_id"))
    about = about.agg(F.first("fields", ignorenulls=True).alias("metadata"))
    return main.join(request, "record_id", "left").join(about, "record_id", "left")


def archived_pages(found: DataFrame) -> DataFrame:
    """Per capture: page_id, payload_bytes, payload_digest, record_type, refers_to (page_id of the full response)."""
    page = F.col("metadata")["page-id"].cast("long")
    rows = found.select("record_id", page.alias("page_id"), "response.*")
    # A response refers to itself here, so that no large group of rows shares a missing key.
    rows = rows.withColumn("refers_to", F.coalesce("refers_to", "record_id"))
    originals = rows.where("type = 'response'").select("refers_to", F.col("page_id").alias("original"))
    original = F.when(F.col("type") == "revisit", F.col("original")).alias("refers_to")
    return rows.join(originals, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), original
    )
