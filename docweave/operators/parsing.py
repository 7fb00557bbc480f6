"""Text extraction: file bytes to page text, with a status per file.

A bad file never fails the job. It gets an empty payload and a status
`ERROR: <message>`, and is set aside by `parse_errors`.

Extractors:

- `TEXT` (the default) treats the bytes as strict UTF-8 text in which each
  form feed ends a page. It runs entirely as Spark expressions.
- `PdfExtractor` decodes real PDF files with the `pypdf` package, if installed.
- Any object with `extract(data: bytes) -> list[str]` (one string per page)
  can be passed; it runs in an Arrow-batched Python stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.frames import sliced
from docweave.session import ship_package

STAGED_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, "
    "num_pages int, parsed_content string, parser_status string"
)
SUCCESS = "SUCCESS"


class TextExtractor:
    """Bytes are UTF-8 text; each form feed (U+000C) ends a page."""

    name = "text"

    def extract(self, data: bytes) -> list[str]:
        return data.decode("utf-8", errors="strict").split("\x0c")


TEXT = TextExtractor()


class PdfExtractor:
    """Page text of real PDF files through `pypdf`.

    The package is looked up when the extractor is made, so a missing package
    fails the job on the driver rather than turning every file into an error.
    """

    name = "pypdf"

    def __init__(self) -> None:
        import importlib.util

        if importlib.util.find_spec("pypdf") is None:
            raise ImportError("PdfExtractor needs the pypdf package")

    def extract(self, data: bytes) -> list[str]:
        import io

        from pypdf import PdfReader

        return [page.extract_text() or "" for page in PdfReader(io.BytesIO(data)).pages]


def _text_extraction(raw: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    valid = F.col("content").isNotNull() & F.expr("is_valid_utf8(cast(content as string))")
    status = (
        F.when(valid, F.lit(SUCCESS))
        .when(F.col("content").isNull(), F.lit("ERROR: the file has no content"))
        .otherwise(F.lit("ERROR: the bytes are not valid UTF-8 text"))
    )
    return raw.select(
        "path",
        "modificationTime",
        "length",
        F.when(valid, F.size(F.split(text, "\x0c", -1))).cast("int").alias("num_pages"),
        F.when(valid, F.translate(text, "\x0c", "\n")).otherwise(F.lit("")).alias("parsed_content"),
        status.alias("parser_status"),
    )


def _python_extraction(raw: DataFrame, extractor) -> DataFrame:
    extract: Callable[[bytes], list[str]] = extractor.extract

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "content"):
            pages_out, text_out, status_out = [], [], []
            for data in batch.column("content").to_pylist():
                try:
                    if data is None:
                        raise ValueError("the file has no content")
                    pages = extract(data)
                    pages_out.append(len(pages))
                    text_out.append("\n".join(pages))
                    status_out.append(SUCCESS)
                except Exception as exc:
                    pages_out.append(None)
                    text_out.append("")
                    status_out.append(f"ERROR: {exc}")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("path"),
                    batch.column("modificationTime"),
                    batch.column("length"),
                    pa.array(pages_out, pa.int32()),
                    pa.array(text_out, pa.string()),
                    pa.array(status_out, pa.string()),
                ],
                names=["path", "modificationTime", "length", "num_pages", "parsed_content", "parser_status"],
            )

    ship_package(raw.sparkSession)
    cols = raw.select("path", "modificationTime", "length", "content")
    return cols.mapInArrow(run, STAGED_SCHEMA)


def parse_documents(raw: DataFrame, extractor=TEXT) -> DataFrame:
    """Extract page text from every file of the raw stage.

    One row per input row: path, modificationTime, length, num_pages,
    parsed_content (pages joined by a line feed) and parser_status. Save the
    result once and filter the saved table, so each file is parsed once.
    """
    if isinstance(extractor, TextExtractor):
        return _text_extraction(raw)
    return _python_extraction(raw, extractor)


def parse_errors(staged: DataFrame) -> DataFrame:
    """Files whose parser status is not exactly SUCCESS (a null status included)."""
    return staged.where(~F.col("parser_status").eqNullSafe(F.lit(SUCCESS))).select(
        "path", F.lit("parse").alias("stage"), F.col("parser_status").alias("status")
    )


def parsed_documents(staged: DataFrame) -> DataFrame:
    """Files that parsed, with their text and without the status column."""
    return staged.where(F.col("parser_status").eqNullSafe(F.lit(SUCCESS))).select(
        "path", "modificationTime", "length", "num_pages", "parsed_content"
    )
