"""Reading item records that were exported as CSV, from the bytes of the files.

Every file has its own header: columns may stand in another order, be missing
or be added.  A quoted field may hold line breaks, so a file is parsed as one
unit on an executor and its records are handed on in batches.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from partcatalog import layout

OUTPUT_ROWS = 10_000
EXPORT_SCHEMA = "file_id bigint, record_no bigint, header array<string>, " + ", ".join(
    f"{c} string" for c in layout.RECORD_COLUMNS
)
_EXPORT_ARROW = pa.schema(
    [("file_id", pa.int64()), ("record_no", pa.int64()), ("header", pa.list_(pa.string()))]
    + [(c, pa.string()) for c in layout.RECORD_COLUMNS]
)


def _export_rows(file_id: int, content: bytes | None) -> Iterator[dict]:
    """The header as row 0, then one row per record.  Fields that a short
    record lacks are ''; columns that the file lacks are null."""
    # A cut-off file may end inside a character.
    text = io.TextIOWrapper(io.BytesIO(content or b""), encoding="utf-8-sig", errors="replace", newline="")
    lines = (fields for fields in csv.reader(text) if fields)
    header = next(lines, [])
    yield {"file_id": file_id, "record_no": 0, "header": header}
    position = {c: header.index(c) for c in layout.RECORD_COLUMNS if c in header}
    for number, fields in enumerate(lines, start=1):
        values = {c: fields[i] if i < len(fields) else "" for c, i in position.items()}
        yield {"file_id": file_id, "record_no": number, **values}


def parse_exports(files: DataFrame) -> DataFrame:
    """The records of every CSV file in ``files`` (``file_id``, ``content``):
    the 27 record columns as text, with the file's header on the row whose
    ``record_no`` is 0.  An empty file has an empty header and no records."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for file_id, content in zip(batch.column(0), batch.column(1)):
                rows = _export_rows(file_id.as_py(), content.as_py())
                while part := list(islice(rows, OUTPUT_ROWS)):
                    yield pa.RecordBatch.from_pylist(part, schema=_EXPORT_ARROW)

    return files.select("file_id", "content").mapInArrow(parse, EXPORT_SCHEMA)
