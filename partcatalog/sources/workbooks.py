"""Reading ``.xlsx``/``.xlsm`` workbooks into the cell grid.

Workbook files are not splittable, so each file is one unit of work: an
Arrow-batched step decodes every file on an executor with ``zipfile`` and an
incremental XML parser and hands its rows on before it opens the next file.
A damaged file becomes a row with an ``error`` instead of failing the job.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
OUTPUT_ROWS = 10_000

GRID_SCHEMA = "source_workbook string, source_sheet string, physical_row int, cells array<string>, error string"
_GRID_ARROW = pa.schema([
    ("source_workbook", pa.string()), ("source_sheet", pa.string()), ("physical_row", pa.int32()),
    ("cells", pa.list_(pa.string())), ("error", pa.string()),
])
SHEET_SCHEMA = (
    "source_workbook string, sheet_name string, sheet_index int, state string, max_row int, max_column int, "
    "has_autofilter boolean, freeze_pane string, merged_ranges int, error string"
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _tag(element) -> str:
    return element.tag.rsplit("}", 1)[-1]


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str, str]]:
    """(name, state, member path) of every sheet, in workbook order."""
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind(".//{*}Relationship")}
    out = []
    for sheet in workbook.iterfind(".//{*}sheet"):
        rel_id = next((v for k, v in sheet.attrib.items() if k.endswith("}id")), None)
        target = targets.get(rel_id, "")
        member = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((sheet.get("name"), sheet.get("state") or "visible", member))
    return out


def _rich_text(element) -> str:
    """The text of a string item, its differently formatted runs joined."""
    return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in element.findall(path))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    strings = []
    with z.open("xl/sharedStrings.xml") as data:
        for _, el in ET.iterparse(data):
            if _tag(el) == "si":
                strings.append(_rich_text(el))
                el.clear()
    return strings


def _cell_text(cell, shared: list[str]) -> str | None:
    """A cell as text: numbers as the shortest decimal that reads back as the
    same double, logical values as True or False, errors as null."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else _rich_text(inline)
    value = cell.find("{*}v")
    if kind == "e" or value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "True" if value.text.strip() == "1" else "False"
    if kind == "n":
        return np.format_float_positional(float(value.text), trim="-")
    return value.text


def _sheet_rows(data: io.IOBase, shared: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    row_number = 0
    for _, el in ET.iterparse(data):
        if _tag(el) != "row":
            continue
        row_number = int(el.get("r") or row_number + 1)
        cells: dict[int, str | None] = {}
        column = 0
        for cell in el.findall("{*}c"):
            ref = cell.get("r")
            column = _column_index(_CELL_REF.match(ref).group(1)) if ref else column + 1
            cells[column] = _cell_text(cell, shared)
        width = max((c for c, v in cells.items() if v not in (None, "")), default=0)
        yield row_number, [cells.get(i) for i in range(1, width + 1)]
        el.clear()


def _workbook_rows(name: str, content: bytes | None, sheet: str | None) -> list[tuple]:
    """All grid rows of one file (a sheet holds at most 1,048,576), or one row
    that tells why there are none."""
    rows: list[tuple] = []
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as z:
            wanted = [(n, member) for n, _, member in _sheets(z) if sheet in (None, n)]
            if not wanted:
                return [(name, None, None, None, f"no sheet named {sheet}")]
            shared = _shared_strings(z)
            for sheet_name, member in wanted:
                with z.open(member) as data:
                    rows.extend((name, sheet_name, number, cells, None) for number, cells in _sheet_rows(data, shared))
        return rows
    except Exception as exc:  # a damaged file is reported, not fatal
        return [(name, None, None, None, f"{type(exc).__name__}: {exc}")]


def decode_workbooks(files: DataFrame, sheet: str | None = "Data") -> DataFrame:
    """The rows of every workbook in ``files`` (``source_workbook``, any text
    that identifies the file, and ``content``), or of one sheet of each: text
    cells from column A to the last non-empty cell, empty cells null.  A file
    that can't be read gives one row with an ``error`` and null cells."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = _workbook_rows(name.as_py(), content.as_py(), sheet)
                for start in range(0, len(rows), OUTPUT_ROWS):
                    columns = zip(*rows[start : start + OUTPUT_ROWS])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(columns, _GRID_ARROW)], schema=_GRID_ARROW
                    )

    return files.select("source_workbook", "content").mapInArrow(decode, GRID_SCHEMA)


def _decode_profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            name = os.path.basename(path)
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for index, (sheet_name, state, member) in enumerate(_sheets(z)):
                        root = ET.fromstring(z.read(member))
                        rows = [int(r.get("r")) for r in root.iterfind(".//{*}row") if r.get("r")]
                        cols = [
                            _column_index(_CELL_REF.match(c.get("r")).group(1))
                            for c in root.iterfind(".//{*}c") if c.get("r")
                        ]
                        pane = root.find(".//{*}pane")
                        frozen = pane.get("topLeftCell") if pane is not None and pane.get("state") == "frozen" else None
                        merged = root.find("{*}mergeCells")
                        out.append((
                            name, sheet_name, index, state, max(rows, default=0), max(cols, default=0),
                            root.find("{*}autoFilter") is not None, frozen,
                            len(merged.findall("{*}mergeCell")) if merged is not None else 0, None,
                        ))
            except Exception as exc:  # a damaged file is reported, not fatal
                out.append((name, None, None, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=[f.split()[0] for f in SHEET_SCHEMA.split(", ")])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xls[xm]")
        .load(folder)
        .select("path", "content")
    )


def scan_workbooks(spark: SparkSession, folder: str, sheet: str | None = "Data") -> DataFrame:
    """Every row of every workbook in ``folder`` (or of one sheet) as text
    cells from column A to the last non-empty cell; empty cells are null."""
    named = _files(spark, folder).withColumn("source_workbook", F.regexp_extract("path", "[^/]+$", 0))
    return decode_workbooks(named, sheet)


def profile_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet of every workbook: state, extent, auto-filter, freeze pane
    and merged-range count."""
    return _files(spark, folder).mapInPandas(_decode_profile, SHEET_SCHEMA)
