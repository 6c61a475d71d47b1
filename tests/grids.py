"""Spreadsheet grids for tests, laid out from rows that name their columns.  All
values are made up for the tests."""

from __future__ import annotations

GRID_SCHEMA = "source_workbook string, source_sheet string, physical_row int, cells array<string>"
BASIC = ["Part #", "Description", "Title", "Section #", "Sheet #"]
HEADERS = [*BASIC, "Hole Size", "Remarks", "Complete Assembly Number"]


def laid_out(rows: list[dict[str, str]], headers: list[str] = HEADERS, above: list[list[str]] | None = None) -> list[list[str | None]]:
    """What stands ``above``, the headers, and the rows.  A row ends with its last
    value, as stored sheets do, and an empty one is a gap."""
    cells = [[row.get(h) for h in headers[: max((headers.index(h) + 1 for h in row), default=0)]] for row in rows]
    return [*(above or []), headers, *cells]


def grid(spark, workbook: str, rows: list[list[str | None]], sheet: str = "Data", first_row: int = 1):
    data = [(workbook, sheet, first_row + i, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, GRID_SCHEMA)


GATE = {"Part #": "vg 20/b", "Description": "Gate valve", "Title": "Valves", "Section #": "12", "Sheet #": "3"}
# A late header, the same part in two spellings around a gap, a placeholder and a
# row without a description.
VALVES = laid_out(
    [
        GATE | {"Hole Size": "2 in", "Remarks": "n/a", "Complete Assembly Number": "CA-9001"},
        {},
        GATE | {"Part #": "VG20/B", "Section #": "14"},
        {"Part #": "tbd", "Description": "Spare seat", "Title": "Valves"},
        {"Part #": "VG21", "Hole Size": "3 in"},
    ],
    above=[["Valves, spring edition"], []],
)
