"""Decoding .xlsx files written here with zipfile (all contents made up)."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape

from grids import VALVES, grid as sheet_grid
from helpers import normalized
from partcatalog.operators import records as rec
from partcatalog.operators import sheets
from partcatalog.sources.workbooks import profile_sheets, scan_workbooks


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, sheets_rows: dict[str, list[list[str | None]]], hidden: set[str] = frozenset()) -> None:
    shared: list[str] = []
    index: dict[str, int] = {}

    def sid(v):
        if v not in index:
            index[v] = len(shared)
            shared.append(v)
        return index[v]

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        entries, rels = [], []
        for i, (name, rows) in enumerate(sheets_rows.items(), start=1):
            state = ' state="hidden"' if name in hidden else ""
            entries.append(f'<sheet name="{escape(name)}" sheetId="{i}"{state} r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/sheet{i}.xml"/>')
            xml_rows = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, value in enumerate(row, start=1):
                    if value is None:
                        continue
                    if value.replace(".", "", 1).isdigit() and not value.startswith("0"):
                        cells.append(f'<c r="{_col(c)}{r}"><v>{value}</v></c>')
                    else:
                        cells.append(f'<c r="{_col(c)}{r}" t="s"><v>{sid(value)}</v></c>')
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            pane = '<sheetViews><sheetView workbookViewId="0"><pane ySplit="1" topLeftCell="A2" state="frozen"/></sheetView></sheetViews>' if i == 1 else ""
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       f'<worksheet xmlns="{main}">{pane}<sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{"".join(entries)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(rels) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{main}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")


def test_decoded_workbook_gives_the_same_records_as_the_grid(spark, scratch):
    folder = os.path.join(scratch, "inbox")
    os.makedirs(folder)
    write_xlsx(os.path.join(folder, "demo.xlsx"), {"Data": VALVES, "Lookup": [["V", "Valves"]]},
               hidden={"Lookup"})
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip file")
    grid = scan_workbooks(spark, folder)
    errors = grid.where("error IS NOT NULL").collect()
    assert [e.source_workbook for e in errors] == ["broken.xlsx"]
    decoded = grid.where("error IS NULL").drop("error")

    def records(g):
        _, rows = sheets.read_data_sheets(g)
        return rec.build_records(rows)

    expected = records(sheet_grid(spark, "demo.xlsx", VALVES))
    cols = expected.columns
    assert normalized(records(decoded).collect(), cols) == normalized(expected.collect(), cols)

    profile = {r.sheet_name: r for r in profile_sheets(spark, folder).where("error IS NULL").collect()}
    assert profile["Data"].state == "visible" and profile["Lookup"].state == "hidden"
    assert profile["Data"].max_row == len(VALVES) and profile["Data"].freeze_pane == "A2"
