"""Files handed over as bytes: workbooks to records, CSV exports to quality
reports and catalog versions (all contents made up for the tests)."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import os

import pytest

FILES_SCHEMA = (
    "file_id bigint, file_name string, product_family string, version_code string, version_name string, "
    "received_at timestamp, content binary"
)


def hand_over(spark, folder: str, files: list[tuple[str, str | None, bytes]]) -> str:
    """A source folder whose files are ``(name, version code, content)``, ids from 1."""
    at = dt.datetime(2026, 3, 1)
    rows = [(i, n, f"Family {i}", v, f"List {i}", at, c) for i, (n, v, c) in enumerate(files, start=1)]
    spark.createDataFrame(rows, FILES_SCHEMA).write.parquet(f"{folder}/branch_files.parquet")
    return folder


def by_file(df) -> dict[int, dict]:
    return {r.file_id: r.asDict() for r in df.collect()}


def test_cell_values_become_text(spark, scratch):
    from xml.etree import ElementTree as ET

    from partcatalog.sources.workbooks import _cell_text

    def text(attributes: str, inside: str) -> str | None:
        return _cell_text(ET.fromstring(f'<c xmlns="urn:x" {attributes}>{inside}</c>'), ["zero", "one"])

    assert text("", "<v>5.8200000000000003</v>") == "5.82"
    assert text("", "<v>42.0</v>") == "42"
    assert text("", "<v>1E-05</v>") == "0.00001"
    assert text('t="s"', "<v>1</v>") == "one"
    assert text('t="b"', "<v>0</v>") == "False"
    assert text('t="e"', "<v>#REF!</v>") is None
    assert text('t="str"', "<f>T(A1)</f><v>007</v>") == "007"
    assert text('t="inlineStr"', "<is><r><t>Top </t></r><r><t>Sub</t></r><rPh><t>x</t></rPh></is>") == "Top Sub"
    assert text("", "") is None
