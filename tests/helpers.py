"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SOURCE_TABLES = [
    "sheet_rows", "workbook_files", "part_lookups", "match_feedback", "golden_lines", "alias_entries", "synonym_rules",
    "workbook_contents",
]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def normalized(rows, cols: list[str]) -> list[tuple]:
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(zip(cols, r))
        out.append(tuple(_norm(d[c]) for c in cols))
    return sorted(out, key=repr)


def assert_same(spark_df, source_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """The Spark result and the SQL result hold the same rows (any order)."""
    sql_cols, sql_rows = duckdb_rows(source_dir, sql)
    cols = columns or spark_df.columns
    expected = normalized([_Row(dict(zip(sql_cols, r))) for r in sql_rows], cols)
    actual = normalized(spark_df.select(*cols).collect(), cols)
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(actual)} rows from Spark, {len(expected)} from SQL\nmissing: {missing}\nextra: {extra}"
        )
    return len(actual)


class _Row:
    def __init__(self, d):
        self._d = d

    def asDict(self):
        return self._d
