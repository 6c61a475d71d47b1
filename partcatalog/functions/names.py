"""Column-name helpers for promoted spreadsheet headers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unique_names(names: list[str]) -> list[str]:
    """Make header names unique in position order.

    A blank name becomes 'Unnamed Column <position>'.  A name already used
    gets '__1', then '__2', ... (counted per name), and the result is
    suffixed again while it still collides, so the first occurrence always
    keeps its name and every result is distinct.  Names compare
    case-sensitively.
    """
    used: set[str] = set()
    suffixes: dict[str, int] = {}
    out: list[str] = []
    for position, raw in enumerate(names, start=1):
        candidate = raw if raw else f"Unnamed Column {position}"
        while candidate in used:
            suffixes[candidate] = suffixes.get(candidate, 0) + 1
            candidate = f"{candidate}__{suffixes[candidate]}"
        used.add(candidate)
        out.append(candidate)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def _unique_names_udf(headers: pd.Series) -> pd.Series:
    return headers.map(lambda names: unique_names([n or "" for n in names]))


def unique_header_names(cleaned_header: Column) -> Column:
    """Vectorized ``unique_names`` over an array column of cleaned header cells
    (already padded to the sheet width).  Runs once per sheet, not per row."""
    return _unique_names_udf(cleaned_header)
