"""Order-dependent numbering without a single-task window.

Catalog ids are dense from 1 in source order, and record row numbers count the
kept rows of one sheet.  A plain ``row_number()`` over the whole table (or over
one workbook that may hold a third of all rows) would run in a single task.
These helpers split the order into buckets, count each bucket, take running
offsets over the small table of bucket counts and then number rows inside each
bucket, so every window stays small whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 1 << 16


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_in_order(
    df: DataFrame,
    out_col: str,
    *,
    group_by: Sequence[str] = (),
    order_by: Sequence[str],
    int_col: str,
    then_by: Sequence[str] = (),
    bucket_rows: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within ``group_by``,
    ordered by ``order_by``, the integer column ``int_col`` and ``then_by``.

    These columns together must be unique within a group.  With no
    ``group_by`` this gives dense ids from 1 over the whole table.
    """
    bucket_rows = bucket_rows or BUCKET_ROWS
    bucket = "_pc_bucket"
    offset = "_pc_offset"
    count = "_pc_count"
    keyed = df.withColumn(bucket, F.expr(f"CAST(`{int_col}` AS BIGINT) div {int(bucket_rows)}"))
    bucket_keys = [*group_by, *order_by, bucket]
    counts = keyed.groupBy(*bucket_keys).agg(F.count(F.lit(1)).alias(count))
    running = Window.orderBy(*order_by, bucket).rowsBetween(Window.unboundedPreceding, -1)
    if group_by:
        running = Window.partitionBy(*group_by).orderBy(*order_by, bucket).rowsBetween(
            Window.unboundedPreceding, -1
        )
    offsets = counts.withColumn(offset, F.coalesce(F.sum(count).over(running), F.lit(0))).drop(count)
    inner = Window.partitionBy(*bucket_keys).orderBy(int_col, *then_by)
    return (
        keyed.join(offsets, bucket_keys, "inner")
        .withColumn(out_col, (F.col(offset) + F.row_number().over(inner)).cast("long"))
        .drop(bucket, offset)
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "result_rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    ``k`` is a literal, so Spark plans a partial group limit before the
    shuffle and a hot group never reaches the final window whole.
    """
    w = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))
