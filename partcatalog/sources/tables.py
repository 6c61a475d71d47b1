"""Reading the delivered source tables.

A source folder holds one Parquet table per name (``sheet_rows.parquet``,
``workbook_files.parquet``, ...).  Readers select only the columns a job
uses, so the scan prunes the rest, and apply the documented clean-ups that
every job relies on (retried and repeated rows counted once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog import layout


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def sheet_rows(spark: SparkSession, source_dir: str, sheet: str | None = None) -> DataFrame:
    """Spreadsheet rows ``(source_workbook, source_sheet, physical_row, cells)``.

    A workbook delivered twice repeats its rows exactly; consumers that count
    rows drop those copies on the row key, consumers that take maxima need
    not.  ``sheet`` restricts to one sheet name and is pushed down to the
    Parquet scan.
    """
    df = read_table(spark, source_dir, "sheet_rows").select(
        "source_workbook", "source_sheet", "physical_row", "cells"
    )
    if sheet is not None:
        df = df.where(F.col("source_sheet") == F.lit(sheet))
    return df


def workbook_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "workbook_files")


def has_table(spark: SparkSession, source_dir: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def workbook_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(file_id, content)`` of the delivered files that still exist; none in a
    source folder without this table."""
    if has_table(spark, source_dir, "workbook_contents"):
        return read_table(spark, source_dir, "workbook_contents")
    return spark.createDataFrame([], "file_id bigint, content binary")


def latest_deliveries(files: DataFrame) -> DataFrame:
    """One row per file name: its latest delivery (ties to the higher file_id)."""
    latest = F.max(
        F.struct(
            F.col("delivered_at"),
            F.col("file_id"),
            F.col("product_family"),
            F.col("version_code"),
            F.col("version_name"),
            F.col("modified_at"),
            F.col("folder"),
            F.exists("sheets", lambda s: s["sheet_name"] == layout.DATA_SHEET).alias("has_data_sheet"),
        )
    ).alias("d")
    return files.groupBy("file_name").agg(latest).select("file_name", "d.*")


def part_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup requests with client retries (same lookup_id) counted once."""
    return read_table(spark, source_dir, "part_lookups").dropDuplicates(["lookup_id"])
