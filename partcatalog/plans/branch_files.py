"""Jobs over files that branch offices hand over, starting from their bytes:
workbooks become item records, record exports become catalog versions and
quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.operators import exports, sheets
from partcatalog.operators import records as rec
from partcatalog.operators import tables as tb
from partcatalog.plans.catalog import as_dry_run, publish_loads
from partcatalog.session import new_work_path
from partcatalog.sources import files as file_io
from partcatalog.sources import tables
from partcatalog.sources.record_exports import parse_exports
from partcatalog.sources.workbooks import decode_workbooks


def _files(spark: SparkSession, source_dir: str, suffix: str) -> DataFrame:
    files = tables.read_table(spark, source_dir, "branch_files")
    return files.where(F.lower("file_name").rlike(rf"\.({suffix})$"))


def records_from_workbook_files(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Item records of every handed-over workbook, with the file's id and hash.

    Under ``output_dir`` (default: a fresh folder under the shared work folder)
    it writes the records as headered CSV (``records/``), the build summary as
    JSON (``summary/``) and the files without records that could not be read,
    with the reason, as JSON (``unreadable/``).
    """
    out = (output_dir or new_work_path(spark, "workbook-records")).rstrip("/")
    files = _files(spark, source_dir, "xlsx|xlsm")
    # Names may repeat, so the grid tells workbooks apart by file id.
    named = files.select(F.col("file_id").cast("string").alias("source_workbook"), "content")
    grid_path = new_work_path(spark, "workbook-grid")
    decode_workbooks(named, layout.DATA_SHEET).write.parquet(grid_path)
    decoded = spark.read.parquet(grid_path)

    about = files.select(
        "file_id", "file_name", F.coalesce("version_code", F.lit("")).alias("version"),
        F.sha2("content", 256).alias("source_file_hash"),
    )
    failed = decoded.where("error IS NOT NULL").select(F.col("source_workbook").cast("long").alias("file_id"), "error")
    file_io.write_report(failed.join(about, "file_id").select("file_id", "file_name", "error"), f"{out}/unreadable")

    _, rows = sheets.read_data_sheets(decoded.where("error IS NULL").drop("error"))
    built = rec.build_records(rows).withColumn("file_id", F.col("source_workbook").cast("long"))
    records = built.drop("source_workbook", "pricebook_version").join(about, "file_id").withColumnsRenamed(
        {"file_name": "source_workbook", "version": "pricebook_version"}
    )
    path = new_work_path(spark, "workbook-records")
    records.select("file_id", "source_file_hash", *layout.RECORD_COLUMNS, "physical_row").write.parquet(path)
    records = spark.read.parquet(path)
    file_io.write_records_csv(records, f"{out}/records")
    file_io.write_report(rec.build_report(records), f"{out}/summary")
    return records


def _parsed_exports(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(headers, records)`` of record exports, parsed once and stored."""
    path = new_work_path(spark, "record-exports")
    parse_exports(files).write.parquet(path)
    parsed = spark.read.parquet(path)
    return parsed.where("record_no = 0").select("file_id", "header"), parsed.where("record_no > 0").drop("header")


def csv_quality_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quality of every record export, one row per file, also for files that
    lack columns.  The JSON report in ``output_dir`` (default: a fresh folder
    under the shared work folder) adds each file's most frequent values,
    repeated parts and first invalid records."""
    files = _files(spark, source_dir, "csv")
    headers, records = _parsed_exports(spark, files)
    report = exports.export_quality(headers, records).join(files.select("file_id", "file_name"), "file_id")
    out = output_dir or new_work_path(spark, "export-quality")
    file_io.write_report(report.join(exports.export_samples(records), "file_id", "left"), out)
    return report.select(
        "file_id", "file_name", "row_count", "column_count", "valid_count", "invalid_count", "unique_valid_count",
        "duplicate_valid_count", "empty_search_text_count", "missing_required_columns",
    )


LOAD_COUNTS = [
    "valid_count", "invalid_count", "duplicate_valid_count", "section_count", "part_count", "attribute_count", "index_count",
]
EXPORT_LOAD_SCHEMA = "file_id bigint, source_workbook string, version_code string, status string, record_count bigint, " + ", ".join(
    f"{c} bigint" for c in LOAD_COUNTS
)


def load_catalog_from_csv(
    spark: SparkSession, source_dir: str, root: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Load every record export as one version into the empty catalog at
    ``root`` (default: a fresh folder under the shared work folder).

    Refuses the job when a loaded table already has rows, and single files for
    missing columns, versions or bad records.  All successful loads are audited
    and published at once, with the load report (JSON).  A dry run writes no
    catalog.  Returns one row per file.
    """
    files = _files(spark, source_dir, "csv")
    headers, records = _parsed_exports(spark, files)
    versions = files.select(
        "file_id", "product_family", "version_code", "version_name", F.col("file_name").alias("source_workbook"),
        F.col("received_at").alias("created_at"), F.sha2("content", 256).alias("source_file_hash"),
    )

    def plan(stored: DataFrame, _: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        judged = exports.export_statuses(versions, headers, stored)
        succeeds = F.col("status") == layout.STATUS_SUCCESS
        counts = [F.when(succeeds, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in LOAD_COUNTS]
        report = judged.join(tb.load_counts(stored, "file_id"), "file_id", "left").select(
            "file_id", "source_workbook", "version_code", "status",
            F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"), *counts,
        )
        return report, versions

    records = exports.with_stored_flags(records)
    if dry_run:
        report = as_dry_run(plan(records, None)[0])
    else:
        target = root or new_work_path(spark, "export-catalog")
        report = spark.read.schema(EXPORT_LOAD_SCHEMA).json(publish_loads(spark, target, records, plan, key="file_id"))
    return report.drop("source_workbook")
