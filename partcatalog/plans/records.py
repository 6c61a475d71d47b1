"""Record-build jobs: from the delivered spreadsheet rows to item records and
their reports.

Every job takes a SparkSession and the folder holding the source tables, and
returns a lazy DataFrame; the few that also persist output take an output
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.operators import records as rec
from partcatalog.operators import sheets
from partcatalog.session import new_work_path
from partcatalog.sources import files as file_io
from partcatalog.sources import tables


def workbook_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """``source_workbook -> pricebook_version``: the version code of each
    file's latest delivery."""
    latest = tables.latest_deliveries(tables.workbook_files(spark, source_dir))
    return latest.select(
        F.col("file_name").alias("source_workbook"), F.col("version_code").alias("pricebook_version")
    )


def data_sheet_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.sheet_rows(spark, source_dir, layout.DATA_SHEET)


def item_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item records of every delivered workbook's Data sheet, with
    ``physical_row`` after the 27 record columns."""
    _, rows = sheets.read_data_sheets(data_sheet_grid(spark, source_dir))
    return rec.build_records(rows, workbook_versions(spark, source_dir))


def stored_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """``item_records``, built once and kept under the shared work folder, for
    jobs that read them several times."""
    path = new_work_path(spark, "records")
    item_records(spark, source_dir).write.parquet(path)
    return spark.read.parquet(path)


def build_item_records(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Turn the Data sheets of all delivered workbooks into traceable item
    records with a validity verdict and search text.

    Also writes the records as a headered CSV folder (``records/``, the 27
    columns in order) and the build summary as JSON (``summary/``: counts,
    records per invalid reason, first records) under ``output_dir`` (default:
    a fresh folder under the shared work folder).
    """
    records = stored_records(spark, source_dir)
    out = (output_dir or new_work_path(spark, "item-records")).rstrip("/")
    file_io.write_records_csv(records, f"{out}/records")
    file_io.write_report(rec.build_report(records), f"{out}/summary")
    return records


def _reported(report: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a report as JSON to ``output_dir`` or else to a fresh folder
    under the shared work folder, and return it."""
    file_io.write_report(report, output_dir or new_work_path(report.sparkSession, name))
    return report


def detect_header_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header row of every workbook's Data sheet, scored against the layout."""
    return sheets.detect_header_rows(data_sheet_grid(spark, source_dir)).drop("header_cells", "width")


def promote_sheet_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every Data sheet read as named columns, in long form."""
    return sheets.promoted_cells(data_sheet_grid(spark, source_dir))


def header_layout_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct Data-sheet header layouts with their workbook counts."""
    grid = data_sheet_grid(spark, source_dir)
    return sheets.header_census(sheets.header_layouts(sheets.detect_header_rows(grid)))


def preview_data_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-workbook preview of the Data sheet after header detection."""
    layouts, rows = sheets.read_data_sheets(data_sheet_grid(spark, source_dir))
    return sheets.sheet_previews(layouts, rows)


def profile_workbooks(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Inventory of the delivered workbook folder, also written as JSON to
    ``output_dir`` (default: a fresh folder under the shared work folder)."""
    profile = sheets.profile_files(tables.workbook_files(spark, source_dir), data_sheet_grid(spark, source_dir))
    return _reported(profile, output_dir, "workbook-profile")


def build_summary(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Counts over all item records, also written as JSON to ``output_dir``
    (default: a fresh folder under the shared work folder)."""
    return _reported(rec.build_summary(item_records(spark, source_dir)), output_dir, "build-summary")


def invalid_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item records per invalid reason."""
    return rec.invalid_reason_counts(item_records(spark, source_dir))


def top_record_values(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """The most frequent section numbers, titles and invalid reasons."""
    return rec.top_values(item_records(spark, source_dir), ["section_number", "title", "invalid_reason"], limit)


def duplicate_part_contexts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recurrence of normalized part numbers over all and over valid records."""
    return rec.duplicate_part_contexts(item_records(spark, source_dir))


def validate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that would make a catalog load refuse, one row per failed rule."""
    return rec.validate_records(item_records(spark, source_dir).drop("physical_row"))


def part_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized part numbers written in more than one way."""
    return rec.part_spelling_variants(item_records(spark, source_dir))


def records_csv_roundtrip(spark: SparkSession, source_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Write the item records as headered CSV and read them back as text.

    ``csv_dir`` defaults to a fresh folder under the session's shared work
    folder.  The result equals the written records exactly.
    """
    target = csv_dir or new_work_path(spark, "records-csv")
    file_io.write_records_csv(item_records(spark, source_dir), target)
    return file_io.read_records_csv(spark, target)


def duplicate_part_samples(spark: SparkSession, source_dir: str, limit: int = 25) -> DataFrame:
    """The most repeated normalized part numbers with their first rows."""
    return rec.duplicate_part_samples(item_records(spark, source_dir), limit)


def invalid_row_samples(spark: SparkSession, source_dir: str, limit: int = 25) -> DataFrame:
    """The first invalid records in source order."""
    return rec.invalid_row_samples(item_records(spark, source_dir), limit)


def quality_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The data-quality report over all item records, in long form, also
    written as JSON to ``output_dir`` (default: a fresh folder under the shared
    work folder)."""
    report = rec.quality_report(stored_records(spark, source_dir).drop("physical_row"))
    return _reported(report, output_dir, "quality-report")
