"""Judging record exports file by file: their quality and whether they can be
loaded.  ``headers`` has one row per file (``file_id``, ``header``), ``records``
the records of all files with ``file_id`` and ``record_no``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.functions.ordering import top_k_per_group
from partcatalog.functions.text import blank_to_null, cut, flag_is_true
from partcatalog.operators.audits import COLUMN_RULES
from partcatalog.operators.records import EXAMPLE_COLUMNS, INVALID_SAMPLE_COLUMNS, QUALITY_REQUIRED, validate_records
from partcatalog.operators.sheets import strip_text

STATUS_MISSING_COLUMN = "missing_column"
STATUS_NO_VERSION = "no_version"
STATUS_REPEATED_VERSION = "repeated_version"
STATUS_BAD_RECORD = "bad_record"


def _missing(columns: list[str]) -> Column:
    """Those of ``columns`` that a file's header lacks."""
    return F.filter(F.array(*[F.lit(c) for c in columns]), lambda c: ~F.array_contains("header", c))


# -- quality -------------------------------------------------------------------------
QUALITY_COUNTS: dict[str, list[str]] = {  # each count and the columns it needs
    "row_count": [],
    "valid_count": ["is_valid_candidate"],
    "invalid_count": ["is_valid_candidate"],
    "unique_valid_count": ["is_valid_candidate", "part_number_normalized"],
    "duplicate_valid_count": ["is_valid_candidate", "part_number_normalized"],
    "empty_search_text_count": ["search_text"],
}


def export_quality(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Counts per file and the required columns it lacks.  Values compare
    exactly; a count that needs a missing column is null."""
    key = F.col("part_number_normalized")
    keyed = (F.col("is_valid_candidate") == "true") & (strip_text(key) != "")
    counts = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("is_valid_candidate") == "true").alias("valid_count"),
        F.count_if(F.col("is_valid_candidate") == "false").alias("invalid_count"),
        F.count_distinct(F.when(keyed, key)).alias("unique_valid_count"),
        (F.count_if(keyed) - F.count_distinct(F.when(keyed, key))).alias("duplicate_valid_count"),
        F.count_if(strip_text(F.col("search_text")) == "").alias("empty_search_text_count"),
    )
    known = [
        F.when(F.size(_missing(needed)) == 0, F.coalesce(F.col(name), F.lit(0))).cast("long").alias(name)
        if needed else F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
        for name, needed in QUALITY_COUNTS.items()
    ]
    return headers.join(counts, "file_id", "left").select(
        "file_id", known[0], F.size("header").cast("int").alias("column_count"), *known[1:],
        _missing(QUALITY_REQUIRED).alias("missing_required_columns"),
    )


def _listed(ranked: DataFrame, rank: str, columns: list[str], name: str) -> DataFrame:
    """The few ranked rows of each file as one array in rank order."""
    rows = ranked.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct(rank, *columns))).alias(name))
    return rows.select("file_id", name)


def export_samples(records: DataFrame, top: int = 20, samples: int = 25, examples: int = 5) -> DataFrame:
    """Per file: its most frequent invalid reasons, sections and titles, its
    most repeated part numbers with their first records, and its first invalid
    records.  Ties go to the value seen first."""
    columns = ["invalid_reason", "section_number", "title"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counted = (
        records.select("file_id", "record_no", F.inline(pairs))
        .where(strip_text(F.col("value")) != "")
        .groupBy("file_id", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("value_count"), F.min("record_no").alias("first_no"))
    )
    frequent = top_k_per_group(
        counted, ["file_id", "column_name"], [F.desc("value_count"), F.col("first_no")], top, "value_rank"
    )
    repeated = (
        records.where(strip_text(F.col("part_number_normalized")) != "")
        .groupBy("file_id", "part_number_normalized")
        .agg(F.count(F.lit(1)).alias("context_count"), F.min("record_no").alias("first_no"))
        .where("context_count > 1")
    )
    repeated = top_k_per_group(repeated, ["file_id"], [F.desc("context_count"), F.col("first_no")], samples, "sample_rank")
    shown = top_k_per_group(
        records.join(repeated.drop("first_no"), ["file_id", "part_number_normalized"]),
        ["file_id", "sample_rank"], [F.col("record_no")], examples, "example_rank",
    )
    invalid = top_k_per_group(
        records.where("is_valid_candidate = 'false'"), ["file_id"], [F.col("record_no")], samples, "sample_rank"
    )
    return (
        _listed(frequent, "column_name", ["value_rank", "value", "value_count"], "top_values")
        .join(
            _listed(shown, "sample_rank",
                    ["example_rank", "part_number_normalized", "context_count", *EXAMPLE_COLUMNS], "duplicate_parts"),
            "file_id", "full",
        )
        .join(_listed(invalid, "sample_rank", INVALID_SAMPLE_COLUMNS, "invalid_rows"), "file_id", "full")
    )


# -- loading ----------------------------------------------------------------------------
def _refused_files(records: DataFrame) -> DataFrame:
    """``file_id`` of files with a record that can't be stored: it breaks a
    record rule, its row number is too large, it names no workbook, or another
    record of the file has the same workbook, sheet and row number."""
    row = F.col("source_row_number").try_cast("int")
    width = COLUMN_RULES["pricebook_items"]["source_workbook"][1]
    place = records.select("file_id", cut(blank_to_null("source_workbook"), width).alias("workbook"),
                           cut("source_sheet", width).alias("sheet"), row.alias("row"))
    repeated = place.groupBy("file_id", "workbook", "sheet", "row").count().where("count > 1")
    unstorable = place.where("workbook IS NULL OR row IS NULL")
    # Rule violations name workbooks; here they must name files.
    broken = validate_records(records.withColumn("source_workbook", F.col("file_id").cast("string")))
    return (
        broken.select(F.col("source_workbook").cast("long").alias("file_id"))
        .union(repeated.select("file_id")).union(unstorable.select("file_id")).distinct()
    )


def export_statuses(files: DataFrame, headers: DataFrame, records: DataFrame) -> DataFrame:
    """``files`` with ``status``: 'success' or the first reason for refusal.

    A version that is missing an attribute, or has one too long to be stored,
    counts as no version; a version code belongs to the lowest ``file_id``
    that carries it.
    """
    rules = COLUMN_RULES["pricebook_versions"]
    no_version = F.lit(False)
    for column in ("product_family", "version_code", "version_name"):
        no_version = no_version | (strip_text(F.col(column)) == "") | (F.length(column) > rules[column][1])
    owners = files.where(F.col("version_code").isNotNull()).groupBy("version_code").agg(F.min("file_id").alias("owner"))
    refused = _refused_files(records).withColumn("refused", F.lit(True))
    return (
        files.join(headers, "file_id").join(owners, "version_code", "left").join(refused, "file_id", "left")
        .withColumn(
            "status",
            F.when(F.size(_missing(layout.RECORD_COLUMNS)) > 0, F.lit(STATUS_MISSING_COLUMN))
            .when(no_version, F.lit(STATUS_NO_VERSION))
            .when(F.col("owner") < F.col("file_id"), F.lit(STATUS_REPEATED_VERSION))
            .when(F.col("refused"), F.lit(STATUS_BAD_RECORD))
            .otherwise(F.lit(layout.STATUS_SUCCESS)),
        )
        .drop("header", "owner", "refused")
    )


def with_stored_flags(records: DataFrame) -> DataFrame:
    """Records with the validity flag spelled as the catalog load expects it."""
    return records.withColumn(
        "is_valid_candidate", F.when(flag_is_true("is_valid_candidate"), F.lit("true")).otherwise(F.lit("false"))
    )
