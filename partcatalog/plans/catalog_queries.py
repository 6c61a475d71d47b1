"""Jobs over a published catalog: the catalog tables themselves, row counts,
trace views, audits and the post-load reconciliation.

Each job takes the session and the source folder; the catalog is the one
``load_catalog`` publishes for that folder (built once per session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.functions.text import key_form
from partcatalog.operators import audits
from partcatalog.operators import search
from partcatalog.plans.catalog import load_catalog_into, load_report, new_catalog_root, published_catalog
from partcatalog.session import new_work_path
from partcatalog.sources import files as file_io
from partcatalog.sources.catalog_store import CATALOG_SCHEMAS


def load_catalog(
    spark: SparkSession, source_dir: str, root: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Load every workbook's records into the empty catalog at ``root`` (a
    fresh folder under the shared work folder when omitted) and return the load
    report, one row per workbook with a version code."""
    return load_catalog_into(spark, source_dir, root or new_catalog_root(spark, source_dir), dry_run=dry_run)


def catalog_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return published_catalog(spark, source_dir).tables()


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = catalog_tables(spark, source_dir)[name]
    return df.select(*CATALOG_SCHEMAS[name].fieldNames())


def catalog_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One version per accepted load, one active version per product family."""
    return _table(spark, source_dir, "pricebook_versions")


def catalog_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct section contexts per version with their normalized twins."""
    return _table(spark, source_dir, "pricebook_sections")


def catalog_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One part per distinct normalized part number across all versions."""
    return _table(spark, source_dir, "parts")


def catalog_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded record as an occurrence row, never deduplicated."""
    return _table(spark, source_dir, "pricebook_items")


def catalog_item_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven measurement columns of each item as long attribute rows."""
    return _table(spark, source_dir, "item_attributes")


def catalog_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The search text of every valid loaded item."""
    return _table(spark, source_dir, "item_search_index")


def ingestion_run_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ingestion run per accepted load with its counts and status."""
    return _table(spark, source_dir, "ingestion_runs")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven loaded tables."""
    return audits.table_row_counts(catalog_tables(spark, source_dir))


def validity_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored items per validity flag."""
    return audits.validity_breakdown(catalog_tables(spark, source_dir)["pricebook_items"])


def trace_items(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` items by id with part number, description and lineage."""
    cat = catalog_tables(spark, source_dir)
    first = cat["pricebook_items"].orderBy("pricebook_item_id").limit(limit)
    return first.join(cat["parts"], "part_id", "inner").select(
        "pricebook_item_id", "part_number", "description", "source_workbook", "source_sheet", "source_row_number"
    )


def list_search_text(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """The first ``limit`` index rows with part number, description and a
    300-character preview of the search text."""
    cat = catalog_tables(spark, source_dir)
    first = cat["item_search_index"].orderBy("item_search_index_id").limit(limit)
    return (
        first.join(cat["pricebook_items"], "pricebook_item_id", "inner")
        .join(cat["parts"], "part_id", "inner")
        .select(
            "item_search_index_id",
            "part_number",
            "description",
            F.substring("search_text", 1, 300).alias("search_text_preview"),
        )
    )


def item_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item with its part, version, section and search-text preview."""
    return search.item_context(catalog_tables(spark, source_dir))


def audit_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one row (a correct catalog gives none)."""
    return audits.audit_unique_keys(catalog_tables(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """References to missing parent rows (a correct catalog gives none)."""
    return audits.audit_foreign_keys(catalog_tables(spark, source_dir))


def audit_row_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking checks, required columns or widths (none when correct)."""
    return audits.audit_row_rules(catalog_tables(spark, source_dir))


class PostLoadCheckFailed(RuntimeError):
    """At least one post-load check failed."""


def post_load_checks(
    catalog: dict[str, DataFrame],
    report: DataFrame,
    *,
    expected: dict | None = None,
    allowed_statuses: tuple[str, ...] = (layout.STATUS_SUCCESS,),
    attribute_seeds: int = 11,
    relationship_seeds: int = 3,
) -> DataFrame:
    """The 17 reconciliation checks of a loaded catalog against expected
    figures (taken from the load report unless given)."""
    spark = report.sparkSession
    accepted = report.where(F.col("status") == layout.STATUS_SUCCESS)
    exp = accepted.agg(
        F.count(F.lit(1)).alias("versions"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("items"),
        F.coalesce(F.sum("valid_count"), F.lit(0)).alias("valid"),
        F.coalesce(F.sum("invalid_count"), F.lit(0)).alias("invalid"),
        F.coalesce(F.sum("index_count"), F.lit(0)).alias("index_rows"),
    ).first().asDict()
    exp["runs"] = exp["versions"]
    exp.update(expected or {})

    items = catalog["pricebook_items"]
    versions = catalog["pricebook_versions"]
    runs = catalog["ingestion_runs"]
    index = catalog["item_search_index"]
    counts = {r.table_name: r.row_count for r in audits.table_row_counts(
        catalog, layout.LOADED_TABLES + ["attribute_definitions", "relationship_type_definitions"]).collect()}
    item_metrics = items.agg(
        F.count_if(F.col("is_valid_candidate")).alias("valid"),
        F.count_if(~F.col("is_valid_candidate")).alias("invalid"),
        F.count_if(
            F.col("source_workbook").isNull() | (F.trim("source_workbook") == "")
            | F.col("source_sheet").isNull() | (F.trim("source_sheet") == "")
            | F.col("source_row_number").isNull()
        ).alias("missing_trace"),
    ).first()
    loaded = items.where(F.col("source_workbook").isNotNull()).groupBy("source_workbook").count()
    strays = loaded.join(accepted.select("source_workbook"), "source_workbook", "left_anti")
    mismatch = strays.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    invalid_indexed = index.join(items.where(~F.col("is_valid_candidate")), "pricebook_item_id", "left_semi").count()
    per_family = versions.where(F.col("is_active")).groupBy(key_form(F.col("product_family")).alias("f")).count()
    families = versions.select(key_form(F.col("product_family")).alias("f")).distinct()
    one_active = per_family.where(F.col("count") == 1).count()
    family_count = families.count()
    expected_runs = accepted.select(
        F.col("source_workbook").alias("source_workbook_name"), "record_count", "valid_count", "invalid_count",
        "duplicate_valid_count",
    )
    run_matches = runs.join(
        expected_runs,
        (runs.source_workbook_name == expected_runs.source_workbook_name)
        & (runs.input_row_count == expected_runs.record_count)
        & (runs.output_row_count == expected_runs.record_count)
        & (runs.valid_candidate_count == expected_runs.valid_count)
        & (runs.invalid_candidate_count == expected_runs.invalid_count),
        "left_semi",
    ).count()
    statuses = sorted(r[0] for r in runs.select("status").distinct().collect() if r[0] is not None)

    def eq(name, actual, target, details):
        return (name, actual == target, str(target), str(actual), details)

    def positive(name, actual, details):
        return (name, actual > 0, "> 0", str(actual), details)

    rows = [
        eq("pricebook_versions_count", counts["pricebook_versions"], exp["versions"], "versions equal accepted loads"),
        positive("pricebook_sections_count", counts["pricebook_sections"], "sections were loaded"),
        positive("parts_count", counts["parts"], "parts were loaded"),
        eq("pricebook_items_count", counts["pricebook_items"], exp["items"], "items equal loaded records"),
        positive("item_attributes_count", counts["item_attributes"], "attribute rows were loaded"),
        eq("item_search_index_count", counts["item_search_index"], exp["index_rows"], "index rows equal valid records with search text"),
        eq("ingestion_runs_count", counts["ingestion_runs"], exp["runs"], "one run per accepted load"),
        eq("attribute_seed_count", counts["attribute_definitions"], attribute_seeds, "seeded attribute definitions"),
        eq("relationship_type_seed_count", counts["relationship_type_definitions"], relationship_seeds, "seeded relationship types"),
        eq("valid_candidate_count", item_metrics["valid"], exp["valid"], "items flagged valid"),
        eq("invalid_candidate_count", item_metrics["invalid"], exp["invalid"], "items flagged invalid"),
        eq("invalid_rows_in_search_index_count", invalid_indexed, 0, "invalid items must not be indexed"),
        eq("missing_traceability_count", item_metrics["missing_trace"], 0, "workbook, sheet and row are set"),
        eq("source_workbook_mismatch_count", mismatch, 0, "items come from the loaded workbooks"),
        ("active_pricebook_version_count", one_active == family_count > 0, str(family_count), str(one_active),
         "exactly one active version per product family"),
        eq("ingestion_run_summary_match_count", run_matches, exp["runs"], "run counts equal the load report"),
        ("ingestion_statuses_allowed", bool(statuses) and set(statuses) <= set(allowed_statuses),
         ", ".join(sorted(allowed_statuses)), ", ".join(statuses), "statuses are a non-empty subset of the allowed set"),
    ]
    return spark.createDataFrame(rows, "check_name string, passed boolean, expected string, actual string, details string")


def post_load_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, fail_on_error: bool = True
) -> DataFrame:
    """Reconcile the loaded catalog with its load report: 17 checks.  Writes
    metrics and checks as JSON to ``output_dir`` (default: a fresh folder under
    the shared work folder), then fails if a check failed."""
    store = published_catalog(spark, source_dir)
    checks = post_load_checks(store.tables(), load_report(store))
    file_io.write_report(checks, output_dir or new_work_path(spark, "post-load-checks"))
    if fail_on_error:
        failed = [r.check_name for r in checks.where(~F.col("passed")).select("check_name").collect()]
        if failed:
            raise PostLoadCheckFailed("post-load checks failed: " + ", ".join(failed))
    return checks
