"""Splitting item records into the relational catalog tables.

Ids are dense from 1 in first-seen source order (workbook, sheet, integer
row), assigned with bucketed numbering so no step runs in a single task.
When appending to an existing catalog, new ids continue after the largest
existing id and parts are added only for new normalized numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.functions.ordering import number_in_order
from partcatalog.functions.text import (
    flag_is_true,
    is_blank,
    is_placeholder,
    key_form,
    storage_text,
)


def with_source_order(records: DataFrame) -> DataFrame:
    """Adds ``row_int``, the integer row number used for source order."""
    return records.withColumn("row_int", F.col("source_row_number").try_cast("int"))


def section_values(records: DataFrame) -> DataFrame:
    """Stored section spellings (truncated, blanks defaulted) and their key forms.
    Records that have them already stay as they are."""
    if "sec_title_key" in records.columns:
        return records

    def stored(col: str, width: int, default: str) -> Column:
        cut = F.substring(F.col(col), 1, width)
        return F.when(is_blank(cut), F.lit(default)).otherwise(cut)

    return (
        records.withColumn("sec_number", stored("section_number", layout.WIDTH_SECTION, layout.UNKNOWN_SECTION))
        .withColumn("sec_sheet", stored("sheet_number", layout.WIDTH_SECTION, layout.UNKNOWN_SHEET))
        .withColumn("sec_title", stored("title", layout.WIDTH_TITLE, layout.UNKNOWN_TITLE))
        .withColumn(
            "sec_source_sheet",
            F.when(is_blank("source_sheet"), F.lit(layout.DATA_SHEET)).otherwise(F.col("source_sheet")),
        )
        .withColumn("_keys", F.transform(F.array("sec_number", "sec_sheet", "sec_title"), key_form))
        .withColumns({f"sec_{name}_key": F.col("_keys")[i] for i, name in enumerate(("number", "sheet", "title"))})
        .drop("_keys")
    )


SECTION_KEY = ["pricebook_version_id", "sec_number_key", "sec_sheet_key", "sec_title_key", "sec_source_sheet"]


def part_key(records: DataFrame) -> DataFrame:
    return records.withColumn("part_key", F.substring(F.col("part_number_normalized"), 1, layout.WIDTH_PART))


def load_counts(records: DataFrame, key: str = "source_workbook") -> DataFrame:
    """Per load (``key`` names the column that tells loads apart): the counts a
    load report and an ingestion run carry."""
    recs = part_key(section_values(records.withColumn("pricebook_version_id", F.lit(0))))
    valid = F.col("is_valid_candidate") == "true"
    section = F.concat_ws("\u0001", "sec_number_key", "sec_sheet_key", "sec_title_key", "sec_source_sheet")
    attributes = F.size(
        F.filter(F.array(*[F.col(a) for a in layout.ATTRIBUTE_NAMES]), lambda v: F.trim(F.coalesce(v, F.lit(""))) != "")
    )
    return recs.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("record_count"),
        F.count_if(valid).cast("long").alias("valid_count"),
        F.count_if(F.col("is_valid_candidate") == "false").cast("long").alias("invalid_count"),
        (F.count_if(valid) - F.count_distinct(F.when(valid, F.col("part_number_normalized")))).cast("long").alias(
            "duplicate_valid_count"
        ),
        F.count_distinct(section).cast("long").alias("section_count"),
        F.count_distinct(F.col("part_key")).cast("long").alias("part_count"),
        F.sum(attributes).cast("long").alias("attribute_count"),
        F.count_if(flag_is_true(F.col("is_valid_candidate")) & ~is_blank("search_text"))
        .cast("long")
        .alias("index_count"),
    )


def build_versions(loads: DataFrame, offset: int = 0) -> DataFrame:
    """Version rows for accepted loads, ids in workbook order after ``offset``.

    ``loads`` has ``source_workbook``, ``product_family``, ``version_code``,
    ``version_name``, ``created_at`` and ``source_file_hash``.
    """
    ids = Window.orderBy("source_workbook", "version_code")
    return loads.select(
        (F.row_number().over(ids) + F.lit(offset)).cast("long").alias("pricebook_version_id"),
        "product_family",
        "version_code",
        "version_name",
        F.col("source_workbook").alias("source_workbook_name"),
        "source_file_hash",
        F.lit(False).alias("is_active"),
        "created_at",
    )


def mark_active(versions: DataFrame) -> DataFrame:
    """``is_active`` true only for the latest ``created_at`` of each product
    family (compared in key form), ties to the higher id."""
    w = Window.partitionBy(key_form(F.col("product_family")))
    latest = F.max(F.struct(F.col("created_at"), F.col("pricebook_version_id"))).over(w)
    return versions.withColumn(
        "is_active",
        (latest["pricebook_version_id"] == F.col("pricebook_version_id")),
    )


def build_sections(recs: DataFrame, offset: int = 0) -> DataFrame:
    """One section per version and distinct key forms; spelling of the first
    record; ids by first occurrence."""
    first = recs.groupBy(*SECTION_KEY).agg(
        F.min(
            F.struct(
                F.col("source_workbook").alias("wb"),
                F.col("source_sheet").alias("sh"),
                F.col("row_int").alias("r"),
                F.col("sec_number").alias("n"),
                F.col("sec_sheet").alias("s"),
                F.col("sec_title").alias("t"),
            )
        ).alias("f")
    )
    numbered = number_in_order(
        first.select("*", F.col("f.wb").alias("_wb"), F.col("f.sh").alias("_sh"), F.col("f.r").alias("_r")),
        "section_id",
        order_by=["_wb", "_sh"],
        int_col="_r",
    )
    return numbered.select(
        (F.col("section_id") + F.lit(offset)).cast("long").alias("section_id"),
        "pricebook_version_id",
        F.col("f.n").alias("section_number"),
        F.col("sec_number_key").alias("section_number_normalized"),
        F.col("f.s").alias("sheet_number"),
        F.col("sec_sheet_key").alias("sheet_number_normalized"),
        F.col("f.t").alias("title"),
        F.col("sec_title_key").alias("title_normalized"),
        F.col("sec_source_sheet").alias("source_sheet"),
    )


def build_parts(recs: DataFrame, existing_parts: DataFrame | None = None, offset: int = 0) -> DataFrame:
    """One part per distinct truncated normalized number; spelling and
    placeholder flag of the first record; ids by first occurrence.  With
    ``existing_parts``, only numbers not yet present are returned."""
    first = recs.groupBy("part_key").agg(
        F.min(
            F.struct(
                F.col("source_workbook").alias("wb"),
                F.col("source_sheet").alias("sh"),
                F.col("row_int").alias("r"),
                F.col("part_number").alias("pn"),
                F.col("invalid_reason").alias("reason"),
            )
        ).alias("f")
    )
    if existing_parts is not None:
        first = first.join(
            existing_parts.select(F.col("part_number_normalized").alias("part_key")), "part_key", "left_anti"
        )
    numbered = number_in_order(
        first.select("*", F.col("f.wb").alias("_wb"), F.col("f.sh").alias("_sh"), F.col("f.r").alias("_r")),
        "part_id",
        order_by=["_wb", "_sh"],
        int_col="_r",
    )
    return numbered.select(
        (F.col("part_id") + F.lit(offset)).cast("long").alias("part_id"),
        F.substring(F.col("f.pn"), 1, layout.WIDTH_PART).alias("part_number"),
        F.col("part_key").alias("part_number_normalized"),
        (
            (F.col("f.reason") == F.lit(layout.PLACEHOLDER_PART_NUMBER)) | is_placeholder(F.col("f.pn"))
        ).alias("is_placeholder"),
    )


def build_items(recs: DataFrame, sections: DataFrame, parts: DataFrame, offset: int = 0) -> DataFrame:
    """One item per record, never deduplicated, linked to its version,
    section and part; ids in source order.  Keeps ``search_text`` and the
    attribute columns for the attribute and index tables, and the spellings of
    its part and section for the listings.

    Stored records that are told apart by a ``record_id`` are numbered and linked
    by their keys alone and meet the result once, so their texts move once
    however large the tables of sections and parts are.
    """
    order = ["source_workbook", "source_sheet"]
    stored = "record_id" in recs.columns
    keyed = recs.select("record_id", *order, "row_int", *SECTION_KEY, "part_key") if stored else recs
    numbered = number_in_order(keyed, "item_seq", order_by=order, int_col="row_int")
    section_ids = sections.select(
        "section_id",
        "pricebook_version_id",
        F.col("section_number_normalized").alias("sec_number_key"),
        F.col("sheet_number_normalized").alias("sec_sheet_key"),
        F.col("title_normalized").alias("sec_title_key"),
        F.col("source_sheet").alias("sec_source_sheet"),
        F.struct("section_number", "sheet_number", F.col("title").alias("section_title")).alias("listed_section"),
    )
    part_ids = parts.select(
        "part_id", F.col("part_number_normalized").alias("part_key"), F.col("part_number").alias("listed_part_number")
    )
    joined = numbered.join(section_ids, SECTION_KEY, "left").join(part_ids, "part_key", "inner")
    if stored:
        links = joined.select("record_id", "item_seq", "section_id", "listed_section", "part_id", "listed_part_number")
        joined = recs.join(links, "record_id")
    return joined.select(
        (F.col("item_seq") + F.lit(offset)).cast("long").alias("pricebook_item_id"),
        "pricebook_version_id",
        "section_id",
        "part_id",
        storage_text("description", layout.WIDTH_DESCRIPTION).alias("description"),
        storage_text("logan_part_number", layout.WIDTH_PART).alias("logan_part_number"),
        storage_text("logan_description", layout.WIDTH_DESCRIPTION).alias("logan_description"),
        storage_text("complete_assembly_number", layout.WIDTH_PART).alias("complete_assembly_number"),
        flag_is_true(F.col("is_valid_candidate")).alias("is_valid_candidate"),
        storage_text("invalid_reason", layout.WIDTH_REASON).alias("invalid_reason"),
        storage_text("source_workbook", layout.WIDTH_SOURCE).alias("source_workbook"),
        storage_text("source_sheet", layout.WIDTH_SOURCE).alias("source_sheet"),
        F.col("row_int").alias("source_row_number"),
        F.col("search_text").alias("record_search_text"),
        *layout.ATTRIBUTE_NAMES,
        "listed_section",
        "listed_part_number",
        F.col("part_key").alias("part_number_normalized"),
    )


def _indexed() -> Column:
    """Whether an item of ``build_items`` has a row in the search index."""
    return F.col("is_valid_candidate") & ~is_blank("record_search_text")


def listed_items(items: DataFrame, versions: DataFrame) -> DataFrame:
    """Items of ``build_items`` with what a lookup shows of them, as
    ``search.item_context`` gives it from the finished tables."""
    named = versions.select(
        "pricebook_version_id", "product_family", "version_name", F.col("created_at").alias("version_created_at")
    )
    preview = F.when(_indexed(), F.substring("record_search_text", 1, layout.SEARCH_PREVIEW_CHARS))
    return items.join(named, "pricebook_version_id").select(
        "*", "listed_section.*", F.col("listed_part_number").alias("part_number"), preview.alias("search_text_preview")
    )


def build_item_attributes(items: DataFrame, offset: int = 0) -> DataFrame:
    """The eleven measurement columns as long rows: blanks skipped,
    placeholders and invalid items kept; ids by item, then definition."""
    pairs = F.array(
        *[
            F.struct(F.lit(i).cast("long").alias("def_id"), F.col(name).alias("value"))
            for i, name in enumerate(layout.ATTRIBUTE_NAMES, start=1)
        ]
    )
    long = (
        items.select("pricebook_item_id", F.explode(pairs).alias("a"))
        .where(~is_blank("a.value"))
        .select(
            "pricebook_item_id",
            F.col("a.def_id").alias("attribute_definition_id"),
            F.substring(F.col("a.value"), 1, layout.WIDTH_ATTRIBUTE).alias("attribute_value_text"),
        )
        .withColumn("_order", F.col("pricebook_item_id") * F.lit(16) + F.col("attribute_definition_id"))
    )
    numbered = number_in_order(long, "item_attribute_id", order_by=[], int_col="_order")
    normalized = key_form(F.col("attribute_value_text"))
    return numbered.select(
        (F.col("item_attribute_id") + F.lit(offset)).cast("long").alias("item_attribute_id"),
        "pricebook_item_id",
        "attribute_definition_id",
        "attribute_value_text",
        F.when(normalized == "", F.lit(None).cast("string")).otherwise(normalized).alias("attribute_value_normalized"),
    )


def build_search_index(items: DataFrame, text_version: str = "v1", offset: int = 0) -> DataFrame:
    """One index row per valid item with non-blank search text, ids by item."""
    rows = items.where(_indexed()).select(
        "pricebook_item_id", F.col("record_search_text").alias("search_text")
    )
    numbered = number_in_order(rows, "item_search_index_id", order_by=[], int_col="pricebook_item_id")
    return numbered.select(
        (F.col("item_search_index_id") + F.lit(offset)).cast("long").alias("item_search_index_id"),
        "pricebook_item_id",
        "search_text",
        F.lit(text_version).alias("search_text_version"),
    )


def build_runs(versions: DataFrame, counts: DataFrame, started_at: dt.datetime, finished_at: dt.datetime) -> DataFrame:
    """One successful ingestion run per accepted load (run id = version id)."""
    return versions.join(counts, "version_code", "inner").select(
        F.col("pricebook_version_id").alias("ingestion_run_id"),
        "pricebook_version_id",
        "source_workbook_name",
        F.col("record_count").alias("input_row_count"),
        F.col("record_count").alias("output_row_count"),
        F.col("valid_count").alias("valid_candidate_count"),
        F.col("invalid_count").alias("invalid_candidate_count"),
        F.col("duplicate_valid_count").alias("duplicate_context_count"),
        F.lit(layout.STATUS_SUCCESS).alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
    )
