"""Lookup jobs: validate the lookup request table and answer every accepted
request against the published catalog in one job, plus the reports built on
those answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.functions.ordering import top_k_per_group
from partcatalog.operators import requests, search
from partcatalog.plans.catalog import published_catalog
from partcatalog.plans.catalog_queries import catalog_tables
from partcatalog.session import new_work_path
from partcatalog.sources import tables


def intake(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.lookup_intake(tables.part_lookups(spark, source_dir))


def stored_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """``intake``, worked out once and kept under the shared work folder, for jobs
    that read it several times."""
    path = new_work_path(spark, "lookup-intake")
    intake(spark, source_dir).write.parquet(path)
    return spark.read.parquet(path)


def lookup_request_intake(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One row per distinct lookup: kind, query key, effective defaults and a
    status.  The non-accepted requests are written as Parquet to
    ``quarantine_dir`` (default: a fresh folder under the shared work folder)."""
    checked = intake(spark, source_dir)
    quarantine_dir = quarantine_dir or new_work_path(spark, "lookup-quarantine")
    checked.where(F.col("status") != "accepted").write.mode("errorifexists").parquet(quarantine_dir)
    return checked.select(*search.INTAKE_COLUMNS)


def accepted_lookups(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return intake(spark, source_dir).where((F.col("status") == "accepted") & (F.col("kind") == kind))


def _write_rejected(spark: SparkSession, source_dir: str, kind: str, rejects_dir: str | None) -> None:
    rejected = intake(spark, source_dir).where((F.col("status") != "accepted") & (F.col("kind") == kind)).select(
        "lookup_id", "request_id", "line_no", "kind", "query_key", F.col("status").alias("reason")
    )
    rejected.write.mode("errorifexists").parquet(rejects_dir or new_work_path(spark, f"{kind}-lookup-rejects"))


def exact_part_lookup(spark: SparkSession, source_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Ranked catalog occurrences for every accepted part-number lookup.  The
    rejected lookups and their reasons are written as Parquet to
    ``rejects_dir`` (default: a fresh folder under the shared work folder)."""
    _write_rejected(spark, source_dir, "part", rejects_dir)
    accepted = accepted_lookups(spark, source_dir, "part")
    store = published_catalog(spark, source_dir)
    return search.listed_lookup(store.listings(accepted.select("query_key")), store.read("pricebook_versions"), accepted)


def assembly_number_lookup(spark: SparkSession, source_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Catalog items matching every accepted assembly-number lookup, ranked by
    match quality; rejected lookups are written as by ``exact_part_lookup``."""
    _write_rejected(spark, source_dir, "assembly", rejects_dir)
    return search.assembly_lookup(catalog_tables(spark, source_dir), accepted_lookups(spark, source_dir, "assembly"))


def single_part_lookup(
    spark: SparkSession, source_dir: str, part_number: str | None = None, include_invalid: bool = False,
    active_only: bool = True, limit: int = layout.DEFAULT_RESULT_LIMIT,
) -> DataFrame:
    """Answer one part-number lookup.  Without a number, it is that of the
    part with the most valid items in active versions.  Invalid requests raise
    ``ValueError``; pass '' to look up a blank number."""
    catalog = catalog_tables(spark, source_dir)
    if part_number is None:
        active = catalog["pricebook_versions"].where("is_active").select("pricebook_version_id")
        listed = catalog["pricebook_items"].where("is_valid_candidate").join(active, "pricebook_version_id", "left_semi")
        top = listed.groupBy("part_id").count().orderBy(F.desc("count"), "part_id").limit(1)
        row = catalog["parts"].join(top, "part_id").select("part_number").first()
        part_number = row.part_number if row else None
    return search.single_lookup(catalog, part_number, include_invalid, active_only, limit)


def lookup_no_hit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted lookups that returned no hit, per kind and query key."""
    accepted = stored_intake(spark, source_dir).where(F.col("status") == "accepted")
    missed = accepted.join(search.answered(catalog_tables(spark, source_dir), accepted), "lookup_id", "left_anti")
    return missed.groupBy("kind", "query_key").agg(
        F.count_distinct("lookup_id").cast("long").alias("lookup_count"),
        F.min("requested_at").alias("first_requested_at"),
    )


def request_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per quote request: lines, accepted lines, answered lines, rejected lines."""
    checked = stored_intake(spark, source_dir)
    accepted = checked.where(F.col("status") == "accepted")
    answered = search.answered(catalog_tables(spark, source_dir), accepted).withColumn("answered", F.lit(True))
    per_line = checked.join(answered, "lookup_id", "left")
    return per_line.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.count_if(F.col("status") == "accepted").cast("long").alias("accepted_lines"),
        F.count_if((F.col("status") == "accepted") & F.coalesce(F.col("answered"), F.lit(False)))
        .cast("long")
        .alias("answered_lines"),
    ).withColumn("rejected_lines", (F.col("line_count") - F.col("accepted_lines")).cast("long"))


def popular_part_lookups(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """Per kind, the most requested query keys among accepted lookups."""
    accepted = intake(spark, source_dir).where(F.col("status") == "accepted")
    counted = accepted.groupBy("kind", "query_key").agg(F.count(F.lit(1)).cast("long").alias("lookup_count"))
    ranked = top_k_per_group(
        counted, ["kind"], [F.col("lookup_count").desc(), F.col("query_key").asc()], limit, "popularity_rank"
    )
    return ranked.select("kind", F.col("popularity_rank").cast("int"), "query_key", "lookup_count")


def unanswered_part_lookups(spark: SparkSession, source_dir: str, catalog: dict[str, DataFrame]) -> DataFrame:
    """Accepted part lookups that the exact lookup can't answer."""
    accepted = stored_intake(spark, source_dir).where("status = 'accepted' AND kind = 'part'")
    return accepted.join(search.answered(catalog, accepted), "lookup_id", "left_anti")


def listed_when_requested(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which editions in force at the moment of a part lookup listed the part."""
    return requests.listed_in_force(catalog_tables(spark, source_dir), accepted_lookups(spark, source_dir, "part"))


def lookup_spelling_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog parts that unanswered part lookups may have meant, one typing
    slip away from what was typed."""
    catalog = catalog_tables(spark, source_dir)
    return requests.spelling_suggestions(catalog, unanswered_part_lookups(spark, source_dir, catalog))


def alternate_parts_from_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts that users accepted in place of the part they had asked for."""
    feedback = tables.read_table(spark, source_dir, "match_feedback")
    return requests.accepted_alternates(catalog_tables(spark, source_dir), accepted_lookups(spark, source_dir, "part"), feedback)


def free_text_part_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog parts whose number is written inside the text of an accepted
    part lookup that the exact lookup can't answer."""
    catalog = catalog_tables(spark, source_dir)
    unanswered = unanswered_part_lookups(spark, source_dir, catalog).select("lookup_id")
    typed = tables.part_lookups(spark, source_dir).select("lookup_id", F.col("query_text").alias("text"))
    return search.part_mentions(catalog, typed.join(unanswered, "lookup_id", "left_semi"))
