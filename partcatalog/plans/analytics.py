"""Jobs for catalog analytics, part graphs, aliases and synonyms, deliveries,
feedback, approximate statistics, learned models and the golden-set
evaluation.  Each takes the session and the source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.functions.text import assembly_key, assembly_query_key, key_form, normalize_part_number
from partcatalog.functions.times import utc_instant
from partcatalog.operators import aliases as al
from partcatalog.operators import audits
from partcatalog.operators import catalog_analytics as ca
from partcatalog.operators import graph
from partcatalog.operators import models
from partcatalog.operators import retrieval
from partcatalog.operators import search
from partcatalog.operators import usage
from partcatalog.plans.catalog import LoadRefused, published_catalog
from partcatalog.plans.catalog_queries import catalog_tables
from partcatalog.plans.lookups import accepted_lookups, intake
from partcatalog.plans.records import item_records
from partcatalog.sources import files as file_io
from partcatalog.sources import tables


# -- catalog analytics --------------------------------------------------------------
def catalog_version_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts added, removed and kept between consecutive versions of a family."""
    return ca.version_diff(catalog_tables(spark, source_dir))


def part_catalog_footprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each part occurs: items, versions, families, first and latest version."""
    return ca.part_footprint(catalog_tables(spark, source_dir))


def superseded_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts listed in an older version of a family but missing from its active one."""
    return ca.superseded_parts(catalog_tables(spark, source_dir))


def attribute_value_facets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items and parts per attribute and normalized value, over valid items."""
    return ca.attribute_facets(catalog_tables(spark, source_dir))


def attribute_filter_search(
    spark: SparkSession, source_dir: str, attribute_name: str = "overshot_od", value: str = '5 7/8"'
) -> DataFrame:
    """Valid items in active versions whose attribute has the given value."""
    return ca.attribute_filter(catalog_tables(spark, source_dir), attribute_name, value)


def measurements_in_inches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored measurements as numbers, so that sizes written differently compare."""
    return ca.measurements(catalog_tables(spark, source_dir))


def part_specification_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each part's measurements changed from edition to edition of a family."""
    return ca.specification_history(catalog_tables(spark, source_dir))


def cross_reference_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog parts and their cross-reference numbers."""
    return ca.cross_references(catalog_tables(spark, source_dir))


def no_invention_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shown candidates whose part number is not in the approved catalog."""
    feedback = tables.read_table(spark, source_dir, "match_feedback")
    return ca.invented_parts(catalog_tables(spark, source_dir), feedback)


def keyword_search(spark: SparkSession, source_dir: str, limit: int = 50) -> DataFrame:
    """Indexed items ranked for each golden line by shared words."""
    lines = tables.read_table(spark, source_dir, "golden_lines")
    return ca.keyword_hits(catalog_tables(spark, source_dir), lines, limit)


def catalog_search_by_text(spark: SparkSession, source_dir: str, limit: int = 50) -> DataFrame:
    """Indexed items ranked for each golden line by free-text relevance."""
    lines = tables.read_table(spark, source_dir, "golden_lines")
    return ca.text_hits(catalog_tables(spark, source_dir), lines, limit)


# -- part graph -----------------------------------------------------------------------
def publish_assembly_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the assembly edges and make them the catalog's part relationship
    table, audited and published at once.  An unchanged catalog gives the same
    rows and ids again, in place of the earlier ones."""
    store = published_catalog(spark, source_dir)
    version, current = store.version(), store.manifest()
    txn = store.new_transaction()
    edges = graph.as_relationships(graph.assembly_edges(store.tables())).withColumn("created_at", F.current_timestamp())
    path = store.stage(txn, "part_relationships", edges)
    staged = store.tables() | {"part_relationships": store.read("part_relationships", [path])}
    if problems := audits.audit_summary(staged, only={"part_relationships"}):
        store.discard(txn)
        raise LoadRefused("derived edges failed their audits: " + "; ".join(problems))
    store.publish(current | {"part_relationships": [path]}, version)
    return staged["part_relationships"]


def derive_assembly_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assembly-to-component edges derived from complete assembly numbers, as
    published in the catalog's part relationship table."""
    return publish_assembly_edges(spark, source_dir).select(*graph.EDGE_COLUMNS)


def assembly_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill of components per assembly part."""
    cat = catalog_tables(spark, source_dir)
    return graph.components(cat, graph.assembly_edges(cat))


def part_where_used(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every accepted part lookup, the assemblies containing the part."""
    cat = catalog_tables(spark, source_dir)
    return graph.where_used(cat, graph.assembly_edges(cat), accepted_lookups(spark, source_dir, "part"))


def assembly_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """All parts reachable below each assembly, with the shortest depth."""
    return graph.transitive_closure(graph.assembly_edges(catalog_tables(spark, source_dir)))


# -- aliases and synonyms --------------------------------------------------------------
def active_alias_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current alias set: latest entry per part and alias, when active."""
    return al.current_aliases(tables.read_table(spark, source_dir, "alias_entries"))


def alias_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog parts reached through active aliases for every part lookup."""
    return al.alias_matches(
        catalog_tables(spark, source_dir), active_alias_entries(spark, source_dir), accepted_lookups(spark, source_dir, "part")
    )


def part_equivalence_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog parts tied together by active aliases, transitively."""
    return graph.equivalence_groups(catalog_tables(spark, source_dir), active_alias_entries(spark, source_dir))


def active_synonym_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current synonym rules: latest rule per term and scope, when active."""
    return al.current_synonym_rules(tables.read_table(spark, source_dir, "synonym_rules"))


def apply_domain_synonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quote-line text rewritten into canonical terms with the global rules."""
    rules = active_synonym_rules(spark, source_dir).where(F.col("scope") == "global")
    lines = tables.read_table(spark, source_dir, "golden_lines")
    return al.apply_synonyms(lines, rules, "rfq_text", "golden_id")


# -- deliveries and feedback -------------------------------------------------------------
def delivery_lateness_report(spark: SparkSession, source_dir: str, threshold_days: float = 7.0) -> DataFrame:
    """Late workbook deliveries per product family and delivery month."""
    return usage.delivery_lateness(tables.workbook_files(spark, source_dir), threshold_days)


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbook files delivered more than once, with their history."""
    return usage.duplicate_deliveries(tables.workbook_files(spark, source_dir))


def fingerprint_workbooks(spark: SparkSession, source_dir: str, files_root: str | None = None) -> DataFrame:
    """SHA-256 of every expected workbook file: of its bytes in the table
    ``workbook_contents`` or, given ``files_root``, of the file at
    ``<files_root>/<folder>/<file_name>``.  Null when the file is absent."""
    files = tables.workbook_files(spark, source_dir).select("file_id", "file_name", "folder")
    if files_root is not None:
        return file_io.fingerprint_files(spark, files, files_root)
    return file_io.fingerprint_contents(files, tables.workbook_contents(spark, source_dir))


def feedback_acceptance_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceptance of shown candidates by the rank they were shown at."""
    return usage.acceptance_counts(tables.read_table(spark, source_dir, "match_feedback"), "shown_rank")


# -- approximate statistics ----------------------------------------------------------------
def approx_distinct_parts_per_family(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct valid part numbers per product family."""
    latest = tables.latest_deliveries(tables.workbook_files(spark, source_dir)).select(
        F.col("file_name").alias("source_workbook"), key_form(F.col("product_family")).alias("product_family"),
        F.col("product_family").isNull().alias("no_family"),
    )
    records = item_records(spark, source_dir).where(F.col("is_valid_candidate") == "true").select(
        "source_workbook", "part_number_normalized"
    )
    valid = records.join(latest.where(~F.col("no_family")), "source_workbook", "inner")
    return usage.approx_distinct_per_group(valid, "product_family", "part_number_normalized").withColumnRenamed(
        "distinct_estimate", "distinct_parts_estimate"
    )


def approx_popular_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query keys making up at least 1% of accepted lookups."""
    keys = intake(spark, source_dir).where(F.col("status") == "accepted").select("query_key")
    return usage.heavy_hitters(keys, "query_key").withColumnRenamed("count_estimate", "lookup_count_estimate")


def approx_lookup_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of the request-to-receipt delay of lookups."""
    lookups = tables.part_lookups(spark, source_dir).select(
        ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1e6)).alias("delay_seconds")
    )
    return usage.approx_quantiles(lookups, "delay_seconds", [0.5, 0.9, 0.99, 0.999]).select(
        F.col("quantile").cast("double"), F.col("value").cast("double").alias("delay_seconds")
    )


# -- learned models -----------------------------------------------------------------------
def feedback_acceptance_model(spark: SparkSession, source_dir: str, cutoff: str = "2026-10-01 00:00:00") -> DataFrame:
    """Acceptance probability of later feedback rows, learned from earlier ones."""
    return models.acceptance_model(tables.read_table(spark, source_dir, "match_feedback"), cutoff)


def tool_family_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted tool family of held-out golden lines from their text."""
    return models.tool_family_model(tables.read_table(spark, source_dir, "golden_lines"))


# -- evaluation -------------------------------------------------------------------------
def golden_set_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score both lookups against the reviewed golden set: top-1 accuracy,
    recall at 3 and 5, mean reciprocal rank and no-invention rate."""
    cat = catalog_tables(spark, source_dir)
    lines = tables.read_table(spark, source_dir, "golden_lines")
    kind = F.lower(F.trim(F.col("lookup_kind")))
    evaluated = lines.where(
        F.col("lookup_text").isNotNull() & kind.isin("part", "assembly") & F.col("expected_part_number").isNotNull()
    ).select(
        F.col("golden_id").alias("lookup_id"),
        kind.alias("kind"),
        F.when(kind == "part", normalize_part_number(F.col("lookup_text")))
        .otherwise(assembly_query_key(F.col("lookup_text")))
        .alias("query_key"),
        normalize_part_number(F.col("expected_part_number")).alias("expected_key"),
        F.lit(layout.DEFAULT_RESULT_LIMIT).alias("effective_limit"),
        F.lit(False).alias("effective_include_invalid"),
        F.lit(True).alias("effective_active_only"),
    )
    runnable = evaluated.where(F.col("query_key") != "")
    hits = search.exact_lookup(cat, runnable.where(F.col("kind") == "part")).unionByName(
        search.assembly_lookup(cat, runnable.where(F.col("kind") == "assembly")).drop(
            "matched_assembly_number_normalized", "assembly_match_rank"
        )
    )
    first = (
        hits.join(evaluated.select("lookup_id", "expected_key"), "lookup_id")
        .where(F.col("part_number_normalized") == F.col("expected_key"))
        .groupBy("lookup_id")
        .agg(F.min("result_rank").alias("r"))
    )
    scored = evaluated.select("lookup_id").join(first, "lookup_id", "left")
    metrics = scored.agg(
        F.count(F.lit(1)).cast("long").alias("evaluated_lines"),
        F.avg(F.when(F.col("r") <= 1, 1.0).otherwise(0.0)).alias("top1_accuracy"),
        F.avg(F.when(F.col("r") <= 3, 1.0).otherwise(0.0)).alias("recall_at_3"),
        F.avg(F.when(F.col("r") <= 5, 1.0).otherwise(0.0)).alias("recall_at_5"),
        F.avg(F.coalesce(F.lit(1.0) / F.col("r"), F.lit(0.0))).alias("mean_reciprocal_rank"),
    )
    known = cat["parts"].select(F.col("part_id").alias("pid"))
    invention = hits.join(known, hits.part_id == known.pid, "left").agg(
        F.count(F.lit(1)).alias("n"), F.count("pid").alias("known")
    ).select(F.when(F.col("n") > 0, F.col("known") / F.col("n")).otherwise(F.lit(1.0)).alias("no_invention_rate"))
    m = metrics.first()
    all_lines = lines.count()
    rate = invention.first()["no_invention_rate"]
    row = (
        int(m["evaluated_lines"]),
        int(all_lines - m["evaluated_lines"]),
        *[float(m[c] or 0.0) for c in ["top1_accuracy", "recall_at_3", "recall_at_5", "mean_reciprocal_rank"]],
        float(rate),
    )
    return spark.createDataFrame(
        [row],
        "evaluated_lines bigint, skipped_lines bigint, top1_accuracy double, recall_at_3 double, "
        "recall_at_5 double, mean_reciprocal_rank double, no_invention_rate double",
    )


# -- appending versions ---------------------------------------------------------------------
def append_catalog_version(
    spark: SparkSession, source_dir: str, cutoff: str = "2026-07-01 00:00:00", root: str | None = None
) -> DataFrame:
    """Build a catalog from workbooks delivered before ``cutoff`` (by their
    latest delivery), then append the rest as new versions.  Returns every
    version with its activity flag and whether it came in the append."""
    from partcatalog.plans.catalog import append_versions, load_catalog_into
    from partcatalog.session import new_work_path
    from partcatalog.sources.catalog_store import CatalogStore

    target = root or new_work_path(spark, "catalog-append")
    latest = tables.latest_deliveries(tables.workbook_files(spark, source_dir)).select(
        F.col("file_name").alias("source_workbook"), "delivered_at"
    )
    at = utc_instant(cutoff)
    early = latest.where(F.col("delivered_at") < at).select("source_workbook")
    late = latest.where(F.col("delivered_at") >= at).select("source_workbook")
    load_catalog_into(spark, source_dir, target, workbooks=early)
    first_max = CatalogStore(spark, target).read("pricebook_versions").agg(F.max("pricebook_version_id")).first()[0] or 0
    append_versions(spark, source_dir, target, late)
    versions = CatalogStore(spark, target).read("pricebook_versions")
    return versions.select(
        "version_code", "product_family", "created_at", "is_active",
        (F.col("pricebook_version_id") > F.lit(first_max)).alias("appended"),
    )


# -- retrieval beyond exact keys ------------------------------------------------------------
def semantic_vector_retrieval(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """Catalog items closest in meaning to each golden line's text, by the word
    vectors of the table ``word_vectors``, resolved to catalog rows."""
    catalog = catalog_tables(spark, source_dir)
    lines = tables.read_table(spark, source_dir, "golden_lines")
    hits = ca.similar_items(catalog, lines, tables.read_table(spark, source_dir, "word_vectors"), limit)
    items = catalog["pricebook_items"].select("pricebook_item_id", "part_id", "description")
    return hits.join(items, "pricebook_item_id").join(catalog["parts"], "part_id").select(
        "golden_id", "result_rank", "pricebook_item_id", "part_number", "description", F.col("score").alias("similarity")
    )


def candidate_evidence_ranking(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """One ranked candidate list per golden line, fusing exact, assembly,
    alias, attribute and keyword evidence, with the kinds that contributed.
    Evidence is combined per part before the list is cut."""
    cat = catalog_tables(spark, source_dir)
    lines = tables.read_table(spark, source_dir, "golden_lines")
    kind = F.lower(F.trim(F.col("lookup_kind")))
    asked = lines.where(F.col("lookup_text").isNotNull()).select(
        "golden_id", kind.alias("kind"),
        F.when(kind == "part", normalize_part_number(F.col("lookup_text")))
        .when(kind == "assembly", assembly_query_key(F.col("lookup_text"))).alias("query_key"),
    ).where("query_key != ''")
    by_part, by_assembly = asked.where("kind = 'part'"), asked.where("kind = 'assembly'")
    active = cat["pricebook_versions"].where("is_active").select("pricebook_version_id")
    items = cat["pricebook_items"].where("is_valid_candidate").join(active, "pricebook_version_id", "left_semi")

    def evidence(found: DataFrame, name: str, strength: Column) -> DataFrame:
        return found.select("golden_id", "part_id", F.lit(name).alias("kind"), strength.alias("strength"))

    numbers = cat["parts"].select("part_id", F.col("part_number_normalized").alias("query_key"))
    exact = by_part.join(numbers, "query_key").join(items.select("part_id"), "part_id", "left_semi")
    stored = items.select("part_id", assembly_key("complete_assembly_number").alias("k")).where("k != ''").distinct()
    matches = search.assembly_matches(stored.select("k").distinct(), by_assembly.select(F.col("query_key").alias("q")).distinct())
    assembly = by_assembly.join(matches.withColumnRenamed("q", "query_key"), "query_key").join(stored, "k")
    aliases = al.alias_matches(
        cat, active_alias_entries(spark, source_dir), by_part.withColumnRenamed("golden_id", "lookup_id")
    ).withColumnRenamed("lookup_id", "golden_id")
    sizes = lines.select("golden_id", F.explode(F.regexp_extract_all(
        F.lower(F.coalesce("rfq_text", F.lit(""))), F.lit(r"(\d+ \d+/\d+|\d+\.\d+)"), 0)).alias("size")).distinct()
    listed_sizes = cat["item_attributes"].select(
        "pricebook_item_id", F.regexp_replace("attribute_value_normalized", r'\s*("|″|in)$', "").alias("size")
    ).join(sizes.select("size").distinct(), "size", "left_semi").join(items.select("pricebook_item_id", "part_id"), "pricebook_item_id")
    part_sizes = listed_sizes.select("size", "part_id").distinct()
    named = (
        evidence(exact, "exact", F.lit(1.0))
        .unionByName(evidence(assembly, "assembly", F.lit(1.0) - F.col("rank") * F.lit(0.25)))
        .unionByName(evidence(aliases, "alias", F.lit(1.0)))
    )
    # A size fits very many parts: only those that can reach the list become candidates.
    pairs = named.select("golden_id", "part_id").unionByName(ca.sized_parts(cat, lines, sizes, part_sizes, limit)).distinct()
    words = ca.keyword_parts(cat, lines, pairs, limit)
    candidates = pairs.unionByName(words.select("golden_id", "part_id")).distinct()
    attribute = candidates.join(sizes, "golden_id").join(part_sizes, ["size", "part_id"])
    named = named.unionByName(evidence(attribute, "attribute", F.lit(1.0)))
    fused = retrieval.fuse_evidence(named.unionByName(evidence(words, "keyword", F.col("strength"))), limit)
    return fused.join(cat["parts"].select("part_id", "part_number"), "part_id").select(
        "golden_id", "result_rank", "part_id", "part_number", "score", "explanation")


def learned_candidate_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact-lookup candidates re-ranked by the acceptance probability a
    model trained on all labeled user feedback gives them."""
    feedback = tables.read_table(spark, source_dir, "match_feedback")
    score = models.fit_acceptance(models.labeled_feedback(feedback))
    candidates = search.exact_lookup(catalog_tables(spark, source_dir), accepted_lookups(spark, source_dir, "part"))
    features = candidates.select(
        "lookup_id", "pricebook_item_id", F.col("result_rank").alias("shown_rank"),
        F.lit(None).cast("string").alias("user_code"), F.col("part_number_normalized").alias("part_key"),
    )
    scored = score(features).select("lookup_id", "pricebook_item_id", "acceptance_probability")
    return retrieval.rerank(candidates.select("lookup_id", "result_rank", "pricebook_item_id", "part_number"), scored).select(
        "lookup_id", "learned_rank", "result_rank", "pricebook_item_id", "part_number",
        F.round("acceptance_probability", 6).alias("acceptance_probability"),
    )
