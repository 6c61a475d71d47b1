"""Catalog audits: the constraints of the relational catalog, checked as
queries that return the violating rows, plus row counts and the post-load
reconciliation metrics and checks.

Parquet tables cannot enforce keys, so every load audits its staged tables
with these before publishing them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partcatalog import layout

# Primary keys.
PRIMARY_KEYS: dict[str, list[str]] = {
    "pricebook_versions": ["pricebook_version_id"],
    "pricebook_sections": ["section_id"],
    "parts": ["part_id"],
    "pricebook_items": ["pricebook_item_id"],
    "attribute_definitions": ["attribute_definition_id"],
    "item_attributes": ["item_attribute_id"],
    "item_search_index": ["item_search_index_id"],
    "ingestion_runs": ["ingestion_run_id"],
    "relationship_type_definitions": ["relationship_type_code"],
    "part_relationships": ["relationship_id"],
    "domain_synonyms": ["synonym_id"],
    "item_aliases": ["item_alias_id"],
}

# Unique constraints and unique indexes: (table, name, key columns, row filter or None).
UNIQUE_KEYS: list[tuple[str, str, list[str], str | None]] = [
    ("pricebook_versions", "UQ_pricebook_versions_version_code", ["version_code"], None),
    (
        "pricebook_sections",
        "UQ_pricebook_sections_context",
        ["pricebook_version_id", "section_number_normalized", "sheet_number_normalized", "title_normalized", "source_sheet"],
        None,
    ),
    ("parts", "UQ_parts_part_number_normalized", ["part_number_normalized"], None),
    (
        "pricebook_items",
        "UQ_pricebook_items_source_row",
        ["pricebook_version_id", "source_workbook", "source_sheet", "source_row_number"],
        None,
    ),
    ("attribute_definitions", "UQ_attribute_definitions_attribute_name", ["attribute_name"], None),
    ("item_attributes", "UQ_item_attributes_item_attribute", ["pricebook_item_id", "attribute_definition_id"], None),
    ("item_search_index", "UQ_item_search_index_pricebook_item", ["pricebook_item_id"], None),
    ("pricebook_versions", "UX_pricebook_versions_one_active_per_family", ["product_family"], "is_active"),
    (
        "part_relationships",
        "UX_part_relationships_context",
        [
            "pricebook_version_id", "parent_part_id", "child_part_id", "relationship_type_code",
            "relationship_source", "source_sheet", "source_row_number",
        ],
        None,
    ),
    (
        "domain_synonyms",
        "UX_domain_synonyms_active_term_scope",
        ["term_normalized", "canonical_term_normalized", "scope_key"],
        "is_active",
    ),
    ("item_aliases", "UX_item_aliases_part_alias_normalized", ["part_id", "alias_text_normalized"], "part_id IS NOT NULL"),
    (
        "item_aliases",
        "UX_item_aliases_pricebook_item_alias_normalized",
        ["pricebook_item_id", "alias_text_normalized"],
        "pricebook_item_id IS NOT NULL",
    ),
]

# Foreign keys: (child table, name, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str, str]] = [
    ("pricebook_sections", "FK_pricebook_sections_pricebook_versions", "pricebook_version_id", "pricebook_versions", "pricebook_version_id"),
    ("pricebook_items", "FK_pricebook_items_pricebook_versions", "pricebook_version_id", "pricebook_versions", "pricebook_version_id"),
    ("pricebook_items", "FK_pricebook_items_pricebook_sections", "section_id", "pricebook_sections", "section_id"),
    ("pricebook_items", "FK_pricebook_items_parts", "part_id", "parts", "part_id"),
    ("item_attributes", "FK_item_attributes_pricebook_items", "pricebook_item_id", "pricebook_items", "pricebook_item_id"),
    ("item_attributes", "FK_item_attributes_attribute_definitions", "attribute_definition_id", "attribute_definitions", "attribute_definition_id"),
    ("item_search_index", "FK_item_search_index_pricebook_items", "pricebook_item_id", "pricebook_items", "pricebook_item_id"),
    ("ingestion_runs", "FK_ingestion_runs_pricebook_versions", "pricebook_version_id", "pricebook_versions", "pricebook_version_id"),
    ("part_relationships", "FK_part_relationships_pricebook_versions", "pricebook_version_id", "pricebook_versions", "pricebook_version_id"),
    ("part_relationships", "FK_part_relationships_parent_parts", "parent_part_id", "parts", "part_id"),
    ("part_relationships", "FK_part_relationships_child_parts", "child_part_id", "parts", "part_id"),
    ("part_relationships", "FK_part_relationships_parent_items", "parent_pricebook_item_id", "pricebook_items", "pricebook_item_id"),
    ("part_relationships", "FK_part_relationships_child_items", "child_pricebook_item_id", "pricebook_items", "pricebook_item_id"),
    ("part_relationships", "FK_part_relationships_relationship_types", "relationship_type_code", "relationship_type_definitions", "relationship_type_code"),
    ("item_aliases", "FK_item_aliases_parts", "part_id", "parts", "part_id"),
    ("item_aliases", "FK_item_aliases_pricebook_items", "pricebook_item_id", "pricebook_items", "pricebook_item_id"),
]

# Check constraints: (table, name, rule as SQL).  An unknown result passes.
CHECKS: list[tuple[str, str, str]] = [
    ("ingestion_runs", "CK_ingestion_runs_status", "status IN ('started', 'success', 'failed')"),
    ("part_relationships", "CK_part_relationships_confidence_level", "confidence_level IN ('derived', 'verified', 'manual')"),
    ("part_relationships", "CK_part_relationships_no_self_reference", "parent_part_id <> child_part_id"),
    (
        "part_relationships",
        "CK_part_relationships_no_same_pricebook_item",
        "parent_pricebook_item_id IS NULL OR child_pricebook_item_id IS NULL OR parent_pricebook_item_id <> child_pricebook_item_id",
    ),
    ("item_aliases", "CK_item_aliases_has_target", "part_id IS NOT NULL OR pricebook_item_id IS NOT NULL"),
]

# Required columns and stored text widths: table -> column -> (not null, width or None).
COLUMN_RULES: dict[str, dict[str, tuple[bool, int | None]]] = {
    "pricebook_versions": {
        "pricebook_version_id": (True, None), "product_family": (True, 100), "version_code": (True, 100),
        "version_name": (True, 255), "source_workbook_name": (True, 255), "source_file_hash": (False, 128),
        "is_active": (True, None), "created_at": (True, None),
    },
    "pricebook_sections": {
        "section_id": (True, None), "pricebook_version_id": (True, None), "section_number": (True, 50),
        "section_number_normalized": (True, 50), "sheet_number": (True, 50), "sheet_number_normalized": (True, 50),
        "title": (True, 255), "title_normalized": (True, 255), "source_sheet": (True, 255),
    },
    "parts": {
        "part_id": (True, None), "part_number": (True, 100), "part_number_normalized": (True, 100),
        "is_placeholder": (True, None),
    },
    "pricebook_items": {
        "pricebook_item_id": (True, None), "pricebook_version_id": (True, None), "section_id": (False, None),
        "part_id": (True, None), "description": (False, 1000), "logan_part_number": (False, 100),
        "logan_description": (False, 1000), "complete_assembly_number": (False, 100),
        "is_valid_candidate": (True, None), "invalid_reason": (False, 100), "source_workbook": (True, 255),
        "source_sheet": (True, 255), "source_row_number": (True, None),
    },
    "attribute_definitions": {
        "attribute_definition_id": (True, None), "attribute_name": (True, 100), "display_name": (True, 255),
        "unit_hint": (False, 50),
    },
    "item_attributes": {
        "item_attribute_id": (True, None), "pricebook_item_id": (True, None), "attribute_definition_id": (True, None),
        "attribute_value_text": (True, 500), "attribute_value_normalized": (False, 500),
    },
    "item_search_index": {
        "item_search_index_id": (True, None), "pricebook_item_id": (True, None), "search_text": (True, None),
        "search_text_version": (True, 50),
    },
    "ingestion_runs": {
        "ingestion_run_id": (True, None), "pricebook_version_id": (False, None), "source_workbook_name": (True, 255),
        "input_row_count": (True, None), "output_row_count": (True, None), "valid_candidate_count": (True, None),
        "invalid_candidate_count": (True, None), "duplicate_context_count": (True, None), "status": (True, 50),
        "error_message": (False, None), "started_at": (True, None), "finished_at": (False, None),
    },
    "relationship_type_definitions": {
        "relationship_type_code": (True, 100), "display_name": (True, 255), "description": (False, 1000),
        "is_active": (True, None),
    },
    "part_relationships": {
        "relationship_id": (True, None), "pricebook_version_id": (True, None), "parent_part_id": (True, None),
        "child_part_id": (True, None), "parent_pricebook_item_id": (False, None),
        "child_pricebook_item_id": (False, None), "relationship_type_code": (True, 100),
        "relationship_source": (True, 100), "source_sheet": (False, 255), "source_row_number": (False, None),
        "confidence_level": (True, 50), "is_verified": (True, None), "created_at": (True, None),
    },
    "domain_synonyms": {
        "synonym_id": (True, None), "term": (True, 100), "term_normalized": (True, 100), "canonical_term": (True, 100),
        "canonical_term_normalized": (True, 100), "scope_key": (True, 100), "synonym_type": (False, 50),
        "applies_to_tool_family": (False, 255), "is_active": (True, None),
    },
    "item_aliases": {
        "item_alias_id": (True, None), "part_id": (False, None), "pricebook_item_id": (False, None),
        "alias_text": (True, 255), "alias_text_normalized": (True, 255), "alias_type": (False, 50),
        "source": (False, 100), "is_active": (True, None),
    },
}


def _key_values(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("string") for c in cols])


def _key_text(values: Column) -> Column:
    """Key values as readable text; keys are never compared in this form."""
    return F.concat_ws("|", F.transform(values, lambda v: F.coalesce(v, F.lit(""))))


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames, empty)


def table_row_counts(catalog: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """Row count of each loaded table, by name."""
    names = names or layout.LOADED_TABLES
    frames = [catalog[n].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, frames)


def audit_unique_keys(catalog: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """Key values held by more than one row, per primary key, unique
    constraint and filtered unique index.  Nulls compare equal.  ``only``
    restricts the audit to constraints of those tables.

    Every constraint's key values are projected into one long table and
    counted in a single aggregation, so the audit scans each table once and
    shuffles once, with map-side counting of repeated keys.
    """
    spark = next(iter(catalog.values())).sparkSession
    empty = spark.createDataFrame([], "table_name string, constraint_name string, key_value string, row_count bigint")
    checks = [(t, f"PK_{t}", cols, None) for t, cols in PRIMARY_KEYS.items()] + UNIQUE_KEYS
    frames = []
    for table in dict.fromkeys(t for t, _, _, _ in checks):
        if only is not None and table not in only:
            continue
        keys = [
            F.when(F.coalesce(F.expr(row_filter), F.lit(False)) if row_filter else F.lit(True),
                   F.struct(F.lit(name).alias("constraint_name"), _key_values(cols).alias("key")))
            for t, name, cols, row_filter in checks
            if t == table
        ]
        frames.append(
            catalog[table]
            .select(F.explode(F.filter(F.array(*keys), lambda k: k.isNotNull())).alias("k"))
            .select(F.lit(table).alias("table_name"), "k.constraint_name", "k.key")
        )
    if not frames:
        return empty
    counted = reduce(DataFrame.unionByName, frames).groupBy("table_name", "constraint_name", "key").agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    return counted.where(F.col("row_count") > 1).select(
        "table_name", "constraint_name", _key_text(F.col("key")).alias("key_value"), "row_count"
    )


def audit_foreign_keys(
    catalog: dict[str, DataFrame], only: set[str] | None = None, parents_in: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Child rows whose non-null reference has no parent row.  ``only``
    restricts the audit to keys whose child or parent is one of those tables;
    parents are looked up in ``parents_in`` if it is given.

    All references and all parent keys are stacked into two long tables.
    Distinct references are checked with one anti join on (parent table, key),
    and only missing ones are joined back to their rows."""
    spark = next(iter(catalog.values())).sparkSession
    empty = spark.createDataFrame([], "table_name string, constraint_name string, child_id string, missing_value string")
    refs, parents = [], {}
    for child, name, col, parent, parent_col in FOREIGN_KEYS:
        if only is not None and child not in only and parent not in only:
            continue
        pk = PRIMARY_KEYS[child]
        refs.append(
            catalog[child].where(F.col(col).isNotNull()).select(
                F.lit(child).alias("table_name"),
                F.lit(name).alias("constraint_name"),
                _key_text(_key_values(pk)).alias("child_id"),
                F.lit(parent).alias("parent_table"),
                F.col(col).cast("string").alias("missing_value"),
            )
        )
        parents[parent] = (parents_in or catalog)[parent].select(
            F.lit(parent).alias("parent_table"), F.col(parent_col).cast("string").alias("missing_value")
        )
    if not refs:
        return empty
    all_refs = reduce(DataFrame.unionByName, refs)
    keys = ["parent_table", "missing_value"]
    missing = all_refs.select(*keys).distinct().join(reduce(DataFrame.unionByName, parents.values()), keys, "left_anti")
    return all_refs.join(missing, keys).select(
        "table_name", "constraint_name", "child_id", "missing_value"
    )


def audit_row_rules(catalog: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """Rows breaking a check constraint, a required column or a column width.
    ``only`` restricts the audit to those tables."""
    spark = next(iter(catalog.values())).sparkSession
    empty = spark.createDataFrame([], "table_name string, rule_name string, row_id string")
    frames = []
    for table, columns in COLUMN_RULES.items():
        if only is not None and table not in only:
            continue
        df = catalog[table]
        rules = [(name, F.expr(rule)) for t, name, rule in CHECKS if t == table]
        for col, (not_null, width) in columns.items():
            if not_null:
                rules.append((f"NN_{table}_{col}", F.col(col).isNotNull()))
            if width is not None:
                rules.append((f"LEN_{table}_{col}", F.length(F.col(col)) <= F.lit(width)))
        broken = F.array(*[F.when(~F.coalesce(rule, F.lit(True)), F.lit(name)) for name, rule in rules])
        frames.append(
            df.select(
                _key_text(_key_values(PRIMARY_KEYS[table])).alias("row_id"),
                F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule_name"),
            ).select(F.lit(table).alias("table_name"), "rule_name", "row_id")
        )
    return _union(frames, empty)


def _bounds(rows: DataFrame, columns: set[str]) -> dict[str, tuple] | None:
    """Smallest and largest value of each column that has any; None for a table
    without rows."""
    names = sorted(columns)
    n, *found = rows.agg(F.count(F.lit(1)), *[f(c) for c in names for f in (F.min, F.max)]).first()
    return {c: (found[2 * i], found[2 * i + 1]) for i, c in enumerate(names) if found[2 * i] is not None} if n else None


def audit_added(added: dict[str, DataFrame], before: dict[str, DataFrame]) -> list[str]:
    """``audit_summary`` for a catalog that had no fault ``before`` some rows
    were ``added``: the faults that these rows bring.

    Added rows are compared with earlier ones only where keys may meet: between
    the smallest and the largest of the added keys and references.  Parquet skips
    the rest, so new ids, which follow all earlier ones, read nothing old.
    """
    unique = [(t, cols) for t, cols in PRIMARY_KEYS.items()] + [(t, cols) for t, _, cols, _ in UNIQUE_KEYS]
    bounds = {}
    for table, rows in added.items():
        keys = {c for t, cols in unique if t == table for c in cols}
        bounds[table] = _bounds(rows, keys | {c for child, _, c, _, _ in FOREIGN_KEYS if child == table})

    def within(limits: list[dict[str, tuple]]) -> Column:
        """Rows inside all bounds of one of the ``limits``; nulls are inside, as
        they compare equal."""
        near = [[F.col(c).isNull() | F.col(c).between(low, high) for c, (low, high) in limit.items()] for limit in limits]
        return reduce(or_, [reduce(and_, inside, F.lit(True)) for inside in near], F.lit(False))

    keyed, parents = {}, dict(before)
    for table, rows in added.items():
        found = bounds[table]
        meets = [] if found is None else [{c: found[c] for c in cols if c in found} for t, cols in unique if t == table]
        keyed[table] = rows.unionByName(before[table].where(within(meets)))
    for table in before:
        wanted = [{column: bounds[child][c]} for child, _, c, parent, column in FOREIGN_KEYS
                  if parent == table and c in (bounds.get(child) or {})]
        parents[table] = before[table].where(within(wanted))
        if table in added:
            parents[table] = parents[table].unionByName(added[table])
    children = {name: added.get(name, rows.limit(0)) for name, rows in before.items()}
    return _summary(audit_unique_keys(keyed, set(added)), audit_foreign_keys(children, set(added), parents), audit_row_rules(added, set(added)))


def audit_summary(catalog: dict[str, DataFrame], only: set[str] | None = None) -> list[str]:
    """Violations of any audit per table and rule, with one example each
    (empty when clean).  All three audits run as one aggregation job."""
    return _summary(audit_unique_keys(catalog, only), audit_foreign_keys(catalog, only), audit_row_rules(catalog, only))


def _summary(unique: DataFrame, foreign: DataFrame, rules: DataFrame) -> list[str]:
    found = (
        unique.select(
            "table_name", "constraint_name", F.concat_ws(" x", "key_value", F.col("row_count").cast("string")).alias("what")
        )
        .unionByName(
            foreign.select(
                "table_name", "constraint_name", F.concat_ws(" -> ", "child_id", "missing_value").alias("what")
            )
        )
        .unionByName(
            rules.select("table_name", F.col("rule_name").alias("constraint_name"), F.col("row_id").alias("what"))
        )
        .groupBy("table_name", "constraint_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("what").alias("example"))
        .collect()
    )
    return [f"{r.table_name}.{r.constraint_name}: {r.n} rows, e.g. {r.example}" for r in found]


def validity_breakdown(items: DataFrame) -> DataFrame:
    """Stored items per validity flag."""
    return items.groupBy("is_valid_candidate").agg(F.count(F.lit(1)).cast("long").alias("item_count"))
