"""Every job that has reference SQL returns the same rows as that SQL run in
DuckDB over the same source tables."""

from __future__ import annotations

import pytest

from helpers import assert_same
from partcatalog.plans import analytics as an
from partcatalog.plans import analytics_sql as ans
from partcatalog.plans import catalog_queries as cq
from partcatalog.plans import catalog_sql as cas
from partcatalog.plans import lookups as lk
from partcatalog.plans import lookups_sql as lks
from partcatalog.plans import records as rc
from partcatalog.plans import records_sql as rcs
from partcatalog.streaming import jobs as st

CASES = [
    (rc.build_item_records, rcs.ITEM_RECORDS_SQL),
    (rc.detect_header_rows, rcs.DETECT_HEADER_ROWS_SQL),
    (rc.build_summary, rcs.BUILD_SUMMARY_SQL),
    (rc.invalid_reason_counts, rcs.INVALID_REASON_COUNTS_SQL),
    (rc.duplicate_part_contexts, rcs.DUPLICATE_PART_CONTEXTS_SQL),
    (rc.validate_records, rcs.VALIDATE_RECORDS_SQL),
    (rc.part_spelling_variants, rcs.PART_SPELLING_VARIANTS_SQL),
    (rc.records_csv_roundtrip, rcs.RECORDS_CSV_ROUNDTRIP_SQL),
    (cq.load_catalog, cas.LOAD_CATALOG_SQL),
    (cq.catalog_versions, cas.CATALOG_VERSIONS_SQL),
    (cq.catalog_sections, cas.CATALOG_SECTIONS_SQL),
    (cq.catalog_parts, cas.CATALOG_PARTS_SQL),
    (cq.catalog_items, cas.CATALOG_ITEMS_SQL),
    (cq.catalog_item_attributes, cas.CATALOG_ITEM_ATTRIBUTES_SQL),
    (cq.catalog_search_index, cas.CATALOG_SEARCH_INDEX_SQL),
    (cq.item_context, cas.ITEM_CONTEXT_SQL),
    (cq.table_row_counts, cas.TABLE_ROW_COUNTS_SQL),
    (cq.validity_breakdown, cas.VALIDITY_BREAKDOWN_SQL),
    (cq.trace_items, cas.TRACE_ITEMS_SQL),
    (cq.list_search_text, cas.LIST_SEARCH_TEXT_SQL),
    (lk.lookup_request_intake, lks.LOOKUP_REQUEST_INTAKE_SQL),
    (lk.exact_part_lookup, lks.EXACT_PART_LOOKUP_SQL),
    (lk.assembly_number_lookup, lks.ASSEMBLY_NUMBER_LOOKUP_SQL),
    (lk.lookup_no_hit_report, lks.LOOKUP_NO_HIT_REPORT_SQL),
    (lk.request_coverage, lks.REQUEST_COVERAGE_SQL),
    (lk.popular_part_lookups, lks.POPULAR_PART_LOOKUPS_SQL),
    (lk.listed_when_requested, lks.LISTED_WHEN_REQUESTED_SQL),
    (lk.lookup_spelling_suggestions, lks.LOOKUP_SPELLING_SUGGESTIONS_SQL),
    (lk.alternate_parts_from_feedback, lks.ALTERNATE_PARTS_FROM_FEEDBACK_SQL),
    (an.catalog_version_diff, ans.CATALOG_VERSION_DIFF_SQL),
    (an.part_catalog_footprint, ans.PART_CATALOG_FOOTPRINT_SQL),
    (an.superseded_parts, ans.SUPERSEDED_PARTS_SQL),
    (an.attribute_value_facets, ans.ATTRIBUTE_VALUE_FACETS_SQL),
    (an.attribute_filter_search, ans.ATTRIBUTE_FILTER_SEARCH_SQL),
    (an.cross_reference_map, ans.CROSS_REFERENCE_MAP_SQL),
    (an.no_invention_check, ans.NO_INVENTION_CHECK_SQL),
    (an.keyword_search, ans.KEYWORD_SEARCH_SQL),
    (an.derive_assembly_edges, ans.DERIVE_ASSEMBLY_EDGES_SQL),
    (an.assembly_components, ans.ASSEMBLY_COMPONENTS_SQL),
    (an.part_where_used, ans.PART_WHERE_USED_SQL),
    (an.assembly_closure, ans.ASSEMBLY_CLOSURE_SQL),
    (an.active_alias_entries, ans.ACTIVE_ALIAS_ENTRIES_SQL),
    (an.alias_lookup, ans.ALIAS_LOOKUP_SQL),
    (an.active_synonym_rules, ans.ACTIVE_SYNONYM_RULES_SQL),
    (an.delivery_lateness_report, ans.DELIVERY_LATENESS_REPORT_SQL),
    (an.duplicate_deliveries, ans.DUPLICATE_DELIVERIES_SQL),
    (an.feedback_acceptance_by_rank, ans.FEEDBACK_ACCEPTANCE_BY_RANK_SQL),
    (st.stream_feedback_daily, ans.STREAM_FEEDBACK_DAILY_SQL),
    (st.stream_lookup_volume_hourly, ans.STREAM_LOOKUP_VOLUME_HOURLY_SQL),
    (st.stream_exact_lookups, lks.EXACT_PART_LOOKUP_SQL),
    (st.stream_assembly_lookups, lks.ASSEMBLY_NUMBER_LOOKUP_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql) >= 0


def test_odd_rows_match_reference_sql(spark, data_dir):
    """Nulls, repeated rows and repeated keys in the odd copy of the tables."""
    import os

    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    for job, sql in [(rc.build_item_records, rcs.ITEM_RECORDS_SQL), (lk.lookup_request_intake, lks.LOOKUP_REQUEST_INTAKE_SQL),
                     (an.active_alias_entries, ans.ACTIVE_ALIAS_ENTRIES_SQL), (an.active_synonym_rules, ans.ACTIVE_SYNONYM_RULES_SQL)]:
        assert_same(job(spark, odd), odd, sql) >= 0
