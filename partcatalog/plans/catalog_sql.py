"""Reference SQL (DuckDB dialect) for the catalog a load publishes and the
jobs that read it, over the source tables registered as views.  The whole
load is restated as common table expressions: record build, per-workbook
validation, then the seven tables with ids from ``row_number`` in source
order."""

from __future__ import annotations

from partcatalog import layout
from partcatalog.plans.records_sql import ITEM_RECORDS_SQL, clean, placeholder


def key(expr: str) -> str:
    return f"lower({clean(expr)})"


def stored(expr: str, width: int) -> str:
    """Blank to NULL, then cut to width."""
    return f"(CASE WHEN {clean(expr)} = '' THEN NULL ELSE substr({expr}, 1, {width}) END)"


def _defaulted(expr: str, width: int, default: str) -> str:
    return f"(CASE WHEN {clean(f'substr({expr}, 1, {width})')} = '' THEN '{default}' ELSE substr({expr}, 1, {width}) END)"


_ATTRIBUTES = " UNION ALL ".join(
    f"SELECT pricebook_item_id, {i} AS attribute_definition_id, {name} AS value FROM item_values"
    for i, name in enumerate(layout.ATTRIBUTE_NAMES, start=1)
)

CATALOG_CTES = f"""
records AS ({ITEM_RECORDS_SQL}),
latest AS (
    SELECT file_name,
           arg_max(product_family, (delivered_at, file_id)) AS product_family,
           arg_max(version_code, (delivered_at, file_id)) AS version_code,
           arg_max(version_name, (delivered_at, file_id)) AS version_name,
           arg_max(list_contains([s.sheet_name FOR s IN sheets], 'Data'), (delivered_at, file_id)) AS has_data,
           arg_max(file_id, (delivered_at, file_id)) AS file_id, max(delivered_at) AS delivered_at
    FROM workbook_files GROUP BY file_name
),
refused AS (
    SELECT DISTINCT source_workbook FROM records
    WHERE {clean('part_number')} = '' OR {clean('part_number_normalized')} = ''
       OR NOT regexp_full_match(source_row_number, '[0-9]+')
),
loads AS (
    SELECT l.file_name AS source_workbook, l.*, sha256(c.content) AS source_file_hash,
           (l.has_data OR l.file_name IN (SELECT source_workbook FROM records))
           AND l.file_name NOT IN (SELECT source_workbook FROM refused)
           AND {clean('product_family')} <> '' AND {clean('version_name')} <> '' AND length(product_family) <= 100
           AND length(version_code) <= 100 AND length(version_name) <= 255 AS fit
    FROM latest l LEFT JOIN workbook_contents c USING (file_id)
    WHERE {clean('version_code')} <> ''
),
accepted AS (
    SELECT * FROM loads
    WHERE fit QUALIFY row_number() OVER (PARTITION BY version_code ORDER BY delivered_at, source_workbook) = 1
),
versions_raw AS (
    SELECT row_number() OVER (ORDER BY source_workbook)::BIGINT AS pricebook_version_id,
           product_family, version_code, version_name, source_workbook AS source_workbook_name,
           source_file_hash, delivered_at AS created_at
    FROM accepted
),
versions AS (
    SELECT *, (row_number() OVER (PARTITION BY {key('product_family')}
                                   ORDER BY created_at DESC, pricebook_version_id DESC) = 1) AS is_active
    FROM versions_raw
),
loaded AS (
    SELECT r.*, v.pricebook_version_id, CAST(r.source_row_number AS INTEGER) AS row_int,
           {_defaulted('r.section_number', layout.WIDTH_SECTION, layout.UNKNOWN_SECTION)} AS sec_number,
           {_defaulted('r.sheet_number', layout.WIDTH_SECTION, layout.UNKNOWN_SHEET)} AS sec_sheet,
           {_defaulted('r.title', layout.WIDTH_TITLE, layout.UNKNOWN_TITLE)} AS sec_title,
           CASE WHEN {clean('r.source_sheet')} = '' THEN 'Data' ELSE r.source_sheet END AS sec_source_sheet,
           substr(r.part_number_normalized, 1, {layout.WIDTH_PART}) AS part_key
    FROM records r JOIN versions v ON v.source_workbook_name = r.source_workbook
),
keyed AS (
    SELECT *, {key('sec_number')} AS sec_number_key, {key('sec_sheet')} AS sec_sheet_key,
           {key('sec_title')} AS sec_title_key
    FROM loaded
),
section_firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY pricebook_version_id, sec_number_key, sec_sheet_key, sec_title_key, sec_source_sheet
        ORDER BY source_workbook, source_sheet, row_int) AS rn
    FROM keyed
),
sections AS (
    SELECT row_number() OVER (ORDER BY source_workbook, source_sheet, row_int)::BIGINT AS section_id,
           pricebook_version_id, sec_number AS section_number, sec_number_key AS section_number_normalized,
           sec_sheet AS sheet_number, sec_sheet_key AS sheet_number_normalized,
           sec_title AS title, sec_title_key AS title_normalized, sec_source_sheet AS source_sheet
    FROM section_firsts WHERE rn = 1
),
part_firsts AS (
    SELECT *, row_number() OVER (PARTITION BY part_key ORDER BY source_workbook, source_sheet, row_int) AS rn
    FROM keyed
),
parts AS (
    SELECT row_number() OVER (ORDER BY source_workbook, source_sheet, row_int)::BIGINT AS part_id,
           substr(part_number, 1, {layout.WIDTH_PART}) AS part_number, part_key AS part_number_normalized,
           (invalid_reason = '{layout.PLACEHOLDER_PART_NUMBER}' OR {placeholder('part_number')}) AS is_placeholder
    FROM part_firsts WHERE rn = 1
),
item_values AS (
    SELECT row_number() OVER (ORDER BY k.source_workbook, k.source_sheet, k.row_int)::BIGINT AS pricebook_item_id,
           k.pricebook_version_id, s.section_id, p.part_id,
           {stored('k.description', layout.WIDTH_DESCRIPTION)} AS description,
           {stored('k.logan_part_number', layout.WIDTH_PART)} AS logan_part_number,
           {stored('k.logan_description', layout.WIDTH_DESCRIPTION)} AS logan_description,
           {stored('k.complete_assembly_number', layout.WIDTH_PART)} AS complete_assembly_number,
           lower(trim(k.is_valid_candidate)) IN ('true', '1', 'yes', 'y') AS is_valid_candidate,
           {stored('k.invalid_reason', layout.WIDTH_REASON)} AS invalid_reason,
           {stored('k.source_workbook', layout.WIDTH_SOURCE)} AS source_workbook,
           {stored('k.source_sheet', layout.WIDTH_SOURCE)} AS source_sheet,
           k.row_int AS source_row_number,
           k.search_text AS record_search_text,
           {", ".join("k." + a for a in layout.ATTRIBUTE_NAMES)}
    FROM keyed k
    JOIN parts p ON p.part_number_normalized = k.part_key
    LEFT JOIN sections s ON s.pricebook_version_id = k.pricebook_version_id
        AND s.section_number_normalized = k.sec_number_key AND s.sheet_number_normalized = k.sec_sheet_key
        AND s.title_normalized = k.sec_title_key AND s.source_sheet = k.sec_source_sheet
),
items AS (
    SELECT pricebook_item_id, pricebook_version_id, section_id, part_id, description, logan_part_number,
           logan_description, complete_assembly_number, is_valid_candidate, invalid_reason, source_workbook,
           source_sheet, source_row_number
    FROM item_values
),
attribute_rows AS (
    SELECT pricebook_item_id, attribute_definition_id::BIGINT AS attribute_definition_id,
           substr(value, 1, {layout.WIDTH_ATTRIBUTE}) AS attribute_value_text
    FROM ({_ATTRIBUTES}) WHERE {clean('value')} <> ''
),
attributes AS (
    SELECT row_number() OVER (ORDER BY pricebook_item_id, attribute_definition_id)::BIGINT AS item_attribute_id,
           pricebook_item_id, attribute_definition_id, attribute_value_text,
           CASE WHEN {key('attribute_value_text')} = '' THEN NULL ELSE {key('attribute_value_text')} END
               AS attribute_value_normalized
    FROM attribute_rows
),
search_index AS (
    SELECT row_number() OVER (ORDER BY pricebook_item_id)::BIGINT AS item_search_index_id, pricebook_item_id,
           record_search_text AS search_text, 'v1' AS search_text_version
    FROM item_values WHERE is_valid_candidate AND {clean('record_search_text')} <> ''
),
context AS (
    SELECT i.pricebook_item_id, i.part_id, p.part_number, p.part_number_normalized, i.description,
           i.logan_part_number, i.logan_description, i.complete_assembly_number, i.is_valid_candidate,
           v.product_family, v.version_name, s.section_number, s.sheet_number, s.title AS section_title,
           i.source_workbook, i.source_sheet, i.source_row_number,
           substr(x.search_text, 1, {layout.SEARCH_PREVIEW_CHARS}) AS search_text_preview,
           v.is_active, v.created_at AS version_created_at
    FROM items i JOIN parts p USING (part_id) JOIN versions v USING (pricebook_version_id)
    LEFT JOIN sections s USING (section_id) LEFT JOIN search_index x USING (pricebook_item_id)
)
"""


def with_catalog(select: str) -> str:
    return f"WITH {CATALOG_CTES}\n{select}"


CATALOG_VERSIONS_SQL = with_catalog(
    "SELECT pricebook_version_id, product_family, version_code, version_name, source_workbook_name, "
    "source_file_hash, is_active, created_at FROM versions"
)
CATALOG_SECTIONS_SQL = with_catalog("SELECT * FROM sections")
CATALOG_PARTS_SQL = with_catalog("SELECT * FROM parts")
CATALOG_ITEMS_SQL = with_catalog("SELECT * FROM items")
CATALOG_ITEM_ATTRIBUTES_SQL = with_catalog("SELECT * FROM attributes")
CATALOG_SEARCH_INDEX_SQL = with_catalog("SELECT * FROM search_index")
ITEM_CONTEXT_SQL = with_catalog("SELECT * FROM context")
TABLE_ROW_COUNTS_SQL = with_catalog(
    """
SELECT 'pricebook_versions' AS table_name, count(*)::BIGINT AS row_count FROM versions
UNION ALL SELECT 'pricebook_sections', count(*)::BIGINT FROM sections
UNION ALL SELECT 'parts', count(*)::BIGINT FROM parts
UNION ALL SELECT 'pricebook_items', count(*)::BIGINT FROM items
UNION ALL SELECT 'item_attributes', count(*)::BIGINT FROM attributes
UNION ALL SELECT 'item_search_index', count(*)::BIGINT FROM search_index
UNION ALL SELECT 'ingestion_runs', count(*)::BIGINT FROM versions
"""
)
VALIDITY_BREAKDOWN_SQL = with_catalog(
    "SELECT is_valid_candidate, count(*)::BIGINT AS item_count FROM items GROUP BY is_valid_candidate"
)
TRACE_ITEMS_SQL = with_catalog(
    "SELECT i.pricebook_item_id, p.part_number, i.description, i.source_workbook, i.source_sheet, "
    "i.source_row_number FROM items i JOIN parts p USING (part_id) ORDER BY i.pricebook_item_id LIMIT 20"
)
LIST_SEARCH_TEXT_SQL = with_catalog(
    "SELECT x.item_search_index_id, p.part_number, i.description, substr(x.search_text, 1, 300) AS search_text_preview "
    "FROM search_index x JOIN items i USING (pricebook_item_id) JOIN parts p USING (part_id) "
    "ORDER BY x.item_search_index_id LIMIT 10"
)
LOAD_CATALOG_SQL = with_catalog(
    f"""
SELECT l.source_workbook, l.version_code,
       CASE WHEN l.source_workbook IN (SELECT source_workbook FROM accepted) THEN 'success' ELSE 'refused' END AS status,
       count(r.source_workbook)::BIGINT AS record_count,
       count(*) FILTER (WHERE is_valid_candidate = 'true')::BIGINT AS valid_count,
       count(*) FILTER (WHERE is_valid_candidate = 'false')::BIGINT AS invalid_count,
       (count(*) FILTER (WHERE is_valid_candidate = 'true')
        - count(DISTINCT part_number_normalized) FILTER (WHERE is_valid_candidate = 'true'))::BIGINT
           AS duplicate_valid_count,
       count(DISTINCT CASE WHEN r.source_workbook IS NOT NULL THEN ({key(_defaulted('section_number', layout.WIDTH_SECTION, layout.UNKNOWN_SECTION))},
                       {key(_defaulted('sheet_number', layout.WIDTH_SECTION, layout.UNKNOWN_SHEET))},
                       {key(_defaulted('title', layout.WIDTH_TITLE, layout.UNKNOWN_TITLE))}, source_sheet) END)::BIGINT
           AS section_count,
       count(DISTINCT substr(part_number_normalized, 1, {layout.WIDTH_PART}))::BIGINT AS part_count,
       sum({" + ".join(f"(CASE WHEN trim({a}) <> '' THEN 1 ELSE 0 END)" for a in layout.ATTRIBUTE_NAMES)})::BIGINT
           AS attribute_count,
       count(*) FILTER (WHERE is_valid_candidate = 'true' AND {clean('search_text')} <> '')::BIGINT AS index_count
FROM loads l LEFT JOIN records r ON l.source_workbook = r.source_workbook
GROUP BY l.source_workbook, l.version_code
"""
)
