"""Reference SQL (DuckDB dialect) for the record-build jobs, over the source
tables registered as views under their names.  Tests run these next to the
Spark jobs and compare the results; they restate each job's definition in
plain SQL, independent of the Spark code."""

from __future__ import annotations

from partcatalog import layout

WS = r"[\s\p{Z}\x0B\x1C-\x1F\x85]+"


def clean(expr: str) -> str:
    """SQL for the cleaning rule: null to '', whitespace collapsed and
    trimmed, a whole 'nan' or 'none' to ''."""
    collapsed = f"trim(regexp_replace(coalesce({expr}, ''), '{WS}', ' ', 'g'))"
    return f"(CASE WHEN lower({collapsed}) IN ('nan', 'none') THEN '' ELSE {collapsed} END)"


def normalized(expr: str) -> str:
    return f"replace(upper({expr}), ' ', '')"


def placeholder(expr: str) -> str:
    values = ", ".join(f"'{v}'" for v in layout.PLACEHOLDER_VALUES)
    return f"({normalized(expr)} IN ({values}))"


def _list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _search_text() -> str:
    parts = [
        f"CASE WHEN {c} <> '' AND NOT {placeholder(c)} THEN '{label}: ' || {c} END"
        for label, c in layout.SEARCH_FIELDS
    ]
    return "concat_ws(' | ', " + ", ".join(parts) + ")"


_VALUES = ",\n        ".join(
    f"{clean(f'cells[list_position(header, {chr(39)}{h}{chr(39)})]')} AS {c}" for h, c in layout.HEADER_COLUMNS
)

ITEM_RECORDS_SQL = f"""
WITH grid AS (
    SELECT DISTINCT source_workbook, source_sheet, physical_row, cells
    FROM sheet_rows WHERE source_sheet = 'Data'
),
widths AS (
    SELECT source_workbook, max(len(cells)) AS width FROM grid GROUP BY source_workbook
),
scanned AS (
    SELECT source_workbook, physical_row, list_transform(cells, lambda x: {clean('x')}) AS cl
    FROM grid WHERE physical_row <= {layout.HEADER_SCAN_ROWS}
),
scored AS (
    SELECT source_workbook, physical_row, cl,
           len(list_filter(cl, lambda x: x <> ''))
           + {layout.REQUIRED_WEIGHT} * len(list_intersect({_list(layout.REQUIRED_HEADERS)}, cl))
           + {layout.IMPORTANT_WEIGHT} * len(list_intersect({_list(layout.IMPORTANT_HEADERS)}, cl)) AS score
    FROM scanned
),
best AS (
    SELECT source_workbook, physical_row, cl, score,
           row_number() OVER (PARTITION BY source_workbook ORDER BY score DESC, physical_row) AS rn
    FROM scored
),
headers AS (
    SELECT w.source_workbook,
           CASE WHEN coalesce(b.score, 0) > 0 THEN b.physical_row ELSE 1 END AS header_row,
           CASE WHEN coalesce(b.score, 0) > 0 THEN b.cl ELSE [] END AS header
    FROM widths w LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (source_workbook)
),
kept AS (
    SELECT g.source_workbook, g.source_sheet, g.physical_row, g.cells, h.header, h.header_row,
           h.header_row + row_number() OVER (PARTITION BY g.source_workbook ORDER BY g.physical_row) AS row_number_int
    FROM grid g JOIN headers h USING (source_workbook)
    WHERE g.physical_row > h.header_row
      AND len(list_filter(g.cells, lambda x: {clean('x')} <> '')) > 0
),
versions AS (
    SELECT file_name, arg_max(version_code, (delivered_at, file_id)) AS version_code
    FROM workbook_files GROUP BY file_name
),
valued AS (
    SELECT coalesce(v.version_code, '') AS pricebook_version,
           k.source_workbook, k.source_sheet, CAST(k.row_number_int AS VARCHAR) AS source_row_number,
           k.physical_row,
        {_VALUES}
    FROM kept k LEFT JOIN versions v ON v.file_name = k.source_workbook
),
reasoned AS (
    SELECT *, {normalized('part_number')} AS part_number_normalized,
           CASE WHEN part_number = '' THEN '{layout.BLANK_PART_NUMBER}'
                WHEN {placeholder('part_number')} THEN '{layout.PLACEHOLDER_PART_NUMBER}'
                WHEN description = '' THEN '{layout.BLANK_DESCRIPTION}'
                ELSE '' END AS invalid_reason
    FROM valued
)
SELECT {", ".join(c for c in layout.RECORD_COLUMNS if c not in ("is_valid_candidate", "invalid_reason", "search_text"))},
       CASE WHEN invalid_reason = '' THEN 'true' ELSE 'false' END AS is_valid_candidate,
       invalid_reason,
       {_search_text()} AS search_text,
       physical_row
FROM reasoned
"""

RECORDS_CSV_ROUNDTRIP_SQL = f"""
WITH records AS ({ITEM_RECORDS_SQL})
SELECT {", ".join(layout.RECORD_COLUMNS)} FROM records
"""

BUILD_SUMMARY_SQL = f"""
WITH records AS ({ITEM_RECORDS_SQL})
SELECT count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE is_valid_candidate = 'true')::BIGINT AS valid_count,
       count(*) FILTER (WHERE is_valid_candidate = 'false')::BIGINT AS invalid_count,
       count(*) FILTER (WHERE part_number = '')::BIGINT AS blank_part_number_count,
       count(*) FILTER (WHERE {placeholder('part_number')})::BIGINT AS placeholder_part_number_count,
       (count(*) FILTER (WHERE part_number_normalized <> '')
        - count(DISTINCT part_number_normalized) FILTER (WHERE part_number_normalized <> ''))::BIGINT
           AS duplicate_part_number_count
FROM records
"""

INVALID_REASON_COUNTS_SQL = f"""
WITH records AS ({ITEM_RECORDS_SQL})
SELECT invalid_reason, count(*)::BIGINT AS record_count
FROM records WHERE invalid_reason <> '' GROUP BY invalid_reason
"""

DUPLICATE_PART_CONTEXTS_SQL = f"""
WITH records AS ({ITEM_RECORDS_SQL}),
scoped AS (
    SELECT 'all' AS scope, part_number_normalized FROM records WHERE part_number_normalized <> ''
    UNION ALL
    SELECT 'valid', part_number_normalized FROM records
    WHERE part_number_normalized <> '' AND is_valid_candidate = 'true'
)
SELECT scope, count(DISTINCT part_number_normalized)::BIGINT AS distinct_keys,
       (count(*) - count(DISTINCT part_number_normalized))::BIGINT AS duplicate_contexts
FROM scoped GROUP BY scope
"""

VALIDATE_RECORDS_SQL = f"""
WITH records AS ({ITEM_RECORDS_SQL})
SELECT source_workbook, source_sheet, source_row_number, 'blank_part_number' AS rule, part_number
FROM records WHERE {clean('part_number')} = ''
UNION ALL
SELECT source_workbook, source_sheet, source_row_number, 'blank_part_number_normalized', part_number
FROM records WHERE {clean('part_number_normalized')} = ''
UNION ALL
SELECT source_workbook, source_sheet, source_row_number, 'bad_row_number', part_number
FROM records WHERE NOT regexp_full_match(source_row_number, '[0-9]+')
"""

PART_SPELLING_VARIANTS_SQL = f"""
WITH records AS ({ITEM_RECORDS_SQL}),
spelled AS (
    SELECT part_number_normalized, part_number, count(*)::BIGINT AS record_count
    FROM records WHERE NOT {placeholder('part_number')}
    GROUP BY part_number_normalized, part_number
)
SELECT * FROM spelled
WHERE part_number_normalized IN (
    SELECT part_number_normalized FROM spelled GROUP BY part_number_normalized HAVING count(*) >= 2
)
"""

DETECT_HEADER_ROWS_SQL = f"""
WITH grid AS (
    SELECT DISTINCT source_workbook, physical_row, cells FROM sheet_rows WHERE source_sheet = 'Data'
),
workbooks AS (SELECT DISTINCT source_workbook FROM grid),
scored AS (
    SELECT source_workbook, physical_row, cl,
           len(list_filter(cl, lambda x: x <> ''))
           + {layout.REQUIRED_WEIGHT} * len(list_intersect({_list(layout.REQUIRED_HEADERS)}, cl))
           + {layout.IMPORTANT_WEIGHT} * len(list_intersect({_list(layout.IMPORTANT_HEADERS)}, cl)) AS score
    FROM (SELECT source_workbook, physical_row, list_transform(cells, lambda x: {clean('x')}) AS cl
          FROM grid WHERE physical_row <= {layout.HEADER_SCAN_ROWS})
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY source_workbook ORDER BY score DESC, physical_row) AS rn FROM scored
)
SELECT w.source_workbook,
       CAST(CASE WHEN coalesce(b.score, 0) > 0 THEN b.physical_row ELSE 1 END AS INTEGER) AS header_row,
       CAST(coalesce(b.score, 0) AS INTEGER) AS score,
       CASE WHEN coalesce(b.score, 0) > 0
            THEN list_filter({_list(layout.REQUIRED_HEADERS)}, lambda h: list_contains(b.cl, h))
            ELSE [] END AS required_found
FROM workbooks w LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (source_workbook)
"""
