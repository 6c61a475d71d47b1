"""Reference SQL (DuckDB dialect) for lookup intake, both lookups and the
reports built on their answers.  The assembly lookup is restated as a plain
nested-loop containment test, independent of the gram join the Spark job
uses."""

from __future__ import annotations

from partcatalog import layout
from partcatalog.plans.catalog_sql import CATALOG_CTES, key
from partcatalog.plans.records_sql import clean, normalized


def assembly_query(expr: str) -> str:
    text = f"upper({clean(expr)})"
    for phrase in layout.ASSEMBLY_QUERY_PHRASES + layout.DEFAULT_BRAND_WORDS:
        text = f"replace({text}, '{phrase}', '')"
    kept = f"regexp_replace({text}, '[^A-Z0-9]', '', 'g')"
    return (
        f"(CASE WHEN starts_with({kept}, 'CA') AND length({kept}) > 2 AND regexp_matches(substr({kept}, 3), '[0-9]') "
        f"THEN substr({kept}, 3) ELSE {kept} END)"
    )


def assembly_key(expr: str) -> str:
    stripped = f"trim({expr})"
    for ch in [" ", "#", "-", "/", "."]:
        stripped = f"replace({stripped}, '{ch}', '')"
    stripped = f"replace({stripped}, chr(9), '')"
    return f"(CASE WHEN {expr} IS NULL OR trim({expr}) = '' THEN NULL ELSE upper({stripped}) END)"


INTAKE_CTES = f"""
lookups AS (SELECT DISTINCT * FROM part_lookups),
kinded AS (
    SELECT *, CASE WHEN lower(trim(lookup_kind)) IN ('part', 'assembly') THEN lower(trim(lookup_kind)) END AS kind,
           coalesce(query_text, '') AS qt
    FROM lookups
),
lookup_keys AS (
    SELECT *, CASE WHEN kind = 'part' THEN {normalized(clean('qt'))}
                   WHEN kind = 'assembly' THEN {assembly_query('qt')} END AS query_key,
           CAST(coalesce(result_limit, {layout.DEFAULT_RESULT_LIMIT}) AS INTEGER) AS effective_limit,
           coalesce(include_invalid, false) AS effective_include_invalid,
           coalesce(active_only, true) AS effective_active_only
    FROM kinded
),
intake AS (
    SELECT *, CASE WHEN kind IS NULL THEN 'unknown_kind'
                   WHEN query_key = '' OR {clean('qt')} = '' THEN 'blank_query'
                   WHEN effective_limit < 1 OR effective_limit > {layout.MAX_RESULT_LIMIT} THEN 'limit_out_of_range'
                   ELSE 'accepted' END AS status
    FROM lookup_keys
)
"""

HIT_COLUMNS = (
    "c.pricebook_item_id, c.part_id, c.part_number, c.part_number_normalized, c.description, c.logan_part_number, "
    "c.logan_description, c.complete_assembly_number, c.is_valid_candidate, c.product_family, c.version_name, "
    "c.section_number, c.sheet_number, c.section_title, c.source_workbook, c.source_sheet, c.source_row_number, "
    "c.search_text_preview"
)

LOOKUP_REQUEST_INTAKE_SQL = f"""
WITH {INTAKE_CTES}
SELECT lookup_id, request_id, line_no, kind, query_key, effective_limit, effective_include_invalid,
       effective_active_only, status
FROM intake
"""

_ANSWER_CTES = f"""
exact_hits AS (
    SELECT i.lookup_id, {HIT_COLUMNS}, i.effective_limit,
           row_number() OVER (PARTITION BY i.lookup_id
                              ORDER BY c.is_valid_candidate DESC, c.version_created_at DESC, c.pricebook_item_id)
               AS result_rank
    FROM intake i JOIN context c ON c.part_number_normalized = i.query_key
    WHERE i.status = 'accepted' AND i.kind = 'part'
      AND (i.effective_include_invalid OR c.is_valid_candidate) AND (NOT i.effective_active_only OR c.is_active)
),
assembly_pairs AS (
    SELECT i.lookup_id, i.effective_limit, i.query_key, c.*,
           CASE WHEN k = i.query_key THEN 0
                WHEN k = 'CA' || i.query_key THEN 1
                WHEN length(i.query_key) >= {layout.MIN_CONTAINMENT_QUERY} AND contains(k, i.query_key) THEN 2
           END AS assembly_match_rank
    FROM intake i
    JOIN (SELECT *, {assembly_key('complete_assembly_number')} AS k FROM context) c ON c.k IS NOT NULL
    WHERE i.status = 'accepted' AND i.kind = 'assembly'
      AND (i.effective_include_invalid OR c.is_valid_candidate) AND (NOT i.effective_active_only OR c.is_active)
),
assembly_hits AS (
    SELECT c.lookup_id, {HIT_COLUMNS}, c.query_key AS matched_assembly_number_normalized,
           c.assembly_match_rank, c.effective_limit,
           row_number() OVER (PARTITION BY c.lookup_id
                              ORDER BY c.assembly_match_rank, c.is_valid_candidate DESC, c.version_created_at DESC,
                                       c.pricebook_item_id) AS result_rank
    FROM assembly_pairs c WHERE c.assembly_match_rank IS NOT NULL
),
answered AS (
    SELECT DISTINCT lookup_id FROM exact_hits WHERE result_rank <= effective_limit
    UNION SELECT DISTINCT lookup_id FROM assembly_hits WHERE result_rank <= effective_limit
)
"""

_LOOKUP_WITH = f"WITH {CATALOG_CTES}, {INTAKE_CTES}, {_ANSWER_CTES}"

EXACT_PART_LOOKUP_SQL = f"""{_LOOKUP_WITH}
SELECT lookup_id, CAST(result_rank AS INTEGER) AS result_rank,
       pricebook_item_id, part_id, part_number, part_number_normalized, description, logan_part_number,
       logan_description, complete_assembly_number, is_valid_candidate, product_family, version_name,
       section_number, sheet_number, section_title, source_workbook, source_sheet, source_row_number,
       search_text_preview
FROM exact_hits WHERE result_rank <= effective_limit
"""

ASSEMBLY_NUMBER_LOOKUP_SQL = f"""{_LOOKUP_WITH}
SELECT lookup_id, CAST(result_rank AS INTEGER) AS result_rank,
       pricebook_item_id, part_id, part_number, part_number_normalized, description, logan_part_number,
       logan_description, complete_assembly_number, is_valid_candidate, product_family, version_name,
       section_number, sheet_number, section_title, source_workbook, source_sheet, source_row_number,
       search_text_preview, matched_assembly_number_normalized, CAST(assembly_match_rank AS INTEGER) AS assembly_match_rank
FROM assembly_hits WHERE result_rank <= effective_limit
"""

LOOKUP_NO_HIT_REPORT_SQL = f"""{_LOOKUP_WITH}
SELECT kind, query_key, count(DISTINCT lookup_id)::BIGINT AS lookup_count, min(requested_at) AS first_requested_at
FROM intake WHERE status = 'accepted' AND lookup_id NOT IN (SELECT lookup_id FROM answered)
GROUP BY kind, query_key
"""

REQUEST_COVERAGE_SQL = f"""{_LOOKUP_WITH}
SELECT request_id, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE status = 'accepted')::BIGINT AS accepted_lines,
       count(*) FILTER (WHERE status = 'accepted' AND lookup_id IN (SELECT lookup_id FROM answered))::BIGINT
           AS answered_lines,
       (count(*) - count(*) FILTER (WHERE status = 'accepted'))::BIGINT AS rejected_lines
FROM intake GROUP BY request_id
"""

POPULAR_PART_LOOKUPS_SQL = f"""
WITH {INTAKE_CTES},
counted AS (
    SELECT kind, query_key, count(*)::BIGINT AS lookup_count FROM intake WHERE status = 'accepted'
    GROUP BY kind, query_key
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY lookup_count DESC, query_key) AS popularity_rank
    FROM counted
)
SELECT kind, CAST(popularity_rank AS INTEGER) AS popularity_rank, query_key, lookup_count
FROM ranked WHERE popularity_rank <= 20
"""

LISTED_WHEN_REQUESTED_SQL = f"""{_LOOKUP_WITH}
, editions AS (SELECT *, {key('product_family')} AS family FROM versions),
valid AS (SELECT i.pricebook_version_id, p.part_number_normalized FROM items i JOIN parts p USING (part_id) WHERE i.is_valid_candidate),
in_force AS (
    SELECT l.lookup_id, l.query_key, e.family, e.version_code, e.pricebook_version_id
    FROM (SELECT * FROM intake WHERE status = 'accepted' AND kind = 'part') l JOIN editions e ON e.created_at <= l.requested_at
    QUALIFY row_number() OVER (PARTITION BY l.lookup_id, e.family ORDER BY e.created_at DESC, e.pricebook_version_id DESC) = 1
)
SELECT f.lookup_id, f.family AS product_family, f.version_code, count(*)::BIGINT AS item_count,
       EXISTS (SELECT 1 FROM valid n JOIN editions a USING (pricebook_version_id)
               WHERE a.is_active AND a.family = f.family AND n.part_number_normalized = f.query_key) AS listed_now
FROM in_force f JOIN valid v ON v.pricebook_version_id = f.pricebook_version_id AND v.part_number_normalized = f.query_key
GROUP BY f.lookup_id, f.family, f.version_code, f.query_key
"""
# Compares every unanswered key with every part.
LOOKUP_SPELLING_SUGGESTIONS_SQL = f"""{_LOOKUP_WITH}
, missed AS (
    SELECT lookup_id, query_key FROM intake l WHERE status = 'accepted' AND kind = 'part' AND NOT EXISTS (
        SELECT 1 FROM context c WHERE c.part_number_normalized = l.query_key
        AND (l.effective_include_invalid OR c.is_valid_candidate) AND (NOT l.effective_active_only OR c.is_active))
),
pairs AS (
    SELECT q.query_key AS q, p.part_id, p.part_number, p.part_number_normalized AS k
    FROM (SELECT DISTINCT query_key FROM missed) q JOIN parts p
      ON NOT p.is_placeholder AND abs(length(q.query_key) - length(p.part_number_normalized)) <= 1
     AND damerau_levenshtein(q.query_key, p.part_number_normalized) = 1
)
SELECT m.lookup_id, s.part_id, s.part_number,
       CASE WHEN length(s.q) > length(s.k) THEN 'added' WHEN length(s.q) < length(s.k) THEN 'dropped'
            WHEN levenshtein(s.q, s.k) = 1 THEN 'replaced' ELSE 'swapped' END AS slip,
       (SELECT count(*) FROM items i JOIN versions v USING (pricebook_version_id)
        WHERE i.part_id = s.part_id AND i.is_valid_candidate AND v.is_active)::BIGINT AS active_item_count
FROM missed m JOIN pairs s ON s.q = m.query_key
"""
ALTERNATE_PARTS_FROM_FEEDBACK_SQL = f"""{_LOOKUP_WITH}
SELECT a.part_id AS requested_part_id, b.part_id AS alternate_part_id,
       count(*) FILTER (WHERE f.accepted)::BIGINT AS accepted_count, count(*) FILTER (WHERE NOT f.accepted)::BIGINT AS rejected_count,
       count(DISTINCT f.user_code) FILTER (WHERE f.accepted)::BIGINT AS user_count,
       max(f.feedback_at) FILTER (WHERE f.accepted) AS last_accepted_at
FROM match_feedback f
JOIN intake l ON l.lookup_id = f.lookup_id AND l.status = 'accepted' AND l.kind = 'part'
JOIN parts a ON a.part_number_normalized = l.query_key AND NOT a.is_placeholder
JOIN parts b ON b.part_number_normalized = {normalized(clean('f.part_number'))} AND NOT b.is_placeholder
WHERE a.part_id <> b.part_id GROUP BY ALL HAVING count(*) FILTER (WHERE f.accepted) > 0
"""
