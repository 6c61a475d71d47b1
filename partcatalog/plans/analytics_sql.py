"""Reference SQL (DuckDB dialect) for catalog analytics, part graphs, aliases,
synonym rules, deliveries and feedback.  Graph closures are restated with
recursive common table expressions and keyword retrieval as a brute-force
token join."""

from __future__ import annotations

from partcatalog import layout
from partcatalog.plans.catalog_sql import CATALOG_CTES, key
from partcatalog.plans.lookups_sql import INTAKE_CTES, assembly_key
from partcatalog.plans.records_sql import clean, normalized, placeholder


def _with(select: str, *extra: str) -> str:
    ctes = ", ".join([CATALOG_CTES, *extra])
    return f"WITH {ctes}\n{select}"


_VERSIONS = f"versions_k AS (SELECT *, {key('product_family')} AS family FROM versions)"

CATALOG_VERSION_DIFF_SQL = _with(
    """
SELECT p.version_code, p.previous_version_code,
       (SELECT count(*) FROM (SELECT DISTINCT part_id FROM items WHERE pricebook_version_id = p.pricebook_version_id
                              EXCEPT SELECT DISTINCT part_id FROM items WHERE pricebook_version_id = p.previous_version_id))::BIGINT
           AS added_part_count,
       (SELECT count(*) FROM (SELECT DISTINCT part_id FROM items WHERE pricebook_version_id = p.previous_version_id
                              EXCEPT SELECT DISTINCT part_id FROM items WHERE pricebook_version_id = p.pricebook_version_id))::BIGINT
           AS removed_part_count,
       (SELECT count(*) FROM (SELECT DISTINCT part_id FROM items WHERE pricebook_version_id = p.pricebook_version_id
                              INTERSECT SELECT DISTINCT part_id FROM items WHERE pricebook_version_id = p.previous_version_id))::BIGINT
           AS kept_part_count
FROM pairs p
""",
    _VERSIONS,
    """pairs AS (
    SELECT * FROM (
        SELECT pricebook_version_id, version_code,
               lag(pricebook_version_id) OVER (PARTITION BY family ORDER BY created_at, pricebook_version_id) AS previous_version_id,
               lag(version_code) OVER (PARTITION BY family ORDER BY created_at, pricebook_version_id) AS previous_version_code
        FROM versions_k) WHERE previous_version_id IS NOT NULL
)""",
)

PART_CATALOG_FOOTPRINT_SQL = _with(
    """
SELECT p.part_id, p.part_number_normalized, count(*)::BIGINT AS item_count,
       count(*) FILTER (WHERE i.is_valid_candidate)::BIGINT AS valid_item_count,
       count(DISTINCT v.pricebook_version_id)::BIGINT AS version_count, count(DISTINCT v.family)::BIGINT AS family_count,
       arg_min(v.version_code, (v.created_at, v.pricebook_version_id)) AS first_version_code,
       arg_max(v.version_code, (v.created_at, v.pricebook_version_id)) AS latest_version_code
FROM parts p JOIN items i USING (part_id) JOIN versions_k v USING (pricebook_version_id)
GROUP BY p.part_id, p.part_number_normalized
""",
    _VERSIONS,
)

SUPERSEDED_PARTS_SQL = _with(
    """
SELECT a.family AS product_family, o.part_id, p.part_number,
       arg_max(o.version_code, (o.created_at, o.pricebook_version_id)) AS last_version_code,
       a.version_code AS active_version_code
FROM (SELECT i.part_id, v.* FROM items i JOIN versions_k v USING (pricebook_version_id)
      WHERE NOT v.is_active AND i.is_valid_candidate) o
JOIN versions_k a ON a.family = o.family AND a.is_active
JOIN parts p ON p.part_id = o.part_id
WHERE NOT EXISTS (SELECT 1 FROM items x WHERE x.pricebook_version_id = a.pricebook_version_id AND x.part_id = o.part_id)
GROUP BY a.family, o.part_id, p.part_number, a.version_code
""",
    _VERSIONS,
)

_NAMES = "attribute_names AS (SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{n}')" for i, n in enumerate(layout.ATTRIBUTE_NAMES, start=1)
) + ") t(attribute_definition_id, attribute_name))"

ATTRIBUTE_VALUE_FACETS_SQL = _with(
    """
SELECT n.attribute_name, a.attribute_value_normalized, count(*)::BIGINT AS item_count,
       count(DISTINCT i.part_id)::BIGINT AS part_count
FROM attributes a JOIN items i USING (pricebook_item_id) JOIN attribute_names n USING (attribute_definition_id)
WHERE i.is_valid_candidate
GROUP BY n.attribute_name, a.attribute_value_normalized
""",
    _NAMES,
)

ATTRIBUTE_FILTER_SEARCH_SQL = _with(
    f"""
SELECT i.pricebook_item_id, p.part_number, a.attribute_value_text, i.source_workbook, i.source_row_number
FROM attributes a JOIN attribute_names n USING (attribute_definition_id)
JOIN items i USING (pricebook_item_id) JOIN parts p USING (part_id) JOIN versions v USING (pricebook_version_id)
WHERE n.attribute_name = 'overshot_od' AND a.attribute_value_normalized = {key("'5 7/8\"'")}
  AND i.is_valid_candidate AND v.is_active
""",
    _NAMES,
)

CROSS_REFERENCE_MAP_SQL = _with(
    f"""
SELECT part_id, {normalized(clean('logan_part_number'))} AS xref_key,
       arg_min(logan_part_number, pricebook_item_id) AS xref_spelling, count(*)::BIGINT AS item_count
FROM items WHERE NOT {placeholder(clean('logan_part_number'))}
GROUP BY part_id, xref_key
"""
)

NO_INVENTION_CHECK_SQL = _with(
    f"""
SELECT feedback_id, lookup_id, part_number FROM match_feedback
WHERE {normalized(clean('part_number'))} = ''
   OR {normalized(clean('part_number'))} NOT IN (SELECT part_number_normalized FROM parts)
"""
)

KEYWORD_SEARCH_SQL = _with(
    """
SELECT golden_id, CAST(result_rank AS INTEGER) AS result_rank, pricebook_item_id, score
FROM (
    SELECT golden_id, pricebook_item_id, score,
           row_number() OVER (PARTITION BY golden_id ORDER BY score DESC, created_at DESC, pricebook_item_id) AS result_rank
    FROM (
        SELECT l.golden_id, t.pricebook_item_id, t.created_at, CAST(count(*) AS INTEGER) AS score
        FROM line_tokens l JOIN item_tokens t USING (token)
        GROUP BY l.golden_id, t.pricebook_item_id, t.created_at
    )
) WHERE result_rank <= 50
""",
    """line_tokens AS (
    SELECT DISTINCT golden_id, unnest(regexp_extract_all(lower(coalesce(rfq_text, '')), '[\\p{L}\\p{Nd}]+')) AS token
    FROM golden_lines
)""",
    """item_tokens AS (
    SELECT DISTINCT x.pricebook_item_id, v.created_at,
           unnest(regexp_extract_all(lower(x.search_text), '[\\p{L}\\p{Nd}]+')) AS token
    FROM search_index x JOIN items i USING (pricebook_item_id) JOIN versions v USING (pricebook_version_id)
    WHERE v.is_active
)""",
)

_EDGES = f"""edges AS (
    SELECT DISTINCT c.pricebook_item_id AS child_pricebook_item_id, p.part_id AS parent_part_id,
           c.pricebook_version_id, c.part_id AS child_part_id,
           'assembly_contains_component' AS relationship_type_code, 'complete_assembly_number' AS relationship_source,
           c.source_sheet, c.source_row_number, 'derived' AS confidence_level, false AS is_verified
    FROM (SELECT i.*, {assembly_key('i.complete_assembly_number')} AS ik FROM items i
          JOIN parts cp ON cp.part_id = i.part_id AND NOT cp.is_placeholder
          WHERE i.is_valid_candidate) c
    JOIN (SELECT part_id, {assembly_key('part_number')} AS kp FROM parts) p
      ON p.kp IS NOT NULL AND NOT {placeholder('p.kp')} AND (c.ik = p.kp OR c.ik = 'CA' || p.kp)
    WHERE c.ik IS NOT NULL AND c.ik <> '' AND p.part_id <> c.part_id
)"""

DERIVE_ASSEMBLY_EDGES_SQL = _with("SELECT * FROM edges", _EDGES)

ASSEMBLY_COMPONENTS_SQL = _with(
    """
SELECT e.parent_part_id, e.child_part_id, pp.part_number AS parent_part_number, cp.part_number AS child_part_number,
       count(*)::BIGINT AS edge_count, count(DISTINCT e.pricebook_version_id)::BIGINT AS version_count
FROM edges e JOIN parts pp ON pp.part_id = e.parent_part_id JOIN parts cp ON cp.part_id = e.child_part_id
GROUP BY e.parent_part_id, e.child_part_id, pp.part_number, cp.part_number
""",
    _EDGES,
)

PART_WHERE_USED_SQL = _with(
    """
SELECT i.lookup_id, e.parent_part_id, pp.part_number AS parent_part_number, count(*)::BIGINT AS edge_count
FROM intake i JOIN parts cp ON cp.part_number_normalized = i.query_key
JOIN edges e ON e.child_part_id = cp.part_id JOIN parts pp ON pp.part_id = e.parent_part_id
WHERE i.status = 'accepted' AND i.kind = 'part'
GROUP BY i.lookup_id, e.parent_part_id, pp.part_number
""",
    _EDGES,
    INTAKE_CTES,
)

ASSEMBLY_CLOSURE_SQL = (
    "WITH RECURSIVE "
    + ", ".join([CATALOG_CTES, _EDGES])
    + """,
arcs AS (SELECT DISTINCT parent_part_id, child_part_id FROM edges),
reach(ancestor_part_id, descendant_part_id, depth) USING KEY (ancestor_part_id, descendant_part_id) AS (
    SELECT parent_part_id, child_part_id, 1 FROM arcs
    UNION
    SELECT r.ancestor_part_id, a.child_part_id, r.depth + 1
    FROM reach r JOIN arcs a ON a.parent_part_id = r.descendant_part_id
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reach x
                      WHERE x.ancestor_part_id = r.ancestor_part_id AND x.descendant_part_id = a.child_part_id)
)
SELECT ancestor_part_id, descendant_part_id, CAST(depth AS INTEGER) AS depth
FROM reach WHERE ancestor_part_id <> descendant_part_id
"""
)

ACTIVE_ALIAS_ENTRIES_SQL = f"""
WITH keyed AS (
    SELECT {normalized(clean('part_number'))} AS part_number_normalized, {key('alias_text')} AS alias_text_normalized,
           alias_id, alias_type, source, is_active, updated_at
    FROM alias_entries
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY part_number_normalized, alias_text_normalized
                                 ORDER BY updated_at DESC, alias_id DESC) AS rn
    FROM keyed WHERE part_number_normalized <> '' AND alias_text_normalized <> ''
)
SELECT part_number_normalized, alias_text_normalized, alias_id, alias_type, source
FROM latest WHERE rn = 1 AND is_active
"""

ALIAS_LOOKUP_SQL = _with(
    f"""
SELECT i.lookup_id, p.part_id, p.part_number, count(*)::BIGINT AS alias_count
FROM intake i JOIN active_aliases a ON {normalized('a.alias_text_normalized')} = i.query_key
JOIN parts p ON p.part_number_normalized = a.part_number_normalized
WHERE i.status = 'accepted' AND i.kind = 'part'
GROUP BY i.lookup_id, p.part_id, p.part_number
""",
    INTAKE_CTES,
    f"active_aliases AS ({ACTIVE_ALIAS_ENTRIES_SQL})",
)

ACTIVE_SYNONYM_RULES_SQL = f"""
WITH keyed AS (
    SELECT {key('term')} AS term_normalized,
           CASE WHEN {clean('scope_key')} = '' THEN 'global' ELSE {key('scope_key')} END AS scope,
           {key('canonical_term')} AS canonical_term_normalized, synonym_id, is_active, updated_at
    FROM synonym_rules
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY term_normalized, scope ORDER BY updated_at DESC, synonym_id DESC) AS rn
    FROM keyed
)
SELECT term_normalized, scope, canonical_term_normalized, synonym_id FROM latest WHERE rn = 1 AND is_active
"""

DELIVERY_LATENESS_REPORT_SQL = f"""
SELECT {key('product_family')} AS product_family,
       CAST(date_trunc('month', delivered_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month,
       count(*)::BIGINT AS file_count,
       count(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(modified_at) > 7 * 86400000000)::BIGINT AS late_count,
       max(epoch_us(delivered_at) - epoch_us(modified_at)) / 3600000000.0 AS max_delay_hours
FROM workbook_files WHERE product_family IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT file_name, count(*)::BIGINT AS delivery_count, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at, list_sort(list(file_id)) AS file_ids
FROM workbook_files GROUP BY file_name HAVING count(*) >= 2
"""

FEEDBACK_ACCEPTANCE_BY_RANK_SQL = """
SELECT shown_rank, count(*)::BIGINT AS feedback_count, count(accepted)::BIGINT AS labeled_count,
       count(*) FILTER (WHERE accepted)::BIGINT AS accepted_count,
       CASE WHEN count(accepted) > 0 THEN (count(*) FILTER (WHERE accepted)) / count(accepted) END AS acceptance_rate
FROM match_feedback GROUP BY shown_rank
"""

STREAM_FEEDBACK_DAILY_SQL = """
SELECT CAST(feedback_at AT TIME ZONE 'UTC' AS DATE) AS feedback_day, count(*)::BIGINT AS feedback_count,
       count(accepted)::BIGINT AS labeled_count, count(*) FILTER (WHERE accepted)::BIGINT AS accepted_count,
       CASE WHEN count(accepted) > 0 THEN (count(*) FILTER (WHERE accepted)) / count(accepted) END AS acceptance_rate
FROM match_feedback GROUP BY 1
"""

STREAM_LOOKUP_VOLUME_HOURLY_SQL = """
WITH lookups AS (SELECT DISTINCT * FROM part_lookups)
SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour_start,
       CASE WHEN lower(trim(lookup_kind)) IN ('part', 'assembly') THEN lower(trim(lookup_kind)) ELSE 'unknown' END AS kind,
       count(*)::BIGINT AS lookup_count,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000)::BIGINT AS late_count
FROM lookups GROUP BY 1, 2
"""
