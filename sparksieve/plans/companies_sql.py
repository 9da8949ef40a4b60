"""DuckDB SQL equivalents of the queries in ``plans.companies``."""

from sparksieve.plans.shared_sql import COMPONENT_LABELS

_EDGES_CTE = "edges AS (SELECT src_id AS src, dst_id AS dst, filed_at FROM suits WHERE src IS NOT NULL AND dst IS NOT NULL)"
_NEIGHBOURS_CTE = """
neighbours AS (
    SELECT src_id AS id, dst_id AS other FROM suits WHERE src_id <> dst_id
    UNION SELECT dst_id, src_id FROM suits WHERE src_id <> dst_id
)
"""

CONCAT_NULL_MODES = """
SELECT company_id, company_id::TEXT || company_name || sector || capital::TEXT AS normal,
    concat(company_id, company_name, sector, capital) AS ws
FROM companies
"""

SUITS_AS_EDGES = "SELECT src_id AS src, dst_id AS dst, kind AS type FROM suits"

SUIT_LINES_PARSE = r"""
SELECT line_id,
    CASE WHEN json_type(object) = 'OBJECT' THEN 'good' WHEN regexp_matches(raw_line, '[^ \t\r\n]') THEN 'corrupt'
        ELSE 'blank' END AS status,
    CASE WHEN json_type(object, '$.source') = 'VARCHAR' THEN object ->> '$.source' END AS src,
    CASE WHEN json_type(object, '$.target') = 'VARCHAR' THEN object ->> '$.target' END AS dst,
    CASE WHEN json_type(object, '$.type') = 'VARCHAR' THEN object ->> '$.type' END AS kind
FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS object FROM suit_lines)
"""

_NAMED_EDGES_CTE = f"edges AS (SELECT src, dst FROM ({SUIT_LINES_PARSE}) WHERE src IS NOT NULL AND dst IS NOT NULL)"

GRAPH_FROM_EDGES = f"""
WITH {_NAMED_EDGES_CTE}
SELECT id, count(*) FILTER (is_source) AS out_edges, count(*) FILTER (NOT is_source) AS in_edges
FROM (SELECT src AS id, true AS is_source FROM edges UNION ALL SELECT dst, false FROM edges)
GROUP BY id
"""

COMPANY_NAMES = (
    f"WITH {_NAMED_EDGES_CTE} SELECT src AS id FROM edges UNION SELECT dst FROM edges"
)

GRAPH_DEFAULT_VERTICES = f"""
WITH {_EDGES_CTE}
SELECT company_id AS vertex_id, company_name, sector, false AS is_default FROM companies
UNION ALL
SELECT src, 'EvilCorp', 'Mising', true
FROM (SELECT src FROM edges UNION SELECT dst FROM edges EXCEPT SELECT company_id FROM companies)
"""

COMPONENTS_NUMERIC_IDS = f"""
WITH RECURSIVE {_EDGES_CTE}, {COMPONENT_LABELS}
SELECT company_id, company_name, sector, coalesce(component, company_id) AS component
FROM companies LEFT JOIN labels ON id = company_id
"""

COMPONENTS_BY_NAME = f"""
WITH RECURSIVE {_NAMED_EDGES_CTE}, {COMPONENT_LABELS}
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

COMPONENTS_BY_STARS = COMPONENTS_BY_PROPAGATION = COMPONENTS_BY_NAME

COMPANY_GROUPS_FROM_JSON = f"""
SELECT component, count(*) AS member_count, string_agg(id, ', ' ORDER BY id) AS members
FROM ({COMPONENTS_BY_NAME})
GROUP BY component
"""

COMPANY_GROUP_PAGES = f"""
SELECT component, page, count(*) AS member_count, string_agg(id, ', ' ORDER BY id) AS members
FROM (
    SELECT *, (row_number() OVER (PARTITION BY component ORDER BY id) + 99) // 100 AS page FROM ({COMPONENTS_BY_NAME})
)
GROUP BY component, page
"""

COMPANY_GROUPS_NUMERIC_IDS = f"""
SELECT component, count(*) AS company_count,
    coalesce(string_agg(company_name, ', ' ORDER BY company_name), '') AS members
FROM ({COMPONENTS_NUMERIC_IDS})
GROUP BY component
"""

COMPONENT_SUMMARY = f"""
WITH RECURSIVE {_EDGES_CTE}, {COMPONENT_LABELS}, {_NEIGHBOURS_CTE},
vertices AS (
    SELECT id, coalesce(component, id) AS component, company_name, coalesce(degree, 0) AS degree
    FROM labels
    FULL JOIN (SELECT company_id AS id, company_name FROM companies) USING (id)
    LEFT JOIN (SELECT id, count(*) AS degree FROM neighbours GROUP BY id) USING (id)
),
hubs AS (
    SELECT *, count(*) OVER (PARTITION BY component) AS vertex_count FROM vertices
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY degree DESC, id) = 1
),
filed AS (
    SELECT component, count(*) AS suits, min(filed_at) AS first_filed, max(filed_at) AS last_filed
    FROM edges JOIN labels ON id = dst
    GROUP BY component
)
SELECT component, vertex_count, coalesce(suits, 0) AS suit_count, first_filed, last_filed, id AS hub_id,
    company_name AS hub_name
FROM hubs LEFT JOIN filed USING (component)
"""

COMPONENTS_BY_KIND = f"""
WITH RECURSIVE edges AS (
    SELECT struct_pack(kind, vertex := src_id) AS src, struct_pack(kind, vertex := dst_id) AS dst
    FROM suits
    WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND kind IS NOT NULL
),
{COMPONENT_LABELS}
SELECT id.kind, id.vertex AS company_id, component.vertex AS component FROM labels
"""

RECIPROCAL_SUITS = """
WITH filed AS (SELECT src_id, dst_id, count(*) AS suits, min(filed_at) AS first_filed FROM suits GROUP BY ALL)
SELECT low.src_id AS low_id, low.dst_id AS high_id, low.suits AS low_suits, high.suits AS high_suits,
    low.first_filed AS low_first, high.first_filed AS high_first
FROM filed low JOIN filed high ON low.src_id = high.dst_id AND low.dst_id = high.src_id
WHERE low.src_id < low.dst_id
"""

SUIT_TRIANGLES = f"""
WITH {_NEIGHBOURS_CTE}
SELECT a.id AS company_id, count(DISTINCT a.other) AS neighbours, count(closing.id) // 2 AS triangles
FROM neighbours a
JOIN neighbours b ON a.id = b.id
LEFT JOIN neighbours closing ON closing.id = a.other AND closing.other = b.other
GROUP BY a.id
"""

SUIT_CYCLES = """
WITH RECURSIVE arcs AS (SELECT DISTINCT src_id, dst_id FROM suits WHERE src_id <> dst_id),
reach(origin, id) AS (FROM arcs UNION SELECT origin, dst_id FROM reach JOIN arcs ON src_id = id)
SELECT there.origin AS company_id, min(there.id) AS group_id, count(*) AS group_size
FROM reach there JOIN reach back ON there.origin = back.id AND there.id = back.origin
GROUP BY there.origin
"""

STREAM_COMPONENTS = f"WITH RECURSIVE {_EDGES_CTE}, {COMPONENT_LABELS} SELECT id AS company_id, component FROM labels"
