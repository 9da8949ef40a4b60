"""DuckDB SQL fragments shared by the reference queries."""

# Computes connected components as labels(id, component) from edges(src, dst).
# Only a vertex with no smaller neighbour can be a component label.
COMPONENT_LABELS = """
steps AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(id, label) AS (
    SELECT src, src FROM steps GROUP BY src HAVING src <= min(dst)
    UNION
    SELECT dst, label FROM reach JOIN steps ON src = id WHERE label < dst
),
labels AS (SELECT id, min(label) AS component FROM reach GROUP BY id)
"""
