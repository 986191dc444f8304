"""DuckDB reference SQL for the graph and labeling queries."""

_PAIRS = r"""
SELECT *, regexp_extract_all(line, '[0-9]+')::BIGINT[] AS pair FROM {table}
WHERE regexp_full_match(line, '[ \t\r]*[0-9]{{1,18}}[ \t\r]+[0-9]{{1,18}}[ \t\r]*')"""

_EDGES = f"""
edges AS (
  SELECT line_id, list_min(pair) AS src, list_max(pair) AS dst
  FROM ({_PAIRS.format(table="edge_lines")}))"""

_LABELS = f"""
labels AS (
  SELECT *, min(vertex) OVER (PARTITION BY run_name, old_label) AS component
  FROM (SELECT DISTINCT run_name, pair[1] AS vertex, pair[2] AS old_label
        FROM ({_PAIRS.format(table="label_lines")}))),
runs AS (SELECT DISTINCT run_name FROM label_lines WHERE run_name <> 'baseline')"""

# Propagate the minimum vertex id along the edges of {graph} until the labels converge.
_COMPONENTS = """
arcs AS MATERIALIZED (
  SELECT DISTINCT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM {graph}),
components(vertex, component) USING KEY (vertex) AS (
  SELECT DISTINCT a, a FROM arcs
  UNION ALL
  SELECT b, min(sender.component)
  FROM components sender JOIN arcs ON a = sender.vertex
  JOIN recurring.components receiver ON receiver.vertex = b
  WHERE sender.component < receiver.component GROUP BY b)"""

DISTINCT_EDGES = (
    f"WITH {_EDGES} SELECT src, dst, count(*) AS copies FROM edges GROUP BY ALL"
)

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_EDGES}, {_COMPONENTS.format(graph="edges")}
SELECT vertex, component FROM components
"""

COMPONENT_SUMMARY = f"""
WITH RECURSIVE {_EDGES}, {_COMPONENTS.format(graph="edges")},
degrees AS (SELECT a AS vertex, count(*) FILTER (a <> b) AS degree FROM arcs GROUP BY a)
SELECT component, count(*) AS vertices, (sum(degree) // 2)::BIGINT AS edges,
       (sum(degree) // 2 - count(*) + 1)::BIGINT AS cycles, max(degree) AS max_degree,
       first(vertex ORDER BY degree DESC, vertex) AS hub
FROM components JOIN degrees USING (vertex) GROUP BY component
"""

INCREMENTAL_COMPONENTS = f"""
WITH RECURSIVE {_EDGES}, {_LABELS},
baseline AS (SELECT * FROM labels WHERE run_name = 'baseline'),
links AS (FROM (SELECT src, dst FROM edges UNION ALL SELECT vertex, component FROM baseline)),
{_COMPONENTS.format(graph="links")}
SELECT vertex, component, vertex NOT IN (SELECT vertex FROM baseline) AS is_new FROM components
"""

COMPONENT_LABELS = f"""
SELECT run_name, pair[1] AS vertex, pair[2] AS component FROM ({_PAIRS.format(table="label_lines")})
"""

CANONICAL_LABELS = f"WITH {_LABELS} SELECT * FROM labels"

COMPONENT_MEMBERS = f"""
WITH {_LABELS}
SELECT run_name, old_label AS component, page_no, group_size,
       string_agg(vertex, ',' ORDER BY vertex) AS members
FROM (SELECT *, count(*) OVER w AS group_size,
             ((row_number() OVER (w ORDER BY vertex) + 999) // 1000)::INTEGER AS page_no
      FROM labels WINDOW w AS (PARTITION BY run_name, old_label))
GROUP BY run_name, old_label, page_no, group_size
"""

PARTITION_COMPARISON = f"""
WITH {_LABELS},
sides AS (
  SELECT runs.run_name, vertex,
         count(*) = 2 AND count(DISTINCT labels.run_name) = 2
           AND count(DISTINCT component) = 1 AS same
  FROM runs JOIN labels ON labels.run_name IN (runs.run_name, 'baseline') GROUP BY ALL)
SELECT run_name, count(vertex) AS vertices, count(*) FILTER (NOT same) AS mismatches,
       count(*) FILTER (NOT same) = 0 AS equivalent
FROM runs LEFT JOIN sides USING (run_name) GROUP BY run_name
"""

PARTITION_AGREEMENT = f"""
WITH {_LABELS},
single AS (SELECT * FROM labels QUALIFY count(*) OVER (PARTITION BY run_name, vertex) = 1),
common AS (
  SELECT r.run_name, b.old_label AS expected, r.old_label AS given
  FROM single r JOIN single b USING (vertex) WHERE b.run_name = 'baseline'),
placed AS (
  SELECT *, row_number() OVER e - 1 AS in_expected, row_number() OVER g - 1 AS in_given,
         row_number() OVER (PARTITION BY run_name, expected, given) - 1 AS in_both,
         given > min(given) OVER e AS splits, expected > min(expected) OVER g AS merges
  FROM common WINDOW e AS (PARTITION BY run_name, expected), g AS (PARTITION BY run_name, given))
SELECT run_name, coalesce(sum(in_expected), 0)::BIGINT AS baseline_pairs,
       coalesce(sum(in_given), 0)::BIGINT AS run_pairs,
       coalesce(sum(in_both), 0)::BIGINT AS shared_pairs,
       count(DISTINCT expected) FILTER (splits) AS split_groups,
       count(DISTINCT given) FILTER (merges) AS merged_groups
FROM runs LEFT JOIN placed USING (run_name) GROUP BY run_name
"""

SORTED_LINES = """
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY line) AS line_no, line
FROM label_lines
"""
