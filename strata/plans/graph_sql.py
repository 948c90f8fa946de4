"""Reference SQL (DuckDB dialect) for the link-graph jobs.

Each constant states, over the raw tables ``link_lines`` and ``page_titles``,
what the job of the same name returns.  The tests run both and compare.
"""

from __future__ import annotations

# Parsed lines, valid link occurrences, pages: shared by every statement below.
_BASE = r"""
split AS (
  SELECT line_no, line,
         instr(line, ':') > 0 AS has_colon,
         regexp_replace(split_part(line, ':', 1), '^\s+|\s+$', '', 'g') AS src_text,
         list_filter(string_split_regex(substr(line, instr(line, ':') + 1), '[ \t]+'), lambda x: x <> '') AS tokens
  FROM link_lines),
toks AS (
  SELECT line_no, src_text, i - 1 AS pos, tokens[i] AS token
  FROM (SELECT line_no, src_text, tokens, unnest(generate_series(1, len(tokens))) AS i
        FROM split WHERE has_colon AND regexp_full_match(src_text, '[0-9]{1,18}'))),
edges AS (
  SELECT line_no, CAST(pos AS INTEGER) AS pos, TRY_CAST(src_text AS BIGINT) AS src, TRY_CAST(token AS BIGINT) AS dst
  FROM toks WHERE regexp_full_match(token, '[0-9]{1,18}')),
pages AS (SELECT page_id AS id, title FROM page_titles)
"""

ADJACENCY_SCAN_SQL = f"WITH {_BASE} SELECT line_no, pos, src, dst FROM edges"

LINK_LINE_REJECTS_SQL = f"""WITH {_BASE}
SELECT line_no, 'no_colon' AS reason, -1 AS pos,
       regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS token
FROM split WHERE NOT has_colon AND regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
UNION ALL
SELECT line_no, 'bad_source', -1, src_text FROM split
WHERE has_colon AND NOT regexp_full_match(src_text, '[0-9]{{1,18}}')
UNION ALL
SELECT line_no, 'bad_target', CAST(pos AS INTEGER), token FROM toks
WHERE NOT regexp_full_match(token, '[0-9]{{1,18}}')
"""

NO_OUTLINKS_SQL = f"""WITH {_BASE}
SELECT id, title FROM pages WHERE id NOT IN (SELECT src FROM edges) ORDER BY id LIMIT 10"""

NO_INLINKS_SQL = f"""WITH {_BASE}
SELECT id, title FROM pages WHERE id NOT IN (SELECT dst FROM edges) ORDER BY id LIMIT 10"""

NO_OUTLINKS_TEXT_ORDER_SQL = f"""WITH {_BASE}
SELECT id, title FROM pages WHERE id NOT IN (SELECT src FROM edges)
ORDER BY CAST(id AS VARCHAR) LIMIT 11"""

NO_INLINKS_TEXT_ORDER_SQL = f"""WITH {_BASE}
SELECT id, title FROM pages WHERE id NOT IN (SELECT dst FROM edges)
ORDER BY CAST(id AS VARCHAR) LIMIT 11"""

OUT_DEGREES_SQL = f"""WITH {_BASE},
srcs AS (SELECT DISTINCT TRY_CAST(src_text AS BIGINT) AS src FROM split
         WHERE has_colon AND regexp_full_match(src_text, '[0-9]{{1,18}}'))
SELECT s.src,
       count(e.dst) AS links,
       count(DISTINCT e.dst) AS distinct_targets,
       count(*) FILTER (WHERE e.dst = s.src) AS self_links
FROM srcs s LEFT JOIN edges e ON e.src = s.src
GROUP BY s.src"""

IN_DEGREES_SQL = f"""WITH {_BASE}
SELECT dst, count(*) AS links, count(DISTINCT src) AS distinct_sources,
       dst IN (SELECT id FROM pages) AS titled
FROM edges GROUP BY dst"""

ADJACENCY_LISTS_SQL = f"""WITH {_BASE}
SELECT src, list_sort(list(DISTINCT dst)) AS dsts FROM edges GROUP BY src"""

DEGREE_DISTRIBUTION_SQL = f"""WITH {_BASE},
deg AS (SELECT p.id, count(DISTINCT e.dst) AS out_degree
        FROM pages p LEFT JOIN edges e ON e.src = p.id GROUP BY p.id)
SELECT out_degree, count(*) AS pages FROM deg GROUP BY out_degree"""

UNTITLED_LINK_TARGETS_SQL = f"""WITH {_BASE}
SELECT dst AS id, count(*) AS links, count(DISTINCT src) AS sources
FROM edges WHERE dst NOT IN (SELECT id FROM pages) GROUP BY dst"""

MOST_LINKED_PAGES_SQL = f"""WITH {_BASE},
inl AS (SELECT dst, count(DISTINCT src) AS inlinks FROM edges WHERE src <> dst GROUP BY dst),
scored AS (SELECT p.id, p.title, coalesce(i.inlinks, 0) AS inlinks
           FROM pages p LEFT JOIN inl i ON i.dst = p.id)
SELECT CAST(row_number() OVER (ORDER BY inlinks DESC, id) AS INTEGER) AS place, id, title, inlinks
FROM scored ORDER BY inlinks DESC, id LIMIT 10"""


def _pagerank_sql(rounds: int, distinct_links: bool) -> str:
    weight = "1" if distinct_links else "count(*)"
    parts = [_BASE, f""",
n AS (SELECT count(*) AS n FROM pages),
links AS (SELECT src, dst, {weight} AS w FROM edges
          WHERE src IN (SELECT id FROM pages) AND dst IN (SELECT id FROM pages) GROUP BY src, dst),
outdeg AS (SELECT src, sum(w) AS od FROM links GROUP BY src),
shares AS (SELECT l.src, l.dst, l.w / o.od AS share FROM links l JOIN outdeg o USING (src)),
dangling AS (SELECT id FROM pages WHERE id NOT IN (SELECT src FROM outdeg)),
r0 AS MATERIALIZED (SELECT id, 100.0 / (SELECT n FROM n) AS rank FROM pages)"""]
    for t in range(1, rounds + 1):
        parts.append(f""",
r{t} AS MATERIALIZED (
  SELECT p.id,
         15.0 / (SELECT n FROM n) + 0.85 * (coalesce(c.received, 0.0)
           + (SELECT coalesce(sum(rank), 0.0) FROM r{t - 1} WHERE id IN (SELECT id FROM dangling))
             / (SELECT n FROM n)) AS rank
  FROM pages p LEFT JOIN (
    SELECT s.dst, sum(r.rank * s.share) AS received
    FROM shares s JOIN r{t - 1} r ON r.id = s.src GROUP BY s.dst) c ON c.dst = p.id)""")
    return "WITH " + "".join(parts) + f"\nSELECT id, rank FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql(10, distinct_links=False)

PAGERANK_DISTINCT_LINKS_SQL = _pagerank_sql(10, distinct_links=True)

PAGERANK_RESUME_SQL = f"SELECT id, rank, CAST(10 AS INTEGER) AS rounds FROM ({PAGERANK_SQL})"

TOP_PAGES_SQL = f"""WITH ranked AS ({PAGERANK_SQL})
SELECT CAST(row_number() OVER (ORDER BY r.rank DESC, r.id) AS INTEGER) AS place, r.id, p.title, r.rank
FROM ranked r JOIN page_titles p ON p.page_id = r.id
ORDER BY r.rank DESC, r.id LIMIT 10"""

PAGERANK_REPORT_SQL = TOP_PAGES_SQL

LINK_REPORT_SQL = f"""SELECT 'no_outlinks' AS list, * FROM ({NO_OUTLINKS_SQL})
UNION ALL SELECT 'no_inlinks' AS list, * FROM ({NO_INLINKS_SQL})"""

RECIPROCAL_LINKS_SQL = f"""WITH {_BASE},
pairs AS (SELECT src, dst, count(*) AS c FROM edges
          WHERE src <> dst AND src IN (SELECT id FROM pages) AND dst IN (SELECT id FROM pages)
          GROUP BY src, dst)
SELECT f.src AS page_a, f.dst AS page_b, f.c AS links_ab, b.c AS links_ba
FROM pairs f JOIN pairs b ON f.src = b.dst AND f.dst = b.src
WHERE f.src < f.dst"""
