"""Shared fragments of the DuckDB reference SQL that the queries are tested against.

Most constants are common table expressions (CTEs). When a table holds several graphs, the ``part``
column identifies the graph that each row belongs to.
"""

from __future__ import annotations

_CHARACTER = r"[^\n\r\x{85}\x{2028}\x{2029}]"


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def capitalized(text: str) -> str:
    first_char = f"({text})[1]"
    return (
        f"(CASE WHEN {first_char} = 'ß' THEN 'SS' WHEN unicode({first_char}) > 65535 THEN {first_char}"
        f" ELSE upper({first_char}) END || ({text})[2:])"
    )


def after_first(text: str, sep: str) -> str:
    return f"if(contains({text}, {sep}), ({text})[strpos({text}, {sep}) + length({sep}):], '')"


def link_target(link: str) -> str:
    title = f"split_part(split_part({link}, '#', 1), '|', 1)"
    return f"if(contains({link}, ':'), NULL, nullif({trimmed(capitalized(title))}, ''))"


def raw_links(text: str) -> str:
    return rf"regexp_extract_all({text}, '\[\[({_CHARACTER}+?)\]\]', 1)"


def page_links(text: str) -> str:
    return (
        f"list_sort(list_distinct([{link_target('raw')} FOR raw IN {raw_links(text)}]))"
    )


def join_links(links: str) -> str:
    return f"coalesce(array_to_string({links}, '||'), '')"


def quantized(rank: str) -> str:
    return f"floor({rank} * 100000 + 0.000001::DOUBLE)::BIGINT"


RANK_TEXT = "format('{:>12}', printf('%d.%04d', (rank_e5 + 5) // 100000, (rank_e5 + 5) // 10 % 10000))"

ARTICLES = f"""
titled AS (
  SELECT *, nullif(regexp_extract(line, '<title>({_CHARACTER}+?)</title>', 1), '') AS title,
         CASE WHEN title IS NULL THEN 'untitled' WHEN contains(title, ':') THEN 'namespace'
              ELSE 'article' END AS status
  FROM dump_lines),
articles AS (SELECT * FROM titled WHERE status = 'article'),
article_lists AS (SELECT line_id, corpus, title, {page_links("line")} AS links FROM articles),
mentions AS (
  SELECT *, {link_target("link")} AS target
  FROM (SELECT line_id, corpus, title, unnest(found) AS link,
               generate_subscripts(found, 1)::INT AS link_no
        FROM (SELECT *, {raw_links("line")} AS found FROM articles)))"""

_NODES_AND_EDGES = """
edges AS (SELECT part, title AS src, unnest(links) AS dst, 1 / len(links) AS share FROM graph),
nodes AS (
  SELECT part, title, 1::DOUBLE AS base, coalesce(rank, 0)::DOUBLE AS rank,
         links IS NOT NULL AS has_page, coalesce(len(links), 0)::INT AS out_degree,
         coalesce(in_degree, 0) AS in_degree
  FROM graph
  FULL JOIN (SELECT part, dst AS title, count(*) AS in_degree FROM edges GROUP BY ALL)
  USING (part, title))"""


def graph(query: str) -> str:
    """Build ``graph``, ``edges`` and ``nodes`` CTEs from a ``part, title, rank, links`` query."""
    return f"graph AS ({query}), {_NODES_AND_EDGES}"


def _dump_graph_ctes(partition_expr: str) -> str:
    pages = f"SELECT {partition_expr} AS part, title, 1 AS rank, min(links) AS links FROM article_lists"
    return f"{ARTICLES}, {graph(f'{pages} GROUP BY ALL')}"


DUMP_GRAPH = _dump_graph_ctes("0")
CORPUS_GRAPHS = _dump_graph_ctes("corpus")
STORED_GRAPH = graph(
    "SELECT 0 AS part, title, stored_rank AS rank, links FROM graph_snapshot"
)

CONTRIBUTIONS = """
contributions AS (
  SELECT title AS src, unnest(links) AS dst, out_degree, stored_rank AS rank,
         stored_rank / out_degree AS contribution
  FROM graph_snapshot)"""

LINKS = """
links AS (
  SELECT src, dst, count(*) AS mentions FROM link_pairs
  WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL),
titles AS (SELECT src AS title FROM links UNION SELECT dst FROM links),
neighbours AS (
  SELECT src, dst FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst)"""

VALID_EDITS = f"""
edits AS (
  SELECT DISTINCT edit_id, edited_at, received_at, title, edit_kind = 'delete' AS is_deleted,
         {page_links("if(edit_kind = 'save', coalesce(body, ''), '')")} AS links
  FROM page_edits WHERE edit_kind IN ('save', 'delete') AND NOT contains(title, ':')),
last_edits AS (
  SELECT * FROM edits
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY edited_at DESC, edit_id DESC) = 1),
merged AS (
  SELECT title, coalesce(stored_rank, 1) AS rank, list_sort(s.links) AS stored,
         coalesce(e.links, list_sort(s.links)) AS links
  FROM graph_snapshot s FULL JOIN last_edits e USING (title) WHERE is_deleted IS NOT TRUE)"""

RECORDS = f"""
split_lines AS (
  SELECT *, split_part(line, chr(9), 1) AS title,
         string_split({after_first("line", "chr(9)")}, '||') AS fields
  FROM graph_lines WHERE starts_with(file_name, 'part-')),
records AS (
  SELECT *, try_cast(fields[1] AS DOUBLE) AS rank, try_cast(fields[2] AS INT) AS out_degree,
         [link FOR link IN fields[3:] IF link <> ''] AS links,
         CASE WHEN NOT contains(coalesce(line, ''), chr(9)) THEN 'no_tab'
              WHEN title = '' THEN 'no_title'
              WHEN len(fields) < 2 THEN 'no_separator'
              WHEN NOT regexp_full_match(fields[1], '-?[0-9]+([.][0-9]+)?([Ee][-+]?[0-9]+)?')
                OR isfinite(rank) IS NOT TRUE THEN 'bad_rank'
              WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,9}}')
                OR (out_degree = 0 AND len(links) > 0) THEN 'bad_count' END AS problem
  FROM split_lines)"""


def pagerank_ctes(iterations: int, damping: str = "0.85") -> str:
    """Build CTEs ``ranks_0`` to ``ranks_n`` and a final ``ranking`` from ``nodes`` and ``edges``."""
    ctes = ["ranks_0 AS (SELECT part, title, rank FROM nodes)"]
    for iteration in range(1, iterations + 1):
        ctes.append(f"""
ranks_{iteration} AS MATERIALIZED (
  SELECT part, title, (1 - {damping}) * base + {damping} * coalesce(inbound, 0) AS rank
  FROM nodes LEFT JOIN (
    SELECT e.part, dst AS title, sum(share * rank) AS inbound
    FROM edges e JOIN ranks_{iteration - 1} r ON e.part = r.part AND src = r.title
    GROUP BY e.part, dst) USING (part, title))""")
    return ", ".join([*ctes, ranking(f"ranks_{iterations}")])


def ranking(ranks: str, cte_name: str = "ranking") -> str:
    """Build a CTE that adds ``rank_e5``, ``position`` and ``rank_text`` to a table of ranks."""
    return f"""
{cte_name} AS (
  SELECT *, row_number() OVER (PARTITION BY part ORDER BY rank_e5 DESC, title) AS position,
         {RANK_TEXT} AS rank_text
  FROM (SELECT *, {quantized("rank")} AS rank_e5 FROM {ranks}))"""
