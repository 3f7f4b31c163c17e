"""DuckDB common table expressions shared by the ``*_SQL`` statements."""

from __future__ import annotations

# Match one complete or truncated UTF-8 sequence in a blob cast to text.
_UTF8_CONTINUATION_PATTERN = r"(?:\\x[89AB].)"
_UTF8_SEQUENCE_PATTERN = "|".join(
    [
        r"[^\\]+",
        rf"\\x(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_PATTERN}",
        rf"\\x(?:E0\\x[AB].|ED\\x[89].|E[^0D]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}?",
        rf"\\x(?:F0\\x[9AB].|F4\\x8.|F[1-3]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}{{0,2}}",
        r"\\x..",
    ]
)

# ``verdicts`` validates each message; ``crawls`` holds the valid ones as document records. DuckDB
# accepts trailing commas, NaN and Infinity in JSON, so check for them outside string literals.
CRAWLS_CTE = rf"""
texts AS (
    SELECT *, coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(payload::varchar, '{_UTF8_SEQUENCE_PATTERN}'),
        lambda piece: coalesce(try(decode(piece::blob)), chr(65533))), '')) AS text
    FROM (SELECT *, count(*) AS deliveries FROM crawl_messages GROUP BY ALL)
),
parsed AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
        THEN text END AS body
    FROM texts
),
members AS (
    SELECT seq, member.key, arg_max_null(member.value, member.id) AS value
    FROM parsed, json_each(body) AS member GROUP BY ALL
),
fields AS MATERIALIZED (
    SELECT seq, key, position, value, coalesce(json_type(value), 'NULL') = 'NULL' AS absent,
        CASE WHEN key <> 'urls' THEN json_type(value) <> 'VARCHAR'
            WHEN json_type(value) <> 'ARRAY' THEN true
            ELSE NOT list_has_all(['VARCHAR'], json_type(value, '$[*]')) END AS mistyped
    FROM (SELECT seq, unnest(['url', 'title', 'document', 'documentType', 'urls']) AS key,
            unnest(range(5)) AS position FROM parsed)
    LEFT JOIN members USING (seq, key)
),
verdicts AS MATERIALIZED (
    SELECT parsed.*, found,
        CASE WHEN body IS NULL THEN 'not_json' WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
            WHEN first_absent IS NOT NULL THEN 'missing_field'
            WHEN first_mistyped IS NOT NULL THEN 'wrong_type' ELSE 'valid' END AS status,
        CASE status WHEN 'missing_field' THEN first_absent
            WHEN 'wrong_type' THEN first_mistyped END AS bad_field
    FROM parsed JOIN (
        SELECT seq, min_by(key, position) FILTER (absent) AS first_absent,
            min_by(key, position) FILTER (mistyped) AS first_mistyped,
            list(value ORDER BY position) AS found
        FROM fields GROUP BY seq) USING (seq)
),
crawls AS MATERIALIZED (
    SELECT *, md5(url) AS id, list_transform(urls, lambda link: md5(link)) AS children,
        translate(regexp_replace(left(document_text, 150),
            '<[^\n\r\x{{85}}\x{{2028}}\x{{2029}}]?>', '', 'g'),
            chr(9) || chr(13) || chr(10), ' ') || '...' AS summary,
        0::double AS pagerank
    FROM (
        SELECT seq, sent_at, arrived_at, found[1] ->> '$' AS url, found[2] ->> '$' AS title,
            found[3] ->> '$' AS document_text, found[4] ->> '$' AS document_type,
            found[5] ->> '$[*]' AS urls
        FROM verdicts WHERE status = 'valid')
),
newest_crawls AS (FROM crawls QUALIFY seq = max(seq) OVER (PARTITION BY id))"""

# ``ingested`` is the document store after all messages have been applied.
INGESTED_CTE = f"""{CRAWLS_CTE},
ingested AS MATERIALIZED (
    SELECT id, url, title, summary, document_type, document_text, children, pagerank
    FROM newest_crawls
    UNION ALL BY NAME FROM document_store ANTI JOIN newest_crawls USING (id)
)"""

# ``parsed_lines`` holds each line of the link file with its validation result and endpoints.
PARSED_LINES_CTE = r"""
parsed_lines AS (
    SELECT line, coalesce(tokens[2] <> '', false) AS accepted,
        CASE WHEN accepted THEN tokens[1] END AS father,
        CASE WHEN accepted THEN tokens[2] END AS child
    FROM (SELECT line, regexp_split_to_array(line, '[ \t\n\v\f\r]+') AS tokens FROM link_lines)
)"""

# ``hosted`` extracts the host from each document's URL and drops documents without one.
DOCUMENT_HOSTS_CTE = """
hosted AS (
    SELECT *, lower(regexp_extract(url, '://([^/:?#]*)', 1)) AS host
    FROM document_store WHERE host <> ''
)"""


def canonical_urls_sql(documents: str) -> str:
    """Build a subquery that computes the canonical URL of each document with a non-null URL."""
    return f"""(
    SELECT id, coalesce(pagerank, 0) AS rank,
        rtrim(lower(host) || address[len(host) + 1:] || if(query <> '', '?' || query, ''), '/')
            AS canonical_url
    FROM (
        SELECT *, regexp_replace(split_part(url, '#', 1), '^[hH][tT][tT][pP][sS]?://', '') AS bare,
            split_part(bare, '?', 1) AS address, split_part(address, '/', 1) AS host,
            array_to_string(list_filter(split(bare[len(address) + 2:], '&'),
                lambda pair: NOT starts_with(pair, 'utm_')), '&') AS query
        FROM {documents} WHERE url NOT NULL)
)"""


def distinct_links_sql(table: str) -> str:
    """Build a subquery that selects a table's distinct links with non-null endpoints."""
    return f"(SELECT DISTINCT father, child FROM {table} WHERE father NOT NULL AND child NOT NULL)"


def child_links_sql(documents: str) -> str:
    """Build a subquery that explodes the documents' child lists into links, dropping nulls."""
    exploded_sql = f"SELECT id AS father, unnest(children) AS child FROM {documents}"
    return f"(FROM ({exploded_sql}) WHERE child NOT NULL)"


# ``links`` and ``pages`` are the graph's edges and vertices; ``neighbours`` is its undirected view.
GRAPH_CTE = f"""
links AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY father) AS share
    FROM {distinct_links_sql("relationships")}
),
pages AS MATERIALIZED (
    SELECT id, count(*) FILTER (outgoing) AS out_degree, count(*) FILTER (NOT outgoing) AS in_degree
    FROM (SELECT unnest([father, child]) AS id, unnest([true, false]) AS outgoing FROM links)
    GROUP BY id
),
neighbours AS MATERIALIZED (
    SELECT id, other, count(*) = 2 AS mutual
    FROM (SELECT unnest([father, child]) AS id, unnest([child, father]) AS other FROM links)
    WHERE id <> other GROUP BY ALL
)"""


def pagerank_cte(name: str, links: str) -> str:
    """Build PageRank CTEs for ``links``: ``<name>`` (converged), ``<name>_steps`` (iterations)."""
    return f"""
{name}_links AS MATERIALIZED (
    SELECT father, child, 1 / count(*) OVER (PARTITION BY father) AS share FROM {links}
),
{name}_steps(id, pagerank, delta, step) AS (
    SELECT DISTINCT unnest([father, child]), 0.15::double, 0.15::double, 0 FROM {name}_links
    UNION ALL (
        WITH received AS (
            SELECT child AS id, 0.85 * sum(delta * share) AS gain
            FROM {name}_steps JOIN {name}_links ON father = id WHERE delta > 0.0001 GROUP BY child)
        SELECT id, pagerank + coalesce(gain, 0), coalesce(gain, 0), step + 1
        FROM {name}_steps LEFT JOIN received USING (id) WHERE EXISTS (FROM received))
),
{name} AS (
    SELECT id, max_by(pagerank, step) AS new_rank,
        id IN (SELECT father FROM {name}_links) AS is_father
    FROM {name}_steps GROUP BY id
)"""
