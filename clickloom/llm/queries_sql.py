"""DuckDB equivalents of the corpus queries, limited to the columns that SQL can express."""


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _words(
    table: str, key: str, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> str:
    text_expr = _ascii_lower_sql("coalesce(text, '')")
    return f"SELECT {key}, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table}"


def _ngrams_sql(n: int) -> str:
    """Build SQL for the n-gram (``run``) of up to ``n`` words at each ``start`` in ``docs``."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER in_order" for offset in range(n))
    return f"""
    SELECT doc_id, start, [next FOR next IN [{lead_exprs}] IF next IS NOT NULL] AS run
    FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
    """


EXACT_CONTAMINATION = f"""
WITH docs AS ({_words("documents", "doc_id")}),
items AS ({_words("benchmark", "coalesce(item_id::VARCHAR, '') AS item")}),
windows AS (
    SELECT DISTINCT item, words[i:i + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS i FROM items)
    WHERE len(words) > 0
),
places AS (
    SELECT doc_id, start, run[:width] AS phrase
    FROM ({_ngrams_sql(10)}), (SELECT DISTINCT len(phrase) AS width FROM windows)
),
covered AS (
    SELECT doc_id, item, unnest(range(start, start + len(phrase))) AS word
    FROM places JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
parts AS (
    SELECT page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part
    FROM pages
),
urls AS (SELECT page_id, {_ascii_lower_sql("part.host")} AS host, part.path AS path FROM parts)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""

BASE_LICENSE_PHRASES = f"""
WITH docs AS ({_words("documents", "doc_id")}),
places AS (
    SELECT doc_id, start, CASE
        WHEN run[:2] = ['cc', 'by'] THEN 'cc-by'
        WHEN run = ['general', 'public', 'license'] THEN 'gpl'
        WHEN run = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM ({_ngrams_sql(3)})
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

_WHITESPACE_WORDS_SQL = _words("documents", "doc_id", r"[^\x20\x09-\x0D]+")

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE docs AS ({_WHITESPACE_WORDS_SQL}),
runs AS (FROM ({_ngrams_sql(5)}) WHERE len(run) = 5 OR start = 0),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list(array_to_string(run, ' '))) AS shingles
    FROM documents LEFT JOIN runs USING (doc_id)
    GROUP BY doc_id
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM entries AS one JOIN entries AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT b, root FROM reached JOIN links ON a = doc_id WHERE root < b
),
counts AS (SELECT a AS doc_id, count(*) AS others FROM links WHERE a != b GROUP BY a)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(root) AS component_id,
    coalesce(any_value(others), 0) AS n_links
FROM sets JOIN reached USING (doc_id) LEFT JOIN counts USING (doc_id)
GROUP BY doc_id
"""
