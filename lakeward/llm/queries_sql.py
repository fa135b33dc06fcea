"""The reports, or their exact columns, in DuckDB's SQL. The tests compare the two."""

import string

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LINES_CTE = """
split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)"""

WORD_AND_REPETITION_COUNTS = rf"""
WITH {_LINES_CTE},
words AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM words),
windows AS (
    SELECT doc_id, start, list(word) OVER onwards AS five FROM places
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (
    SELECT doc_id, start FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words FROM repeated, range(5) steps(step) GROUP BY doc_id
),
duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM words LEFT JOIN covered USING (doc_id) LEFT JOIN duplicates USING (doc_id)
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counts
"""

TEXTS_WITHOUT_SHARED_LINES = rf"""
WITH {_LINES_CTE},
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _terms_subquery(table: str, key: str) -> str:
    lowered = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return f"(SELECT {key}, unnest(regexp_extract_all({lowered}, '{pattern}')) AS term FROM {table})"


BEST_DOCUMENTS_PER_ITEM = f"""
WITH postings AS (SELECT doc_id, term, count(*) AS tf FROM {_terms_subquery("documents", "doc_id")} GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
norms AS (SELECT doc_id, 50 + 50 * n * count(*) OVER () // sum(n) OVER () AS m FROM sizes),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * (SELECT count(*) FROM sizes) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * (1000000000 * tf // (1000 * tf + 20 * m))) AS BIGINT) AS score
    FROM (SELECT DISTINCT * FROM {_terms_subquery("benchmark", "item_id")})
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
