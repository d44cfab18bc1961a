"""DuckDB reference queries for the `wordcast.plans.exports` jobs whose results are fully specified."""

from wordcast.plans import inputs_sql as sql

EXPORT_ENCODED_MODEL = f"""
WITH model AS (FROM {sql.MODEL} WHERE p IS NOT NULL),
ids AS (
    SELECT word, row_number() OVER (ORDER BY coalesce(cnt, 0) DESC, word) AS id
    FROM (SELECT DISTINCT unnest([w1, w2, w3]) AS word FROM model) LEFT JOIN {sql.WORD_COUNTS} USING (word))
SELECT a.id AS id1, b.id AS id2, c.id AS id3, p
FROM model JOIN ids a ON a.word = w1 JOIN ids b ON b.word = w2 JOIN ids c ON c.word = w3"""

EXPORT_BACKOFF_MODEL = f"""
WITH counts AS {sql.COUNTS},
histories AS (
    SELECT regexp_replace(gram, ' [^ ]+$', '') AS gram, count(*) AS t, sum(cnt) AS s
    FROM counts WHERE n > 1 GROUP BY 1),
words AS (
    SELECT gram, (coalesce(cnt, 0) + 1) / (sum(cnt) OVER () + count(*) OVER ()) AS p
    FROM (SELECT DISTINCT unnest(string_split(gram, ' ')) AS gram FROM counts) LEFT JOIN counts USING (gram)),
endings AS (
    SELECT e.gram, coalesce((coalesce(c.cnt, 0) + h.t * w.p) / (h.s + h.t), w.p) AS p
    FROM (SELECT DISTINCT regexp_extract(gram, '[^ ]+ [^ ]+$') AS gram FROM counts WHERE n > 1) e
    JOIN words w ON w.gram = split_part(e.gram, ' ', 2)
    LEFT JOIN histories h ON h.gram = split_part(e.gram, ' ', 1)
    LEFT JOIN counts c ON c.gram = e.gram),
listed AS (
    SELECT gram, 1 AS n, p FROM words
    UNION ALL SELECT gram, 2, p FROM endings SEMI JOIN counts USING (gram)
    UNION ALL SELECT c.gram, 3, (c.cnt + h.t * e.p) / (h.s + h.t)
    FROM counts c
    JOIN endings e ON e.gram = regexp_extract(c.gram, '[^ ]+ [^ ]+$')
    JOIN histories h ON h.gram = regexp_extract(c.gram, '^[^ ]+ [^ ]+')
    WHERE c.n = 3)
SELECT gram, n, log10(p) AS log10_p, log10(t / (s + t)) AS log10_backoff FROM listed LEFT JOIN histories USING (gram)"""

PRUNE_MODEL_TO_HALF = f"""
SELECT w1, w2, w3, p, n3 * ln(p / (0.5 * k2 * n2 / c1 + 0.5 * (1 - k2) * greatest(n1, 1) / c0)) AS gain
FROM {sql.MODEL} WHERE p IS NOT NULL
QUALIFY row_number() OVER (ORDER BY gain DESC, w1, w2, w3) <= ceil(count(*) OVER () / 2)"""

INDEX_MODEL_FILE = f"""
WITH kept AS (
    FROM {sql.SAVED_MODEL_LINES}
    QUALIFY row_number() OVER (PARTITION BY w1, w2, w3 ORDER BY p DESC NULLS LAST, line) = 1),
contexts AS (
    SELECT w1, w2, sum(strlen(line) + 1)::BIGINT AS byte_length, count(*) AS line_count,
           first(w3 ORDER BY p DESC NULLS FIRST, w3) AS first_w3
    FROM kept GROUP BY ALL)
SELECT w1, w2, (sum(byte_length) OVER (ORDER BY w1, w2) - byte_length)::BIGINT AS byte_offset, * EXCLUDE (w1, w2)
FROM contexts"""
