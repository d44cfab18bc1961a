"""Equivalent DuckDB queries for the plans in `wordcast.plans.reports`."""

from wordcast.plans import inputs_sql as sql

AUDIT_SAVED_COUNTS = f"""
WITH grams AS (
    SELECT gram, n, max(cnt) AS cnt, count(*) AS lines, count(DISTINCT cnt) AS versions
    FROM {sql.SAVED_COUNTS} GROUP BY gram, n),
checked AS (
    SELECT gram, cnt, coalesce(extended, 0)::BIGINT AS extension_sum, lines, versions
    FROM grams FULL JOIN (
        SELECT regexp_replace(gram, ' [^ ]+$', '') AS gram, sum(cnt) AS extended FROM grams WHERE n > 1 GROUP BY 1
    ) USING (gram))
SELECT gram, 'repeated' AS problem, cnt, extension_sum FROM checked WHERE lines > 1 AND versions = 1
UNION ALL SELECT gram, 'conflicting', cnt, extension_sum FROM checked WHERE versions > 1
UNION ALL SELECT gram, 'missing', cnt, extension_sum FROM checked WHERE cnt IS NULL
UNION ALL SELECT gram, 'too_small', cnt, extension_sum FROM checked WHERE cnt < extension_sum"""

COMPARE_MODEL_VERSIONS = f"""
SELECT w1, w2, count(a.p) AS old_rows, count(b.p) AS new_rows, count(a.p + b.p) AS shared_rows,
       first(w3 ORDER BY a.p DESC, w3) FILTER (a.p IS NOT NULL) AS old_top,
       first(w3 ORDER BY b.p DESC, w3) FILTER (b.p IS NOT NULL) AS new_top,
       sum(abs(coalesce(a.p, 0) - coalesce(b.p, 0))) AS distance
FROM (SELECT w1, w2, w3, max(p) AS p FROM {sql.SAVED_MODEL} WHERE p IS NOT NULL GROUP BY ALL) a
FULL JOIN (FROM {sql.MODEL} WHERE p IS NOT NULL) b USING (w1, w2, w3)
GROUP BY w1, w2"""

TIE_LOSS_REPORT = f"""
SELECT w1, w2, min(w3) AS kept_w3, p, count(*) - 1 AS lost_rows, (sum(n3) - arg_min(n3, w3))::BIGINT AS lost_weight
FROM {sql.MODEL} GROUP BY w1, w2, p HAVING count(*) > 1"""

_TOKEN_WITHOUT_DIACRITICS = r"regexp_replace(token, '[\x{0591}-\x{05C7}]', '', 'g')"

ALPHABET_FILTER_LOSSES = f"""
SELECT token_no,
       CASE WHEN token_no = 0 THEN 'accepted'
            WHEN coalesce(token, '') = '' THEN 'missing'
            WHEN {sql.words(_TOKEN_WITHOUT_DIACRITICS)} THEN 'pointed'
            WHEN regexp_matches(token, '{sql.WORD_PATTERN}') THEN 'mixed'
            WHEN regexp_full_match(token, '[0-9]+') THEN 'number'
            WHEN regexp_full_match(token, '[A-Za-z]+') THEN 'latin'
            ELSE 'other' END AS kind,
       count(*) AS row_count, sum(cnt)::BIGINT AS weight, sum(cnt) / sum(sum(cnt)) OVER () AS share
FROM (SELECT CASE WHEN {sql.words("w1", "w2", "w3")} THEN 0 WHEN {sql.words("w1", "w2")} THEN 3
                  WHEN {sql.words("w1")} THEN 2 ELSE 1 END AS token_no,
             [w1, w2, w3][token_no] AS token, cnt
      FROM {sql.WEIGHTED_ROWS})
GROUP BY 1, 2"""

MISSING_LOOKUP_REPORT = f"""
SELECT word, count(*) FILTER (middle) AS as_middle, count(*) FILTER (NOT middle) AS as_last,
       count(DISTINCT w1) FILTER (middle) AS contexts_lost, sum(if(middle, cnt, 0))::BIGINT AS weight_lost
FROM (SELECT w1, cnt, unnest([w2, w3]) AS word, unnest([true, false]) AS middle FROM {sql.TRIGRAM_COUNTS})
WHERE word NOT IN (SELECT word FROM {sql.WORD_COUNTS})
GROUP BY word"""

CONTEXT_PROFILE = f"""
SELECT w1, w2, count(*) AS continuations, c2, (c2 - sum(n3))::BIGINT AS unfinished, sum(p) AS mass,
       -sum(share * log2(share)) AS entropy_bits
FROM (SELECT *, p / sum(p) OVER (PARTITION BY w1, w2) AS share FROM {sql.MODEL})
GROUP BY w1, w2, c2"""
