"""Equivalent DuckDB queries for the plans in `wordcast.plans.runs`."""

from wordcast.plans import inputs_sql as sql

BUILD_MODEL_TEXT = f"SELECT * FROM {sql.add_line_numbers(sql.TEXT_MODEL)}"

_SEQUENCE_RECORDS = sql.line_records("sequence_records")

BUILD_MODEL_SEQUENCE = f"SELECT * FROM {sql.add_line_numbers(sql.collapse_ties(sql.model(sql.line_counts(_SEQUENCE_RECORDS))))}"

COUNT_STEP = f"""
WITH counts AS {sql.TEXT_COUNTS}
SELECT gram, n, cnt FROM counts
UNION ALL SELECT '*C0*', 0, coalesce(sum(cnt), 0)::BIGINT FROM counts WHERE n = 1"""

JOIN_STEP = f"""
WITH counts AS {sql.MAX_SAVED_COUNTS},
asked AS (
    SELECT DISTINCT w1, w2, w3, unnest([w2, w3, w1 || ' ' || w2, w2 || ' ' || w3]) AS lookup, cnt AS n3
    FROM {sql.trigrams("counts")})
SELECT w1, w2, w3, lookup, if(lookup = w2, cnt, NULL) AS c1, if(lookup = w3, cnt, NULL) AS n1,
       if(lookup = w1 || ' ' || w2, cnt, NULL) AS c2, if(lookup = w2 || ' ' || w3, cnt, NULL) AS n2, n3
FROM asked LEFT JOIN counts ON gram = lookup"""

CALCULATE_STEP = f"""
SELECT w1, w2, w3, c1, n1, c2, n2, n3,
       k3 * n3 / nullif(c2, 0) + (1 - k3) * k2 * n2 / nullif(c1, 0) + (1 - k3) * (1 - k2) * n1 / nullif(c0, 0) AS p
FROM (SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3,
             (SELECT max({sql.number("line")}) FROM calculate_input WHERE file_name = 'C0') AS c0
      FROM {sql.MERGED_PARTIALS})"""

SORT_STEP = f"SELECT * FROM {sql.add_line_numbers(sql.collapse_ties(sql.SAVED_MODEL))}"

VALIDATE_CORPUS_LINES = f"""
SELECT file_name, verdict, count(*) AS line_count, bool_and(verdict = 'ok') OVER (PARTITION BY file_name) AS file_ok
FROM (SELECT file_name,
             CASE WHEN coalesce(line, '') = '' THEN 'empty'
                  WHEN NOT contains(line, chr(9)) THEN 'no_tab'
                  WHEN {sql.weight(1)} IS NULL THEN 'bad_weight'
                  WHEN NOT {sql.IS_VALID_NGRAM} THEN 'empty_token'
                  ELSE 'ok' END AS verdict
      FROM corpus_lines)
GROUP BY file_name, verdict"""

CONVERT_SEQUENCE_CORPUS = f"""
SELECT record_key, {sql.NGRAM} AS ngram, len(string_split(ngram, ' '))::INT AS n,
       ({sql.number("split_part(line, chr(9), 2)", "[0-9]{1,4}")})::INT AS pub_year, {sql.weight(2)} AS match_count,
       {sql.weight(3)} AS page_count, {sql.weight(4)} AS volume_count, {sql.DECADE} AS decade
FROM sequence_records
WHERE len(string_split(line, chr(9))) = 5 AND {sql.IS_VALID_NGRAM}
  AND list_count([pub_year, match_count, page_count, volume_count]) = 4"""

STEP_RECORD_VOLUMES = f"SELECT * FROM {sql.count_records_by_stage(_SEQUENCE_RECORDS)}"

EXPORT_SEQUENCE_CORPUS = r"""
SELECT ngram, pub_year,
       concat_ws(chr(9), ngram, pub_year, sum(match_count), sum(greatest(page_count, 0)),
                 sum(greatest(volume_count, 0))) AS line
FROM (SELECT *, concat_ws(' ', w1, w2, w3) AS ngram FROM yearly_ngrams)
WHERE match_count > 0 AND pub_year BETWEEN 0 AND 9999 AND regexp_full_match(w1, '[^ \t\r\n]+')
  AND (w2 IS NULL AND w3 IS NULL
       OR regexp_full_match(w2, '[^ \t\r\n]+') AND (w3 IS NULL OR regexp_full_match(w3, '[^ \t\r\n]+')))
GROUP BY ngram, pub_year"""
