"""DuckDB reference queries for the `wordcast.plans.keyboard` jobs whose results are fully specified."""

from wordcast.plans import inputs_sql as sql

COMPLETE_TYPED_WORDS = f"""
WITH requests AS (SELECT request_id, w1, w2, coalesce(typed, '') AS typed FROM {sql.REQUESTS}),
words AS (SELECT *, cnt / sum(cnt) OVER () AS frequency FROM {sql.WORD_COUNTS}),
common AS (
    SELECT typed, word, frequency FROM (SELECT DISTINCT typed FROM requests) JOIN words ON starts_with(word, typed)
    QUALIFY row_number() OVER (PARTITION BY typed ORDER BY frequency DESC, word) <= 10),
offers AS (
    SELECT request_id, w3 AS word, 3 AS source, p AS value
    FROM requests JOIN {sql.MODEL} USING (w1, w2) WHERE p IS NOT NULL AND starts_with(w3, typed)
    UNION ALL SELECT request_id, pairs.w2, 2, pairs.cnt / words.cnt
    FROM requests r JOIN {sql.PAIR_COUNTS} pairs ON pairs.w1 = r.w2 JOIN words ON word = r.w2
    WHERE starts_with(pairs.w2, typed)
    UNION ALL SELECT request_id, word, 1, frequency FROM requests JOIN common USING (typed))
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY level DESC, score DESC, word)::INT AS rank,
       word, level, score
FROM (SELECT request_id, word, max(source) AS level, arg_max(value, source) AS score FROM offers GROUP BY ALL)
QUALIFY rank <= 5"""

_INITIAL_PHRASES = """
    SELECT DISTINCT w1, w2, w1 AS a, w2 AS b, '' AS continuation, 0 AS added, 0::DOUBLE AS log_score
    FROM suggest_requests WHERE w1 IS NOT NULL AND w2 IS NOT NULL"""


def _extend_phrases(phrases: str) -> str:
    return f"""
        SELECT x.w1, x.w2, x.b AS a, m.w3 AS b, ltrim(x.continuation || ' ' || m.w3) AS continuation,
               x.added + 1 AS added, x.log_score + ln(m.p) AS log_score
        FROM {phrases} x JOIN model m ON m.w1 = x.a AND m.w2 = x.b"""


GREEDY_CONTINUATION = f"""
WITH RECURSIVE model AS (FROM {sql.RANKED_MODEL} WHERE rank = 1),
phrases AS ({_INITIAL_PHRASES} UNION ALL {_extend_phrases("phrases")} WHERE x.added < 10)
SELECT w1, w2, continuation, added, log_score FROM phrases QUALIFY added = max(added) OVER (PARTITION BY w1, w2)"""

_BEAM_CTES = ", ".join(
    f"""beam{step + 1} AS (
        SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY round(log_score, 9) DESC, continuation)::INT AS rank
        FROM ({_extend_phrases(f"beam{step}")}) QUALIFY rank <= 3)"""
    for step in range(4)
)

BEAM_CONTINUATION = f"""
WITH model AS (FROM {sql.MODEL} WHERE p IS NOT NULL), beam0 AS ({_INITIAL_PHRASES}), {_BEAM_CTES}
SELECT w1, w2, rank, continuation, log_score FROM beam4"""
