"""Equivalent DuckDB batch queries for the final output tables of `wordcast.plans.streams`."""

from wordcast.plans import inputs_sql as sql

STREAM_CORPUS_COUNTS = f"SELECT gram, n, cnt FROM {sql.TEXT_COUNTS} WHERE n <= 3"

STREAM_MODEL_UPKEEP = f"""
SELECT w1, w2, arg_min(w3, rank) AS w3, max(p) AS p, count(*) AS continuations
FROM {sql.RANKED_MODEL} GROUP BY w1, w2"""

STREAM_SUGGESTIONS = f"""
SELECT request_id, coalesce(array_to_string(list(w3 ORDER BY rank)[:5], ' '), '') AS suggestions, max(p) AS best_p
FROM {sql.REQUESTS} r
LEFT JOIN {sql.RANKED_MODEL} m ON m.w1 = r.w1 AND m.w2 = r.w2 AND starts_with(w3, coalesce(typed, ''))
GROUP BY request_id"""

STREAM_HOURLY_HIT_RATE = f"""
SELECT make_timestamp(floor(epoch_us(requested_at) / 3600000000)::BIGINT * 3600000000) AS hour_start,
       count(*) AS requests, count(*) FILTER (received_at > requested_at + INTERVAL 10 MINUTE) AS late,
       count(offered) AS answered, count(*) FILTER (list_contains(offered, chosen)) AS hits,
       hits / nullif(answered, 0) AS hit_rate
FROM {sql.REQUESTS}
LEFT JOIN (SELECT w1, w2, list(w3) AS offered FROM {sql.RANKED_MODEL} WHERE rank <= 5 GROUP BY ALL) USING (w1, w2)
WHERE requested_at IS NOT NULL GROUP BY 1"""

_ENTERED_TRIGRAMS = f"(SELECT *, chosen AS w3 FROM {sql.REQUESTS} WHERE {sql.words('w1', 'w2', 'chosen')})"

STREAM_UNSEEN_TRIGRAMS = f"""
SELECT w1, w2, w3, count(*) AS uses, count(DISTINCT user_id) AS user_count,
       make_timestamp(epoch_us(min(received_at))) AS first_seen, make_timestamp(epoch_us(max(received_at))) AS last_seen
FROM {_ENTERED_TRIGRAMS} ANTI JOIN {sql.TRIGRAM_COUNTS} USING (w1, w2, w3) GROUP BY ALL"""

STREAM_PERSONAL_NEXT_WORD = f"""
WITH picks AS (SELECT user_id, w1, w2, w3, count(*) AS u FROM {_ENTERED_TRIGRAMS} WHERE user_id IS NOT NULL GROUP BY ALL),
contexts AS (SELECT user_id, w1, w2, sum(u)::BIGINT AS uses FROM picks GROUP BY ALL),
candidates AS (
    SELECT user_id, w1, w2, w3, uses, (coalesce(u, 0) + 5 * coalesce(p, 0)) / (uses + 5) AS blended
    FROM picks
    FULL JOIN (SELECT user_id, w1, w2, w3, p FROM contexts JOIN {sql.MODEL} USING (w1, w2)) USING (user_id, w1, w2, w3)
    JOIN contexts USING (user_id, w1, w2))
SELECT user_id, w1, w2, uses, first(w3 ORDER BY blended DESC, w3) AS w3, max(blended) AS score
FROM candidates GROUP BY user_id, w1, w2, uses"""
