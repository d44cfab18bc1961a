"""Reference DuckDB queries for `wordcast.plans.deliveries`, which fully recompute each result."""

from wordcast.plans import inputs_sql as sql

_IS_LATEST = "(delivery_id = (SELECT max(delivery_id) FROM yearly_ngrams))"
_IS_WITHDRAWN = "(delivery_id IN (SELECT delivery_id FROM deliveries WHERE withdrawn_at IS NOT NULL))"

MERGE_DELIVERY_COUNTS = f"""
SELECT gram, n, sum(cnt)::BIGINT AS cnt,
       CASE WHEN bool_and(corpus) THEN 'inserted' WHEN bool_or(corpus) THEN 'updated' ELSE 'unchanged' END AS change
FROM {sql.column_counts(sql.WEIGHTED_ROWS, _IS_LATEST)} GROUP BY gram, n"""

REFRESH_TOP_WORDS = f"""
SELECT w1, w2, rank, earlier.w3 AS old_w3, later.w3 AS new_w3, later.p AS new_p
FROM {sql.RANKED_MODEL} later
LEFT JOIN {sql.rank_rows(sql.model(sql.column_counts(f"(FROM {sql.WEIGHTED_ROWS} WHERE NOT {_IS_LATEST})")))} earlier
    USING (w1, w2, rank)
WHERE rank <= 5 AND earlier.w3 IS DISTINCT FROM later.w3"""

RETRACT_WITHDRAWN_DELIVERIES = f"""
SELECT gram, n, sum(cnt)::BIGINT AS cnt_before, sum(if(corpus, 0, cnt))::BIGINT AS cnt_after,
       bool_and(corpus) AS deleted
FROM {sql.column_counts(sql.WEIGHTED_ROWS, _IS_WITHDRAWN)} GROUP BY gram, n HAVING bool_or(corpus)"""

_DELIVERIES = "(SELECT DISTINCT delivery_id AS left_out FROM yearly_ngrams)"
_LEAVE_ONE_OUT_ROWS = (
    f"(FROM {sql.WEIGHTED_ROWS} JOIN {_DELIVERIES} ON delivery_id <> left_out)"
)
_WINDOWS_PER_DELIVERY = f"(SELECT left_out AS corpus, w1, w2, w3, n3 AS n3_before FROM {sql.SCORED_WINDOWS}, {_DELIVERIES})"

DELIVERY_INFLUENCE = f"""
SELECT delivery_id, weight, coalesce(windows_lost, 0) AS windows_lost,
       (SELECT exp(-avg(ln(q))) FROM {sql.SCORED_WINDOWS}) AS perplexity_all, perplexity_without
FROM (SELECT delivery_id, sum(if(match_count > 0 AND {sql.words("w1")}, match_count, 0))::BIGINT AS weight
      FROM yearly_ngrams GROUP BY ALL)
LEFT JOIN (
    SELECT corpus AS delivery_id, count(*) FILTER (n3_before > 0 AND n3 = 0) AS windows_lost,
           exp(-avg(ln(q))) AS perplexity_without
    FROM {sql.score_rows(_WINDOWS_PER_DELIVERY, sql.column_counts(_LEAVE_ONE_OUT_ROWS, "left_out"))} GROUP BY ALL) USING (delivery_id)"""
