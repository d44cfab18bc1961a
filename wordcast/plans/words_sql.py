"""Equivalent DuckDB queries for the plans in `wordcast.plans.words` that can be expressed in SQL."""

from wordcast.plans import inputs_sql as sql

VOCABULARY_COVERAGE = f"""
SELECT word, cnt, row_number() OVER down AS rank, (sum(cnt) OVER down)::BIGINT AS cum_cnt,
       sum(cnt) OVER down / sum(cnt) OVER () AS coverage
FROM {sql.WORD_COUNTS} WINDOW down AS (ORDER BY cnt DESC, word)"""

COUNT_OF_COUNTS = f"""
WITH histogram AS (SELECT n, cnt, count(*) AS grams FROM {sql.COUNTS} GROUP BY ALL)
SELECT h.n, h.cnt, h.grams, (sum(h.grams) OVER (PARTITION BY h.n ORDER BY h.cnt DESC))::BIGINT AS grams_at_least,
       (h.cnt + 1) * above.grams / h.grams AS adjusted_count
FROM histogram h LEFT JOIN histogram above ON above.n = h.n AND above.cnt = h.cnt + 1"""

COLLOCATIONS = f"""
SELECT w1, w2, cnt, l * r / b AS expected, log2(cnt / expected) AS pmi, (cnt - expected) / sqrt(cnt) AS t_score
FROM (SELECT *, sum(cnt) OVER () AS b, sum(cnt) OVER (PARTITION BY w1) AS l, sum(cnt) OVER (PARTITION BY w2) AS r
      FROM {sql.PAIR_COUNTS})
WHERE cnt >= 5 AND cnt * b >= 2 * l * r"""

WILDCARD_FILLERS = f"""
WITH trigrams AS {sql.TRIGRAM_COUNTS},
gaps(w1, w2, gap, word, cnt) AS (
    SELECT w2, w3, 'before', w1, cnt FROM trigrams
    UNION ALL SELECT w1, w3, 'between', w2, cnt FROM trigrams
    UNION ALL SELECT w1, w2, 'after', w3, cnt FROM trigrams)
SELECT w1, w2, gap, row_number() OVER (PARTITION BY w1, w2, gap ORDER BY cnt DESC, word)::INT AS rank, word, cnt,
       cnt / sum(cnt) OVER (PARTITION BY w1, w2, gap) AS share
FROM gaps SEMI JOIN word_pairs USING (w1, w2)
QUALIFY rank <= 5"""

SIMILAR_WORDS = f"""
WITH eligible AS (
    SELECT w1, w2, cnt::DOUBLE AS weight, sqrt(sum(weight * weight) OVER (PARTITION BY w1)) AS norm
    FROM {sql.PAIR_COUNTS} QUALIFY count(*) OVER (PARTITION BY w1) >= 5),
cosines AS (
    SELECT a.w1 AS word, b.w1 AS neighbour, sum(a.weight * b.weight) / max(a.norm * b.norm) AS cosine,
           count(*) AS shared_followers
    FROM eligible a JOIN eligible b ON a.w2 = b.w2 AND a.w1 <> b.w1
    WHERE a.w1 IN (SELECT unnest([w1, w2]) FROM word_pairs)
    GROUP BY a.w1, b.w1)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, neighbour)::INT AS rank,
       neighbour, cosine, shared_followers
FROM cosines QUALIFY rank <= 10"""

WORD_FREQUENCY_BY_YEAR = f"""
WITH yearly AS (
    SELECT w1 AS word, pub_year, sum(cnt)::BIGINT AS cnt
    FROM {sql.WEIGHTED_ROWS} WHERE pub_year IS NOT NULL AND {sql.words("w1")} GROUP BY ALL),
years AS (
    SELECT pub_year, sum(cnt) AS total,
           sum(sum(cnt)) OVER (ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS nearby
    FROM yearly GROUP BY pub_year)
SELECT word, pub_year, cnt, cnt / total AS share,
       sum(cnt) OVER (PARTITION BY word ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) / nearby
           AS smoothed_share
FROM yearly JOIN years USING (pub_year)"""

CONTEXT_DRIFT = f"""
WITH periods AS (
    SELECT w1, w2, w3, sum(if(pub_year < 1950, cnt, 0)) AS a, sum(if(pub_year >= 1950, cnt, 0)) AS b
    FROM {sql.WEIGHTED_ROWS} WHERE pub_year IS NOT NULL AND {sql.words("w1", "w2", "w3")} GROUP BY ALL)
SELECT w1, w2, old_weight, new_weight, sum(abs(a / old_weight - b / new_weight)) / 2 AS drift,
       first(w3 ORDER BY a DESC, w3) AS old_top, first(w3 ORDER BY b DESC, w3) AS new_top
FROM (SELECT *, (sum(a) OVER context)::BIGINT AS old_weight, (sum(b) OVER context)::BIGINT AS new_weight
      FROM periods WINDOW context AS (PARTITION BY w1, w2))
WHERE old_weight >= 5 AND new_weight >= 5
GROUP BY w1, w2, old_weight, new_weight"""

RISING_TRIGRAMS = f"""
WITH counts AS (
    SELECT {sql.DECADE} AS decade, w1, w2, w3, sum(cnt)::BIGINT AS cnt
    FROM {sql.WEIGHTED_ROWS} WHERE pub_year IS NOT NULL AND {sql.words("w1", "w2", "w3")} GROUP BY ALL),
totals AS (SELECT decade, sum(cnt) AS total FROM counts GROUP BY ALL),
rises AS (
    SELECT c.*, coalesce(b.cnt, 0) AS previous_cnt, (c.cnt + 1) / (previous_cnt + 1) AS rise,
           rise * tb.total / tc.total AS growth
    FROM counts c JOIN totals tc ON tc.decade = c.decade JOIN totals tb ON tb.decade = c.decade - 10
    LEFT JOIN counts b ON b.decade = c.decade - 10 AND b.w1 = c.w1 AND b.w2 = c.w2 AND b.w3 = c.w3)
SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY rise DESC, w1, w2, w3)::INT AS rank,
       w1, w2, w3, cnt, previous_cnt, growth
FROM rises QUALIFY rank <= 20"""

SPELLING_VARIANT_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT *, string_split(word, '') AS letters, length(word) AS size FROM {sql.WORD_COUNTS} WHERE size >= 3),
parents AS (
    SELECT a.word, a.cnt, first(b.word ORDER BY b.cnt DESC, b.word) AS parent
    FROM words a JOIN words b ON a.size = b.size AND b.cnt >= 5 * a.cnt
    WHERE (a.letters[1] = b.letters[1] OR a.letters[2] = b.letters[2])
      AND len([pair FOR pair IN list_zip(a.letters, b.letters) IF pair[1] <> pair[2]]) = 1
    GROUP BY a.word, a.cnt),
climb AS (
    SELECT *, parent AS root, 1 AS depth FROM parents
    UNION ALL SELECT c.word, c.cnt, c.parent, p.parent, depth + 1 FROM climb c JOIN parents p ON p.word = c.root)
SELECT * FROM climb WHERE root NOT IN (SELECT word FROM parents)"""

FIXED_PHRASE_CHAINS = f"""
WITH RECURSIVE firm AS (SELECT w1, w2, w3, n3 FROM {sql.MODEL} WHERE n3 >= 3 AND 10 * n3 >= 9 * c2),
chains AS (
    SELECT w1, w2, [w1, w2, w3] AS so_far, [w1 || ' ' || w2] AS used, n3 AS min_count
    FROM firm f WHERE NOT EXISTS (FROM firm g WHERE g.w2 = f.w1 AND g.w3 = f.w2)
    UNION ALL
    SELECT c.w1, c.w2, list_append(so_far, f.w3), list_append(used, f.w1 || ' ' || f.w2), least(min_count, n3)
    FROM chains c JOIN firm f ON f.w1 = so_far[-2] AND f.w2 = so_far[-1]
    WHERE NOT list_contains(used, f.w1 || ' ' || f.w2))
SELECT w1, w2, array_to_string(so_far, ' ') AS phrase, len(so_far)::INT AS words, min_count
FROM chains QUALIFY words >= 4 AND words = max(words) OVER (PARTITION BY w1, w2)"""
