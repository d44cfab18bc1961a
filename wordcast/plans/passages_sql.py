"""Equivalent DuckDB queries for the plans in `wordcast.plans.passages` that can be expressed in SQL."""

from wordcast.plans import inputs_sql as sql

SCORE_PASSAGES = f"""
SELECT passage_id, count(q) AS windows, coalesce(sum(ln(q)), 0) AS log_score, exp(-avg(ln(q))) AS perplexity
FROM passages LEFT JOIN {sql.SCORED_WINDOWS} USING (passage_id) GROUP BY passage_id"""

PERPLEXITY_BY_GENRE = f"""
SELECT scope, name AS genre, count(*) AS windows, count(*) FILTER (n3 > 0) AS seen_trigrams,
       count(*) FILTER (n2 > 0) AS seen_pairs, count(*) FILTER (n1 = 0) AS unknown_words,
       exp(-avg(ln(q))) AS perplexity, exp(-avg(ln(greatest(n1, 1) / greatest(c0, 1)))) AS unigram_perplexity
FROM (SELECT *, unnest(['genre', 'all']) AS scope, unnest([coalesce(genre, 'unknown'), '']) AS name
      FROM {sql.SCORED_WINDOWS})
GROUP BY scope, name"""

NEXT_WORD_ACCURACY = f"""
SELECT if(w.c2 = 0, 0, length(w.c2::VARCHAR))::INT AS c2_digits, count(*) AS windows,
       count(*) FILTER (rank = 1) AS hits_at_1, count(*) FILTER (rank <= 5) AS hits_at_5,
       avg(coalesce(1 / rank, 0)) AS mrr
FROM {sql.SCORED_WINDOWS} w LEFT JOIN {sql.RANKED_MODEL} m USING (w1, w2, w3)
GROUP BY 1"""

KEYSTROKE_SAVINGS = f"""
WITH costs AS (
    SELECT w1, w2, w3, min(typed) AS cost
    FROM (FROM (SELECT *, unnest(generate_series(0, length(w3))) AS typed FROM {sql.RANKED_MODEL})
          QUALIFY row_number() OVER (PARTITION BY w1, w2, left(w3, typed) ORDER BY rank) <= 5)
    GROUP BY ALL)
SELECT passage_id, sum(length(w3))::BIGINT AS letters, sum(coalesce(cost, length(w3)))::BIGINT AS letters_typed,
       (letters - letters_typed) / letters AS saving
FROM {sql.WINDOWS} LEFT JOIN costs USING (w1, w2, w3) GROUP BY passage_id"""

CUTOFF_TRADEOFF = f"""
WITH trigrams AS {sql.TRIGRAM_COUNTS}, seen AS (FROM {sql.WINDOWS} LEFT JOIN trigrams USING (w1, w2, w3))
SELECT cutoff, (SELECT count(*) FROM trigrams WHERE cnt >= cutoff) AS trigrams,
       (SELECT count(DISTINCT w1 || ' ' || w2) FROM trigrams WHERE cnt >= cutoff) AS contexts,
       coalesce((SELECT sum(cnt) FROM trigrams WHERE cnt >= cutoff), 0)::BIGINT AS weight,
       (SELECT count(*) FROM seen WHERE cnt >= cutoff) AS windows_covered,
       (SELECT avg(if(cnt >= cutoff, 1, 0)) FROM seen) AS coverage
FROM (SELECT unnest([1, 2, 3, 5, 10, 20, 40]) AS cutoff)"""

UNKNOWN_WORD_REPORT = f"""
SELECT token AS word, count(*) AS occurrences, count(DISTINCT passage_id) AS passage_count,
       min(passage_id) AS first_passage_id
FROM {sql.TOKENS} WHERE {sql.words("token")} AND token NOT IN (SELECT word FROM {sql.WORD_COUNTS})
GROUP BY token"""

CORRECT_UNKNOWN_WORDS = f"""
WITH vocabulary AS {sql.WORD_COUNTS},
placed AS (
    SELECT passage_id, token_no, token, lag(token, 2, '') OVER along AS a, lag(token, 1, '') OVER along AS b,
           lead(token, 1, '') OVER along AS d, lead(token, 2, '') OVER along AS e
    FROM {sql.TOKENS} WINDOW along AS (PARTITION BY passage_id ORDER BY token_no)),
doubtful AS (FROM placed WHERE {sql.words("token")} AND token NOT IN (SELECT word FROM vocabulary)),
edits AS (
    SELECT DISTINCT token, left(token, kept) || letter || substr(token, kept + 1 + dropped) AS word
    FROM (SELECT *, unnest(list_append([chr(code::INT) FOR code IN generate_series(1488, 1514)], '')) AS letter
          FROM (SELECT *, unnest([0, 1]) AS dropped
                FROM (SELECT DISTINCT token, unnest(generate_series(0, length(token))) AS kept FROM doubtful)))
    WHERE word IN (SELECT word FROM vocabulary)),
trials AS (
    SELECT 0 AS corpus, passage_id, token_no, token, word, unnest([1, 2, 3]) AS term,
           unnest([a, b, word]) AS w1, unnest([b, word, d]) AS w2, unnest([word, d, e]) AS w3
    FROM doubtful JOIN edits USING (token)),
totals AS (
    SELECT passage_id, token_no, token, word,
           max(ln(q)) FILTER (term = 1) + max(ln(q)) FILTER (term = 2) + max(ln(q)) FILTER (term = 3) AS total
    FROM {sql.score_rows("trials", sql.COUNTS)} GROUP BY ALL)
SELECT passage_id, token_no, token, count(*)::INT AS candidates, first(word ORDER BY total DESC, word) AS correction,
       max(total) AS score
FROM totals GROUP BY ALL"""
