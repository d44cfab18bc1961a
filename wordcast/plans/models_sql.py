"""DuckDB reference queries for the `wordcast.plans.models` jobs."""

from wordcast.plans import inputs_sql as sql

BUILD_MODEL_TABLE = f"SELECT w1, w2, w3, p FROM {sql.MODEL}"

_DOCUMENT_ROWS = r"""(
    SELECT lang, unnest(tokens[:-3]) AS w1, unnest(tokens[2:-2]) AS w2, unnest(tokens[3:]) AS w3, 1 AS cnt
    FROM (SELECT lang, regexp_extract_all(line, '\p{L}+|[^\p{L}\s\x0B]+') AS tokens
          FROM (SELECT coalesce(lang, 'und') AS lang, unnest(string_split(lower(text), chr(10))) AS line
                FROM documents))
    WHERE len(tokens) >= 3)"""
_DOCUMENT_COUNTS = sql.column_counts(_DOCUMENT_ROWS, "lang", r"\p{L}+")

BUILD_MODEL_DOCUMENTS = (
    f"SELECT corpus AS lang, w1, w2, w3, n3, p FROM {sql.model(_DOCUMENT_COUNTS)}"
)

BUILD_MODEL_ALL_SOURCES = f"""
WITH sources AS (
    SELECT 'text' AS source, * FROM {sql.TEXT_COUNTS}
    UNION ALL SELECT 'sequence', * FROM {sql.line_counts(sql.line_records("sequence_records", 2))}
    UNION ALL SELECT 'table', * FROM {sql.COUNTS})
SELECT w1, w2, w3, sum(if(source = 'text', s.cnt, 0))::BIGINT AS n3_text,
       sum(if(source = 'sequence', s.cnt, 0))::BIGINT AS n3_sequence,
       sum(if(source = 'table', s.cnt, 0))::BIGINT AS n3_table, p
FROM {sql.model("(SELECT corpus, n, gram, sum(cnt)::BIGINT AS cnt FROM sources GROUP BY ALL)")}
JOIN sources s ON s.gram = w1 || ' ' || w2 || ' ' || w3
GROUP BY ALL"""

_MIN_COUNT_ROWS = f"(SELECT w1, w2, w3, sum(cnt) AS cnt FROM {sql.WEIGHTED_ROWS} GROUP BY ALL HAVING sum(cnt) >= 2)"

BUILD_MODEL_MIN_COUNT = (
    f"SELECT w1, w2, w3, n3, p FROM {sql.model(sql.column_counts(_MIN_COUNT_ROWS))}"
)

_CLOSED_VOCABULARY_TOKENS = ", ".join(
    f"if({sql.words(w)} AND {w} NOT IN (SELECT word FROM vocabulary), '<unk>', nullif({w}, '<unk>')) AS {w}"
    for w in ("w1", "w2", "w3")
)
_CLOSED_VOCABULARY_COUNTS = sql.column_counts(
    f"(SELECT {_CLOSED_VOCABULARY_TOKENS}, cnt FROM {sql.WEIGHTED_ROWS})",
    word=f"<unk>|{sql.WORD_PATTERN}",
)

BUILD_MODEL_CLOSED_VOCABULARY = f"""
WITH vocabulary AS (
    SELECT word FROM {sql.WORD_COUNTS}
    QUALIFY 100 * (sum(cnt) OVER (ORDER BY cnt DESC, word) - cnt) < 95 * sum(cnt) OVER ())
SELECT w1, w2, w3, n3, p FROM {sql.model(_CLOSED_VOCABULARY_COUNTS)}"""

_MARKS_PATTERN = r"[\x{0591}-\x{05BD}\x{05BF}\x{05C1}\x{05C2}\x{05C4}\x{05C5}\x{05C7}\x{200E}\x{200F}]"
_CLEAN_TOKENS = ", ".join(
    f"trim(regexp_replace({w}, '{_MARKS_PATTERN}', '', 'g'), ' ') AS {w}"
    for w in ("w1", "w2", "w3")
)

BUILD_MODEL_UNPOINTED = f"""
SELECT w1, w2, w3, n3, n3 - coalesce(raw.cnt, 0) AS recovered, p
FROM {sql.model(sql.column_counts(f"(SELECT {_CLEAN_TOKENS}, cnt FROM {sql.WEIGHTED_ROWS})"))}
LEFT JOIN {sql.TRIGRAM_COUNTS} raw USING (w1, w2, w3)"""

KNESER_NEY_MODEL = f"""
WITH trigrams AS {sql.TRIGRAM_COUNTS},
endings AS (
    SELECT w2, w3, count(*) OVER (PARTITION BY w3) / count(*) OVER () AS p1, a,
           count(*) OVER (PARTITION BY w2) AS t2, sum(a) OVER (PARTITION BY w2) AS s2
    FROM (SELECT w2, w3, count(*) AS a FROM trigrams GROUP BY ALL))
SELECT w1, w2, w3, p1, (a - 0.75 + 0.75 * t2 * p1) / s2 AS p2,
       (cnt - 0.75 + 0.75 * count(*) OVER context * p2) / sum(cnt) OVER context AS p3
FROM trigrams JOIN endings USING (w2, w3)
WINDOW context AS (PARTITION BY w1, w2)"""

_LINES_WITH_BOTH_WEIGHTS = f"(FROM sequence_records WHERE {sql.weight(1)} IS NOT NULL AND {sql.weight(2)} IS NOT NULL)"
_BY_YEAR, _BY_MATCHES = (
    sql.rank_rows(
        sql.model(
            sql.line_counts(sql.line_records(_LINES_WITH_BOTH_WEIGHTS, weight_field))
        )
    )
    for weight_field in (1, 2)
)

WEIGHT_FIELD_COMPARISON = f"""
SELECT w1, w2, y.w3 AS top_by_year, y.p AS p_by_year, m.w3 AS top_by_matches, m.p AS p_by_matches,
       y.w3 = m.w3 AS same_top
FROM {_BY_YEAR} y JOIN {_BY_MATCHES} m USING (w1, w2, rank)
WHERE rank = 1"""

TRIGRAM_FEATURES = f"SELECT w1, w2, w3, c1, n1, c2, n2, n3, c0, k2, k3 FROM {sql.MODEL}"

NORMALIZE_MODEL = f"""
SELECT w1, w2, w3, rank::BIGINT AS rank, share, sum(share) OVER (PARTITION BY w1, w2 ORDER BY rank) AS cum_share
FROM (SELECT *, p / sum(p) OVER (PARTITION BY w1, w2) AS share FROM {sql.RANKED_MODEL})"""

TOP_NEXT_WORDS = f"SELECT w1, w2, rank, w3, p FROM {sql.RANKED_MODEL} WHERE rank <= 5"

TOP_NEXT_WORDS_FOR_PAIRS = f"""
SELECT w1, w2, coalesce(rank, 0) AS rank, w3, p
FROM (SELECT DISTINCT w1, w2 FROM word_pairs WHERE w1 IS NOT NULL AND w2 IS NOT NULL)
LEFT JOIN ({TOP_NEXT_WORDS}) USING (w1, w2)"""

_DECADE_COUNTS = sql.column_counts(
    f"(FROM {sql.WEIGHTED_ROWS} WHERE pub_year IS NOT NULL)", sql.DECADE
)

TOP_NEXT_WORDS_BY_DECADE = f"""
SELECT corpus AS decade, w1, w2, rank, w3, p FROM {sql.rank_rows(sql.model(_DECADE_COUNTS))} WHERE rank <= 5"""
