"""Shared DuckDB SQL fragments for the reference queries. Each function returns a subquery or an expression."""

WORD_PATTERN = r"[\x{05D0}-\x{05EA}]+"


def words(*tokens: str, word: str = WORD_PATTERN) -> str:
    """Return a SQL predicate that checks that every token matches the `word` pattern."""
    return " AND ".join(f"regexp_full_match({token}, '{word}')" for token in tokens)


def number(expr: str, pattern: str = "[0-9]+") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS BIGINT) END"


def weight(field_index: int) -> str:
    return number(f"split_part(line, chr(9), {field_index + 1})", "[+]?[0-9]+")


NGRAM = "rtrim(split_part(line, chr(9), 1), ' ')"
IS_VALID_NGRAM = f"regexp_full_match({NGRAM}, '[^ ]+( [^ ]+)*')"
DECADE = "(floor(pub_year / 10) * 10)::INT"


def line_records(table: str, weight_field: int = 1) -> str:
    return f"(SELECT {NGRAM} AS ngram, {weight(weight_field)} AS cnt FROM {table} WHERE {IS_VALID_NGRAM} AND cnt IS NOT NULL)"


def prefixes(records: str) -> str:
    return f"""(
        SELECT n::INT AS n, array_to_string(tokens[1:n], ' ') AS gram, cnt
        FROM (SELECT *, unnest(generate_series(1, len(tokens))) AS n
              FROM (SELECT string_split(ngram, ' ') AS tokens, cnt FROM {records})))"""


def word_prefixes(records: str) -> str:
    return f"(SELECT * FROM {prefixes(records)} WHERE regexp_full_match(gram, '{WORD_PATTERN}( {WORD_PATTERN})*'))"


def line_counts(records: str) -> str:
    return f"(SELECT 0 AS corpus, n, gram, sum(cnt)::BIGINT AS cnt FROM {word_prefixes(records)} GROUP BY ALL)"


def column_counts(rows: str, corpus_expr: str = "0", word: str = WORD_PATTERN) -> str:
    ngram_union = " UNION ALL ".join(
        f"""SELECT {corpus_expr} AS corpus, {len(tokens)} AS n, concat_ws(' ', {", ".join(tokens)}) AS gram, cnt
            FROM corpus_rows WHERE {words(*tokens, word=word)}"""
        for tokens in (["w1"], ["w1", "w2"], ["w1", "w2", "w3"])
    )
    return f"""(
        WITH corpus_rows AS {rows}
        SELECT corpus, n, gram, sum(cnt)::BIGINT AS cnt FROM ({ngram_union}) GROUP BY ALL)"""


def trigrams(counts: str) -> str:
    return f"""(
        SELECT corpus, split_part(gram, ' ', 1) AS w1, split_part(gram, ' ', 2) AS w2,
               split_part(gram, ' ', 3) AS w3, cnt
        FROM {counts} WHERE n = 3)"""


def score_rows(rows: str, counts: str) -> str:
    """Add counts, interpolation weights, `p` and `q` to (corpus, w1, w2, w3) rows. `rows` may use the `grams` CTE."""
    return f"""(
        WITH grams AS {counts},
        featured AS (
            SELECT t.*, coalesce(a.cnt, 0) AS c1, coalesce(b.cnt, 0) AS n1, coalesce(c.cnt, 0) AS c2,
                   coalesce(d.cnt, 0) AS n2, coalesce(e.cnt, 0) AS n3, coalesce(total, 0)::BIGINT AS c0
            FROM {rows} t
            LEFT JOIN grams a ON a.corpus = t.corpus AND a.n = 1 AND a.gram = w2
            LEFT JOIN grams b ON b.corpus = t.corpus AND b.n = 1 AND b.gram = w3
            LEFT JOIN grams c ON c.corpus = t.corpus AND c.n = 2 AND c.gram = w1 || ' ' || w2
            LEFT JOIN grams d ON d.corpus = t.corpus AND d.n = 2 AND d.gram = w2 || ' ' || w3
            LEFT JOIN grams e ON e.corpus = t.corpus AND e.n = 3 AND e.gram = w1 || ' ' || w2 || ' ' || w3
            LEFT JOIN (SELECT corpus, sum(cnt) AS total FROM grams WHERE n = 1 GROUP BY ALL) z
                ON z.corpus = t.corpus)
        SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3,
               k3 * n3 / nullif(c2, 0) + (1 - k3) * k2 * n2 / nullif(c1, 0)
                   + (1 - k3) * (1 - k2) * n1 / nullif(c0, 0) AS p,
               coalesce(k3 * n3 / nullif(c2, 0), 0) + coalesce((1 - k3) * k2 * n2 / nullif(c1, 0), 0)
                   + (1 - k3) * (1 - k2) * greatest(n1, 1) / greatest(c0, 1) AS q
        FROM featured)"""


def model(counts: str) -> str:
    return score_rows(trigrams("grams"), counts)


def rank_rows(rows: str) -> str:
    """Add a `rank` by descending probability within each context, dropping rows where `p` is null."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY p DESC, w3)::INT AS rank
        FROM {rows} WHERE p IS NOT NULL)"""


def collapse_ties(rows: str) -> str:
    return f"(SELECT w1, w2, min(w3) AS w3, p FROM {rows} GROUP BY ALL)"


def add_line_numbers(rows: str) -> str:
    return f"(SELECT row_number() OVER (ORDER BY w1, w2, p DESC NULLS FIRST, w3) AS line_no, w1, w2, w3, p FROM {rows})"


WEIGHTED_ROWS = (
    "(SELECT *, match_count AS cnt FROM yearly_ngrams WHERE match_count > 0)"
)
COUNTS = column_counts(WEIGHTED_ROWS)
WORD_COUNTS = f"(SELECT gram AS word, cnt FROM {COUNTS} WHERE n = 1)"
PAIR_COUNTS = f"(SELECT split_part(gram, ' ', 1) AS w1, split_part(gram, ' ', 2) AS w2, cnt FROM {COUNTS} WHERE n = 2)"
TRIGRAM_COUNTS = trigrams(COUNTS)
MODEL = model(COUNTS)
RANKED_MODEL = rank_rows(MODEL)

TEXT_RECORDS = line_records("corpus_lines")
TEXT_COUNTS = line_counts(TEXT_RECORDS)
TEXT_MODEL = model(TEXT_COUNTS)

_LINE_FIELDS = r"regexp_split_to_array(line, '[ \t]')"
_TRIGRAM_COLUMNS = "pieces[1] AS w1, pieces[2] AS w2, pieces[3] AS w3"

SAVED_COUNTS = rf"""(
    SELECT split_part(line, chr(9), 1) AS gram, len(string_split(gram, ' '))::INT AS n,
           try_cast(split_part(line, chr(9), 2) AS BIGINT) AS cnt
    FROM join_input WHERE regexp_full_match(line, '{WORD_PATTERN}( {WORD_PATTERN})*\t[0-9]+') AND cnt IS NOT NULL)"""
MAX_SAVED_COUNTS = (
    f"(SELECT 0 AS corpus, n, gram, max(cnt) AS cnt FROM {SAVED_COUNTS} GROUP BY ALL)"
)
MERGED_PARTIALS = rf"""(
    SELECT {_TRIGRAM_COLUMNS}, greatest(max(slots[1]), 0) AS c1, greatest(max(slots[2]), 0) AS n1,
           greatest(max(slots[3]), 0) AS c2, greatest(max(slots[4]), 0) AS n2, greatest(max(slots[5]), 0) AS n3
    FROM (SELECT {_LINE_FIELDS} AS pieces, [try_cast(slot AS BIGINT) FOR slot IN pieces[4:8]] AS slots
          FROM calculate_input
          WHERE file_name <> 'C0'
            AND regexp_full_match(line, '{WORD_PATTERN} {WORD_PATTERN} {WORD_PATTERN}\t(-1|[0-9]+)( (-1|[0-9]+)){{4}}'))
    WHERE list_count(slots) = 5 GROUP BY ALL)"""
SAVED_MODEL_LINES = rf"""(
    SELECT {_TRIGRAM_COLUMNS}, try_cast(nullif(pieces[4], 'NaN') AS DOUBLE) AS p, line
    FROM (SELECT line, {_LINE_FIELDS} AS pieces FROM sort_input
          WHERE regexp_full_match(line, '{WORD_PATTERN} {WORD_PATTERN} {WORD_PATTERN}\t(NaN|[0-9]+[.][0-9]+(E-?[0-9]+)?)')))"""
SAVED_MODEL = f"(SELECT * EXCLUDE (line) FROM {SAVED_MODEL_LINES})"

TOKENS = r"""(
    SELECT passage_id, genre, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT AS token_no
    FROM (SELECT *, regexp_extract_all(body, '[^ \t\r\n]+') AS tokens FROM passages))"""
WINDOWS = f"""(
    SELECT * FROM (
        SELECT 0 AS corpus, passage_id, genre, token AS w1, lead(token, 1) OVER along AS w2,
               lead(token, 2) OVER along AS w3
        FROM {TOKENS} WINDOW along AS (PARTITION BY passage_id ORDER BY token_no))
    WHERE {words("w1", "w2", "w3")})"""
SCORED_WINDOWS = score_rows(WINDOWS, COUNTS)

REQUESTS = "(SELECT DISTINCT * FROM suggest_requests)"


def count_records_by_stage(records: str) -> str:
    return f"""(
        WITH figures AS (
            SELECT (SELECT count(*) + count(*) FILTER (n = 1) FROM {word_prefixes(records)}) AS counted,
                   (SELECT count(*) FROM {line_counts(records)} WHERE n <> 3) AS others,
                   4 * count(*) - count(*) FILTER (w2 = w3) - count(*) FILTER (w1 = w2 AND w2 = w3) AS lookups,
                   count(*) AS sorted
            FROM {trigrams(line_counts(records))})
        SELECT unnest(['count', 'join', 'calculate', 'sort', 'total']) AS stage,
               unnest([counted, lookups + others, lookups, sorted, counted + 2 * lookups + others + sorted]) AS records
        FROM figures)"""
