"""DuckDB reference queries for the `wordcast.plans.inspection` jobs."""

from wordcast.plans import inputs_sql as sql

READ_TEXT = "SELECT coalesce(line, '') AS line FROM corpus_lines"
READ_SEQUENCEFILE = (
    "SELECT record_key, coalesce(line, '') AS line FROM sequence_records"
)
PARSE_RECORDS = f"SELECT * FROM {sql.TEXT_RECORDS}"
EXPAND_PREFIXES = f"SELECT * FROM {sql.prefixes(sql.TEXT_RECORDS)}"
FILTER_ALPHABET = f"SELECT * FROM {sql.word_prefixes(sql.TEXT_RECORDS)}"
NGRAM_COUNTS = f"SELECT n, gram, cnt FROM {sql.TEXT_COUNTS}"
CORPUS_TOTAL = (
    f"SELECT coalesce(sum(cnt), 0)::BIGINT AS c0 FROM {sql.TEXT_COUNTS} WHERE n = 1"
)
SPLIT_BY_ORDER = f"""
SELECT tokens[1] AS w1, tokens[2] AS w2, tokens[3] AS w3, cnt
FROM (SELECT string_split(gram, ' ') AS tokens, cnt FROM {sql.TEXT_COUNTS} WHERE n <= 3)"""
JOIN_MIDDLE_WORD = f"SELECT w1, w2, w3, n3, c1 FROM {sql.TEXT_MODEL}"
JOIN_LAST_WORD = f"SELECT w1, w2, w3, n3, n1 FROM {sql.TEXT_MODEL}"
JOIN_CONTEXT_BIGRAM = f"SELECT w1, w2, w3, n3, c2 FROM {sql.TEXT_MODEL}"
JOIN_SUFFIX_BIGRAM = f"SELECT w1, w2, w3, n3, n2 FROM {sql.TEXT_MODEL}"
ATTACH_TOTAL = f"SELECT w1, w2, w3, n3, c0 FROM {sql.TEXT_MODEL}"
INTERPOLATION_WEIGHTS = f"SELECT w1, w2, w3, n2, n3, k2, k3 FROM {sql.TEXT_MODEL}"
TRIGRAM_PROBABILITY = f"SELECT w1, w2, w3, p FROM {sql.TEXT_MODEL}"
COLLAPSE_TIES = f"SELECT * FROM {sql.collapse_ties(sql.TEXT_MODEL)}"
ORDER_MODEL = f"SELECT * FROM {sql.add_line_numbers(sql.TEXT_MODEL)}"
BUILD_MODEL = TRIGRAM_PROBABILITY
WRITE_MODEL = ORDER_MODEL
RECORD_VOLUMES = f"SELECT * FROM {sql.count_records_by_stage(sql.TEXT_RECORDS)}"
MERGE_PARTIALS = f"SELECT * FROM {sql.MERGED_PARTIALS}"
