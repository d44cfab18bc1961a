"""DuckDB reference queries, over the same tables, for the jobs that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REMOVE_REPEATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
     placed AS (SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
     windows AS (
         SELECT *, {" || ' ' || ".join(f"lead(word, {step}) OVER onward" for step in range(13))} AS passage
         FROM placed WINDOW onward AS (PARTITION BY doc ORDER BY place)),
     judged AS (
         SELECT doc, place, word, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
         FROM windows),
     covered AS (
         SELECT *, coalesce(bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING), false) AS gone
         FROM judged),
     kept AS (
         SELECT doc, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
         FROM covered WHERE NOT gone GROUP BY doc)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""

FILTER_URLS = """
WITH rules(domain, start, verdict) AS (
         VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
                ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
     urls AS MATERIALIZED (
         SELECT row_number() OVER () AS page, page_id,
                translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
         FROM pages)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(domain || start) DESC) = 1
"""
