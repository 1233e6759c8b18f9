"""DuckDB reference queries that tests compare with the corpus query results, where SQL can express them."""

NEAREST_VECTORS_SQL = """
    WITH usable AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS whole FROM embeddings
        WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
    scores AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.whole, other.whole)::BIGINT AS score
        FROM usable query JOIN usable other ON query.vec_id <> other.vec_id WHERE query.vec_id % 100 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 10"""

DEDUPLICATED_LINES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, generate_subscripts(parts, 1)::INT - 1 AS no, unnest(parts) AS line
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
    windows AS (
        SELECT *, list(line) OVER (PARTITION BY doc_id ORDER BY no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
        FROM lines),
    repeats AS (
        SELECT *, len(three) = 3 AND regexp_matches(array_to_string(three, ''), '[^ \t-\r]')
                  AND row_number() OVER (PARTITION BY three ORDER BY doc_id, no) > 1 AS is_repeat
        FROM windows),
    covered AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY no ROWS 2 PRECEDING) AS removed FROM repeats),
    edges AS (
        SELECT *, removed AND NOT lag(removed, 1, false) OVER down AS opens,
                  removed AND NOT lead(removed, 1, false) OVER down AS closes
        FROM covered WINDOW down AS (PARTITION BY doc_id ORDER BY no)),
    texts AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY no) FILTER (NOT removed), '') AS text,
               count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
               list(no ORDER BY no) FILTER (opens) AS starts, list(no + 1 ORDER BY no) FILTER (closes) AS ends
        FROM edges GROUP BY doc_id)
    SELECT doc_id, texts.text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_removed, 0)::INT AS n_removed,
           coalesce([{'start': span[1], 'end': span[2]} FOR span IN list_zip(starts, ends)], []) AS removed_spans
    FROM documents LEFT JOIN texts USING (doc_id)"""

CORE_LICENSE_PHRASES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    words AS (SELECT doc_id, generate_subscripts(words, 1) - 1 AS no, unnest(words) AS word FROM texts),
    phrases AS (
        SELECT *, string_agg(word || ' ', '')
                  OVER (PARTITION BY doc_id ORDER BY no ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS onward
        FROM words),
    places AS (
        SELECT doc_id, no, CASE WHEN onward = 'under the mit license ' THEN 'mit'
                                WHEN onward = 'apache license version 2 ' THEN 'apache-2'
                                WHEN starts_with(onward, 'cc by nc ') THEN 'cc-by-nc' END AS label
        FROM phrases WHERE label IS NOT NULL)
    SELECT doc_id, any_value(len(words)) AS n_words, count(no) AS n_base, min(no) AS first_word, max(no) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

URL_RULE_VERDICTS_SQL = """
    WITH rules(verdict, rule_host, rule_path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
               ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
