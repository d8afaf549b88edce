"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), {_WORD_PATTERN_SQL}) AS words
    FROM documents
), held AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i + 1:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes"""

RULE_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
        list_filter(string_split(body, chr(10)), lambda x: regexp_matches(x, {_WORD_PATTERN_SQL})) AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (
        SELECT doc_id, unnest(range(len(words) - 2)) AS place,
            unnest(list_transform(range(len(words) - 2), lambda i: words[i + 1:i + 3])) AS triple
        FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, len(lines) AS n_lines,
        (SELECT count(DISTINCT place) FROM repeats r WHERE r.doc_id = s.doc_id) AS n_repeat_words
    FROM split s
), judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * n_lines
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS failed
    FROM measured
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed) AS failures FROM judged GROUP BY host
), prior AS (
    SELECT avg(failures / n) AS mean, avg(1 / n) AS noise,
        (var_pop(failures / n) / (mean * (1 - mean)) - noise) / (1 - noise) AS dispersion,
        greatest(1 / greatest(dispersion, 1 / 1001) - 1, 2) AS strength
    FROM hosts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rate <= 0.5 AS kept, rate AS host_failure_rate
FROM judged
JOIN (SELECT host, (failures + mean * strength) / (n + strength) AS rate FROM hosts, prior)
USING (host)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10"""
