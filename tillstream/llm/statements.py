"""Simple DuckDB reference queries that compute exact results over a corpus dataset."""

_WORDS_SQL = r"""
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
"""

REPEATED_WINDOWS_SQL = f"""
WITH docs AS ({_WORDS_SQL}), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM docs
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place, phrase FROM windows
    QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id
), kept AS (
    SELECT doc_id, place, word
    FROM placed LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(phrase) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
), texts AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN texts USING (doc_id)
"""

TEXT_STATISTICS_SQL = rf"""
WITH docs AS ({_WORDS_SQL}), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM repeats, unnest([0, 1, 2]) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_again
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_again, 0) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE docs AS ({_WORDS_SQL}), sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM docs GROUP BY source
), shares(per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (
        1.5::DOUBLE * sum(source_size)
        - coalesce(sum(2 * source_size) FILTER (per_weight * weight > 2 * source_size), 0)
    ) / sum(weight) FILTER (per_weight * weight <= 2 * source_size)
    FROM shares, sources GROUP BY per_weight
)
SELECT doc_id, len(words) AS size, source_size,
    least(2 * source_size, weight * (SELECT max(per_weight) FROM shares)) AS target
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
"""
