"""Naive DuckDB SQL reference implementations of the corpus queries that have exact results."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"

QUALITY_REPORT = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format(text="body")} AS words,
           [line FOR line IN string_split(body, chr(10))
            IF len({_WORDS_SQL.format(text="line")}) > 0] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS spelt
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE spelt IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, spelt) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= n_lines
           AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND 100 * n_capitals <= 40 * word_chars AS kept
FROM measured
"""

_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
