"""DuckDB reference queries for the line and word operators, assuming tables with unique ids.

They compare lines and words directly, so they also validate hashing, indexing and blocking.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_LINES_CTE = f"""
    split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
    numbered AS (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts)))::INT AS number
        FROM split),
    worded AS (
        SELECT *, len(regexp_extract_all(line, {_WORD_PATTERN})) AS words
        FROM numbered WHERE regexp_matches(line, {_WORD_PATTERN}))"""

DEDUPLICATED_LINES = f"""
WITH {_LINES_CTE},
    ahead AS (
        SELECT doc_id, number,
            list(regexp_replace(line, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')) OVER three AS lines,
            list(number) OVER three AS numbers,
            list(words) OVER three AS words
        FROM worded
        WINDOW three AS (
            PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
    later_runs AS (
        SELECT doc_id, numbers[:size] AS numbers
        FROM (SELECT *, unnest(generate_series(1, len(lines))) AS size FROM ahead)
        WHERE size = 3 OR list_sum(words[:size]) >= 50
        QUALIFY row_number() OVER (PARTITION BY lines[:size] ORDER BY doc_id, number) > 1),
    later AS (SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS removed FROM later_runs),
    shortened AS (
        SELECT doc_id,
            string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL) AS remaining,
            list(number ORDER BY number) FILTER (removed) AS numbers
        FROM numbered LEFT JOIN later USING (doc_id, number)
        GROUP BY doc_id)
SELECT doc_id,
    CASE WHEN text IS NOT NULL THEN coalesce(remaining, '') END AS text,
    coalesce(len(numbers), 0) AS n_removed_lines,
    coalesce(numbers, []) AS removed_lines
FROM documents LEFT JOIN shortened USING (doc_id)
"""

QUALITY_VERDICTS = f"""
WITH {_LINES_CTE},
    texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
            len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
        FROM documents),
    windows AS (
        SELECT doc_id, place, list(word) OVER eight AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW eight AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE len(phrase) = 8
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS repeat_words
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeated)
        GROUP BY doc_id),
    normalised AS (
        SELECT *, regexp_replace(
            lower(array_to_string(regexp_extract_all(line, {_WORD_PATTERN}), ' ')), '[0-9]+', '0', 'g'
        ) AS form
        FROM worded),
    judged AS (
        SELECT doc_id, line, words,
            count(DISTINCT doc_id) OVER (PARTITION BY source, form) > greatest(
                10, least(count(DISTINCT doc_id) OVER (PARTITION BY source) / 1000, 1000)
            ) AS is_boilerplate
        FROM normalised),
    by_lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines,
            count(*) FILTER (is_boilerplate) AS removed_lines,
            sum(words) FILTER (is_boilerplate) AS removed_words
        FROM judged GROUP BY doc_id),
    measured AS (
        SELECT doc_id, len(words) AS n_words,
            coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
            coalesce(dup_lines, 0) AS n_dup_lines,
            coalesce(repeat_words, 0) AS n_repeat_words,
            coalesce(removed_lines, 0) AS n_removed_lines,
            coalesce(removed_words, 0)::BIGINT AS n_removed_words,
            n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
            n_removed_words > 0 AND n_words - n_removed_words < greatest(20, n_words / 2)
                AS depleted
        FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, n_removed_lines, n_removed_words, depleted
FROM measured
"""

_ASCII_LOWER = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# Covers only the four most common licence names; other labels and the score are checked by brute force.
LICENSE_NAME_POSITIONS = rf"""
WITH cut AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), ahead AS (
    SELECT doc_id, start, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four_words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM cut)
), names (label, phrase) AS (
    VALUES ('gpl', 'gnu general public license '), ('apache', 'apache license '),
        ('cc-by', 'cc by '), ('mit', 'mit license ')
), places AS (
    SELECT doc_id, label, start FROM ahead JOIN names ON starts_with(four_words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM cut LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""

SPELLING_VARIANTS = rf"""
WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all({_ASCII_LOWER}, '[a-z\xC0-\xFF]+')) AS word FROM documents
), words AS (
    SELECT word, count(*) AS n FROM runs WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT one.word, other.word AS near
    FROM shortened AS one JOIN shortened AS other USING (place, rest) WHERE one.word <> other.word
    UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
), ranked AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS best,
        max(n) AS best_n
    FROM pairs JOIN words ON near = words.word GROUP BY ALL
), forms AS (
    SELECT word, if(best_n >= 2 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN ranked USING (word)
), walk AS (
    SELECT word, word AS root, form AS onward FROM forms
    UNION ALL SELECT walk.word, onward, form FROM walk JOIN forms ON onward = forms.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN walk USING (word) WHERE onward IS NULL
"""
