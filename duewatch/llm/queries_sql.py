"""DuckDB reference queries that tests use to validate the output of the corpus jobs."""

from duewatch.llm.stop_words import STOP_WORDS

_STOP_WORDS_SQL = ", ".join(
    f"'{word}', '{word.capitalize()}'" for word in sorted(STOP_WORDS)
)

_LOWER_CASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word, lag(word) OVER along AS previous,
        list(word) OVER (along ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM repeated, range(5) steps(step) GROUP BY doc_id),
by_word AS (
    SELECT doc_id, sum(length(word)) AS n_chars, count_if(word = previous) AS n_doubled,
        count_if(regexp_replace(word, '[,.]$', '') IN ({_STOP_WORDS_SQL})) AS n_stop
    FROM windows GROUP BY doc_id),
counts AS (
    SELECT doc_id, n_doubled, n_stop, len(words) AS n_words, len(lines) AS n_lines,
        coalesce(n_chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '!')) AS n_exclamations,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN by_word USING (doc_id)),
judged AS (
    SELECT *, [name FOR name IN [
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 5 * n_repeat_words > n_words THEN 'repeated_passages' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 2 * n_exclamations > n_words THEN 'exclamations' END,
        CASE WHEN n_words >= 50 AND 25 * n_stop < n_words THEN 'few_stop_words' END,
        CASE WHEN 5 * n_doubled > 2 * n_words THEN 'doubled_words' END,
        CASE WHEN n_words < 2 * n_lines THEN 'short_lines' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END
    ] IF name IS NOT NULL] AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""

NEAR_DUPLICATE_REPORT_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_CASE_WORDS_SQL} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY len(shingle) = 4 OR place = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
