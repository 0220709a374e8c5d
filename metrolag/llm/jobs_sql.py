"""DuckDB reference queries for the corpus job output columns that do not depend on a fitted model."""

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT_SQL = "coalesce(text, '')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL.format(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

TEXT_METRICS_SQL = f"""
WITH split AS (
    SELECT doc_id, {_TEXT_SQL} AS text, regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split({_TEXT_SQL}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
windows AS (SELECT doc_id, first, words[first:first + 4] AS phrase FROM split, range(1, len(words) - 3) AS r(first)),
repeated AS (SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT first + ahead) AS n FROM repeated, range(5) AS r(ahead) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
item_windows AS (
    SELECT DISTINCT item, words[first:first + 9] AS phrase
    FROM items, range(1, greatest(len(words) - 8, 2)) AS r(first) WHERE len(words) > 0),
doc_windows AS (
    SELECT doc_id, first, width, words[first:first + width - 1] AS phrase
    FROM docs, (SELECT DISTINCT len(phrase) AS width FROM item_windows), range(1, len(words) - width + 2) AS r(first)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM doc_windows JOIN item_windows USING (phrase), range(first, first + width) AS r(place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

URL_FILTER_SQL = f"""
WITH parts AS (
    SELECT page_id, {_LOWER_SQL.format("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
rules(domain, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWER_SQL.format(_TEXT_SQL)}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM split, range(1, greatest(len(words) - 3, 2)) AS r(first) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS near, b.doc_id AS far FROM sized a JOIN sized b USING (shingle)
    GROUP BY near, far, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, near) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, far FROM reached JOIN links USING (near))
SELECT doc_id, n_shingles, min(near) AS component_id, doc_id = min(near) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

LICENSE_PHRASES_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
phrases(phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'), (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')),
places AS (
    SELECT doc_id, label, unnest([n FOR n IN range(len(words)) IF words[n + 1:n + len(phrase)] = phrase]) AS place
    FROM docs JOIN phrases ON list_has_all(words, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""

FILTER_AUDIT_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, coalesce(source, '') AS part, {_TEXT_SQL} AS text, regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN}) AS words
    FROM documents),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
    FROM split LEFT JOIN labels USING (doc_id)),
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || name FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS names(name)
    WHERE NOT contains(filter_order, name)),
applied AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INT AS step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS "filter"
FROM applied GROUP BY part, filter_order, step
"""
