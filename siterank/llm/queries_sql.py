"""DuckDB reference SQL for the reports, or for the report columns that have an exact result."""

_SPLIT_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0)::BIGINT
            AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

COMMON_LICENSE_NAMES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM split
), names AS (
    SELECT doc_id, place, CASE
        WHEN one IN ('mit', 'apache') AND two = 'license' THEN one
        WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl' END AS label
    FROM places WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN names USING (doc_id) GROUP BY ALL
"""

UNIGRAM_BASELINE_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_SPLIT_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)}, ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
    sum(log10((coalesce(seen, 0) + 5e-1) / (total + 5e-1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

REPEAT_REMOVALS_SQL = f"""
WITH split AS (
    SELECT doc_id, {_SPLIT_WORDS_SQL.format("coalesce(text, '')")} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, count(*) OVER ahead = 50 AS whole, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS lost FROM windows
), covered AS (
    SELECT *, bool_or(lost) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_SPLIT_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', one, two, three) AS shingle
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS place,
            unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
        FROM split
    ) WHERE place = 0 OR three IS NOT NULL
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
