"""Brute-force DuckDB SQL reference implementations of some of the functions in ``queries``."""

_REACHABILITY_CTE = """
reach(id, reached) AS (
    SELECT id, id FROM members
    UNION SELECT links.id, reached FROM links JOIN reach ON links.other = reach.id
),
classes AS (
    SELECT id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links, min(reached) AS class_id
    FROM reach GROUP BY id
)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector, label FROM embeddings),
usable AS MATERIALIZED (
    FROM members
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x <> 0 FOR x IN vector])
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98
), {_REACHABILITY_CTE}
SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes
"""

JACCARD_CLASSES = rf"""
WITH RECURSIVE members AS (
    SELECT doc_id AS id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT id, words[start:start + 4] AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start FROM members)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id, b.id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), {_REACHABILITY_CTE}
SELECT id AS doc_id, n_links, class_id FROM classes
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest,
        strlen(payload) >= 1000 AND page_id < largest AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, largest, NULL) AS refers_to
FROM payloads
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
positions AS (
    SELECT lang, words[start:start + 3] AS context
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, generate_subscripts(words, 1) AS start
        FROM pieces)
),
totals AS (SELECT lang, count(*) AS n FROM positions GROUP BY lang),
frequent AS (
    SELECT lang, context[1:size] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(context, 1) AS size FROM positions) GROUP BY ALL HAVING f >= 30
),
cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, rest.f AS r,
        (2000000::HUGEINT * whole.f // (head.f::HUGEINT + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[1:k]
    JOIN frequent rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
),
inside AS (
    SELECT lang, words[low:high] AS words, f FROM frequent, range(1, 5) lows(low), range(1, 5) highs(high)
    WHERE high <= len(frequent.words) AND high - low + 1 BETWEEN 2 AND len(frequent.words) - 1
),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts WHERE NOT EXISTS (
        FROM inside WHERE inside.lang = cuts.lang AND inside.words = cuts.words AND 100 * f >= 80 * a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""
