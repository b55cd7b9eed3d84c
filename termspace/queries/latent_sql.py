"""DuckDB reference queries for validating ``termspace.queries.latent``."""

from termspace.queries.common_sql import CORPUS, TERM_VECTOR_CELLS, fold_in_sql


def _latent_vectors_sql(table: str, key_col: str) -> str:
    return f"""
SELECT {key_col}, list(value ORDER BY component) AS vec
FROM ({fold_in_sql(table, key_col)})
GROUP BY {key_col}
HAVING bool_or(value <> 0)"""


LSA_FOLD_IN = f"WITH {TERM_VECTOR_CELLS} {fold_in_sql('doc_tokens', 'doc_id')}"

LSA_SEARCH = f"""
WITH {TERM_VECTOR_CELLS},
docs AS ({_latent_vectors_sql("doc_tokens", "doc_id")}),
requests AS ({_latent_vectors_sql("search_requests", "request_id")}),
scores AS (SELECT request_id, doc_id, list_cosine_similarity(requests.vec, docs.vec) AS score FROM requests, docs)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, doc_id))::INTEGER AS place,
       doc_id, score
FROM scores
QUALIFY place <= 10
"""

RETRIEVAL_QUALITY_BY_BOARD = f"""
WITH {CORPUS}, {TERM_VECTOR_CELLS},
labelled AS (FROM doc_tokens WHERE topic IS NOT NULL),
coordinates AS (
    SELECT 'tfidf' AS method, doc_id, term AS axis, tf * idf AS value FROM corpus_counts JOIN corpus_terms USING (term)
    UNION ALL
    SELECT 'latent', doc_id, component::VARCHAR, value FROM ({fold_in_sql("labelled", "doc_id")})
),
docs AS (
    SELECT *, value / sqrt(sum(value ** 2) OVER (PARTITION BY method, doc_id)) AS held FROM coordinates WHERE value <> 0
),
requests AS (
    SELECT method, topic, axis, sum(value) / sqrt(sum(sum(value) ** 2) OVER (PARTITION BY method, topic)) AS wanted
    FROM docs JOIN labelled USING (doc_id)
    GROUP BY method, topic, axis
),
scores AS (
    SELECT method, topic, doc_id, sum(wanted * held) AS score FROM requests JOIN docs USING (method, axis) GROUP BY ALL
),
judged AS (
    SELECT boards.topic, method, doc_id, labelled.topic = boards.topic AS relevant
    FROM (SELECT DISTINCT topic FROM labelled) boards, (VALUES ('tfidf'), ('latent')) methods(method), labelled
),
ranked AS (
    SELECT topic, method, row_number() OVER ranking AS place, sum(relevant::INTEGER) OVER ranking AS n_found,
           sum(relevant::INTEGER) OVER (PARTITION BY topic, method) AS n_wanted
    FROM judged LEFT JOIN scores USING (topic, method, doc_id)
    WINDOW ranking AS (PARTITION BY topic, method ORDER BY round(coalesce(score, 0), 9) DESC, doc_id)
    QUALIFY relevant
)
SELECT topic, method, count(*) AS n_relevant, avg(n_found / place) AS average_precision,
       avg((place <= n_wanted)::INTEGER) AS r_precision
FROM ranked
GROUP BY ALL
"""
