"""DuckDB reference queries for validating ``termspace.queries.corpus``."""

from termspace.queries.common_sql import CORPUS, DELIVERIES, LISTED_WORDS, WORD_PATTERN

_WORDS = f"""
tokenized AS (SELECT doc_id, regexp_extract_all(lower(text), {WORD_PATTERN}) AS tokens FROM documents),
words AS (
    SELECT doc_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS token FROM tokenized
)"""
_UNIT_WEIGHTS = f"""{CORPUS},
unit_weights AS (
    SELECT doc_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
    FROM corpus_counts JOIN corpus_terms USING (term)
    WHERE idf > 0
)"""

TOKENIZE_DOCUMENTS = f"WITH {_WORDS} SELECT doc_id, pos, token FROM words"

REMOVE_STOP_WORDS = f"""
WITH {_WORDS}
SELECT doc_id,
       coalesce(string_agg(token, ' ' ORDER BY pos) FILTER (NOT is_stop), '') AS kept,
       count(*) FILTER (NOT is_stop) AS n_kept,
       count(*) FILTER (is_stop) AS n_removed
FROM documents LEFT JOIN (SELECT *, token IN (SELECT word FROM stop_words) AS is_stop FROM words) USING (doc_id)
GROUP BY doc_id
"""

DOCUMENT_TABLE_TFIDF = f"""
WITH {_WORDS}
SELECT doc_id, term, tf, tf * ln((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY term)) AS tfidf
FROM (SELECT doc_id, token AS term, count(*) AS tf FROM words GROUP BY ALL)
"""

CORPUS_SIZE = f"""
WITH {CORPUS}
SELECT count(*) AS n_docs,
       count(*) FILTER (len(tokens) = 0) AS n_empty,
       (SELECT count(*) FROM corpus_tokens) AS n_tokens,
       (SELECT count(*) FROM corpus_terms) AS n_terms,
       (SELECT count(*) FROM corpus_counts) AS n_cells
FROM corpus
"""

BUILD_TERM_DICTIONARY = f"WITH {CORPUS} SELECT row_number() OVER (ORDER BY term) - 1 AS term_id, term FROM corpus_terms"

SELECT_WORD_LIST = f"""
WITH {CORPUS}
SELECT row_number() OVER ranking - 1 AS term_id, term, n, sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM corpus_terms
WINDOW ranking AS (ORDER BY n DESC, term)
QUALIFY term_id < 28990
"""

KEEP_LISTED_WORDS = f"""
WITH {CORPUS}, {LISTED_WORDS}
SELECT doc_id,
       coalesce(string_agg(term, ',' ORDER BY pos) FILTER (term_id IS NOT NULL), '') AS kept,
       count(term) - count(term_id) AS n_dropped
FROM corpus LEFT JOIN corpus_tokens USING (doc_id) LEFT JOIN listed USING (term)
GROUP BY doc_id
"""

ENCODE_TOKENS = f"""
WITH {CORPUS}
SELECT doc_id, coalesce(string_agg(term_id, ',' ORDER BY pos), '') AS term_ids
FROM corpus LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY term) - 1 AS term_id FROM corpus_tokens) USING (doc_id)
GROUP BY doc_id
"""

DOCUMENTS_CONTAINING_WORDS = f"""
WITH {CORPUS}, {LISTED_WORDS}
SELECT term AS word, term_id, coalesce(df, 0) AS df FROM listed LEFT JOIN corpus_terms USING (term)
"""

WORD_DOCUMENT_MATRIX = f"WITH {CORPUS} SELECT term, doc_id, tf, df FROM corpus_counts JOIN corpus_terms USING (term)"

TERM_COOCCURRENCE = f"""
WITH {CORPUS}, {LISTED_WORDS}, kept AS (SELECT * FROM corpus_counts SEMI JOIN listed USING (term))
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_docs, sum(a.tf * b.tf)::BIGINT AS product
FROM kept a JOIN kept b ON a.doc_id = b.doc_id AND a.term <= b.term
GROUP BY ALL
"""

DOCUMENT_KEYWORDS = f"""
WITH {CORPUS}
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY round(tf * idf, 9) DESC, term))::INTEGER AS place,
       term, tf * idf AS tfidf
FROM corpus_counts JOIN corpus_terms USING (term)
QUALIFY place <= 10
"""

TFIDF_SEARCH = f"""
WITH {_UNIT_WEIGHTS},
wanted AS (
    SELECT request_id, term, sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY request_id)) AS weight
    FROM (SELECT request_id, unnest(tokens) AS term FROM search_requests) JOIN corpus_terms USING (term)
    WHERE idf > 0
    GROUP BY request_id, term
),
scores AS (
    SELECT request_id, doc_id, sum(wanted.weight * held.weight) AS score
    FROM wanted JOIN unit_weights held USING (term)
    GROUP BY ALL
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, doc_id))::INTEGER AS place,
       doc_id, score
FROM scores
QUALIFY place <= 10
"""

TFIDF_RELATED_DOCUMENTS = f"""
WITH {_UNIT_WEIGHTS},
scores AS (
    SELECT a.doc_id, b.doc_id AS other_id, sum(a.weight * b.weight) AS score
    FROM unit_weights a JOIN unit_weights b ON a.term = b.term AND a.doc_id <> b.doc_id
    GROUP BY ALL
    HAVING round(score, 9) >= 0.7
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, other_id))::INTEGER AS place,
       other_id, score
FROM scores
QUALIFY place <= 5
"""

TOKEN_FILES_TO_TERM_COUNTS = (
    f"WITH {DELIVERIES} SELECT term, count(*) AS n FROM delivered_tokens GROUP BY term"
)

TOKEN_FILES_TO_WORD_BAGS = f"""
WITH {DELIVERIES}, {LISTED_WORDS},
counts AS (SELECT doc_no, term_id, count(*) AS n FROM delivered_tokens JOIN listed USING (term) GROUP BY ALL)
SELECT doc_id,
       coalesce(string_agg(term_id || ':' || n, ',' ORDER BY term_id), '') AS bag,
       coalesce(sum(n), 0)::BIGINT AS n_tokens
FROM deliveries LEFT JOIN counts USING (doc_no)
GROUP BY doc_no, doc_id
"""

WORD_LIST_COVERAGE = f"""
WITH {DELIVERIES}, {LISTED_WORDS}
SELECT deliveries.file_name,
       count(DISTINCT doc_no) AS n_docs,
       count(term) AS n_tokens,
       count(term_id) AS n_listed,
       count(DISTINCT term) FILTER (term_id IS NULL) AS n_unlisted_terms,
       count(DISTINCT doc_no) FILTER (term IS NOT NULL)
           - count(DISTINCT doc_no) FILTER (term_id IS NOT NULL) AS n_emptied
FROM deliveries LEFT JOIN delivered_tokens USING (doc_no) LEFT JOIN listed USING (term)
GROUP BY 1
"""

UNION_VOCABULARIES = f"""
WITH {CORPUS}, {DELIVERIES}
SELECT term, a.term IS NOT NULL AS in_stored, b.term IS NOT NULL AS in_delivered
FROM corpus_terms a FULL JOIN (SELECT DISTINCT term FROM delivered_tokens) b USING (term)
"""
