"""DuckDB reference queries for validating ``termspace.queries.counts``."""

from termspace.queries.common_sql import CORPUS, COUNT_ROWS

EXPORT_DENSE_TF = f"""
WITH {CORPUS}
SELECT doc_id, doc_id || ',' || string_agg(coalesce(tf, 0), ',' ORDER BY term_no) AS line
FROM (SELECT doc_id, unnest(range(1000)) AS term_no FROM corpus)
LEFT JOIN (SELECT * FROM corpus_counts JOIN term_dictionary USING (term)) USING (doc_id, term_no)
GROUP BY doc_id
"""

DENSE_TEXT_TO_SPARSE = f"""
WITH {COUNT_ROWS}
SELECT line_id, row_id, count(n)::INTEGER AS nnz,
       coalesce(string_agg(term_no || ':' || n, ',' ORDER BY term_no), '') AS entries
FROM count_rows LEFT JOIN count_cells USING (line_id, row_id)
GROUP BY line_id, row_id
"""

TF_FILE_TO_TFIDF_FILE = f"""
WITH {COUNT_ROWS}
SELECT line_id, term_no, row_id,
       n * ln((SELECT count(*) FROM count_rows) / count(*) OVER (PARTITION BY term_no)) AS tfidf
FROM count_cells
"""

NAME_MATRIX_COLUMNS = f"""
WITH {COUNT_ROWS}
SELECT term_no, term, count(n) AS df, coalesce(sum(n), 0)::BIGINT AS n
FROM term_dictionary LEFT JOIN count_cells USING (term_no)
GROUP BY term_no, term
"""
