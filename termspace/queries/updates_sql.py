"""DuckDB reference queries for ``termspace.queries.updates``. Each computes the final table non-incrementally."""

from termspace.queries.common_sql import CORPUS, DELIVERIES, RECORDS

_MERGED = f"""{CORPUS}, {DELIVERIES},
merged AS (
    SELECT doc_id,
           CASE WHEN a.tokens IS NULL THEN 'inserted' WHEN b.tokens IS NULL THEN 'kept' ELSE 'updated' END AS action,
           coalesce(b.tokens, a.tokens) AS tokens
    FROM corpus a FULL JOIN newest_deliveries b USING (doc_id)
)"""

UPSERT_DOCUMENTS = f"""
WITH {RECORDS}
SELECT doc_id, text, file_name, line_no
FROM records
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
"""

MERGE_TOKEN_DELIVERIES = f"""
WITH {_MERGED}
SELECT doc_id, action, coalesce(array_to_string(tokens, ','), '') AS tokens FROM merged
"""

REFRESH_IDF_AFTER_MERGE = f"""
WITH {_MERGED},
recounted AS (
    SELECT term, count(DISTINCT doc_id) AS df FROM (SELECT doc_id, unnest(tokens) AS term FROM merged) GROUP BY term
)
SELECT term, coalesce(a.df, 0) AS old_df, coalesce(b.df, 0) AS new_df, ln((SELECT count(*) FROM merged) / b.df) AS idf
FROM corpus_terms a FULL JOIN recounted b USING (term)
"""

EXTEND_DICTIONARY = f"""
WITH {DELIVERIES}
SELECT term, term_no, false AS is_new FROM term_dictionary
UNION ALL
SELECT term, (SELECT coalesce(max(term_no), -1) FROM term_dictionary) + row_number() OVER (ORDER BY term), true
FROM (SELECT term FROM delivered_tokens EXCEPT SELECT term FROM term_dictionary)
"""
