"""DuckDB reference queries for validating ``termspace.queries.steps``."""

from termspace.queries.common_sql import (
    DELIVERIES,
    ENTITY_PATTERN,
    LISTED_WORDS,
    RAW_WORD_PATTERN,
    RECORDS,
    SPARSE,
    STEMS,
    TALL,
    trim_sql,
)

_SPACED_TEXT = trim_sql(f"regexp_replace(written, {ENTITY_PATTERN}, ' ', 'g')")

READ_TOKEN_LINES = f"""
WITH {DELIVERIES}
SELECT doc_id, coalesce(array_to_string(tokens, ','), '') AS tokens FROM deliveries
"""

READ_WORD_LIST = f"WITH {LISTED_WORDS} SELECT term_id, term FROM listed"

FILTER_RECORDS = f"WITH {RECORDS} SELECT file_name, line_no FROM records"

EXTRACT_FIELDS = f"WITH {RECORDS} SELECT doc_id, written AS text FROM records"

STRIP_ENTITIES = f"WITH {RECORDS} SELECT doc_id, {_SPACED_TEXT} AS text FROM records"

TOKENIZE_WHITESPACE = f"""
SELECT doc_id, coalesce(array_to_string(regexp_extract_all(text, {RAW_WORD_PATTERN}), ' '), '') AS words FROM documents
"""

STEM_CORPUS = f"""
WITH {STEMS},
words AS (SELECT doc_no, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM records)
SELECT doc_id, coalesce(string_agg(stem, ',' ORDER BY pos), '') AS stems
FROM records LEFT JOIN words USING (doc_no) LEFT JOIN stems USING (word)
GROUP BY doc_no, doc_id
"""

WRITE_DENSE_MATRIX = f"WITH {TALL} SELECT row_id, j, y AS value FROM tall_cells"

BLOCK_ROWS = f"""
WITH {TALL}
SELECT row_index // 500 AS block_id, (row_index % 500)::INTEGER AS i, j, y AS value
FROM (SELECT *, dense_rank() OVER (ORDER BY row_id) - 1 AS row_index FROM tall_cells)
"""

OUTER_PRODUCT = f"""
WITH {SPARSE}, {TALL}
SELECT row_id, col_id, j, a * y AS value FROM sparse JOIN tall_cells USING (row_id) WHERE value <> 0
"""

QR_RECONSTRUCT = (
    f"WITH {TALL} SELECT row_id, j, y AS value, 0::DOUBLE AS residual FROM tall_cells"
)
