"""DuckDB reference queries for ``termspace.queries.wide``."""

from termspace.queries.common_sql import SPARSE, TALL, TERM_VECTOR_CELLS

MULTIPLY_SPARSE_BY_DENSE = f"""
WITH {SPARSE}, {TERM_VECTOR_CELLS}
SELECT row_id, j, sum(product) AS value
FROM (
    SELECT row_id, component AS j, a * w AS product FROM sparse JOIN vector_cells USING (col_id)
    UNION ALL
    SELECT row_id, unnest(range(100))::INTEGER, 0 FROM (SELECT DISTINCT row_id FROM sparse)
)
GROUP BY ALL
"""

TRANSPOSE_MULTIPLY = f"""
WITH {SPARSE}, {TALL}
SELECT col_id, j, sum(product) AS value
FROM (
    SELECT col_id, j, a * y AS product FROM sparse JOIN tall_cells USING (row_id)
    UNION ALL
    SELECT col_id, unnest(range(20))::INTEGER, 0 FROM (SELECT DISTINCT col_id FROM sparse)
)
GROUP BY ALL
"""
