"""DuckDB reference queries for ``termspace.queries.tall``."""

from termspace.queries.common_sql import TALL

NUMBER_AND_BLOCK_ROWS = f"""
WITH {TALL}
SELECT *, (count(*) OVER (PARTITION BY block_id))::INTEGER AS block_rows
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_index, row_index // 500 AS block_id FROM tall)
"""

MULTIPLY_TALL_BY_SMALL = f"""
WITH {TALL},
small AS (SELECT row_no, (generate_subscripts(vec, 1) - 1)::INTEGER AS j, unnest(vec) AS s FROM small_factor)
SELECT row_id, small.j, sum(y * s) AS value FROM tall_cells JOIN small ON tall_cells.j = small.row_no GROUP BY ALL
"""
