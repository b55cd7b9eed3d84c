"""DuckDB reference queries for validating ``termspace.queries.streams``.

Each query computes the final result directly, without micro-batches.
"""

from termspace.queries.common_sql import (
    DELIVERIES,
    DUMP_TERMS,
    RECORDS,
    TERM_VECTOR_CELLS,
    fold_in_sql,
)

STREAM_XML_TO_TOKENS = f"WITH {DUMP_TERMS} SELECT DISTINCT file_name, line_no, doc_id, tokens FROM analysed"

STREAM_DAILY_TOP_WORDS = f"""
WITH {RECORDS},
dated AS (
    SELECT DISTINCT file_name, line_no, left(string_split(line, 'CreationDate="')[2], 10) AS stamp, words FROM records
),
counts AS (
    SELECT day, word, count(*) AS n
    FROM (
        SELECT TRY_CAST(stamp AS DATE) AS day, unnest(words) AS word
        FROM dated
        WHERE regexp_full_match(stamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND stamp >= '0001'
    )
    WHERE day IS NOT NULL AND word NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY n DESC, word))::INTEGER AS place, word, n
FROM counts
QUALIFY place <= 10
"""

STREAM_TERM_STATISTICS = f"""
WITH {DELIVERIES}, lines AS (SELECT DISTINCT file_name, line_no, tokens FROM deliveries)
SELECT term, count(*) AS n, count(DISTINCT (file_name, line_no)) AS df, ln((SELECT count(*) FROM lines) / df) AS idf
FROM (SELECT file_name, line_no, unnest(tokens) AS term FROM lines)
GROUP BY term
"""

STREAM_LSA_FOLD_IN = f"WITH {DELIVERIES}, {TERM_VECTOR_CELLS} {fold_in_sql('newest_deliveries', 'doc_id')}"
