"""DuckDB reference queries for validating ``termspace.queries.dumps``."""

from termspace.queries.common_sql import (
    DUMP_TERMS,
    ENTITY_PATTERN,
    RAW_WORD_PATTERN,
    RECORDS,
    STEMMING,
    STEMS,
    WORD_PATTERN,
    XML_ROWS,
    clean_text_sql,
)

_GREEDY_TEXT = """regexp_extract(line, 'Text="(.*)"', 1)"""
_XML_WORDS = f"""{XML_ROWS},
xml_words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, {RAW_WORD_PATTERN})) AS word FROM xml_rows)
    GROUP BY word
)"""

EXTRACT_RECORDS = f"WITH {RECORDS} SELECT doc_id, text, {clean_text_sql(_GREEDY_TEXT)} AS greedy_text FROM records"

PREVIEW_RECORDS = f"""
WITH {RECORDS}
SELECT (row_number() OVER (ORDER BY doc_id, text))::INTEGER AS place, doc_id, text FROM records QUALIFY place <= 4
"""

PARSE_XML_RECORDS = f"WITH {XML_ROWS} SELECT doc_id, text FROM xml_rows"

DUMP_FILE_AUDIT = """
WITH classified AS (
    SELECT file_name,
           CASE WHEN row_number() OVER (PARTITION BY file_name, line_no) > 1 THEN 'repeat'
                WHEN line IS NULL OR NOT regexp_matches(line, '<row Id="[0-9]*"') THEN 'no id'
                WHEN NOT regexp_matches(line, 'Text=".*"') THEN 'no text'
                WHEN TRY_CAST(regexp_extract(line, '<row Id="([0-9]*)"', 1) AS BIGINT) IS NULL THEN 'bad id'
                ELSE 'record' END AS outcome
    FROM dump_lines
)
SELECT file_name,
       count(*) AS n_rows,
       count(*) FILTER (outcome = 'repeat') AS n_repeats,
       count(*) FILTER (outcome = 'no id') AS n_no_id,
       count(*) FILTER (outcome = 'no text') AS n_no_text,
       count(*) FILTER (outcome = 'bad id') AS n_bad_id,
       count(*) FILTER (outcome = 'record') AS n_records
FROM classified
GROUP BY file_name
"""

REPEATED_ID_REPORT = f"""
WITH {RECORDS}
SELECT doc_id, count(*) AS n_lines, count(DISTINCT file_name) AS n_files, count(DISTINCT written) AS n_texts
FROM (SELECT DISTINCT file_name, line_no, doc_id, written FROM records)
GROUP BY doc_id
HAVING n_lines > 1
"""

RAW_WORD_DICTIONARY = f"SELECT DISTINCT unnest(regexp_extract_all(line, {RAW_WORD_PATTERN})) AS word FROM dump_lines"

XML_WORD_COUNT = f"WITH {_XML_WORDS} SELECT word, n FROM xml_words"

XML_TOP_WORDS = f"""
WITH {_XML_WORDS}
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS place, word, n FROM xml_words QUALIFY place <= 10
"""

XML_MOST_FREQUENT_WORD = (
    f"WITH {_XML_WORDS} SELECT word, n FROM xml_words QUALIFY n = max(n) OVER ()"
)

STEM_TABLE = f"""
WITH {STEMS}
SELECT word, stem, count(*) AS n, (sum(count(*)) OVER (PARTITION BY stem))::BIGINT AS stem_n
FROM (SELECT unnest(words) AS word FROM records) JOIN stems USING (word)
GROUP BY word, stem
"""

XML_TO_TOKEN_FILES = f"WITH {DUMP_TERMS} SELECT doc_id, doc_id || ',' || tokens AS token_line FROM analysed"

XML_TO_IDF_TABLE = f"""
WITH {DUMP_TERMS}
SELECT term, df, idf, ln((SELECT count(*) FROM records) / (df + 1)) AS idf_smoothed FROM dump_terms
"""

XML_TO_TFIDF_MATRIX = f"""
WITH {DUMP_TERMS}
SELECT doc_id, dense_rank() OVER (ORDER BY term) - 1 AS term_id, term, tf, tf * idf AS tfidf
FROM dump_counts JOIN dump_terms USING (term)
"""

COMPARE_ANALYSIS_SETTINGS = f"""
WITH variants AS (
    SELECT doc_no, greedy, spaced, if(greedy, {_GREEDY_TEXT}, written) AS text
    FROM (WITH {RECORDS} FROM records), (VALUES (false), (true)) g(greedy), (VALUES (false), (true)) s(spaced)
),
records AS MATERIALIZED (
    SELECT *, regexp_extract_all(lower(regexp_replace(text, {ENTITY_PATTERN}, if(spaced, ' ', ''), 'g')), {WORD_PATTERN}) AS words
    FROM variants
), {STEMMING}
SELECT greedy, spaced, stem AS term, count(*) AS n, count(DISTINCT doc_no) AS df
FROM (SELECT doc_no, greedy, spaced, unnest(words) AS word FROM records) JOIN stems USING (word)
WHERE stem NOT IN (SELECT unnest(regexp_extract_all(lower(word), {WORD_PATTERN})) FROM stop_words)
GROUP BY ALL
"""
