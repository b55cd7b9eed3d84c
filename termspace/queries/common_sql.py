"""Common table expressions (CTEs) shared by the DuckDB reference queries, for use in a ``WITH`` clause."""

from termspace.functions.porter import STEP_2_RULES, STEP_3_RULES, STEP_4_RULES

ENTITY_PATTERN = r"'&#*[\p{L}\p{N}_]*;'"
WORD_PATTERN = r"'[\p{L}\p{N}_]+'"
RAW_WORD_PATTERN = r"'[^ \t\n\r\f]+'"


def trim_sql(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return (
        rf"regexp_replace({text}, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g')"
    )


def clean_text_sql(text: str) -> str:
    """Return SQL that removes XML entities and surrounding whitespace from a record's text."""
    return trim_sql(f"regexp_replace({text}, {ENTITY_PATTERN}, '', 'g')")


RECORDS = f"""
candidate_records AS (
    SELECT *,
           TRY_CAST(regexp_extract(line, '<row Id="([0-9]*)"', 1) AS BIGINT) AS doc_id,
           regexp_extract(line, 'Text="([^"]*)"', 1) AS written
    FROM dump_lines
    WHERE regexp_matches(line, 'Text="[^"]*"')
),
records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS doc_no, {clean_text_sql("written")} AS text,
           regexp_extract_all(lower(text), {WORD_PATTERN}) AS words
    FROM candidate_records
    WHERE doc_id IS NOT NULL
)"""


def _cv_pattern_sql(stem: str) -> str:
    """Return SQL for a word's consonant/vowel (``c``/``v``) pattern. ``y`` is a vowel only after a consonant."""
    partial_pattern = f"regexp_replace(regexp_replace({stem}, '[^aeiouy]', 'c', 'g'), '[aeiou]', 'v', 'g')"
    return f"replace(regexp_replace({partial_pattern}, '(^|[vy])y', '\\1c', 'g'), 'y', 'v')"


def _stem_step_sql(source: str, name: str, suffixes: str, stem_expr: str) -> str:
    """Return the CTEs for one Porter stemming step.

    ``stem_expr`` can reference the longest matching ``suffix``, the remaining prefix ``rest``, and that prefix's
    consonant/vowel pattern ``shape`` and Porter measure ``m``.
    """
    return f"""
{name}_split AS MATERIALIZED (
    SELECT word, stem, regexp_extract(stem, '({suffixes})$', 1) AS suffix,
           left(stem, length(stem) - length(suffix)) AS rest, {_cv_pattern_sql("rest")} AS shape
    FROM {source}
),
{name} AS MATERIALIZED (
    SELECT word, coalesce(CASE WHEN suffix <> '' AND length(word) > 2 THEN {stem_expr} END, stem) AS stem
    FROM (
        SELECT *, len(string_split(shape, 'vc')) - 1 AS m, shape LIKE '%cvc' AND rest[-1] NOT IN ('w', 'x', 'y') AS cvc
        FROM {name}_split
    )
)"""


def _suffix_rules_step_sql(
    source: str, name: str, rules: dict[str, str], condition: str
) -> str:
    when_clauses = " ".join(
        f"WHEN '{suffix}' THEN '{replacement}'" for suffix, replacement in rules.items()
    )
    stem_expr = f"CASE WHEN {condition} THEN rest || CASE suffix {when_clauses} END END"
    return _stem_step_sql(source, name, "|".join(rules), stem_expr)


_AFTER_ED_OR_ING = """CASE
    WHEN suffix = 'eed' THEN CASE WHEN m > 0 THEN rest || 'ee' END
    WHEN NOT contains(shape, 'v') THEN NULL
    WHEN right(rest, 2) IN ('at', 'bl', 'iz') THEN rest || 'e'
    WHEN shape LIKE '%cc' AND rest[-1] = rest[-2] AND rest[-1] NOT IN ('l', 's', 'z') THEN left(rest, -1)
    WHEN m = 1 AND cvc THEN rest || 'e'
    ELSE rest END"""

# CTEs that stem the ``words`` column of any table named ``records``.
STEMMING = ",".join(
    [
        "\nunstemmed AS (SELECT DISTINCT word, word AS stem FROM (SELECT unnest(words) AS word FROM records))",
        _suffix_rules_step_sql(
            "unstemmed",
            "step_1a",
            {"sses": "ss", "ies": "i", "ss": "ss", "s": ""},
            "true",
        ),
        _stem_step_sql("step_1a", "step_1b", "eed|ed|ing", _AFTER_ED_OR_ING),
        _suffix_rules_step_sql(
            "step_1b", "step_1c", {"y": "i"}, "contains(shape, 'v')"
        ),
        _suffix_rules_step_sql("step_1c", "step_2", STEP_2_RULES, "m > 0"),
        _suffix_rules_step_sql("step_2", "step_3", STEP_3_RULES, "m > 0"),
        _suffix_rules_step_sql(
            "step_3",
            "step_4",
            STEP_4_RULES,
            "m > 1 AND (suffix <> 'ion' OR rest[-1] IN ('s', 't'))",
        ),
        _suffix_rules_step_sql(
            "step_4", "step_5a", {"e": ""}, "m > 1 OR (m = 1 AND NOT cvc)"
        ),
        _suffix_rules_step_sql(
            "step_5a", "stems", {"l": ""}, "m > 1 AND rest[-1] = 'l'"
        ),
    ]
)
STEMS = f"{RECORDS},{STEMMING}"

DUMP_TERMS = f"""{STEMS},
dump_tokens AS MATERIALIZED (
    SELECT doc_no, doc_id, pos, stem AS term
    FROM (SELECT doc_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM records)
    JOIN stems USING (word)
    WHERE stem NOT IN (SELECT word FROM stop_words)
),
analysed AS (
    SELECT file_name, line_no, doc_id, coalesce(tokens, '') AS tokens
    FROM records
    LEFT JOIN (SELECT doc_no, string_agg(term, ',' ORDER BY pos) AS tokens FROM dump_tokens GROUP BY 1) USING (doc_no)
),
dump_counts AS (SELECT doc_no, doc_id, term, count(*) AS tf FROM dump_tokens GROUP BY ALL),
dump_terms AS (
    SELECT term, count(*) AS df, ln((SELECT count(*) FROM records) / count(*)) AS idf FROM dump_counts GROUP BY term
)"""

# Handles only well-formed rows without child elements or duplicate attributes, the subset of XML a regex can validate.
XML_ROWS = r"""
xml_elements AS (
    SELECT regexp_extract_all(line, '\w+\s*=\s*("[^"]*"|''[^'']*'')') AS attributes
    FROM dump_lines
    WHERE regexp_full_match(line, '\s*<row(\s+\w+\s*=\s*("[^"<]*"|''[^''<]*''))*\s*(/>|>[^<]*</row\s*>)\s*')
      AND NOT regexp_matches(line, '[\x00-\x08\x0b\x0c\x0e-\x1f]')
      AND NOT regexp_matches(line, '&#(0*([0-8]|1[124-9]|2[0-9]|3[01])|x0*(?i:[0-8bcef]|1[0-9a-f]));')
      AND NOT contains(regexp_replace(line, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);', '', 'g'), '&')
),
xml_values AS (
    SELECT regexp_extract([a FOR a IN attributes IF regexp_matches(a, '^Id\s*=')][1], '=\s*.(.*).$', 1) AS id,
           regexp_extract([a FOR a IN attributes IF regexp_matches(a, '^Text\s*=')][1], '=\s*.(.*).$', 1) AS written
    FROM xml_elements
),
xml_rows AS (
    SELECT TRY_CAST(id AS BIGINT) AS doc_id,
           trim(coalesce(array_to_string([
               CASE WHEN piece LIKE '&#x%' THEN chr(('0x' || piece[4:-2])::INTEGER)
                    WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INTEGER)
                    ELSE CASE piece WHEN '&amp;' THEN '&' WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>'
                                    WHEN '&quot;' THEN '"' WHEN '&apos;' THEN '''' ELSE piece END
               END FOR piece IN regexp_extract_all(replace(written, chr(9), ' '), '&[^;]*;|[^&]+')
           ], ''), ''), ' ' || chr(9) || chr(10) || chr(13)) AS text
    FROM xml_values
    WHERE regexp_full_match(id, '[0-9]+') AND doc_id IS NOT NULL AND written IS NOT NULL
)"""

CORPUS = """
corpus AS (SELECT doc_id, coalesce([t FOR t IN tokens IF t IS NOT NULL], []) AS tokens FROM doc_tokens),
corpus_tokens AS (SELECT doc_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM corpus),
corpus_counts AS (SELECT doc_id, term, count(*) AS tf FROM corpus_tokens GROUP BY ALL),
corpus_terms AS (
    SELECT term, sum(tf)::BIGINT AS n, count(*) AS df, ln((SELECT count(*) FROM corpus) / count(*)) AS idf
    FROM corpus_counts
    GROUP BY term
)"""

DELIVERIES = f"""
split_lines AS (SELECT *, string_split({trim_sql("line")}, ',') AS fields FROM token_lines),
deliveries AS MATERIALIZED (
    SELECT file_name, line_no, arrived_at, row_number() OVER () AS doc_no,
           TRY_CAST(fields[1] AS BIGINT) AS doc_id, [t FOR t IN fields[2:] IF t <> ''] AS tokens
    FROM split_lines
    WHERE regexp_full_match(fields[1], '[0-9]+') AND doc_id IS NOT NULL
),
delivered_tokens AS (SELECT file_name, line_no, doc_no, unnest(tokens) AS term FROM deliveries),
newest_deliveries AS (
    SELECT doc_id, tokens FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
)"""

LISTED_WORDS = f"""
listed AS (SELECT {trim_sql("line")} AS term, min(line_no) AS term_id FROM word_list WHERE term <> '' GROUP BY term)"""

COUNT_ROWS = f"""
count_rows AS MATERIALIZED (
    SELECT line_id, numbers[1] AS row_id, numbers[2:] AS counts
    FROM (
        SELECT line_id, {trim_sql("line")} AS bare, [TRY_CAST(f AS BIGINT) FOR f IN string_split(bare, ',')] AS numbers
        FROM tf_lines
    )
    WHERE regexp_full_match(bare, '[0-9,]+') AND len(numbers) = 1001 AND list_count(numbers) = 1001
),
count_cells AS (
    SELECT * FROM (
        SELECT line_id, row_id, generate_subscripts(counts, 1) - 1 AS term_no, unnest(counts) AS n FROM count_rows
    )
    WHERE n <> 0
)"""

TALL = """
tall AS (SELECT * FROM tall_rows WHERE len(vec) = 20 AND len([x FOR x IN vec IF isfinite(x)]) = 20),
tall_cells AS (SELECT row_id, (generate_subscripts(vec, 1) - 1)::INTEGER AS j, unnest(vec) AS y FROM tall)"""

SPARSE = """
sparse AS (
    SELECT row_id, col_id, sum(CASE WHEN isfinite(weight) THEN weight ELSE 0 END) AS a FROM matrix_cells GROUP BY ALL
)"""

TERM_VECTOR_CELLS = """
vector_cells AS (
    SELECT col_id, term, (generate_subscripts(vec, 1) - 1)::INTEGER AS component, unnest(vec) AS w FROM term_vectors
)"""


def fold_in_sql(docs_table: str, key: str) -> str:
    """Return SQL that projects tokenized documents into the saved latent space. Requires ``TERM_VECTOR_CELLS``."""
    return f"""
SELECT {key}, component, sum(w) AS value
FROM (
    SELECT {key}, component, w FROM (SELECT {key}, unnest(tokens) AS term FROM {docs_table}) JOIN vector_cells USING (term)
    UNION ALL
    SELECT {key}, unnest(range(100))::INTEGER, 0 FROM {docs_table}
)
GROUP BY ALL"""
