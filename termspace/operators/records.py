"""Parse the lines of an XML dump into documents and report on their data quality.

Input DataFrames must have a ``line`` column.
"""

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    unhex,
    when,
)

from termspace.functions.markup import (
    ROW_ID_PATTERN,
    ROW_TEXT_PATTERN,
    is_valid_record,
    row_id,
    extract_row_text,
)
from termspace.functions.plain_rows import (
    is_plain_row,
    extract_plain_id,
    extract_plain_text,
)
from termspace.functions.text import strip_entities, trim_whitespace, parse_digits

# Deduplication key: rows that match on these columns are duplicate deliveries of the same line.
LINE_KEY = ["file_name", "line_no"]
# Version ordering: among lines with the same document id, the one that sorts last by these columns is current.
LINE_VERSION = ["arrived_at", *LINE_KEY]

_XML_SPACE = " \t\r\n"
_FIELDS = ("Id", "Text")
_OUTCOMES = ("no_id", "no_text", "bad_id", "records")


def filter_records(lines: DataFrame) -> DataFrame:
    """Keep the lines that have both a valid id and a text."""
    return lines.filter(is_valid_record(col("line")))


def clean_text(text: Column, entity_replacement: str = "") -> Column:
    """Strip entities and surrounding whitespace from a record's text."""
    return trim_whitespace(strip_entities(text, entity_replacement))


def extract_fields(lines: DataFrame, greedy: bool = False) -> DataFrame:
    """Replace ``line`` with ``doc_id`` and raw ``text``, dropping lines that are missing either."""
    line = col("line")
    return (
        filter_records(lines)
        .withColumns({"doc_id": row_id(line), "text": extract_row_text(line, greedy)})
        .drop("line")
    )


def extract_documents(
    lines: DataFrame, greedy: bool = False, entity_replacement: str = ""
) -> DataFrame:
    """Replace ``line`` with ``doc_id`` and cleaned ``text``. Lines and ids are not deduplicated."""
    return extract_fields(lines, greedy).withColumn(
        "text", clean_text(col("text"), entity_replacement)
    )


def _parse_row_attributes(line: str) -> dict[str, str]:
    """Return the attributes of a line that is exactly one well-formed ``row`` element, or an empty dict otherwise."""
    element = line.strip(_XML_SPACE)
    if not element.startswith("<row") or element.endswith(("-->", "?>")):
        return {}
    element_attrs = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda name, attributes: element_attrs.append(
        attributes if name == "row" else {}
    )
    try:
        parser.Parse(element, True)
    except expat.ExpatError:
        return {}
    return element_attrs[0]


def _parse_xml_fallback(lines: pa.Array) -> pa.Array:
    """Parse each non-null line into a struct of ``Id`` and ``Text``. Most lines are expected to be null."""
    is_not_null = lines.is_valid().to_numpy(zero_copy_only=False)
    rows = [_parse_row_attributes(line) for line in lines.drop_null().to_pylist()]
    structs = pa.array(rows, pa.struct(dict.fromkeys(_FIELDS, pa.string())))
    return structs.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))


def parse_xml_rows(lines: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Parse each line as strict XML into ``doc_id`` and decoded, trimmed ``text``.

    Lines that are not a single well-formed row with both attributes are dropped. With ``keep_rejected``, they are
    kept with a null ``doc_id``, and the ``line`` column is retained.

    Plain rows are validated and decoded with SQL expressions; only the remaining lines fall back to an XML parser.
    Spark's ``from_xml`` is unsuitable here: it ignores attribute name case, the element name and trailing content,
    and fails on long texts.
    """
    line = coalesce("line", lit(""))
    parsed = col("_parsed")
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    parse_udf = arrow_udf(
        _parse_xml_fallback, "Id string, Text string"
    ).asNondeterministic()
    with_parsed = lines.withColumn(
        "_parsed", parse_udf(when(~is_plain_row(line), line))
    )
    doc_id = when(parsed.isNull(), extract_plain_id(line)).when(
        parsed["Text"].isNotNull(), parse_digits(parsed["Id"])
    )
    text = when(parsed.isNull(), extract_plain_text(line)).otherwise(parsed["Text"])
    docs = with_parsed.withColumns(
        {"doc_id": doc_id, "text": btrim(text, lit(_XML_SPACE))}
    ).drop("_parsed")
    return (
        docs if keep_rejected else docs.filter(col("doc_id").isNotNull()).drop("line")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Per ``file_name``, count total rows, duplicates, valid records and rejected lines by reason."""
    line = col("line")
    outcome = (
        when(line.isNull() | ~line.rlike(ROW_ID_PATTERN), "no_id")
        .when(~line.rlike(ROW_TEXT_PATTERN), "no_text")
        .when(row_id(line).isNull(), "bad_id")
        .otherwise("records")
    )
    distinct_lines = lines.groupBy(*LINE_KEY, outcome.alias("outcome")).agg(
        count("*").alias("copies")
    )
    return distinct_lines.groupBy("file_name").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(col("copies") - 1).alias("n_repeats"),
        *(count_if(col("outcome") == name).alias(f"n_{name}") for name in _OUTCOMES),
    )


def repeated_ids(lines: DataFrame) -> DataFrame:
    """Report ids that appear on multiple lines. One distinct text indicates a resend; several indicate a conflict."""
    # Hash the texts so that shuffle size is independent of text length.
    records = (
        extract_fields(lines)
        .select(*LINE_KEY, "doc_id", unhex(sha2("text", 256)).alias("digest"))
        .distinct()
    )
    report = records.groupBy("doc_id").agg(
        count("*").alias("n_lines"),
        count_distinct("file_name").alias("n_files"),
        count_distinct("digest").alias("n_texts"),
    )
    return report.filter(col("n_lines") > 1)
