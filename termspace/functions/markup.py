"""Fields of a dump line such as ``<row Id="7" Text="..." CreationDate="2024-01-05T10:00:00" />``, by pattern.

The markup need not be well formed, and entities stay as written.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

# Row attribute patterns. The first match in a line is used, and Id must be the row's first attribute.
ROW_ID_PATTERN = '<row Id="([0-9]*)"'
ROW_TEXT_PATTERN = 'Text="([^"]*)"'
ROW_TEXT_GREEDY_PATTERN = '(?s)Text="(.*)"'
ROW_DATE_PATTERN = 'CreationDate="((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})?'


def row_id(line: Column) -> Column:
    """Extract the row id, or null if it is missing, empty or overflows a bigint."""
    return regexp_extract(line, ROW_ID_PATTERN, 1).try_cast("bigint")


def extract_row_text(line: Column, greedy: bool = False) -> Column:
    """Extract the raw text up to its closing quote or, if ``greedy``, up to the last quote in the line."""
    return regexp_extract(
        line, ROW_TEXT_GREEDY_PATTERN if greedy else ROW_TEXT_PATTERN, 1
    )


def extract_row_date(line: Column) -> Column:
    """Extract the row's creation date, or null if it is missing or not a valid date."""
    return regexp_extract(line, ROW_DATE_PATTERN, 1).try_cast("date")


def is_valid_record(line: Column) -> Column:
    """Check that the line has a valid id and a ``Text`` attribute, which may be empty."""
    return row_id(line).isNotNull() & line.rlike(ROW_TEXT_PATTERN)
