"""Text formats for documents and vocabularies. Files are UTF-8 with no header and no quoting.

=============  =====================================================
Token lines    ``id,token,token``; ``id,`` is an empty document
Word list      one word per line, indexed by zero-based line number
Dictionary     ``index<TAB>word``
Word counts    ``word<TAB>count``
=============  =====================================================

All readers accept a file, a directory or a glob. All writers overwrite existing output at their path.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from termspace.functions.text import trim_whitespace, parse_digits
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import index_rows
from termspace.runtime.workspace import materialize
from termspace.sources.filesystem import replacing

INGESTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, arrived_at timestamp, line string"
)

_BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_PARTITION = 1 << 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line`` with a zero-based ``line_no`` that runs across all files in file name order."""
    sort_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    ]
    lines = spark.read.text(path).select(col("value").alias("line"), *sort_cols)
    return index_rows(
        lines, ["file_path", "file_block_start", "position"], "line_no"
    ).rows.select("line_no", "line")


def read_ingested_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file's path and modification time, and its zero-based line number within that file.

    The result matches ``INGESTED_LINES_SCHEMA``. A file may be read in several splits. Each split's line offset is
    derived from the split row counts, which avoids shuffling the lines.
    """
    file_name = col("_metadata.file_path").alias("file_name")
    block_start = col("_metadata.file_block_start")
    lines = spark.read.text(path).select(
        struct(file_name, block_start.alias("start")).alias("split"),
        monotonically_increasing_id().alias("position"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("line"),
    )
    lines = materialize(lines)
    splits = lines.groupBy("split").agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    last_line_no = (
        F.sum("size").over(Window.partitionBy("split.file_name").orderBy("split.start"))
        - 1
    )
    with_offsets = Lookup(
        splits.select("split", (last_line_no - col("last")).alias("shift")), "split"
    ).join(lines)
    line_no = col("position") + col("shift")
    return with_offsets.select(
        "split.file_name", line_no.alias("line_no"), "arrived_at", "line"
    )


def write_lines(df: DataFrame, line_col: Column | str, path: str) -> None:
    """Write one line per row, and one file per partition.

    Readers strip a leading U+FEFF from a file as a byte order mark (BOM). To preserve that character, a BOM is
    prepended to any file whose first line starts with it. Other files are written without a BOM.
    """
    lines = df.select(line_col, monotonically_increasing_id()).toDF("line", "position")
    needs_bom = (col("position") % _IDS_PER_PARTITION == 0) & col("line").startswith(
        _BYTE_ORDER_MARK
    )
    output_line = when(needs_bom, concat(lit(_BYTE_ORDER_MARK), "line")).otherwise(
        col("line")
    )
    with replacing(df.sparkSession, path) as output_dir:
        lines.select(output_line.alias("line")).write.option(
            "maxRecordsPerFile", 0
        ).text(output_dir)


def parse_token_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``doc_id`` and ``tokens``, dropping empty tokens and lines without a valid id."""
    line = trim_whitespace(col("line"))
    first_field = substring_index(line, ",", 1)
    tokens = array_remove(split(substr(line, length(first_field) + 1), ","), "")
    parsed = lines.withColumns({"doc_id": parse_digits(first_field), "tokens": tokens})
    return parsed.filter(col("doc_id").isNotNull()).drop("line")


def read_token_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read token lines as ``doc_id`` and ``tokens``."""
    return parse_token_lines(read_lines(spark, path))


def write_token_lines(docs: DataFrame, path: str) -> None:
    """Write ``doc_id`` and ``tokens``. Tokens must not contain commas or line breaks."""
    write_lines(docs, concat_ws(",", "doc_id", array_join("tokens", ",")), path)


def parse_word_list(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into ``term_id`` and ``term``, skipping blanks. A duplicate keeps its first line number."""
    words = lines.select("line_no", trim_whitespace(col("line")).alias("term")).filter(
        col("term") != ""
    )
    return (
        words.groupBy("term")
        .agg(F.min("line_no").alias("term_id"))
        .select("term_id", "term")
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list as ``term_id`` and ``term``."""
    return parse_word_list(read_numbered_lines(spark, path))


def write_word_list(dictionary: DataFrame, path: str) -> None:
    """Write the terms ordered by ``term_id``, which must be contiguous and start at 0."""
    write_lines(dictionary.orderBy("term_id"), "term", path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read ``term_id bigint`` and ``term string``. Splits on the first tab, so terms may contain tabs and quotes."""
    fields = split("line", "\t", 2)
    return read_lines(spark, path).select(
        fields[0].cast("bigint").alias("term_id"), fields[1].alias("term")
    )


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write ``term_id`` and ``term``."""
    write_lines(dictionary, concat_ws("\t", "term_id", "term"), path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``term string`` and ``n bigint``. Splits on the last tab only."""
    count = substring_index("line", "\t", -1)
    term = left("line", length("line") - length(count) - 1)
    return read_lines(spark, path).select(
        term.alias("term"), count.cast("bigint").alias("n")
    )


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``term`` and ``n``."""
    write_lines(counts, concat_ws("\t", "term", "n"), path)
