"""File-to-file jobs on dumps and token lines.

An input path can be a file, a directory or a glob. Each job overwrites its output path, so it is safe to rerun after
an interruption, and returns the data it wrote.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from termspace.functions.text import raw_words
from termspace.linalg.layouts import to_maps
from termspace.operators.analysis import analyse_dump, tokenize, tokenize_word_list
from termspace.operators.counting import (
    distinct_terms,
    most_frequent_terms,
    term_counts,
    term_statistics,
    top_terms,
)
from termspace.operators.dictionary import (
    WORD_LIST_SIZE,
    build_dictionary,
    build_word_list,
    count_matrix,
    extend_dictionary,
)
from termspace.operators.profiles import compute_term_statistics_by_setting
from termspace.operators.records import parse_xml_rows
from termspace.runtime.workspace import materialize_and_measure
from termspace.sources import text_files
from termspace.sources.parquet import save_table


@dataclass(frozen=True)
class LoadResult:
    """Output tables and row counts of a validated load. Every input line is either accepted or rejected."""

    accepted: DataFrame
    rejected: DataFrame
    n_accepted: int
    n_rejected: int


def tokenize_dump(
    spark: SparkSession,
    dump: str,
    output: str,
    stop_words: DataFrame,
    greedy: bool = False,
    spaced: bool = False,
) -> DataFrame:
    """Convert an XML dump to token lines of stemmed words, one line per document."""
    text_files.write_token_lines(
        analyse_dump(text_files.read_lines(spark, dump), stop_words, greedy, spaced),
        output,
    )
    return text_files.read_token_lines(spark, output)


def profile_terms(
    spark: SparkSession,
    dump: str,
    output: str,
    stop_words: DataFrame,
    greedy: bool = False,
    spaced: bool = False,
) -> DataFrame:
    """Write the count and document frequency of each term in an XML dump under the given analysis settings.

    Stop words are tokenized first, so each of their tokens is also filtered out.
    """
    docs = analyse_dump(
        text_files.read_lines(spark, dump),
        tokenize_word_list(stop_words),
        greedy,
        spaced,
    )
    return save_table(term_statistics(docs), output)


def compare_settings(
    spark: SparkSession, dump: str, output: str, stop_words: DataFrame
) -> DataFrame:
    """Write each term's count and document frequency under all four analysis settings, reading an XML dump once.

    Stop words are tokenized first, so each of their tokens is also filtered out.
    """
    return save_table(
        compute_term_statistics_by_setting(
            text_files.read_lines(spark, dump), tokenize_word_list(stop_words)
        ),
        output,
    )


def load_documents(spark: SparkSession, dump: str, output: str) -> LoadResult:
    """Parse an XML dump strictly into the table OUTPUT/documents, writing invalid lines to OUTPUT/rejected."""
    parsed = parse_xml_rows(text_files.read_lines(spark, dump), keep_rejected=True)
    is_rejected = col("doc_id").isNull()
    parsed, metrics = materialize_and_measure(
        parsed.withColumn("line", when(is_rejected, col("line"))),
        rejected=count_if(is_rejected),
    )
    return LoadResult(
        save_table(
            parsed.filter(~is_rejected).select("doc_id", "text"), f"{output}/documents"
        ),
        save_table(parsed.filter(is_rejected).select("line"), f"{output}/rejected"),
        metrics["n_rows"] - metrics["rejected"],
        metrics["rejected"],
    )


def _count_raw_words(spark: SparkSession, dump: str) -> DataFrame:
    return term_counts(
        tokenize(parse_xml_rows(text_files.read_lines(spark, dump)), raw_words)
    )


def _save_counts(counts: DataFrame, output: str) -> DataFrame:
    text_files.write_word_counts(counts, output)
    return text_files.read_word_counts(counts.sparkSession, output)


def count_words(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Count the raw words in the decoded texts of an XML dump."""
    return _save_counts(_count_raw_words(spark, dump), output)


def top_words(spark: SparkSession, dump: str, output: str, k: int = 10) -> DataFrame:
    """Find the K most frequent raw words in the decoded texts of an XML dump."""
    return _save_counts(top_terms(_count_raw_words(spark, dump), k), output)


def most_frequent_words(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Find the most frequent raw word in the decoded texts of an XML dump, including ties."""
    return _save_counts(most_frequent_terms(_count_raw_words(spark, dump)), output)


def list_raw_words(spark: SparkSession, files: str, output: str) -> DataFrame:
    """List the distinct raw words in arbitrary text files, including markup, one per line."""
    texts = text_files.read_lines(spark, files).toDF("text")
    text_files.write_lines(distinct_terms(tokenize(texts, raw_words)), "term", output)
    return text_files.read_lines(spark, output).toDF("term")


def count_terms(spark: SparkSession, tokens: str, output: str) -> DataFrame:
    """Count the terms in token lines and write the counts to a table."""
    return save_table(term_counts(text_files.read_token_lines(spark, tokens)), output)


def make_word_list(
    spark: SparkSession, counts: str, output: str, size: int = WORD_LIST_SIZE
) -> DataFrame:
    """Write the SIZE most frequent terms in a term count table as a word list."""
    word_list = build_word_list(
        spark.read.schema("term string, n bigint").parquet(counts), size
    )
    text_files.write_word_list(word_list, output)
    return word_list


def make_dictionary(spark: SparkSession, tokens: str, output: str) -> DataFrame:
    """Build a dictionary of all terms in token lines, assigning ids in code point order."""
    text_files.write_dictionary(
        build_dictionary(text_files.read_token_lines(spark, tokens)), output
    )
    return text_files.read_dictionary(spark, output)


def grow_dictionary(
    spark: SparkSession, tokens: str, dictionary: str, output: str
) -> DataFrame:
    """Append new terms from token lines to a dictionary. OUTPUT may be the dictionary's own directory."""
    existing_dictionary = text_files.read_dictionary(spark, dictionary)
    docs = text_files.read_token_lines(spark, tokens)
    text_files.write_dictionary(extend_dictionary(existing_dictionary, docs), output)
    return text_files.read_dictionary(spark, output)


def build_word_bags(
    spark: SparkSession, tokens: str, word_list: str, output: str
) -> DataFrame:
    """Convert token lines to a bag-of-words table with one map from word index to count per document."""
    rows = count_matrix(
        text_files.read_token_lines(spark, tokens),
        text_files.read_word_list(spark, word_list),
    )
    return save_table(to_maps(rows), output)
