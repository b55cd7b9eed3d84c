"""Term and document counts over DataFrames with a ``tokens`` column.

Each count is a single aggregation with map-side partial aggregation, so frequent terms cause no skew: a term that
appears in every document still shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    posexplode_outer,
    size,
    when,
)

from termspace.functions.arrays import count_elements
from termspace.operators.analysis import remove_words
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import top_k_rows
from termspace.runtime.workspace import materialize_and_measure


def _coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def explode_tokens(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``tokens`` into one ``term`` row per token, keeping the ``keep_cols`` columns."""
    # With a plain explode, Spark adds a filter on the array size, which evaluates the tokenizer twice.
    return docs.select(*keep_cols, explode_outer("tokens").alias("term")).filter(
        col("term").isNotNull()
    )


def distinct_terms(docs: DataFrame) -> DataFrame:
    """Return the vocabulary as a single ``term`` column."""
    return explode_tokens(docs).distinct()


def term_counts(docs: DataFrame) -> DataFrame:
    """Return each ``term`` with its total number of occurrences, ``n``."""
    return explode_tokens(docs).groupBy("term").agg(count("*").alias("n"))


def term_frequency(docs: DataFrame) -> DataFrame:
    """Return one row per document and ``term`` with its count ``tf``. Counts are per row, so ids need not be unique."""
    return docs.select(
        "*", inline(count_elements(col("tokens"))).alias("term", "tf")
    ).drop("tokens")


def _explode_distinct_terms(docs: DataFrame) -> DataFrame:
    return docs.select(explode(array_distinct("tokens")).alias("term"))


def document_frequency(docs: DataFrame) -> DataFrame:
    """Return each ``term`` with the number of documents that contain it, ``df``."""
    return _explode_distinct_terms(docs).groupBy("term").agg(count("*").alias("df"))


def term_statistics(docs: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n`` and ``df`` for each ``term`` in a single pass, optionally grouped by ``group_cols``."""
    return (
        term_frequency(docs)
        .groupBy(*group_cols, "term")
        .agg(F.sum("tf").alias("n"), count("*").alias("df"))
    )


def count_documents_containing(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Add each term's ``df`` to ``words``, or zero if it never occurs. Other terms are dropped before the shuffle."""
    word_lookup = Lookup(words, "term")
    matched_terms = word_lookup.join(_explode_distinct_terms(docs), "left_semi")
    counts = matched_terms.groupBy("term").agg(count("*").alias("df"))
    return word_lookup.table.join(counts, "term", "left").withColumn(
        "df", _coalesce_zero("df")
    )


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent terms with their rank as ``place``, breaking ties by code point order."""
    return top_k_rows(counts, [desc("n"), "term"], k)


def most_frequent_terms(counts: DataFrame) -> DataFrame:
    """Return all terms tied for the highest count."""
    counts, metrics = materialize_and_measure(counts, most=F.max("n"))
    return counts.filter(col("n") == lit(metrics["most"]))


def _explode_terms_outer(docs: DataFrame) -> DataFrame:
    """Explode each document into one row per distinct ``term``, or a single null row if it has none.

    ``is_first`` is true for exactly one row per document.
    """
    exploded = docs.select(
        "*", posexplode_outer(array_distinct("tokens")).alias("position", "term")
    )
    return exploded.withColumn("is_first", _coalesce_zero("position") == 0).drop(
        "tokens", "position"
    )


def corpus_size(docs: DataFrame) -> DataFrame:
    """Return a single row summarizing the dimensions and sparsity of the document-term matrix."""
    is_first = col("is_first")
    length = col("length")
    return _explode_terms_outer(docs.withColumn("length", size("tokens"))).agg(
        count_if(is_first).alias("n_docs"),
        count_if(length == 0).alias("n_empty"),
        _coalesce_zero(F.sum(when(is_first, length))).alias("n_tokens"),
        count_distinct("term").alias("n_terms"),
        count("term").alias("n_cells"),
    )


def compute_word_list_coverage(
    docs: DataFrame, words: DataFrame, group_col: str
) -> DataFrame:
    """Per ``group_col``, count the tokens a word list covers, the terms it misses and the documents it leaves empty."""
    oov_docs = remove_words(
        docs.select(group_col, "tokens", size("tokens").alias("length")), words
    )
    is_first = col("is_first")
    length = col("length")
    n_listed = col("listed")
    oov_terms = _explode_terms_outer(
        oov_docs.withColumn("listed", length - size("tokens"))
    )
    return oov_terms.groupBy(group_col).agg(
        count_if(is_first).alias("n_docs"),
        F.sum(when(is_first, length)).alias("n_tokens"),
        F.sum(when(is_first, n_listed)).alias("n_listed"),
        count_distinct("term").alias("n_unlisted_terms"),
        count_if(is_first & (length > 0) & (n_listed == 0)).alias("n_emptied"),
    )
