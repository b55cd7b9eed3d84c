"""Tokenization and token filtering. Token order, duplicate tokens and documents with no tokens are all preserved."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit

from termspace.functions.text import stemmed_tokens, word_tokens
from termspace.operators.records import extract_documents
from termspace.runtime.lookup import Lookup

# Word lists up to this size are inlined into the query plan as literals.
_MAX_INLINE_WORDS = 500


def tokenize(
    docs: DataFrame, tokenizer: Callable[[Column], Column] = word_tokens
) -> DataFrame:
    """Replace ``text`` with ``tokens``, using ``word_tokens``, ``stemmed_tokens`` or ``raw_words``."""
    return docs.withColumn("tokens", tokenizer(col("text"))).drop("text")


def tokenize_word_list(words: DataFrame) -> DataFrame:
    """Explode each ``term`` into one row per token. For example, the stop word ``We'll`` becomes ``we`` and ``ll``."""
    return words.select(explode(word_tokens(col("term"))).alias("term"))


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, tokenized into a ``term`` column."""
    return tokenize_word_list(
        spark.createDataFrame(
            pa.table({"term": StopWordsRemover.loadDefaultStopWords("english")})
        )
    )


def _filter_tokens(docs: DataFrame, words: DataFrame, keep_listed: bool) -> DataFrame:
    terms = words.select("term").dropna()
    inline_words = [row.term for row in terms.take(_MAX_INLINE_WORDS + 1)]
    if len(inline_words) <= _MAX_INLINE_WORDS:
        return docs.withColumn(
            "tokens",
            F.filter("tokens", lambda token: token.isin(inline_words) == keep_listed),
        )
    flagged_docs = Lookup(
        terms.distinct().withColumn("_listed", lit(True)), "term"
    ).each(docs, "tokens")
    filtered_tokens = F.filter(
        "tokens",
        lambda _, position: get("_listed", position).isNotNull() == keep_listed,
    )
    return flagged_docs.withColumn("tokens", filtered_tokens).drop("_listed")


def remove_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Drop the tokens that match a ``term`` in ``words``."""
    return _filter_tokens(docs, words, keep_listed=False)


def keep_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Keep only the tokens that match a ``term`` in ``words``."""
    return _filter_tokens(docs, words, keep_listed=True)


def analyse_dump(
    lines: DataFrame, stop_words: DataFrame, greedy: bool = False, spaced: bool = False
) -> DataFrame:
    """Parse dump lines into ``doc_id`` and stemmed ``tokens``, without a shuffle.

    Stop words are matched after stemming, so ``this`` is kept as ``thi`` unless the list also contains that stem.
    If ``greedy``, the text extends to the line's last quote. Entities are removed, or become spaces if ``spaced``.
    """
    documents = extract_documents(
        lines, greedy, entity_replacement=" " if spaced else ""
    )
    return remove_words(tokenize(documents, stemmed_tokens), stop_words)
