"""Term dictionaries: tables of ``term_id`` and ``term`` that map each term to its matrix column index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, bool_or, coalesce, col, lit

from termspace.functions.arrays import count_elements
from termspace.operators.counting import distinct_terms, explode_tokens, top_terms
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import IndexedRows, index_rows

# Default number of columns in a fixed-width term matrix.
WORD_LIST_SIZE = 28_990


def build_dictionary(docs: DataFrame) -> DataFrame:
    """Assign a zero-based ``term_id`` to every term in the corpus, in code point order."""
    return index_rows(distinct_terms(docs), ["term"], "term_id").rows.select(
        "term_id", "term"
    )


def build_word_list(counts: DataFrame, size: int = WORD_LIST_SIZE) -> DataFrame:
    """Return the ``size`` most frequent terms with zero-based ids and their cumulative token ``coverage``.

    Scans ``counts`` twice but avoids a global sort: each task emits only its local top terms.
    """
    n_tokens = counts.agg(F.sum("n")).first()[0] or 1
    coverage = (F.sum("n").over(Window.orderBy("place")) / n_tokens).alias("coverage")
    return top_terms(counts, size).select(
        (col("place").cast("bigint") - 1).alias("term_id"), "term", "n", coverage
    )


def get_next_term_id(dictionary: DataFrame) -> int:
    """Return the maximum ``term_id`` plus one, or 0 if the dictionary is empty."""
    return dictionary.agg(coalesce(F.max("term_id") + 1, lit(0))).first()[0]


def assign_new_term_ids(
    dictionary: DataFrame, terms: DataFrame, start_id: int
) -> IndexedRows:
    """Return the ``terms`` missing from the dictionary, with ids assigned from ``start_id`` in code point order."""
    return index_rows(
        terms.join(dictionary, "term", "left_anti"), ["term"], "term_id", start_id
    )


def extend_dictionary(dictionary: DataFrame, docs: DataFrame) -> DataFrame:
    """Append the unseen terms in ``docs`` to the dictionary, flagged ``is_new``. Existing ids are preserved."""
    new_terms = assign_new_term_ids(
        dictionary, distinct_terms(docs), get_next_term_id(dictionary)
    ).rows
    existing_terms = dictionary.select("term_id", "term", lit(False).alias("is_new"))
    return existing_terms.unionByName(new_terms.withColumn("is_new", lit(True)))


def union_vocabularies(**corpora: DataFrame) -> DataFrame:
    """Return every distinct ``term`` in the named corpora, with an ``in_NAME`` membership flag per corpus."""
    terms, *others = (
        explode_tokens(docs).withColumn("corpus", lit(name))
        for name, docs in corpora.items()
    )
    for other in others:
        terms = terms.unionByName(other)
    return terms.groupBy("term").agg(
        *(bool_or(col("corpus") == name).alias(f"in_{name}") for name in corpora)
    )


def encode_tokens(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``term_ids``, preserving order and dropping out-of-vocabulary tokens."""
    with_ids = Lookup(dictionary.select("term", "term_id"), "term").each(docs, "tokens")
    return with_ids.withColumn("term_ids", array_compact("term_id")).drop(
        "tokens", "term_id"
    )


def count_matrix(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``tokens`` with a sparse count vector: ascending term ``indices`` and their counts as ``values``."""
    bags = encode_tokens(docs, dictionary).withColumn(
        "bag", count_elements(col("term_ids"))
    )
    return bags.withColumns({"indices": col("bag.item"), "values": col("bag.n")}).drop(
        "term_ids", "bag"
    )
