"""Tests for term counts, dictionaries, TF-IDF weights, lookup joins and row indexing on hand-checkable inputs."""

from math import log

import pytest
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    desc,
    explode,
    lit,
    repeat,
    struct,
    when,
)

from termspace.operators import counting, dictionary
from termspace.operators.sketches import estimate_frequent_terms
from termspace.operators.weights import TfIdf, build_idf_table
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import index_rows
from tests.support import documents, collect_sorted_rows, settings, create_df


@pytest.fixture
def docs(spark):
    return documents(spark, [list("aaba"), list("ac"), list("bba"), list("addd"), []])


def test_term_statistics_and_corpus_size(docs):
    assert collect_sorted_rows(counting.term_statistics(docs)) == [
        ("a", 6, 4),
        ("b", 3, 2),
        ("c", 1, 1),
        ("d", 3, 1),
    ]
    assert collect_sorted_rows(counting.corpus_size(docs)) == [(5, 1, 13, 4, 8)]


def test_term_ranking_handles_tied_counts(docs):
    counts = counting.term_counts(docs)
    assert collect_sorted_rows(counting.top_terms(counts, 2)) == [
        (1, "a", 6),
        (2, "b", 3),
    ]
    assert collect_sorted_rows(
        counting.most_frequent_terms(counts.filter("term != 'a'"))
    ) == [("b", 3), ("d", 3)]


def test_word_list_reports_cumulative_token_coverage(docs):
    word_list = dictionary.build_word_list(counting.term_counts(docs), size=2)
    assert collect_sorted_rows(word_list) == [(0, "a", 6, 6 / 13), (1, "b", 3, 9 / 13)]


def test_idf_counts_empty_documents(docs):
    row_a, row_b, *_ = collect_sorted_rows(build_idf_table(docs))
    assert row_a == pytest.approx(("a", 4, log(5 / 4), 0.0))
    assert row_b == pytest.approx(("b", 2, log(5 / 2), log(5 / 3)))


def test_term_in_all_documents_is_kept_with_zero_weight(spark):
    docs = documents(spark, [list("ab"), list("aa")])
    cells = TfIdf.fit(docs).cells().select("doc_id", "term", "tfidf")
    assert collect_sorted_rows(cells) == [(1, "a", 0), (1, "b", log(2)), (2, "a", 0)]
    assert collect_sorted_rows(build_idf_table(docs))[0][-1] == pytest.approx(
        log(2 / 3)
    )


def test_count_matrix_does_not_merge_duplicate_doc_ids(docs, any_room):
    matrix_df = dictionary.count_matrix(
        docs.withColumn("doc_id", lit(7)), dictionary.build_dictionary(docs)
    )
    assert [row[1:] for row in collect_sorted_rows(matrix_df)][:3] == [
        ([], []),
        ([0, 1], [1, 2]),
        ([0, 1], [3, 1]),
    ]


def test_extend_dictionary_is_idempotent(spark, docs):
    extended = dictionary.extend_dictionary(
        create_df(spark, [(4, "c"), (0, "z")], "term_id bigint, term string"), docs
    )
    assert collect_sorted_rows(extended) == [
        (0, "z", False),
        (4, "c", False),
        (5, "a", True),
        (6, "b", True),
        (7, "d", True),
    ]
    assert collect_sorted_rows(dictionary.extend_dictionary(extended, docs)) == [
        (*row[:2], False) for row in collect_sorted_rows(extended)
    ]


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    row_id = col("id")
    term = (
        when(row_id % 900 == 0, "often")
        .when(row_id % 2100 == 1, "seldom")
        .otherwise(row_id.cast("string"))
    )
    docs = spark.range(900_000).select(array(term).alias("tokens"))
    ((frequent_term, estimate, total),) = collect_sorted_rows(
        estimate_frequent_terms(docs)
    )
    assert (frequent_term, total) == ("often", 900_000) and abs(estimate - 1000) <= 225


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_row_index_is_contiguous_across_partitions(spark, partitions):
    df = spark.range(500).select((col("id") * 7919 % 500).alias("value")).repartition(3)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        indexed_df, n_rows = index_rows(df, [desc("value")], start=10)
    assert n_rows == 500 and collect_sorted_rows(indexed_df) == [
        (value, 509 - value) for value in range(500)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, any_room, how):
    join_key = (
        when(col("id") % 3 == 0, 4)
        .when(col("id") % 5 == 0, 999)
        .when(col("id") % 7 > 0, col("id"))
    )
    facts_df = spark.range(600).withColumn("key", join_key)
    lookup_df = spark.range(0, 400, 2).select(
        col("id").alias("key"), explode(array(lit("x"), lit("y")))
    )
    assert collect_sorted_rows(
        Lookup(lookup_df, "key").join(facts_df, how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_lookup_joins_hot_key_rows_above_broadcast_limit(spark, cramped):
    facts_df = spark.range(300).select(
        when(col("id") < 100, 0).otherwise(col("id")).alias("id")
    )
    lookup_df = spark.range(300).withColumn(
        "text", repeat(lit("x"), when(col("id") == 0, 3000).otherwise(1))
    )
    assert collect_sorted_rows(
        Lookup(lookup_df, "id").join(facts_df)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "id"))


def test_lookup_broadcast_limit_uses_byte_size_not_row_count(spark, cramped):
    def make_single_row_lookup(value):
        return Lookup(spark.range(1).withColumn("value", value), "id")

    long_text = repeat(lit("x"), 5000)
    assert make_single_row_lookup(lit("x")).is_small
    assert not make_single_row_lookup(array_repeat(lit(0.0), 500)).is_small
    assert not make_single_row_lookup(array(struct(long_text.alias("text")))).is_small
    with pytest.raises(ValueError, match="broadcast limit"):
        assert make_single_row_lookup(long_text).broadcast
