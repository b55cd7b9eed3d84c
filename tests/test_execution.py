"""Tests for scalability and fault tolerance: shuffles, broadcasts and task retries."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, udf, when

from termspace.linalg import products, sparse
from termspace.linalg.layouts import to_sparse
from termspace.linalg.qr import r_factor
from termspace.linalg.sparse import SparseMatrix
from termspace.operators.analysis import analyse_dump
from termspace.operators.cooccurrence import compute_column_products
from termspace.operators.counting import term_counts, term_frequency
from termspace.operators.dictionary import count_matrix
from termspace.operators.profiles import compute_term_statistics_by_setting
from termspace.plans.matrix_jobs import build_tfidf_matrix
from termspace.runtime import skew
from termspace.runtime.batches import map_batches
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import index_rows, latest_rows
from termspace.runtime.workspace import (
    materialize,
    materialize_for_aggregation,
    new_scratch_path,
    get_shared_folder,
)
from termspace.sources.tables import TableReader
from tests.support import (
    assert_close,
    make_dense_rows_df,
    fail_first_attempt,
    pivot,
    with_positive_diagonal,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def tables(spark, data_dir):
    return TableReader(spark, str(data_dir / "sf0.001"))


def test_analysis_reads_one_column_without_shuffle_or_python_udf(tables, plan_of):
    docs_df = analyse_dump(tables.read("dump_lines"), tables.stop_words())
    plan = plan_of(term_frequency(docs_df).select("doc_id", "term", "tf"))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "ReadSchema: struct<line:string>" in plan


def test_term_counts_stems_once_and_aggregates_before_shuffle(tables, plan_of):
    plan = plan_of(
        term_counts(analyse_dump(tables.read("dump_lines"), tables.stop_words()))
    )
    assert (
        plan.count("lower(") == 1
        and plan.count("Exchange") == 1
        and "partial_count" in plan
    )


def test_text_is_stemmed_once_across_greedy_and_non_greedy_parsing(spark, monkeypatch):
    word_counter = spark.sparkContext.accumulator(0)

    @udf("array<string>")
    def tokenize_and_count(text):
        word_counter.add(text.count("word"))
        return re.findall(r"\w+", text)

    monkeypatch.setattr(
        "termspace.operators.profiles.stemmed_tokens", tokenize_and_count
    )
    lines_df = spark.range(1).select(
        lit('<row Id="1" Text="a word the" a="b" />').alias("line")
    )
    term_stats = compute_term_statistics_by_setting(
        lines_df, spark.range(1).select(lit("the").alias("term"))
    ).collect()
    assert sorted((row.greedy, *row[2:]) for row in term_stats if row.spaced) == [
        *((False, term, 1, 1) for term in ("a", "word")),
        *((True, term, n, 1) for term, n in (("a", 2), ("b", 1), ("word", 1))),
    ]
    assert word_counter.value == 1


def test_latest_rows_partially_deduplicates_before_shuffle(tables, plan_of):
    plan = plan_of(latest_rows(tables.read("dump_lines"), ["file_name"], ["line_no"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_join_spreads_hot_key_across_partitions(spark, cramped):
    facts_df = spark.range(9000, numPartitions=8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(1).alias("id")
    )
    joined_df = (
        Lookup(spark.range(9000), "id")
        .join(facts_df)
        .select("id", spark_partition_id().alias("task"))
    )
    assert (
        materialize(joined_df)
        .groupBy("id", "task")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )


def test_large_lookup_join_computes_fact_table_once(spark, cramped):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        Lookup(spark.range(900), "id")
        .join(spark.range(900).mapInArrow(count_rows, "id bigint"))
        .count()
        == 900
    )
    assert row_counter.value == 900


def test_large_lookup_shuffles_only_rare_array_elements(spark, cramped, plan_of):
    rows_df = spark.range(900).selectExpr(
        "id AS row", "array(1, id, -id - 1, NULL, 1) AS ids"
    )
    result_df = Lookup(
        spark.range(900).selectExpr("id", "string(id) AS name"), "id"
    ).each(rows_df, "ids")
    assert "Union" not in plan_of(result_df)
    assert collect_sorted_rows(result_df.drop("ids")) == [
        (row, ["1", str(row), None, None, "1"]) for row in range(900)
    ]


def test_map_batches_coalesces_small_batches_to_min_bytes(spark, cramped):
    rows_df = spark.range(5000, numPartitions=1)
    batch_sizes_df = map_batches(
        rows_df,
        lambda batch: [np.full(len(batch), len(batch))],
        "n bigint",
        min_bytes=8000,
    )
    assert collect_sorted_rows(batch_sizes_df.groupBy("n").count()) == [
        (856, 856),
        (1036, 4144),
    ]


def test_tfidf_rows_are_computed_once(spark, tables, plan_of, tmp_path):
    rows_df = build_tfidf_matrix(
        spark, tables.as_text_files("dump_lines"), str(tmp_path), tables.stop_words()
    )
    assert not re.search("Arrow|Exchange|Join", plan_of(rows_df))


def largest_share(frame):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size
        for _, size in materialize(frame)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def tail_joins(spark, cramped, monkeypatch):
    """Capture the entry-to-vector joins in matrix products, with AQE off so partitions are not coalesced or split."""
    joined_dfs = []

    def sum_vectors_spy(terms, *args, **kwargs):
        joined_dfs.append(materialize(terms))
        return products.sum_vectors(joined_dfs[-1], *args, **kwargs)

    monkeypatch.setattr(sparse, "sum_vectors", sum_vectors_spy)
    monkeypatch.setattr(skew, "BLOCK_FACTS", 50)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield joined_dfs


def test_very_wide_row_is_spread_across_partitions(spark, tail_joins):
    cells_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, -1, id % 100) AS row_id", "id AS col_id", "1.0 AS value"
    )
    matrix = SparseMatrix.from_cells(cells_df, width=2)
    matrix.sweep(matrix.gaussian(2, seed=0))
    assert len(tail_joins) == 2 and max(map(largest_share, tail_joins)) < 0.25


def test_hot_last_column_is_assigned_to_head(spark, tail_joins):
    rows_df = spark.range(900).selectExpr(
        "array(id, 900) AS indices", "array(1.0, 1.0) AS values"
    )
    matrix = SparseMatrix.from_rows(rows_df, 901, width=2)
    matrix.sweep(matrix.gaussian(2, seed=0))
    assert tail_joins[0].count() < 900 and max(map(largest_share, tail_joins)) < 0.25


def test_product_with_tail_columns_uses_one_shuffle_and_no_join(
    spark, cramped, plan_of
):
    rows_df = spark.range(900).selectExpr(
        "array(id, 900) AS indices", "array(1.0, 1.0) AS values"
    )
    matrix = SparseMatrix.from_rows(rows_df, 901, width=2, busiest_first=True)
    plan = plan_of(matrix.times(matrix.gaussian(2, seed=0)))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_summed_factors_reuse_existing_join(spark, cramped):
    matrix = SparseMatrix.from_rows(
        to_sparse(make_dense_rows_df(spark, np.eye(60))),
        60,
        width=10,
        busiest_first=True,
    )
    first = matrix.gaussian(10, seed=0)
    second = matrix.gaussian(10, seed=1)
    total = first.plus(second)
    assert second.beside(total).tail.source is total.tail.source
    assert_close(second.inner(total), second.inner(first) + second.inner(second))


def test_salted_join_spreads_hot_key_and_preserves_rows(spark):
    facts_df = spark.range(9000).select(
        "id", when(col("id") % 3 > 0, col("id")).otherwise(1).alias("key")
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.salted_join(facts_df, lookup_df, ["key"], ["id"], "left")
        assert largest_share(joined_df) < 0.25
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key", "left")
        )


@pytest.mark.parametrize("dense_columns", [0, 7, 100])
def test_column_products_are_correct_for_any_dense_column_count(spark, dense_columns):
    counts = np.random.default_rng(0).poisson(1, (50, 12))
    rows_df = to_sparse(make_dense_rows_df(spark, counts)).withColumn(
        "values", col("values").cast("array<bigint>")
    )
    result = compute_column_products(rows_df, 12, dense_columns).toPandas()
    assert_close(pivot(result, "i", "j", "product"), np.triu(counts.T @ counts))
    assert_close(
        pivot(result, "i", "j", "n_docs"), np.triu(np.sign(counts).T @ np.sign(counts))
    )


def test_materialize_for_aggregation_caps_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    materialized_df, metrics = materialize_for_aggregation(
        spark.range(1000, numPartitions=5 * cores)
    )
    assert metrics == {"n_rows": 1000, "n_tasks": 2 * cores}
    assert materialized_df.select(spark_partition_id()).distinct().count() == 2 * cores


def test_task_retries_do_not_double_count_rows(spark):
    values = np.random.default_rng(0).standard_normal((60, 3))
    rows_df = fail_first_attempt(make_dense_rows_df(spark, values))
    factor = r_factor(rows_df, 3)
    matrix = SparseMatrix.from_rows(to_sparse(rows_df), 3, width=3)
    indexed_df, n_rows = index_rows(rows_df, ["row_id"])
    assert factor.n_rows == matrix.n_rows == n_rows == 60
    assert collect_sorted_rows(indexed_df.drop("vec")) == [
        (index, index) for index in range(60)
    ]
    assert_close(factor.r, with_positive_diagonal(values))
    assert_close(matrix.squared_norm, np.sum(values**2))


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_is_under_shared_folder():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "tokens").startswith(
        "hdfs:///shared/tokens-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
