"""Tests for the operators' shuffles, use of Python workers and determinism under task retries."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from termspace.llm import queries
from termspace.llm.frequent_phrases import find_frequent_phrases
from termspace.llm.jaccard import JaccardJoin
from termspace.llm.mixing import CorpusMix
from termspace.llm.repeats import remove_repeats
from termspace.llm.secret_scan import find_secrets, redact_secrets
from termspace.llm.sentence_pieces import SentencePieceCodec
from termspace.llm.sharding import shuffle_into_shards
from termspace.llm.spelling import group_variants, extract_words
from tests.llm.corpus import documents, prose, perturb_text
from tests.support import fail_first_attempt, collect_sorted_rows


@pytest.fixture
def docs(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.001/documents.parquet"))


@pytest.fixture
def stored_plans(docs, plan_of, monkeypatch):
    """Capture the query plan of every checkpointed DataFrame."""
    plans = []
    original_checkpoint = type(docs).checkpoint

    def record_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", record_and_checkpoint)
    return plans


def mixed(docs):
    return CorpusMix(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, block_size=64, shard_size=4096
    ).documents()


@pytest.mark.parametrize("operator", [mixed, redact_secrets])
def test_mixing_and_redaction_avoid_python_udfs_and_cross_joins(
    docs, stored_plans, plan_of, operator
):
    plans = [plan_of(operator(docs)), *stored_plans]
    assert len(plans) > 2 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_mixing_avoids_single_partition_exchange(docs, stored_plans, plan_of):
    assert "SinglePartition" not in "".join([plan_of(mixed(docs)), *stored_plans])


def test_sharding_has_one_exchange(docs, plan_of):
    assert plan_of(shuffle_into_shards(docs, 3)).count("Exchange") == 1


def encoded(docs):
    return SentencePieceCodec().encode(docs, decoded=True)


def test_encoding_shuffles_chunks_and_texts_once_without_broadcast(
    docs, stored_plans, plan_of
):
    plan = plan_of(encoded(docs))
    assert plan.count("Exchange") == 2 and "Broadcast" not in plan and not stored_plans


def phrases(docs):
    return find_frequent_phrases(docs, min_count=5).counts


def variants(docs):
    return group_variants(extract_words(docs))


@pytest.mark.parametrize(
    "operator",
    [
        JaccardJoin().classes,
        mixed,
        find_secrets,
        encoded,
        remove_repeats,
        phrases,
        variants,
    ],
)
def test_task_retries_do_not_change_results(spark, operator):
    # The tokens are fake credentials.
    texts = [
        f"{perturb_text(prose(i % 9, 200), i % 20)} token=made-up-{i % 7}"
        for i in range(60)
    ]
    docs = documents(spark, texts)
    assert collect_sorted_rows(
        operator(fail_first_attempt(docs))
    ) == collect_sorted_rows(operator(docs))


def test_shard_sizes_are_exact_after_task_retries(spark):
    sharded_df = fail_first_attempt(
        shuffle_into_shards(fail_first_attempt(spark.range(99).repartition(4)), 3)
    )
    sizes_df = sharded_df.groupBy("shard").agg(count_distinct("id"), F.max("slot"))
    assert collect_sorted_rows(sizes_df) == [(shard, 33, 32) for shard in range(3)]
