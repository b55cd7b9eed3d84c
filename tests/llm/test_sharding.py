import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from termspace.llm import queries
from termspace.llm.sharding import (
    sample_without_replacement,
    sample_transfer_matrix_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_rows


def assert_exact_shards(assignments, n_rows, n_shards):
    assert sorted(assignments) == sorted(
        (i % n_shards, i // n_shards) for i in range(n_rows)
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population_counts = np.array([5, 0, 3, 2])
    observed = Counter(
        tuple(sample_without_replacement(rng, population_counts, 4).tolist())
        for _ in range(6000)
    )
    for sample, count in observed.items():
        assert count / 6000 == pytest.approx(
            math.prod(map(math.comb, population_counts, sample)) / math.comb(10, 4),
            abs=0.02,
        )
    assert (
        sample_without_replacement(rng, np.array([10**12, 10**13]), 10**11).sum()
        == 10**11
    )


def test_separately_sampled_transfer_matrix_rows_have_exact_marginals():
    source_counts = np.array([40, 0, 7, 300, 13])
    target_counts = np.array([120, 0, 120, 119, 1])
    matrices = np.array(
        [
            [
                sample_transfer_matrix_row(
                    source_counts, target_counts, source_idx, seed
                )
                for source_idx in range(5)
            ]
            for seed in range(150)
        ]
    )
    assert (matrices.sum(axis=2) == source_counts).all() and (
        matrices.sum(axis=1) == target_counts
    ).all()
    np.testing.assert_allclose(
        matrices.mean(axis=0), np.outer(source_counts, target_counts) / 360, atol=0.9
    )


@pytest.mark.parametrize("n_copies, n_shards", [(0, 4), (1, 16), (1, 1), (30, 7)])
def test_each_row_is_assigned_a_unique_shard_slot(spark, cramped, n_copies, n_shards):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * n_copies).drop("doc_id")
    )
    sharded = shuffle_into_shards(docs, n_shards)
    assert_exact_shards(
        collect_sorted_rows(sharded.select("shard", "slot")),
        len(EDGE_CASE_TEXTS) * n_copies,
        n_shards,
    )
    assert collect_sorted_rows(sharded.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )


def test_shuffle_is_uniform_and_reproducible(spark):
    df = spark.range(8000, numPartitions=5)
    baseline, same_seed, other_seed = (
        np.array(collect_sorted_rows(shuffle_into_shards(df, 4, seed)))
        for seed in (1, 1, 2)
    )
    assert np.array_equal(baseline, same_seed) and not np.array_equal(
        baseline, other_seed
    )
    position = baseline[:, 1] * 2000 + baseline[:, 2]
    counts = np.histogram2d(baseline[:, 0], position, 10)[0]
    assert 45 < ((counts - 80) ** 2 / 80).sum() < 125
    assert abs((np.diff(baseline[np.argsort(position), 0]) > 0).mean() - 0.5) < 0.02


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(100), 2), str(tmp_path / "out"))
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in (tmp_path / "out/shard=1").glob("*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file) and sorted(
        sum(slots_per_file, [])
    ) == list(range(50))


def test_shard_assignment_query_reports_size_checksum_and_slot(spark, tmp_path):
    rows = collect_sorted_rows(
        queries.shard_assignment(
            spark,
            write_tables(tmp_path, documents=make_document_rows(EDGE_CASE_TEXTS * 3)),
        )
    )
    payloads = [(text or "").encode() for text in EDGE_CASE_TEXTS * 3]
    expected = [
        (doc_id, len(payload) + 1, zlib.crc32(payload), "rows")
        for doc_id, payload in enumerate(payloads)
    ]
    assert [row[:4] for row in rows] == expected
    assert_exact_shards([row[4:6] for row in rows], len(payloads), 16)
