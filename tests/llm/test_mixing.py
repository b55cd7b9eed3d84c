import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    getbit,
    lit,
    struct,
    timestamp_micros,
    unhex,
    when,
)

from termspace.llm import queries
from termspace.llm.mixing import (
    CorpusMix,
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
    compute_source_targets,
    split_quotas,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings, create_df


def reference_capped_targets(sizes, weights, share, max_repeats):
    """Compute source targets by iteratively capping them and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        remaining = share * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining * weights[source] / (uncapped_weight or 1)
            for source in sizes
        } | capped
        if not (
            over_cap := [
                source
                for source in sizes
                if targets[source] > max_repeats * sizes[source]
            ]
        ):
            return targets
        capped |= {source: max_repeats * sizes[source] for source in over_cap}


def big(number):
    return lit(number).cast("bigint")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    population = [5, 0, 3, 2]
    sample_col = sample_multivariate_hypergeometric(
        array(*map(big, population)), big(4), col("id")
    )
    for sample, count in spark.range(20_000).groupBy(sample_col).count().collect():
        assert sum(sample) == 4
        assert count / 20_000 == pytest.approx(
            math.prod(map(math.comb, population, sample)) / math.comb(10, 4), abs=0.012
        )


@pytest.mark.parametrize(
    "good, bad, n_draws",
    [(10**5, 2 * 10**5, 10**5), (3, 10**10, 5 * 10**9), (10**10, 9, 5 * 10**9)],
)
def test_large_population_samples_have_expected_mean_and_stddev(
    spark, good, bad, n_draws
):
    samples = np.ravel(
        spark.range(400)
        .select(sample_hypergeometric(big(good), big(bad), big(n_draws), col("id")))
        .collect()
    )
    total = good + bad
    expected_std = math.sqrt(
        n_draws * good * bad * (total - n_draws) / total**2 / (total - 1)
    )
    assert abs(samples.mean() - n_draws * good / total) < 0.2 * expected_std
    assert samples.std() == pytest.approx(expected_std, rel=0.15)


@pytest.mark.parametrize("band_size", [2, 1024])
@pytest.mark.parametrize("n_shards", [1, 5, 300])
def test_split_quotas_assigns_each_block_once_and_balances_shards(
    spark, n_shards, band_size
):
    quotas = [700, 0, 1, 312]
    quotas_df = create_df(spark, list(enumerate(quotas)), "source_no int, quota bigint")
    ranges = split_quotas(
        quotas_df, sum(quotas), n_shards, seed=0, band_size=band_size
    ).collect()
    blocks = [
        (shard, source, start + n)
        for shard, source, start, count in ranges
        for n in range(count)
    ]
    assert sorted(block[1:] for block in blocks) == [
        (s, n) for s, quota in enumerate(quotas) for n in range(quota)
    ]
    assert Counter(block[0] for block in blocks) == Counter(
        n % n_shards for n in range(sum(quotas))
    )


def test_nested_bands_match_global_shuffle_distribution(spark):
    quotas = [600 + 40 * i for i in range(36)]
    n_shards = 32
    quotas_df = create_df(spark, list(enumerate(quotas)), "source_no int, quota bigint")
    ranges = split_quotas(
        quotas_df, sum(quotas), n_shards, seed=0, band_size=4
    ).toPandas()
    for group_size in 1, 4:
        counts = ranges.pivot_table(
            "count", ranges.source_no // group_size, "shard", "sum", fill_value=0
        ).to_numpy()
        expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / sum(quotas)
        dof = (len(counts) - 1) * (n_shards - 1)
        assert ((counts - expected) ** 2 / expected).sum() == pytest.approx(
            dof, abs=3 * math.sqrt(2 * dof)
        )


@pytest.mark.parametrize("n_colours", [0, 1, 2, 3, 8, 9])
def test_sampling_entire_population_returns_all_category_counts(spark, n_colours):
    population = list(range(n_colours))
    sample_col = sample_multivariate_hypergeometric(
        lit(population).cast("array<bigint>"), big(sum(population)), col("id")
    )
    assert spark.range(1).select(sample_col).first()[0] == population


def test_split_quotas_handles_skewed_source_sizes(spark):
    quota = when(col("id") == 0, big(5001)).otherwise(1).alias("quota")
    ranges = split_quotas(
        spark.range(10_000).select(col("id").alias("source_no"), quota), 15_000, 50, 0
    ).toPandas()
    assert ranges.groupby("shard")["count"].sum().tolist() == [300] * 50
    assert ranges.groupby("source_no")["count"].sum().tolist() == [5001] + [1] * 9999
    assert ranges[ranges.source_no == 0]["count"].between(60, 140).all()


@pytest.mark.parametrize("share", [0.1, 1.5, 3])
def test_source_targets_match_iterative_redistribution(spark, share):
    sizes = {"B": 9000, "a": 10, "b": 0, "c": 2500, "～": 700, "😀": 4000, None: 300}
    sizes_df = create_df(
        spark, list(sizes.items())[::-1], "source string, source_size bigint"
    )
    for weight_spec, weights in [
        ((3, 1, 2), [3, 1, 2, 3, 1, 2, 3]),
        ({"B": 1, None: 2.5}, [1, 0, 0, 0, 0, 0, 2.5]),
    ]:
        actual = {
            row.source: row.target
            for row in compute_source_targets(sizes_df, weight_spec, share, 2).collect()
        }
        assert actual == pytest.approx(
            reference_capped_targets(sizes, dict(zip(sizes, weights)), share, 2)
        )


def test_mix_meets_targets_without_splitting_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 1 + seed % 60) for seed in range(400)),
        prose(0, 900),
    ]
    rows = make_document_rows(texts, ["hot", "a", "hot", "b", None, "hot", "c"])
    rows += [rows[22]] * 3 + [
        (None, "no id", None, "a", None),
        (999, "", "en", "wordless", 0),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, queries.SCHEMAS["documents"])
    )
    mix = CorpusMix(docs, (3, 1, 2), 1.5, block_size=64, shard_size=2000)

    usage = mix.usage().collect()
    source_by_id = {row[0]: row[3] for row in rows}
    expected_sizes = Counter(
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, *_ in rows
    )
    assert Counter((row.doc_id, row.size) for row in usage) == expected_sizes
    for source in set(source_by_id.values()):
        source_rows = [row for row in usage if source_by_id[row.doc_id] == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)

    mixed_rows = mix.documents().collect()
    assert Counter((row.doc_id, row.shard) for row in mixed_rows) == Counter(
        (r.doc_id, s) for r in usage for s in r.shards
    )
    assert all(row[:5] in rows and row["size"] == "size" for row in mixed_rows)
    for shard in range(mix.n_shards):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert len({row.source for row in shard_rows}) >= 3

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix = CorpusMix(
            docs.repartition(5), (3, 1, 2), 1.5, block_size=64, shard_size=2000
        )
        assert Counter(repartitioned_mix.documents().collect()) == Counter(mixed_rows)


def test_mix_counts_every_copy_of_heavily_duplicated_row(spark):
    doc_id = when(col("id") < 10_000, 0).otherwise(col("id")).alias("doc_id")
    mix = CorpusMix(
        spark.range(12_000).select(doc_id, lit("only").alias("source")),
        [1],
        share=2,
        size=lit(3),
    )
    assert collect_sorted_rows(mix.usage().groupBy("taken").count()) == [(6, 12_000)]
    assert collect_sorted_rows(mix.documents().groupBy(col("doc_id") == 0).count()) == [
        (False, 4000),
        (True, 20_000),
    ]


def test_mix_preserves_nearly_identical_rows(spark, any_room):
    def get_bit(position):
        return getbit("id", lit(position))

    docs = spark.range(32).select(
        lit(1).alias("doc_id"),
        lit("only").alias("source"),
        timestamp_micros(100 + 100 * get_bit(0).cast("int")).alias("at"),
        create_map(
            lit("at"), array(timestamp_micros(get_bit(1)).cast("timestamp_ntz"))
        ).alias("nested"),
        unhex(F.hex(254 + get_bit(2))).cast("string").alias("not_utf8"),
        when(get_bit(3) == 1, struct(lit(None).cast("int").alias("a.b"))).alias(
            "hollow"
        ),
        ((get_bit(4) - 0.5) * 0.0).alias("signed_zero"),
    )

    def collect_as_hex(df):
        return collect_sorted_rows(
            df.select([F.hex(col(name).cast("string")) for name in docs.columns])
        )

    assert len(set(collect_as_hex(docs))) == 32
    assert collect_as_hex(
        CorpusMix(docs, [1], size=lit(1)).documents()
    ) == collect_as_hex(docs)


def test_source_targets_scale_to_many_sources(spark):
    sizes = {f"s{i}": 1 + i % 50 for i in range(100_000)}
    weights = {source: 1 + len(source) % 3 for source in sizes}
    sizes_df = create_df(
        spark, list(sizes.items()), "source string, source_size bigint"
    )
    actual = compute_source_targets(sizes_df, weights, 1.5, 2).toPandas()
    assert actual.target.sum() == pytest.approx(1.5 * sum(sizes.values()))
    target_per_weight = (actual.target / actual.source.map(weights)).max()
    np.testing.assert_allclose(
        actual.target,
        np.minimum(
            2 * actual.source_size, target_per_weight * actual.source.map(weights)
        ),
    )


def test_source_mix_report_meets_targets_on_sample_data(spark, folders):
    docs = queries.read_table(spark, folders["sample"], "documents")
    report_df = queries.source_mix(spark, folders["sample"]).join(docs, "doc_id")
    source_stats = collect_sorted_rows(
        report_df.groupBy("source").agg(
            F.sum("size"), F.max("target"), F.sum("taken"), F.max("size")
        )
    )
    weights = {row[0]: (3, 1, 2)[i % 3] for i, row in enumerate(source_stats)}
    expected_targets = reference_capped_targets(
        {row[0]: row[1] for row in source_stats}, weights, 1.5, 2
    )
    for source, _, target, sampled_size, max_doc_size in source_stats:
        assert target == pytest.approx(expected_targets[source])
        assert abs(sampled_size - target) <= max_doc_size / 2
