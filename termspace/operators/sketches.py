"""Sketch-based approximate statistics for corpus exploration. Only sketches are shuffled, never raw terms."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from termspace.operators.counting import explode_tokens

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Number of intermediate groups that per-task frequent-item sketches are merged into before the final merge.
_MERGE_GROUPS = 64


def estimate_vocabulary_size(docs: DataFrame, group_col: str) -> DataFrame:
    """Return exact ``n_words`` and approximate ``n_distinct`` per group, plus a total row flagged by ``is_total``."""
    sketch = hll_sketch_agg("term", _HLL_PRECISION)
    words = docs.select(group_col, explode_outer("tokens").alias("term"))
    group_stats = words.groupBy(group_col).agg(
        count("term").alias("n_words"), sketch.alias("sketch")
    )
    n_words = coalesce(F.sum("n_words"), lit(0))
    total = group_stats.agg(
        lit("").alias(group_col),
        n_words.alias("n_words"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = group_stats.withColumn("is_total", lit(False)).unionByName(
        total.withColumn("is_total", lit(True))
    )
    return combined.select(
        "is_total",
        group_col,
        "n_words",
        hll_sketch_estimate("sketch").alias("n_distinct"),
    )


def estimate_frequent_terms(docs: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every term that accounts for at least ``share`` of ``n_tokens``, and none below ``share / 2``.

    A sketch that tracks ``m`` items has an error of at most ``3.5 / m`` of the total token count. It is sized to keep
    this error below ``share / 4``, and terms are reported when their estimated share is at least ``0.75 * share``.
    """
    max_tracked = math.ceil(16 / share)
    max_reported = math.ceil(2 / share)
    partial_sketches = (
        explode_tokens(docs)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
            count("*").alias("n_tokens"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_reported})"
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        top_k.alias("leaders"), F.sum("n_tokens").alias("n_tokens")
    )
    estimates = merged.select(inline("leaders").alias("term", "n_estimate"), "n_tokens")
    return estimates.filter(col("n_estimate") >= 0.75 * share * col("n_tokens"))
