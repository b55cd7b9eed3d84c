"""Uniform random shuffle into exact-size shards, using a hypergeometric communication matrix (Gustedt, 2008).

The matrix gives the number of rows each input partition (sender) sends to each output partition (receiver), and is
sampled from the distribution that a uniform permutation induces. Each sender assigns its rows to receivers at random,
a single exchange moves them, and each receiver permutes its rows. A shard is a contiguous range of receivers, so no
task has to hold an entire shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from termspace.llm.buffers import sizes_to_offsets
from termspace.runtime.ordering import POSITION_BITS
from termspace.runtime.skew import get_shuffle_partitions
from termspace.runtime.workspace import ROW_KEY, with_row_key
from termspace.sources.filesystem import replacing


def even_split(total: int, n_parts: int) -> np.ndarray:
    """Return ``n_parts`` sizes that sum to ``total`` and differ by at most one."""
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def sample_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of ``n_draws`` items. Unlike NumPy's, the population can be any size.

    Each item is selected with equal probability, then any surplus is removed or shortfall added in the same way.
    Every step treats all items symmetrically, so every subset of the final size is equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := n_draws - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def sample_transfer_matrix_row(
    row_sums: np.ndarray, column_sums: np.ndarray, sender: int, seed: int
) -> np.ndarray:
    """Return the row for ``sender`` of a random matrix with the given ``row_sums`` and ``column_sums``.

    The senders are bisected repeatedly. Each step splits the receivers' capacity using a sample that depends only on
    the seed and the sender range, so all tasks agree on the matrix without ever materializing it.
    """
    low = 0
    high = len(row_sums)
    capacity = column_sums
    while high - low > 1:
        middle = (low + high) // 2
        lower_capacity = sample_without_replacement(
            np.random.default_rng([seed, low, high]),
            capacity,
            row_sums[low:middle].sum(),
        )
        low, high, capacity = (
            (low, middle, lower_capacity)
            if sender < middle
            else (middle, high, capacity - lower_capacity)
        )
    return capacity


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it. All permutations are equally likely.

    Shard sizes differ by at most one row. Column values are never inspected, so nulls, duplicates and hot keys need
    no special handling. The result is deterministic for a given seed, input partitioning and row order. The input is
    materialized first, so losing an executor cannot change a partition's contents. Other columns are unchanged, and
    empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = df.sparkSession
    keyed_df = with_row_key(df.select(struct("*").alias("row")))
    partition_counts = dict(
        keyed_df.groupBy(shiftright(ROW_KEY, POSITION_BITS)).count().collect()
    )
    sender_sizes = np.array(
        [
            partition_counts.get(sender, 0)
            for sender in range(max(partition_counts, default=0) + 1)
        ]
    )
    receivers_per_shard = -(-get_shuffle_partitions(spark) // n_shards)
    receiver_sizes = np.array(
        [
            even_split(size, receivers_per_shard)
            for size in even_split(sender_sizes.sum(), n_shards)
        ]
    )
    first_slots = np.concatenate(
        [sizes_to_offsets(sizes)[:-1] for sizes in receiver_sizes]
    )
    marginals_bc = spark.sparkContext.broadcast(
        (sender_sizes, receiver_sizes.ravel(), first_slots)
    )

    def assign_receivers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_sums, column_sums, slot_offsets = marginals_bc.value
        current_sender, assignments = None, None
        for keys in batches:
            senders, positions = np.divmod(keys.to_numpy(), 1 << POSITION_BITS)
            receivers = np.empty(len(keys), np.int32)
            for sender in np.unique(senders).tolist():
                if sender != current_sender:
                    quotas = sample_transfer_matrix_row(
                        row_sums, column_sums, sender, seed
                    )
                    current_sender = sender
                    assignments = np.arange(len(quotas), dtype=np.int32).repeat(quotas)
                    np.random.default_rng([seed, sender, sender + 1]).shuffle(
                        assignments
                    )
                receivers[senders == sender] = assignments[positions[senders == sender]]
            yield pa.StructArray.from_arrays(
                [receivers, slot_offsets[receivers]], ["receiver", "first_slot"]
            )

    destination = arrow_udf(assign_receivers, "receiver int, first_slot bigint")(
        ROW_KEY
    )
    assigned_df = keyed_df.withColumn("to", destination).select("row", ROW_KEY, "to.*")
    shuffled_df = assigned_df.repartitionById(receiver_sizes.size, "receiver")
    random_order_window = Window.partitionBy("receiver").orderBy(
        xxhash64(lit(seed), ROW_KEY), ROW_KEY
    )
    indexed_df = shuffled_df.withColumn(
        "slot", col("first_slot") + row_number().over(random_order_window) - 1
    )
    shard = floor(col("receiver") / receivers_per_shard).cast("int")
    output_row = col("row").withField("shard", shard).withField("slot", col("slot"))
    return indexed_df.select(output_row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet partitioned by ``shard``, with each file sorted by ``slot``."""
    with replacing(df.sparkSession, path) as output_dir:
        df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            output_dir
        )
