"""Partition a matrix into row blocks, each small enough for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    least,
    lit,
    sort_array,
    struct,
)

from termspace.functions.scores import deterministic_uniform
from termspace.runtime.ordering import index_rows

BLOCK_ROWS = 500
ROWS_PER_COLUMN = 1.5


def _int_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def block_rows(rows: DataFrame, size: int = BLOCK_ROWS) -> DataFrame:
    """Split rows by ``row_id`` order into blocks of ``size``, adding ``row_index``, ``block_id`` and ``block_rows``."""
    indexed_df, n_rows = index_rows(rows, ["row_id"])
    blocked_df = indexed_df.withColumn("block_id", _int_divide(col("row_index"), size))
    return blocked_df.withColumn(
        "block_rows", least(lit(size), n_rows - col("block_id") * size).cast("int")
    )


def assign_random_blocks(rows: DataFrame, width: int, seed: int = 0) -> DataFrame:
    """Add a random ``block_id``, plus ``block_rows`` and ``n_blocks``, for blocks of about ``1.5 * width`` rows.

    Rows are ordered by a hash of their id and assigned round-robin, so no block is empty or oversized, and the
    same seed produces the same blocks regardless of input partitioning.
    """
    shuffled_df, n_rows = index_rows(
        rows, [deterministic_uniform(col("row_id"), seed), "row_id"]
    )
    n_blocks = max(1, int(n_rows / (ROWS_PER_COLUMN * width)))
    block_id = col("row_index") % n_blocks
    block_columns = {
        "block_id": block_id,
        "block_rows": _int_divide(n_rows - block_id + n_blocks - 1, n_blocks),
        "n_blocks": lit(n_blocks).cast("bigint"),
    }
    return shuffled_df.withColumns(block_columns).drop("row_index")


def stack_blocks(blocked_df: DataFrame) -> DataFrame:
    """Aggregate to one row per ``block_id``, with ascending ``row_ids`` and their vectors stacked as ``matrix``."""
    agg_df = blocked_df.groupBy("block_id").agg(
        sort_array(collect_list(struct("row_id", "vec"))).alias("rows")
    )
    return agg_df.select(
        "block_id", col("rows.row_id").alias("row_ids"), col("rows.vec").alias("matrix")
    )
