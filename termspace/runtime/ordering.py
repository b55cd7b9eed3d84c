"""Row indexing and ranking without moving all rows to a single partition."""

import json
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from termspace.runtime.workspace import materialize_and_measure

# ``monotonically_increasing_id`` stores the row position in this many low bits, and the partition id above them.
POSITION_BITS = 33


class IndexedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


def index_rows(
    frame: DataFrame,
    order_by: list[Column | str],
    index_col: str = "row_index",
    start: int = 0,
) -> IndexedRows:
    """Assign consecutive row indices from ``start`` in the given sort order.

    Rows are range-partitioned and numbered from zero within each partition, then offset by the total size of the
    preceding partitions. Only one count per partition is collected to the driver.
    """
    partition_id = shiftright(index_col, POSITION_BITS).cast("int")
    sorted_rows = frame.orderBy(*order_by).withColumn(
        index_col, monotonically_increasing_id()
    )
    materialized, metrics = materialize_and_measure(
        sorted_rows, last_partition=F.max(partition_id)
    )
    partition_sizes = (
        dict(materialized.groupBy(partition_id).count().collect())
        if metrics["last_partition"]
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=start,
        )
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id)
    position = col(index_col).bitwiseAND((1 << POSITION_BITS) - 1)
    return IndexedRows(
        materialized.withColumn(index_col, offset + position), metrics["n_rows"]
    )


def top_k_rows(frame: DataFrame, order_by: list[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their 1-based rank in ``place``.

    Each task keeps ``k`` rows, and the unpartitioned window processes only the final ``k``.
    """
    return (
        frame.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def top_k_rows_per_group(
    frame: DataFrame, keys: list[str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn("place", rank).filter(col("place") <= k)


def latest_rows(frame: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version`` column values."""
    return top_k_rows_per_group(frame, keys, [desc(name) for name in version], 1).drop(
        "place"
    )
