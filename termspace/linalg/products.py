"""Products involving a distributed dense matrix. Rows are always joined by id, never by position."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, posexplode, when

from termspace.functions.arrays import is_finite
from termspace.linalg.kernels import sum_rows_by_key
from termspace.runtime.batches import (
    map_batches,
    map_groups,
    pack_rows,
    run_bounds,
    to_matrix,
    to_vectors,
)
from termspace.runtime.limits import DOUBLE_BYTES
from termspace.runtime.lookup import Lookup
from termspace.runtime.skew import BlockedFacts

# Once a task buffers more than this many values, it merges its partial sums and flushes them if they are still large.
_HELD_VALUES = 1 << 23


def zero_non_finite(cells: DataFrame) -> DataFrame:
    """Replace each null or non-finite ``value`` with zero, so that the cell's row and column are preserved."""
    value = col("value").cast("double")
    return cells.select(
        "row_id", "col_id", when(is_finite(value), value).otherwise(0.0).alias("value")
    )


def vec_or_zeros(width: int) -> Column:
    """Return ``vec``, or a zero vector where an outer join left it null."""
    return coalesce("vec", array_repeat(lit(0.0), width))


def multiply(rows: DataFrame, small: np.ndarray) -> DataFrame:
    """Right-multiply each ``vec`` by a small local matrix, without a shuffle."""

    def multiply_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [to_vectors(to_matrix(batch["vec"], len(small)) @ small)]

    return map_batches(rows, multiply_batch, "vec array<double>")


def partial_sums(terms: DataFrame, key: str, width: int) -> DataFrame:
    """Pre-aggregate ``value * vec`` by integer ``key`` within each partition, returning a packed ``vec``."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []

        def merge_buffer() -> tuple[np.ndarray, np.ndarray]:
            return (
                sum_rows_by_key(*map(np.concatenate, zip(*buffer)))
                if len(buffer) > 1
                else buffer[0]
            )

        def to_batch(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({key: keys, "vec": pack_rows(sums)})

        for batch in batches:
            vectors = to_matrix(batch["vec"], width)
            buffer.append(
                sum_rows_by_key(
                    batch[key].to_numpy(), vectors, weights=batch["value"].to_numpy()
                )
            )
            if sum(sums.size for _, sums in buffer) > _HELD_VALUES:
                buffer = [merge_buffer()]
                if buffer[0][1].size > _HELD_VALUES // 2:
                    yield to_batch(*buffer.pop())
        if buffer:
            yield to_batch(*merge_buffer())

    typed_df = terms.select(col(key).cast("bigint"), col("value").cast("double"), "vec")
    return typed_df.mapInArrow(aggregate_partition, f"{key} bigint, vec binary")


def sum_vectors(
    terms: DataFrame,
    key: str,
    width: int,
    packed: bool = False,
    are_partial: bool = False,
    listed: str | None = None,
) -> DataFrame:
    """Sum ``value * vec`` by integer ``key``, returning an array, or bytes if ``packed`` is set.

    Tasks pre-aggregate before the shuffle, so a hot key shuffles no more data than any other. If ``are_partial`` is
    set, the terms are already partial sums: they have no ``value``, and their width may vary by key. Their column
    named by ``listed`` is collected into an array.
    """

    def merge_partials(
        batch: pa.RecordBatch, _: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        widths = pc.binary_length(batch["vec"]).to_numpy() // DOUBLE_BYTES
        for start, end in pairwise(run_bounds(widths)):
            chunk = batch[start:end]
            keys = batch[key].to_numpy()[start:end]
            unique_keys, sums = sum_rows_by_key(
                keys, to_matrix(chunk["vec"], int(widths[start]))
            )
            lists = (
                {listed: pa.ListArray.from_arrays(run_bounds(keys), chunk[listed])}
                if listed
                else {}
            )
            yield pa.record_batch(
                {
                    key: unique_keys,
                    "vec": pack_rows(sums) if packed else to_vectors(sums),
                    **lists,
                }
            )

    partials_df = terms if are_partial else partial_sums(terms, key, width)
    schema = f"{key} bigint, vec {'binary' if packed else 'array<double>'}"
    if listed:
        schema += (
            f", {listed} array<{partials_df.schema[listed].dataType.simpleString()}>"
        )
    return map_groups(partials_df, [key], [], merge_partials, schema)


def transpose_multiply(cells: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Compute ``A.T @ Y`` from sparse cells and dense rows, as ``col_id, vec``. Unmatched rows contribute nothing."""
    joined_df = BlockedFacts(zero_non_finite(cells), "row_id", "col_id").join(
        rows.select("row_id", "vec"), "left"
    )
    return sum_vectors(
        joined_df.withColumn("vec", vec_or_zeros(width)), "col_id", width
    )


def join_dense_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two dense matrices on ``row_id``, returning ``row_id``, ``left_vec`` and ``right_vec``."""
    right_rows = right.select("row_id", col("vec").alias("right_vec")).hint("merge")
    return left.select("row_id", col("vec").alias("left_vec")).join(
        right_rows, "row_id"
    )


def outer_products(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the non-zero terms that ``transpose_multiply`` sums, as ``row_id, col_id, j, value``."""
    weights_df = (
        zero_non_finite(cells)
        .groupBy("row_id", "col_id")
        .agg(F.sum("value").alias("weight"))
    )
    joined_df = Lookup(rows.select("row_id", "vec"), "row_id").join(weights_df)
    entries_df = joined_df.select("*", posexplode("vec").alias("j", "entry"))
    terms = entries_df.select(
        "row_id", "col_id", "j", (col("weight") * col("entry")).alias("value")
    )
    return terms.filter(col("value") != 0)
