"""Per-row array expressions that avoid an explode and the shuffle needed to regroup the elements."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat_ws,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would run once per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def drop_null_elements(items: Column) -> Column:
    """Remove null elements, treating a null array as empty."""
    return coalesce(array_compact(items), array())


def count_elements(items: Column) -> Column:
    """Count each distinct element of a null-free array, returning ``(item, n)`` structs in ascending item order."""

    def find_run_ends(sorted_items: Column) -> Column:
        indices = transform(
            sorted_items,
            lambda x, i: when(x == get(sorted_items, i + 1), -1).otherwise(i),
        )
        return array_remove(indices, -1)

    def encode_runs(sorted_items: Column, run_ends: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
            return struct(
                get(sorted_items, end).alias("item"), length.cast("bigint").alias("n")
            )

        return transform(run_ends, encode_run)

    return let(
        sort_array(items),
        lambda arr: let(
            find_run_ends(arr), lambda run_ends: encode_runs(arr, run_ends)
        ),
    )


def join_with_commas(items: Column) -> Column:
    """Format an array of numbers or strings as ``a,b,c``."""
    return array_join(items.cast("array<string>"), ",")


def format_sparse_vector(indices: Column, values: Column) -> Column:
    """Format a sparse vector as ``index:value,index:value``."""
    return join_with_commas(
        zip_with(indices, values, lambda index, value: concat_ws(":", index, value))
    )


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Null input returns null."""
    return F.abs(value) < math.inf


def is_finite_vector(vector: Column, width: int) -> Column:
    """Check that a vector has exactly ``width`` finite values. A null element makes ``array_contains`` return null."""
    return (
        (size(vector) == width)
        & ~array_contains(vector, -math.inf)
        & (array_max(vector) < math.inf)
    )


def squared_l2_norm(vector: Column) -> Column:
    """Return the sum of squares of a vector's elements."""
    return aggregate(
        vector, lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm, or return null if it is empty or all zeros."""
    return let(
        sqrt(squared_l2_norm(vector)),
        lambda norm: when(norm > 0, transform(vector, lambda value: value / norm)),
    )
