"""Skew-tolerant joins against lookup tables of any size."""

from copy import copy
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    posexplode,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from termspace.runtime.batches import list_bounds, map_batches
from termspace.runtime.limits import DOUBLE_BYTES, get_broadcast_limit
from termspace.runtime.workspace import (
    ROW_KEY,
    materialize,
    materialize_and_measure,
    with_row_key,
)

_RARE = "_rare"
_ROW_OVERHEAD_BYTES = 32
_FIXED_SIZE_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, _FIXED_SIZE_TYPES):
        return lit(DOUBLE_BYTES)
    if isinstance(data_type, StringType | BinaryType):
        size = octet_length(value).cast("bigint")
    elif isinstance(data_type, StructType):
        size = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_SIZE_TYPES
    ):
        size = array_size(value).cast("bigint") * DOUBLE_BYTES
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        size = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    else:
        raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
    return coalesce(size, lit(0)) + DOUBLE_BYTES


class Lookup:
    """A lookup table joined on ``key``. It is materialized once, and its estimated size selects the join strategy."""

    def __init__(self, table: DataFrame, key: str):
        row_bytes = (
            sum(
                _estimate_bytes(table[field.name], field.dataType)
                for field in table.schema
            )
            + _ROW_OVERHEAD_BYTES
        )
        self.table, metrics = materialize_and_measure(table, n_bytes=F.sum(row_bytes))
        self.key = key
        self.n_rows: int = metrics["n_rows"]
        self._n_bytes: int = metrics["n_bytes"] or 0
        self._limit = get_broadcast_limit(table.sparkSession)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self._n_bytes <= self._limit

    @cached_property
    def broadcast(self) -> Broadcast:
        """A broadcast variable holding the table as a single Arrow batch."""
        if not self.is_small:
            raise ValueError(
                f"a table of {self._n_bytes} bytes exceeds the broadcast limit of {self._limit}"
            )
        columns = [column.combine_chunks() for column in self.table.toArrow().columns]
        return self.table.sparkSession.sparkContext.broadcast(
            pa.record_batch(columns, self.table.columns)
        )

    def by(self, key: str) -> "Lookup":
        """Return a lookup on the same table with a different join key."""
        rekeyed = copy(self)
        rekeyed.key = key
        return rekeyed

    def join(
        self, facts: DataFrame, how: str = "inner", reread: bool = False
    ) -> DataFrame:
        """Return the equivalent of ``facts.join(table, key, how)``, for inner and left join types.

        A small table is broadcast. For a large table, only the rows for hot keys are broadcast, so skewed fact rows
        are never shuffled; the rest use a sort-merge join. This scans ``facts`` several times, so it is materialized
        first. Set ``reread`` to skip that when recomputing it is cheaper.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.table), self.key, how)
        facts = facts if reread else materialize(facts)
        hot_keys, hot_rows = self._hot_part(facts)
        hot_joined = hot_rows.join(hot_keys.join(facts, "left_semi"), how)
        rare_joined = hot_keys.join(facts, "left_anti").join(
            self.table.hint("merge"), self.key, how
        )
        return hot_joined.unionByName(rare_joined)

    def match(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Like ``join``, for ``facts`` with no key skew. Scans it once, without counting keys or materializing."""
        return facts.join(
            F.broadcast(self.table) if self.is_small else self.table.hint("merge"),
            self.key,
            how,
        )

    def each(self, rows: DataFrame, column: str) -> DataFrame:
        """Look up every element of the array ``column``. The table's keys must be unique.

        Each non-key column of the table is added to ``rows`` as an array of the same length and order, with null
        for unmatched elements. A small table needs no shuffle. With a large table, only the rare elements go
        through a shuffle join; hot elements are looked up in place.
        """
        value_fields = [field for field in self.table.schema if field.name != self.key]
        value_cols = [field.name for field in value_fields]
        key = self.key
        small_lookup, rows = (
            (self, rows)
            if self.is_small
            else self._with_rare_elements(rows, column, value_cols)
        )
        broadcast_table = small_lookup.broadcast
        has_rare = not self.is_small

        def look_up_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            indices = pc.index_in(batch[column].flatten(), broadcast_table.value[key])
            offsets = list_bounds(batch[column])
            matches = broadcast_table.value.select(value_cols).take(indices).columns
            if has_rare:
                rare = batch[_RARE].flatten()
                take_indices = np.arange(len(indices))
                rare_positions = (
                    offsets[:-1].repeat(np.diff(list_bounds(batch[_RARE])))
                    + rare.field("_position").to_numpy()
                )
                take_indices[rare_positions] = len(indices) + np.arange(len(rare))
                hot_and_rare = (
                    [values, rare.field(name).cast(values.type)]
                    for name, values in zip(value_cols, matches)
                )
                matches = [
                    pa.concat_arrays(parts).take(take_indices) for parts in hot_and_rare
                ]
            return [pa.ListArray.from_arrays(offsets, values) for values in matches]

        added_schema = StructType(
            [
                StructField(field.name, ArrayType(field.dataType))
                for field in value_fields
            ]
        )
        # Each call rehashes the table's keys, so batches must be larger than the key column to amortize that cost.
        return map_batches(
            rows,
            look_up_batch,
            added_schema,
            [_RARE],
            min_bytes=min(self._limit, 4 * broadcast_table.value[key].nbytes),
        )

    def _hot_part(self, facts: DataFrame) -> tuple["Lookup", "Lookup"]:
        """Return the hot keys in ``facts`` and this table's rows for those keys, both within the broadcast limit.

        Fewer than ``max_hot_keys`` keys can each hold over ``1 / max_hot_keys`` of the fact rows, so a count
        threshold selects them without a sort.
        """
        key_counts, metrics = materialize_and_measure(
            facts.groupBy(self.key).count(), total=F.sum("count")
        )
        max_hot_keys = self.n_rows * self._limit / (2 * self._n_bytes)
        while True:
            hot_keys = Lookup(
                key_counts.filter(
                    col("count") * max_hot_keys > (metrics["total"] or 0)
                ).select(self.key),
                self.key,
            )
            if (
                hot_keys.is_small
                and (
                    hot_rows := Lookup(hot_keys.join(self.table, "left_semi"), self.key)
                ).is_small
            ):
                return hot_keys, hot_rows
            max_hot_keys /= 4

    def _with_rare_elements(
        self, rows: DataFrame, column: str, value_cols: list[str]
    ) -> tuple["Lookup", DataFrame]:
        """Return a broadcastable lookup for the hot elements, and ``rows`` with the join results for the rare ones."""
        keyed_rows = with_row_key(rows)
        elements = keyed_rows.select(
            ROW_KEY, posexplode(column).alias("_position", self.key)
        )
        hot_keys, hot_rows = self._hot_part(elements)
        rare_matches = self.match(hot_keys.join(elements, "left_anti"))
        matches_by_row = rare_matches.groupBy(ROW_KEY).agg(
            collect_list(struct("_position", *value_cols)).alias(_RARE)
        )
        return hot_rows, keyed_rows.join(
            matches_by_row.hint("merge"), ROW_KEY, "left"
        ).drop(ROW_KEY)
