"""Sparse matrix products for factors with too many rows to broadcast.

The matrix's rows are partitioned into blocks, as in distributed alternating least squares (ALS). Each factor row is
sent once to every block that uses its column, and each block returns one partial sum for it. The intermediate
per-row products are never shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from termspace.linalg.factors import Tail
from termspace.linalg.kernels import (
    add_transpose_product,
    standard_normal,
    triangular,
    weighted_segment_sums,
)
from termspace.linalg.layouts import collect_matrix, slice_leading_columns
from termspace.linalg.summaries import tree_summarize
from termspace.linalg.sweep import multiply_head
from termspace.runtime import skew
from termspace.runtime.batches import (
    list_bounds,
    pack_rows,
    run_bounds,
    to_matrix,
    to_vectors,
)
from termspace.runtime.limits import DOUBLE_BYTES
from termspace.runtime.workspace import ROW_KEY

NO_BLOCK = -1

_COLUMNS_PER_CHUNK = 16
_ENTRY_BYTES = 16
# Every task emits partial sums as large as the head, so use one task per core unless each would read more than this.
_TASK_BYTES = 384 << 20
_VALUES_PER_BATCH = 1 << 19
_UNPACK_BATCH_SIZE = 1 << 16
# Limits skew: rows co-located by a shared column hold at most about 1 / _MAX_SHARE_SIZE of all entries.
_MAX_SHARE_SIZE = 256
_BLOCK = "_block"
_COL_NO = "_col_no"
_COL_ID = "_col_id"
_VEC = "_vec"


class _FactorBlock(NamedTuple):
    """The factor rows used by one block: the ``head``, plus the ``vectors`` for its sorted tail ``columns``."""

    number: int
    n_cols: int
    head: np.ndarray
    columns: np.ndarray
    vectors: np.ndarray

    def tail_entries(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions in ``columns``, the values and the row bounds of the batch's tail entries."""
        columns = batch["indices"].flatten().to_numpy()
        values = batch["values"].flatten().to_numpy()
        tail_positions = np.flatnonzero(columns >= len(self.head))
        weights = np.where(
            columns[tail_positions] < self.n_cols, values[tail_positions], 1.0
        )
        bounds = np.searchsorted(tail_positions, list_bounds(batch["indices"]))
        return np.searchsorted(self.columns, columns[tail_positions]), weights, bounds

    def products(self, batch: pa.RecordBatch) -> np.ndarray:
        products = multiply_head(batch, self.head)
        products += weighted_segment_sums(self.vectors, *self.tail_entries(batch))
        return products


def _iter_block_runs(
    batches: Iterable[pa.RecordBatch], n_cols: int
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield ``(block, is_matrix_rows, run)`` for each run of a block's factor vectors, tail products or matrix rows."""
    for batch in batches:
        block_ids = batch[_BLOCK].to_numpy()
        columns = batch[_COL_NO].fill_null(-1).to_numpy()
        for start, end in pairwise(
            run_bounds(block_ids, columns < 0, columns < n_cols)
        ):
            yield block_ids[start], columns[start] < 0, batch[start:end]


def _iter_sum_batches(
    columns: np.ndarray, sums: np.ndarray, block_id: int = NO_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Yield the sums in batches. Each is a copy, since a view would keep all sums in memory during the next block."""
    step = max(1, _VALUES_PER_BATCH // sums.shape[1])
    for start in range(0, len(columns), step):
        chunk = slice(start, start + step)
        block_ids = np.full(len(columns[chunk]), block_id, np.int32)
        yield pa.record_batch(
            {
                "col_no": columns[chunk],
                "vec": pack_rows(sums[chunk].copy()),
                "blocks": block_ids,
            }
        )


def _unpack_block_vectors(
    runs: Iterable[pa.RecordBatch],
    unpack: Callable[[pa.RecordBatch], np.ndarray],
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's columns and vectors, unpacking in chunks and appending in place to avoid a second copy."""
    columns = bytearray()
    vectors = bytearray()
    step = max(1, _UNPACK_BATCH_SIZE // width)
    for run in runs:
        columns += run[_COL_NO].to_numpy().astype(np.int64).tobytes()
        for start in range(0, len(run), step):
            vectors += unpack(run[start : start + step]).tobytes()
    return np.frombuffer(columns, np.int64), np.frombuffer(vectors).reshape(-1, width)


@dataclass(frozen=True)
class RowBlocks:
    """Materialized sparse rows with a ``ROW_KEY``, partitioned into ``n_blocks`` blocks across ``n_tasks`` tasks.

    Each task processes one block at a time. An index of ``n_cols`` or above is a placeholder for all tail entries of
    a long row. Its vector, the tail product, is their precomputed contribution to the row's product.
    """

    rows: DataFrame
    n_head: int
    n_cols: int
    n_blocks: int
    n_tasks: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_head: int,
        n_cols: int,
        width: int,
        n_entries: int,
        n_tail: int,
    ) -> "RowBlocks":
        """Create blocks that each hold about ``n_head`` of the ``n_tail`` tail entries."""
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(
            (n_entries * _ENTRY_BYTES + n_tail * width * DOUBLE_BYTES)
            / (n_cores * _TASK_BYTES)
        )
        n_tasks = max(
            1, min(n_cores * n_waves, math.ceil(n_entries / skew.BLOCK_FACTS))
        )
        blocks_per_task = max(
            1, math.ceil(n_tail / (n_tasks * max(n_head, skew.BLOCK_FACTS)))
        )
        return cls(rows, n_head, n_cols, n_tasks * blocks_per_task, n_tasks)

    def routes(self) -> DataFrame:
        """Return the routing table: each tail ``col_no`` in use, with the ``blocks`` that use it."""
        entries_df = self.rows.withColumn(_BLOCK, self._block()).select(
            _BLOCK, explode("indices").alias("col_no")
        )
        tail_entries_df = entries_df.filter(
            col("col_no").between(self.n_head, self.n_cols - 1)
        )
        return tail_entries_df.groupBy("col_no").agg(
            collect_set(_BLOCK).alias("blocks")
        )

    def times(
        self, head: Broadcast, tail: Tail, tail_products: DataFrame | None
    ) -> DataFrame:
        """Multiply each row by the factor, returning its identifier columns and the product as ``vec``."""
        id_schema = self.rows.drop(ROW_KEY, "indices", "values", "vec").schema
        id_cols = id_schema.names

        def process_blocks(
            blocks: Iterator[tuple[_FactorBlock, Iterator[pa.RecordBatch]]],
        ) -> Iterator[pa.RecordBatch]:
            for block, batches in blocks:
                for batch in batches:
                    columns = [
                        *batch.select(id_cols).columns,
                        to_vectors(block.products(batch)),
                    ]
                    yield pa.record_batch(columns, [*id_cols, "vec"])
                del block

        schema = StructType(
            id_schema.toNullable().fields
            + StructType.fromDDL("vec array<double>").fields
        )
        return self._meet(head, tail, tail_products, process_blocks, schema)

    def sweep(
        self, head: Broadcast, tail: Tail, tail_products: DataFrame | None
    ) -> DataFrame:
        """Compute partial row sums of ``A.T @ Y`` as ``col_no``, a packed ``vec`` and the source block in ``blocks``.

        Negative ``col_no`` values carry each task's head sums, in chunks, and its R factor. See ``collect``.
        """
        n_head = self.n_head
        n_chunks = self._n_pieces
        width = tail.width

        def process_blocks(
            blocks: Iterator[tuple[_FactorBlock, Iterator[pa.RecordBatch]]],
        ) -> Iterator[pa.RecordBatch]:
            r = np.zeros((width, width))
            head_sums = np.zeros((n_chunks * _COLUMNS_PER_CHUNK, width))
            for block, batches in blocks:
                tail_sums = np.zeros(block.vectors.shape)
                for batch in batches:
                    y = block.products(batch)
                    r = triangular(r, triangular(y))
                    add_transpose_product(
                        head_sums, y, *slice_leading_columns(batch, n_head)
                    )
                    add_transpose_product(tail_sums, y, *block.tail_entries(batch))
                yield from _iter_sum_batches(block.columns, tail_sums, block.number)
                del block, tail_sums
            yield from _iter_sum_batches(
                -1 - np.arange(n_chunks), head_sums.reshape(n_chunks, -1)
            )
            yield from _iter_sum_batches(
                np.array([-1 - n_chunks - TaskContext.get().partitionId()]),
                r.reshape(1, -1),
            )

        return self._meet(
            head,
            tail,
            tail_products,
            process_blocks,
            "col_no bigint, vec binary, blocks int",
            ["indices", "values"],
        )

    def collect(self, sums_df: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Collect the R factor of Y and the head of ``A.T @ Y`` from the output of ``sweep``, summed by ``col_no``."""

        def compute_batch_r(batch: pa.RecordBatch) -> np.ndarray:
            return triangular(to_matrix(batch["vec"], width * width).reshape(-1, width))

        chunks = sums_df.select((-1 - col("col_no")).alias("piece"), "vec")
        r = tree_summarize(
            chunks.filter(col("piece") >= self._n_pieces),
            (width, width),
            compute_batch_r,
            triangular,
        ).matrix
        head_sums = collect_matrix(
            chunks, "piece", (self._n_pieces, _COLUMNS_PER_CHUNK * width)
        )
        return r, head_sums.reshape(-1, width)[: self.n_head]

    @property
    def _n_pieces(self) -> int:
        return math.ceil(self.n_head / _COLUMNS_PER_CHUNK)

    def _block(self) -> Column:
        """Return each row's block id.

        Short rows are co-located by their most frequent tail column, so its vector is shuffled once for all of them.
        """
        first_tail_index = array_min(
            F.filter("indices", lambda index: index >= self.n_head)
        )
        colocate = (size("indices") <= self.n_head // _MAX_SHARE_SIZE) | (
            array_max("indices") >= self.n_cols
        )
        return self._dealt(coalesce(when(colocate, first_tail_index), col(ROW_KEY)))

    def _dealt(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self.n_blocks)).cast("int")

    def _meet(
        self,
        head: Broadcast,
        tail: Tail,
        tail_products: DataFrame | None,
        process_blocks: Callable[
            [Iterator[tuple[_FactorBlock, Iterator[pa.RecordBatch]]]],
            Iterator[pa.RecordBatch],
        ],
        schema: StructType | str,
        input_cols: list[str] | None = None,
    ) -> DataFrame:
        """Co-partition rows and factor vectors by block, then call ``process_blocks`` on each task's blocks and rows.

        Random vectors are generated in the task that uses them instead of being shuffled.
        """
        n_cols = self.n_cols
        width = tail.width
        random_rows = tail.source.draw
        (tail_df, mix), payload_col = (
            ((random_rows.columns, tail.mix), "col_id")
            if random_rows
            else (tail.narrowest(), "vec")
        )
        routed_df = tail_df.select(explode("blocks"), "col_no", payload_col).toDF(
            _BLOCK, _COL_NO, _COL_ID if random_rows else _VEC
        )
        rows = self.rows.select(self._block().alias(_BLOCK), *input_cols or ["*"]).drop(
            ROW_KEY
        )
        combined_df = rows.unionByName(routed_df, allowMissingColumns=True)
        if tail_products is not None:
            products_df = tail_products.select(
                self._dealt(col(ROW_KEY)), ROW_KEY, "vec"
            ).toDF(_BLOCK, _COL_NO, _VEC)
            combined_df = combined_df.unionByName(products_df, allowMissingColumns=True)
        seed = random_rows.seed if random_rows else None

        def unpack(run: pa.RecordBatch) -> np.ndarray:
            if run[_COL_NO][0].as_py() >= n_cols:
                return to_matrix(run[_VEC], width)
            if seed is None:
                return to_matrix(run[_VEC], len(mix)) @ mix
            return standard_normal(run[_COL_ID].to_numpy(), len(mix), seed) @ mix

        def iter_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[_FactorBlock, Iterator[pa.RecordBatch]]]:
            for block_id, block_runs in groupby(
                _iter_block_runs(batches, n_cols), itemgetter(0)
            ):
                columns, vectors = _unpack_block_vectors([], unpack, width)
                for is_matrix_rows, runs in groupby(block_runs, itemgetter(1)):
                    if is_matrix_rows:
                        yield _FactorBlock(
                            block_id, n_cols, head.value, columns, vectors
                        ), map(itemgetter(2), runs)
                    else:
                        columns, vectors = _unpack_block_vectors(
                            map(itemgetter(2), runs), unpack, width
                        )

        partitioned_df = combined_df.repartitionById(
            self.n_tasks, col(_BLOCK) % self.n_tasks
        )
        sorted_df = partitioned_df.sortWithinPartitions(_BLOCK, asc_nulls_last(_COL_NO))
        return sorted_df.mapInArrow(
            lambda batches: process_blocks(iter_blocks(batches)), schema
        )
