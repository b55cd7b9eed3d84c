"""A sparse matrix with many rows and columns, laid out for repeated multiplication with dense factors.

Term matrices are heavily skewed: a few columns hold most of the entries. Columns are therefore indexed by descending
frequency and split into a head and a tail. The head has as many columns as a dense factor can cover within the
broadcast limit, and its entries are multiplied with the broadcast factor rows, which avoids skew. Factor rows for the
tail are shuffled to the matrix blocks that reference them. Only the tail entries of very long rows need a join. A
matrix with few columns has no tail and is never shuffled.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_remove,
    array_repeat,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from termspace.functions.arrays import squared_l2_norm
from termspace.linalg.factors import ColumnFactor, Tail
from termspace.linalg.kernels import standard_normal
from termspace.linalg.layouts import (
    collect_matrix,
    distribute_matrix,
    cells_to_sparse_rows,
    explode_sparse_rows,
)
from termspace.linalg.products import (
    zero_non_finite,
    multiply,
    partial_sums,
    sum_vectors,
)
from termspace.linalg.row_blocks import NO_BLOCK, RowBlocks
from termspace.linalg.sweep import multiply_head, sweep_head
from termspace.runtime import skew
from termspace.runtime.batches import map_batches, pack_rows, to_matrix, to_vectors
from termspace.runtime.limits import get_broadcast_limit, max_broadcast_vectors
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import index_rows
from termspace.runtime.workspace import (
    ROW_KEY,
    materialize,
    materialize_and_measure,
    materialize_for_aggregation,
)

# If any row has too many tail entries for a block, the join is needed anyway. It is then worth using for every row
# with more tail entries than this.
_LONG_ROW = 32


class SweepResult(NamedTuple):
    """The result of one pass computing ``Y = AX``: the R factor of Y, and ``back = AᵀY``."""

    r: np.ndarray
    back: ColumnFactor


class _LongRows:
    """The tail entries of long rows. Their ``ROW_KEY`` is the placeholder index that replaces them in the row."""

    def __init__(self, entries: DataFrame):
        by_column = entries.repartition("col_no").sortWithinPartitions("col_no")
        self._entries, metrics = materialize_and_measure(
            by_column, squares=F.sum(col("value") * col("value"))
        )
        self._by_column = skew.BlockedFacts(self._entries, "col_no", ROW_KEY)
        self._by_row = skew.BlockedFacts(self._entries, ROW_KEY, "col_no")
        self.squared_norm: float = metrics["squares"] or 0.0

    def shares(self, tail: Tail) -> DataFrame:
        """Compute the contribution of these entries to each row of ``AX``."""
        return sum_vectors(
            self._by_column.join(tail.rows().drop("blocks")),
            ROW_KEY,
            tail.width,
            packed=True,
        )

    def back(self, y: DataFrame, width: int) -> DataFrame:
        """Compute partial sums of the contribution of these entries to ``AᵀY``.

        If Y is broadcast, the entries stay partitioned by column and produce one partial sum per column.
        """
        y_lookup = Lookup(y, ROW_KEY)
        terms = (
            y_lookup.join(self._entries)
            if y_lookup.is_small
            else self._by_row.join(y_lookup.table)
        )
        return partial_sums(terms, "col_no", width)


class _TailLayout(NamedTuple):
    """The row blocks, a lookup of ``col_no``, ``col_id`` and ``blocks`` per tail column, and any long rows."""

    blocks: RowBlocks
    columns: Lookup
    long_rows: _LongRows | None

    @classmethod
    def of(
        cls, matrix: "SparseMatrix", width: int, long_rows: _LongRows | None
    ) -> "_TailLayout":
        n_head = matrix._n_head
        n_cols = matrix.n_cols
        rows = matrix._rows
        n_entries, n_tail = rows.agg(
            F.sum(array_size("indices")), F.sum(_tail_length(n_head))
        ).first()
        blocks = RowBlocks.of(rows, n_head, n_cols, width, n_entries or 0, n_tail or 0)
        if matrix._col_ids is None:
            columns = matrix.spark.range(n_head, n_cols).selectExpr(
                "id AS col_no", "id AS col_id"
            )
        else:
            columns = matrix._col_ids.table.filter(col("col_no") >= n_head)
        return cls(
            blocks,
            Lookup(
                columns.join(blocks.routes().hint("merge"), "col_no", "left"), "col_no"
            ),
            long_rows,
        )

    def shares(self, tail: Tail) -> DataFrame | None:
        return self.long_rows and self.long_rows.shares(tail)


def _tail_length(n_head: int) -> Column:
    return array_size(F.filter("indices", lambda index: index >= n_head))


def _index_columns_by_frequency(entries: DataFrame) -> Lookup:
    """Map each ``col_id`` to a zero-based ``col_no``, in descending order of entry count."""
    indexed = index_rows(
        entries.groupBy("col_id").count(), [desc("count"), "col_id"], "col_no"
    ).rows
    return Lookup(indexed.select("col_id", "col_no"), "col_id")


@dataclass(frozen=True)
class SparseMatrix:
    """A distributed sparse matrix.

    Build one with ``from_rows`` or ``from_cells``, passing the ``width`` of the widest factor it will be multiplied by.
    """

    n_rows: int
    n_cols: int
    squared_norm: float
    _n_head: int
    _n_tasks: int
    _rows: DataFrame
    _tail: _TailLayout | None = None
    _col_ids: Lookup | None = None

    @classmethod
    def from_rows(
        cls,
        rows: DataFrame,
        n_cols: int,
        width: int,
        busiest_first: bool = False,
        is_stored: bool = False,
    ) -> "SparseMatrix":
        """Build a matrix from sparse rows whose zero-based ``indices`` are column ids. Other columns pass through.

        If the matrix columns do not all fit in the head, their frequencies are counted to select it, unless
        ``busiest_first`` says they are already indexed by descending frequency. If they all fit and ``is_stored`` is
        set, the rows are read directly from the stored table.
        """
        spark, col_ids = rows.sparkSession, None
        n_head = min(n_cols, max_broadcast_vectors(spark, width))
        if n_head == n_cols:
            return cls._stored(rows, n_cols, n_head, is_stored)
        if not busiest_first:
            rows = rows if is_stored else materialize(rows)
            col_ids = _index_columns_by_frequency(
                rows.select(explode("indices").alias("col_id")).union(
                    spark.range(n_cols)
                )
            )
            if col_ids.n_rows > n_cols:
                raise ValueError(
                    f"a row has an entry beyond the matrix's {n_cols} columns"
                )
            rows = (
                col_ids.each(rows, "indices")
                .withColumn("indices", col("col_no"))
                .drop("col_no")
            )
        matrix = cls._stored(
            rows.withColumn(ROW_KEY, monotonically_increasing_id() + n_cols),
            n_cols,
            n_head,
        )
        rows = matrix._rows
        matrix = replace(matrix, _col_ids=col_ids)
        is_too_long = when(
            size("indices") > skew.BLOCK_FACTS, _tail_length(n_head) > skew.BLOCK_FACTS
        )
        if not rows.filter(is_too_long).count():
            return matrix._with_tail(width)

        is_long = _tail_length(n_head) > _LONG_ROW
        entries = explode_sparse_rows(
            rows.filter(is_long).select(ROW_KEY, "indices", "values"), "col_no"
        )
        truncated = {
            "indices": concat(
                F.filter("indices", lambda index: index < n_head), array(ROW_KEY)
            ),
            "values": array_append(
                F.filter("values", lambda _, pos: get("indices", pos) < n_head), 0.0
            ),
        }
        rows = rows.withColumns(
            {
                name: when(is_long, expr).otherwise(col(name))
                for name, expr in truncated.items()
            }
        )
        long_rows = _LongRows(entries.filter(col("col_no") >= n_head))
        return replace(matrix, _rows=materialize(rows))._with_tail(width, long_rows)

    @classmethod
    def from_cells(cls, cells: DataFrame, width: int) -> "SparseMatrix":
        """Build a matrix from cells with arbitrary integer ids.

        Null and non-finite values are treated as zero, and duplicate cells are summed.
        """
        col_ids = _index_columns_by_frequency(cells)
        n_cols = col_ids.n_rows
        n_head = min(n_cols, max_broadcast_vectors(cells.sparkSession, width))
        indexed = col_ids.join(zero_non_finite(cells), reread=True)
        entries = indexed.select(
            col("row_id").cast("bigint").alias(ROW_KEY), "col_no", "value"
        )
        long_tails = None
        if n_head < n_cols:
            entries = entries if col_ids.is_small else materialize(entries)
            entries, long_tails = _split_long_tails(entries, n_head, n_cols)
        rows = cells_to_sparse_rows(
            _sum_duplicate_entries(entries), ROW_KEY, "col_no"
        ).withColumn("row_id", col(ROW_KEY))
        matrix = replace(
            cls._stored(rows, n_cols, n_head, has_stand_ins=True), _col_ids=col_ids
        )
        if long_tails is None:
            return matrix if n_head == n_cols else matrix._with_tail(width)
        long_rows = _LongRows(long_tails)
        return replace(
            matrix, squared_norm=matrix.squared_norm + long_rows.squared_norm
        )._with_tail(width, long_rows)

    @classmethod
    def _stored(
        cls,
        rows: DataFrame,
        n_cols: int,
        n_head: int,
        is_stored: bool = False,
        has_stand_ins: bool = False,
    ) -> "SparseMatrix":
        rows, metrics = materialize_for_aggregation(
            rows.withColumn("values", col("values").cast("array<double>")),
            is_stored,
            squares=coalesce(F.sum(squared_l2_norm(col("values"))), lit(0.0)),
            overflows=bool_or(array_max("indices") >= n_cols),
        )
        if metrics["overflows"] and not has_stand_ins:
            raise ValueError(f"a row has an entry beyond the matrix's {n_cols} columns")
        return cls(
            metrics["n_rows"],
            n_cols,
            metrics["squares"],
            n_head,
            metrics["n_tasks"],
            rows,
        )

    def _with_tail(
        self, width: int, long_rows: _LongRows | None = None
    ) -> "SparseMatrix":
        return replace(self, _tail=_TailLayout.of(self, width, long_rows))

    @property
    def spark(self) -> SparkSession:
        return self._rows.sparkSession

    def suits(self, width: int) -> bool:
        """Whether the head of a factor this wide is within the broadcast limit."""
        return self._n_head <= max_broadcast_vectors(self.spark, width)

    def gaussian(self, width: int, seed: int) -> ColumnFactor:
        """Generate a factor of standard normal values. Each row depends only on the seed and its column id.

        Sketches of disjoint sets of rows can therefore be combined into a sketch of their union.
        """
        if self._col_ids is None:
            head_ids = np.arange(self._n_head)
        else:
            head_columns = self._col_ids.table.filter(col("col_no") < self._n_head)
            head_ids = head_columns.toArrow().sort_by("col_no")["col_id"].to_numpy()
        tail = self._tail and Tail.gaussian(self._tail.columns.table, width, seed)
        return ColumnFactor(standard_normal(head_ids, width, seed), tail)

    def factor_of(self, vectors: DataFrame, width: int) -> ColumnFactor:
        """Build a factor from rows of ``col_id`` and ``vec``. Columns without a vector are filled with zeros."""
        vectors = vectors.select("col_id", "vec")
        if self._col_ids is None:
            indexed = vectors.withColumnRenamed("col_id", "col_no")
        elif self._tail is None:
            indexed = self._col_ids.match(vectors)
        else:
            indexed = Lookup(
                self._col_ids.table.filter(col("col_no") < self._n_head), "col_id"
            ).match(vectors)
        head = collect_matrix(indexed, "col_no", (self._n_head, width))
        if self._tail is None:
            return ColumnFactor(head, None)
        columns = self._tail.columns.by("col_id")
        missing = columns.table.dropna(subset="blocks").join(
            vectors.select("col_id").hint("merge"), "col_id", "anti"
        )
        zeros = missing.withColumn("vec", array_repeat(lit(0.0), width))
        tail_vectors = columns.match(vectors).unionByName(zeros).drop("col_id")
        packed = map_batches(
            tail_vectors,
            lambda batch: [pack_rows(to_matrix(batch["vec"], width))],
            "vec binary",
        )
        return ColumnFactor(head, Tail.of(materialize(packed), width))

    def vectors_of(self, factor: ColumnFactor) -> DataFrame:
        """Convert a factor to a DataFrame of ``col_id`` and ``vec``, with one row per matrix column."""
        vectors = distribute_matrix(self.spark, factor.head, "col_no")
        if factor.tail:
            present = factor.tail.source.frame.select("col_no", "vec")
            missing = self._tail.columns.table.join(
                present.select("col_no").hint("merge"), "col_no", "left_anti"
            )
            zeros = missing.select(
                "col_no", array_repeat(lit(0.0), factor.width).alias("vec")
            )
            vectors = vectors.unionByName(
                multiply(present, factor.tail.mix)
            ).unionByName(zeros)
        if self._col_ids is None:
            return vectors.withColumnRenamed("col_no", "col_id")
        return self._col_ids.by("col_no").match(vectors).select("col_id", "vec")

    def times(self, factor: ColumnFactor) -> DataFrame:
        """Compute ``AX``, returning each matrix row's identifying columns and its product as ``vec``."""
        head = self._broadcast(factor)
        if self._tail and factor.width:
            return self._tail.blocks.times(
                head, factor.tail, self._tail.shares(factor.tail)
            )

        def multiply_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            return [to_vectors(multiply_head(batch, head.value))]

        return map_batches(
            self._rows.drop(ROW_KEY),
            multiply_batch,
            "vec array<double>",
            drops=["indices", "values"],
        )

    def sweep(self, factor: ColumnFactor) -> SweepResult:
        """Compute the R factor of ``AX`` and the product ``AᵀAX`` in a single pass over the matrix."""
        if not factor.width:
            return SweepResult(np.zeros((0, 0)), factor)
        head = self._broadcast(factor)
        if self._tail:
            result = self._sweep_blocks(head, factor.tail)
        else:
            too_large_to_collect = (
                self._n_tasks * factor.head.nbytes > get_broadcast_limit(self.spark)
            )
            r, at_y = sweep_head(
                self._rows, head, factor.head.shape, too_large_to_collect
            )
            result = SweepResult(r, ColumnFactor(at_y, None))
        head.destroy()
        return result

    def _sweep_blocks(self, head: Broadcast, tail: Tail) -> SweepResult:
        width, col_no = tail.width, col("col_no")
        partials = self._tail.blocks.sweep(head, tail, self._tail.shares(tail))
        if self._tail.long_rows:
            # The sum for a placeholder index is the corresponding row of Y.
            partials = materialize(partials)
            y = partials.filter(col_no >= self.n_cols).select(
                col_no.alias(ROW_KEY), "vec"
            )
            long_row_partials = self._tail.long_rows.back(y, width).withColumn(
                "blocks", lit(NO_BLOCK)
            )
            partials = partials.filter(col_no < self.n_cols).unionByName(
                long_row_partials
            )
        sums = sum_vectors(
            partials, "col_no", width, packed=True, are_partial=True, listed="blocks"
        )
        sums = materialize(sums.withColumn("blocks", array_remove("blocks", NO_BLOCK)))
        r, at_y = self._tail.blocks.collect(sums, width)
        return SweepResult(
            r, ColumnFactor(at_y, Tail.of(sums.filter(col_no >= self._n_head), width))
        )

    def _broadcast(self, factor: ColumnFactor) -> Broadcast:
        if not self.suits(factor.width):
            raise ValueError(
                f"the matrix was not laid out for a factor of width {factor.width}"
            )
        return self.spark.sparkContext.broadcast(np.ascontiguousarray(factor.head))


def _sum_duplicate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(ROW_KEY, "col_no").agg(F.sum("value").alias("value"))


def _split_long_tails(
    entries: DataFrame, n_head: int, n_cols: int
) -> tuple[DataFrame, DataFrame | None]:
    """Replace the tail of each long row with a placeholder index, so that every row has a bounded size.

    Return the updated entries and the extracted tails, which are None if every tail already fits in a block.
    """
    in_tail = col("col_no") >= n_head
    placeholder = col("stand_in")
    long_rows = (
        entries.filter(in_tail)
        .groupBy(ROW_KEY)
        .count()
        .filter(col("count") > _LONG_ROW)
    )
    long_rows, metrics = materialize_and_measure(long_rows, longest=F.max("count"))
    if (metrics["longest"] or 0) <= skew.BLOCK_FACTS:
        return entries, None
    lookup = Lookup(
        long_rows.select(
            ROW_KEY, (monotonically_increasing_id() + n_cols).alias("stand_in")
        ),
        ROW_KEY,
    )
    tagged = lookup.join(entries, "left", reread=True).withColumn(
        "stand_in", when(in_tail, placeholder)
    )
    value = when(placeholder.isNull(), col("value")).otherwise(0.0)
    tails = tagged.filter(placeholder.isNotNull()).withColumn(ROW_KEY, placeholder)
    return tagged.withColumns(
        {"col_no": coalesce(placeholder, "col_no"), "value": value}
    ), _sum_duplicate_entries(tails)


def multiply_sparse(cells: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Compute ``AW`` from sparse cells and rows of ``col_id`` and ``vec``, returning ``row_id`` and ``vec``."""
    matrix = SparseMatrix.from_cells(cells, width)
    return matrix.times(matrix.factor_of(vectors, width))
