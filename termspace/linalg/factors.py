"""Dense factor matrices with one row per column of a sparse matrix, such as random test matrices and term vectors."""

from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit

from termspace.linalg.kernels import leaders, leading_signs, standard_normal, triangular
from termspace.linalg.qr import r_factor
from termspace.linalg.summaries import tree_summarize
from termspace.runtime.batches import map_batches, pack_rows, to_matrix
from termspace.runtime.workspace import materialize


class _RandomRows(NamedTuple):
    """Inputs that let any task regenerate random rows from the ``seed`` and the ``col_id`` values in ``columns``."""

    columns: DataFrame
    seed: int


@dataclass(frozen=True, eq=False)
class _PackedRows:
    frame: DataFrame
    width: int
    draw: _RandomRows | None = None
    # Maps each source that was joined into this one unchanged to the selection matrix that recovers it.
    parts: WeakKeyDictionary = field(default_factory=WeakKeyDictionary)

    @cached_property
    def r(self) -> np.ndarray:
        if self.draw is None or not self.width:
            return r_factor(self.frame, self.width).r
        width, seed = self.width, self.draw.seed

        # Generate and reduce in a single step, which needs one Python worker per core instead of two.
        def compute_batch_r(batch: pa.RecordBatch) -> np.ndarray:
            return triangular(standard_normal(batch["col_id"].to_numpy(), width, seed))

        r = tree_summarize(
            self.draw.columns.select("col_id"),
            (width, width),
            compute_batch_r,
            triangular,
        ).matrix
        return np.pad(r, [(0, width - len(r)), (0, 0)])


@dataclass(frozen=True)
class Tail:
    """Distributed rows (``col_no``, packed ``vec``), lazily multiplied by the small matrix ``mix``.

    Multiplying by a small matrix only updates ``mix``, and the R factor of the rows is cached, so a chain of
    rotations and orthogonalizations scans the rows once. Every column used by the sparse matrix has a row, which
    lists the ``blocks`` that use it. Missing rows are treated as zero.
    """

    source: _PackedRows
    mix: np.ndarray

    @classmethod
    def of(cls, packed_df: DataFrame, width: int) -> "Tail":
        return cls(_PackedRows(packed_df, width), np.eye(width))

    @classmethod
    def gaussian(cls, columns_df: DataFrame, width: int, seed: int) -> "Tail":
        """Create standard normal rows determined by the seed and each column's ``col_id``."""

        def generate_rows(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pack_rows(standard_normal(batch["col_id"].to_numpy(), width, seed))]

        random_df = map_batches(
            columns_df, generate_rows, "vec binary", drops=["col_id"]
        )
        return cls(
            _PackedRows(random_df, width, _RandomRows(columns_df, seed)), np.eye(width)
        )

    @property
    def width(self) -> int:
        return self.mix.shape[1]

    def rows(self) -> DataFrame:
        """Return the packed rows with ``mix`` applied."""
        mix = self.mix
        if np.array_equal(mix, np.eye(len(mix))):
            return self.source.frame

        def apply_mix(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pack_rows(to_matrix(batch["vec"], len(mix)) @ mix)]

        return map_batches(self.source.frame, apply_mix, "vec binary")

    def narrowest(self) -> tuple[DataFrame, np.ndarray]:
        """Return the packed rows in the form cheapest to shuffle, and the matrix to multiply them by afterwards."""
        return (
            (self.source.frame, self.mix)
            if self.source.width <= self.width
            else (self.rows(), np.eye(self.width))
        )

    def leaders(self) -> np.ndarray:
        """Return a single row containing the largest-magnitude entry of each column."""
        mix = self.mix

        def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
            return leaders(to_matrix(batch["vec"], len(mix)) @ mix)

        return tree_summarize(
            self.source.frame.select("vec"), (1, self.width), summarize_batch, leaders
        ).matrix

    def beside(self, other: "Tail") -> "Tail":
        """Concatenate horizontally with ``other``, skipping the join if one source already contains both sides."""
        for source in (self.source, other.source):
            mixes = [side._mix_from(source) for side in (self, other)]
            if all(mix is not None for mix in mixes):
                return Tail(source, np.hstack(mixes))
        (left_df, left_mix), (right_df, right_mix) = self.narrowest(), other.narrowest()
        left_df = left_df.withColumnsRenamed({"vec": "left", "blocks": "left_blocks"})
        joined_df = left_df.join(right_df.hint("merge"), "col_no", "full")
        left_zeros, right_zeros = (
            lit(np.zeros(len(mix)).tobytes()) for mix in (left_mix, right_mix)
        )
        vec = concat(coalesce("left", left_zeros), coalesce("vec", right_zeros)).alias(
            "vec"
        )
        combined_df = joined_df.select(
            "col_no", vec, coalesce("left_blocks", "blocks").alias("blocks")
        )
        source = _PackedRows(materialize(combined_df), len(left_mix) + len(right_mix))
        selectors = np.hsplit(np.eye(source.width), [len(left_mix)])
        for side, selector in zip((self, other), selectors):
            if side.source.width <= side.width:
                source.parts[side.source] = selector
        return Tail(
            source, np.hstack([selectors[0] @ left_mix, selectors[1] @ right_mix])
        )

    def _mix_from(self, source: _PackedRows) -> np.ndarray | None:
        """Return the matrix that maps ``source`` to these rows, or None if ``source`` does not contain them."""
        if source is self.source:
            return self.mix
        return (
            source.parts[self.source] @ self.mix
            if self.source in source.parts
            else None
        )


@dataclass(frozen=True)
class ColumnFactor:
    """A tall dense matrix whose rows follow the head/tail split of its ``SparseMatrix``'s columns.

    ``head`` holds the rows for as many leading columns as fit within the broadcast limit. ``tail`` holds the
    remaining rows on the cluster, and is None if there are none.
    """

    head: np.ndarray
    tail: Tail | None

    @property
    def width(self) -> int:
        return self.head.shape[1]

    def times(self, matrix: np.ndarray) -> "ColumnFactor":
        """Right-multiply by a small local matrix."""
        return ColumnFactor(
            self.head @ matrix,
            self.tail and Tail(self.tail.source, self.tail.mix @ matrix),
        )

    def scaled(self, scales: np.ndarray) -> "ColumnFactor":
        """Multiply each column by the corresponding entry of ``scales``."""
        return ColumnFactor(
            self.head * scales,
            self.tail and Tail(self.tail.source, self.tail.mix * scales),
        )

    def leading_signs(self) -> np.ndarray:
        """Return, for each column, the sign that makes its largest-magnitude entry positive."""
        tail_extrema = [self.tail.leaders()] if self.tail and self.width else []
        return leading_signs(np.vstack([leaders(self.head), *tail_extrema]))

    def columns(self, start: int, end: int | None = None) -> "ColumnFactor":
        """Return the column slice ``start:end``."""
        return ColumnFactor(
            self.head[:, start:end],
            self.tail and Tail(self.tail.source, self.tail.mix[:, start:end]),
        )

    def beside(self, other: "ColumnFactor") -> "ColumnFactor":
        """Concatenate horizontally with ``other``."""
        return ColumnFactor(
            np.hstack([self.head, other.head]),
            self.tail and self.tail.beside(other.tail),
        )

    def plus(self, other: "ColumnFactor") -> "ColumnFactor":
        """Return the element-wise sum with a matrix of the same shape."""
        joined = self.tail and self.tail.beside(other.tail)
        return ColumnFactor(
            self.head + other.head,
            joined and Tail(joined.source, sum(np.hsplit(joined.mix, 2))),
        )

    def r(self) -> np.ndarray:
        """Return the square R factor of this matrix's QR factorization."""
        tail_factors = [self.tail.source.r @ self.tail.mix] if self.tail else []
        return triangular(
            triangular(self.head), *tail_factors, np.zeros((self.width, self.width))
        )

    def inner(self, other: "ColumnFactor") -> np.ndarray:
        """Compute ``self.T @ other``."""
        product = self.head.T @ other.head
        if self.tail:
            joined = self.tail.beside(other.tail)
            left, right = np.hsplit(joined.source.r @ joined.mix, [self.width])
            product += left.T @ right
        return product
