"""Text formats for matrices, with one row per line.

=======  ==========================================
Dense    ``id,value,value``, zeros included
Sparse   ``id,index:value,index:value``, or ``id,``
=======  ==========================================

Both formats are read into and written from sparse rows of ``row_id``, ``indices`` and ``values``. Dense lines are
mostly zeros, which are never materialized as DataFrame values.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    mode,
    nullif,
    octet_length,
    repeat,
    replace,
    substring_index,
    transform,
    try_element_at,
    when,
)

from termspace.functions.arrays import is_finite, format_sparse_vector
from termspace.functions.text import WHITESPACE, parse_digits
from termspace.runtime.batches import map_batches
from termspace.sources.text_files import parse_token_lines, read_lines, write_lines


def _parse_nonzero_fields(zero_token: str, lines: pa.StringArray) -> list:
    """Return each line's id, its value count, and the positions and raw text of values other than ``zero_token``.

    The batch is scanned as one contiguous byte buffer. Zero fields have a fixed length, so the position of each
    nonzero field can be derived from its byte distance to the previous one.
    """
    # The leading space stops an id of 0 from matching a zero field, and the comma terminates each line's last field.
    padded_lines = pc.binary_join_element_wise(" ", lines, ",", "")
    line_starts = np.frombuffer(
        padded_lines.buffers()[1], np.int32, len(padded_lines) + 1
    )
    raw_bytes = (
        b"," + padded_lines.buffers()[2][: line_starts[-1]] + bytes(len(zero_token) + 1)
    )
    data = np.frombuffer(raw_bytes, np.uint8)
    stride = len(zero_token) + 1
    size = line_starts[-1] + 1

    is_comma = data[:size] == ord(",")
    precedes_zero = is_comma.copy()
    for offset, byte in enumerate(f"{zero_token},".encode(), 1):
        precedes_zero &= data[offset : offset + size] == byte
    leading_commas = np.flatnonzero(is_comma ^ precedes_zero)
    trailing_commas = np.flatnonzero(is_comma ^ np.roll(precedes_zero, stride))
    field_numbers = np.cumsum((leading_commas - trailing_commas) // stride + 1)

    segment_offsets = (
        np.column_stack([leading_commas[:-1] + 1, trailing_commas[1:]])
        .astype(np.int32)
        .ravel()
    )
    segments = pa.StringArray.from_buffers(
        len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(raw_bytes)
    )
    id_indices = np.searchsorted(leading_commas, line_starts)
    value_indices = np.delete(np.arange(len(leading_commas)), id_indices)
    row_offsets = id_indices - np.arange(len(id_indices))
    positions = field_numbers[value_indices] - np.repeat(
        field_numbers[id_indices[:-1]] + 1, np.diff(row_offsets)
    )
    list_arrays = [
        pa.ListArray.from_arrays(row_offsets, values)
        for values in (positions, segments.take(2 * value_indices))
    ]
    return [
        pc.utf8_slice_codeunits(segments.take(2 * id_indices[:-1]), 1),
        np.diff(field_numbers[id_indices]) - 1,
        *list_arrays,
    ]


@dataclass(frozen=True)
class DenseFormat:
    """Dense lines of ``width`` values: counts in ASCII digits, or any finite numbers if ``weights`` is set."""

    width: int
    weights: bool = False

    @classmethod
    def of_most_lines(cls, lines: DataFrame) -> "DenseFormat":
        """Infer a count format from the most common line width."""
        n_commas = octet_length("line") - octet_length(replace("line", lit(",")))
        return cls(
            lines.agg(mode(nullif(n_commas, lit(0)), deterministic=True)).first()[0]
            or 0
        )

    @property
    def _zero(self) -> str:
        return "0.0" if self.weights else "0"

    def _number(self, field: Column) -> Column:
        weight = field.try_cast("double")
        return when(is_finite(weight), weight) if self.weights else parse_digits(field)

    def check(self, lines: DataFrame) -> DataFrame:
        """Add the parsed sparse row to each line, plus a ``defect`` column with the rejection reason or null."""
        return self._parse(lines, drops=[])

    def parse(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with a sparse row, dropping lines with the wrong width or an invalid id or value."""
        return (
            self._parse(lines, drops=["line"])
            .filter(col("defect").isNull())
            .drop("defect")
        )

    def _parse(self, lines: DataFrame, drops: list[str]) -> DataFrame:
        zero_token = self._zero

        def split_lines(batch: pa.RecordBatch) -> list:
            return _parse_nonzero_fields(
                zero_token,
                pc.utf8_trim(batch["line"].cast(pa.string()), WHITESPACE).fill_null(""),
            )

        schema = (
            "row_id string, _width bigint, indices array<bigint>, values array<string>"
        )
        raw_rows = map_batches(lines, split_lines, schema, drops)
        typed_rows = raw_rows.withColumns(
            {
                "row_id": parse_digits(col("row_id")),
                "values": transform("values", lambda text: self._number(text)),
            }
        )
        defect = (
            when(col("_width") != self.width, "wrong width")
            .when(col("row_id").isNull(), "bad id")
            .when(exists("values", lambda value: value.isNull()), "bad value")
        )
        # Also filter out zeros written in a non-canonical form, such as 00.
        indices = F.filter("indices", lambda _, position: get("values", position) != 0)
        values = F.filter("values", lambda value: value != 0)
        return typed_rows.withColumns(
            {"defect": defect, "indices": indices, "values": values}
        ).drop("_width")

    def line(self) -> Column:
        """Format a sparse row as a dense line. ``indices`` must be in ascending order."""

        def format_zeros_between(prev_index: Column, next_index: Column) -> Column:
            return repeat(
                lit(f",{self._zero}"),
                (next_index - coalesce(prev_index, lit(-1)) - 1).cast("int"),
            )

        def format_entry(index: Column, position: Column) -> Column:
            value = get("values", position).cast("string")
            return concat(
                format_zeros_between(get("indices", position - 1), index),
                lit(","),
                value,
            )

        trailing_zeros = format_zeros_between(
            try_element_at("indices", lit(-1)), lit(self.width)
        )
        return concat(
            col("row_id").cast("string"),
            array_join(transform("indices", format_entry), ""),
            trailing_zeros,
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.parse(read_lines(spark, path))

    def write(self, rows: DataFrame, path: str) -> None:
        write_lines(rows, self.line(), path)


def read_sparse_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read sparse lines into ``row_id``, ``indices`` and ``values`` columns."""
    return parse_token_lines(read_lines(spark, path)).select(
        col("doc_id").alias("row_id"),
        transform(
            "tokens", lambda pair: substring_index(pair, ":", 1).cast("bigint")
        ).alias("indices"),
        transform(
            "tokens", lambda pair: substring_index(pair, ":", -1).cast("double")
        ).alias("values"),
    )


def write_sparse_matrix(rows: DataFrame, path: str) -> None:
    """Write sparse lines. Doubles are written with enough precision to round-trip exactly."""
    write_lines(
        rows,
        concat_ws(",", "row_id", format_sparse_vector(col("indices"), col("values"))),
        path,
    )
