"""Streaming jobs over matrix rows. Each row is processed once, and state size is independent of the row count."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termspace.functions.arrays import is_finite_vector
from termspace.linalg.exact import Spectrum, sparse_r_factor
from termspace.linalg.layouts import collect_matrix, distribute_matrix
from termspace.linalg.qr import RFactor, r_factor
from termspace.linalg.svd import build_spectrum_table
from termspace.sources.matrix_files import DenseFormat
from termspace.streaming.job import VersionedTableJob


class IncrementalRFactorJob(VersionedTableJob):
    """Maintains the R factor of all complete, finite ``vec`` rows processed so far."""

    schema = "i bigint, vec array<double>"

    def __init__(self, spark: SparkSession, folder: str, width: int):
        super().__init__(spark, folder)
        self._width = width

    @classmethod
    def factor(cls, spark: SparkSession, folder: str) -> RFactor:
        """Return the current R factor, which has zero columns before the first batch."""
        df, metadata = cls.table_in(spark, folder).snapshot()
        width = metadata.get("width", 0)
        return RFactor(
            collect_matrix(df, "i", (width, width)), metadata.get("n_rows", 0)
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DataFrame:
        return cls.factor(spark, folder).entries(spark)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("vec").filter(is_finite_vector(col("vec"), self._width))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        factor = r_factor(batch, self._width)
        if self.table.exists():
            factor = factor.merge(self.factor(self.spark, self.folder))
        factor_df = distribute_matrix(self.spark, factor.r, "i")
        self.table.replace(
            factor_df, batch_id=batch_id, n_rows=factor.n_rows, width=self._width
        )


class IncrementalSvdJob(VersionedTableJob):
    """Maintains the leading singular values and right singular vectors of a count matrix streamed as dense lines.

    The state is the full R factor rather than a truncated sketch, so the result is exact and independent of
    input order. Each stored row holds one row of R in ``r`` and one row of V in ``vec``.
    """

    schema = "col_id bigint, r array<double>, vec array<double>"

    def __init__(self, spark: SparkSession, folder: str, width: int, rank: int = 100):
        super().__init__(spark, folder)
        self._width = width
        self._rank = rank

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DataFrame:
        metadata = cls.table_in(spark, folder).facts()
        spectrum_df = build_spectrum_table(
            spark, np.array(metadata.get("sigma", [])), metadata.get("squared_norm", 0)
        )
        return spectrum_df.withColumn(
            "n_rows", lit(metadata.get("n_rows", 0)).cast("bigint")
        )

    @classmethod
    def right_vectors(cls, spark: SparkSession, folder: str) -> DataFrame:
        return cls.table_in(spark, folder).read().select("col_id", "vec")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return DenseFormat(self._width).parse(stream.select("line"))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        stored_df, metadata = self.table.snapshot()
        width = self._width
        previous_r = collect_matrix(
            stored_df.select("col_id", col("r").alias("vec")), "col_id", (width, width)
        )
        factor = sparse_r_factor(batch, width).merge(
            RFactor(previous_r, metadata.get("n_rows", 0))
        )
        spectrum = Spectrum.from_r(factor).truncated(self._rank)
        state_df = distribute_matrix(
            self.spark, np.hstack([factor.r, spectrum.v]), "col_id"
        ).select(
            "col_id",
            F.slice("vec", 1, width).alias("r"),
            F.slice("vec", width + 1, self._rank).alias("vec"),
        )
        metadata = {
            "sigma": spectrum.sigma.tolist(),
            "squared_norm": spectrum.squared_norm,
            "n_rows": factor.n_rows,
        }
        self.table.replace(state_df, batch_id=batch_id, **metadata)
