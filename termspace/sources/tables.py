"""The input tables of ``termspace.queries``, each stored as ``FOLDER/NAME.parquet``."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from termspace.functions.arrays import is_finite_vector, drop_null_elements
from termspace.functions.scores import deterministic_uniform
from termspace.runtime.workspace import new_scratch_path
from termspace.sources.filesystem import Location
from termspace.sources.matrix_files import DenseFormat
from termspace.sources.text_files import (
    INGESTED_LINES_SCHEMA,
    parse_token_lines,
    parse_word_list,
    write_lines,
)

SCHEMAS = {
    "dump_lines": INGESTED_LINES_SCHEMA,
    "token_lines": INGESTED_LINES_SCHEMA,
    "doc_tokens": "doc_id bigint, tokens array<string>, topic string",
    "documents": "doc_id bigint, text string",
    "search_requests": "request_id bigint, tokens array<string>",
    "stop_words": "word string",
    "word_list": "line_no bigint, line string",
    "term_dictionary": "term_no bigint, term string",
    "term_vectors": "col_id bigint, term string, vec array<double>",
    "tf_lines": "line_id bigint, line string",
    "matrix_cells": "row_id bigint, col_id bigint, weight double",
    "tall_rows": "row_id bigint, vec array<double>, outcome double",
    "small_factor": "row_no bigint, vec array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
}
TF_FORMAT = DenseFormat(1000)
TALL_WIDTH = 20
EMBEDDING_WIDTH = 64
TERM_VECTOR_WIDTH = 100

_MIN_PARTITION_BYTES = 128 << 10
_MAX_PARTITION_BYTES = 128 << 20


class TableReader:
    """Reads the tables in one directory, with the schemas that the operators expect."""

    def __init__(
        self, spark: SparkSession, input_dir: str, schemas: Mapping[str, str] = SCHEMAS
    ):
        self._schemas = schemas
        self._spark = spark
        self._folder = input_dir
        self._cores = spark.sparkContext.defaultParallelism

    def read(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self._spark.read.schema(self._schemas[name]).parquet(
            self._location(name).path
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning a small one with too few files to use all cores."""
        n_files, n_bytes = self._location(name).size()
        n_partitions = min(self._cores, n_bytes // _MIN_PARTITION_BYTES)
        too_few_splits = n_files < n_partitions and n_bytes < 2 * _MAX_PARTITION_BYTES
        df = self.read(name)
        partition_key = next(column for column, dtype in df.dtypes if dtype == "bigint")
        return df.repartition(n_partitions, partition_key) if too_few_splits else df

    def as_text_files(self, name: str) -> str:
        """Export a table's ``line`` column as text files for a file-based job, and return their directory."""
        path = new_scratch_path(self._spark, name)
        write_lines(
            (
                self.read(name).orderBy("line_no")
                if name == "word_list"
                else self.spread(name)
            ),
            "line",
            path,
        )
        return path

    def as_deliveries(self, name: str, n_batches: int) -> list[DataFrame]:
        """Split a table of lines into ``n_batches`` ingestion batches by file name, ignoring arrival time."""
        path = new_scratch_path(self._spark, name)
        df = self.read(name).withColumn(
            "delivery", floor(deterministic_uniform(col("file_name"), 0) * n_batches)
        )
        df.write.partitionBy("delivery").parquet(path)
        partitioned_df = self._spark.read.schema(df.schema).parquet(path)
        return [
            partitioned_df.filter(col("delivery") == i).drop("delivery")
            for i in range(n_batches)
        ]

    def as_stream(self, name: str, n_batches: int = 3) -> DataFrame:
        """Replay a table as a stream, with its rows distributed across micro-batches in arbitrary order."""
        path = new_scratch_path(self._spark, name)
        batch_bytes = self._location(name).size()[1] / n_batches
        target_parallelism = min(
            self._cores, math.ceil(batch_bytes / _MIN_PARTITION_BYTES)
        )
        n_files = max(math.ceil(batch_bytes / _MAX_PARTITION_BYTES), target_parallelism)
        self.read(name).repartition(n_files * n_batches).write.parquet(path)
        return (
            self._spark.readStream.schema(self._schemas[name])
            .option("maxFilesPerTrigger", n_files)
            .parquet(path)
        )

    def dump_lines(self, *columns: str) -> DataFrame:
        """Return any extra ``columns`` of the XML dump, followed by ``line``."""
        return self.spread("dump_lines").select(*columns, "line")

    def corpus(self, *columns: str) -> DataFrame:
        """Return the stored, analysed documents: ``doc_id``, ``tokens`` without nulls, and any extra ``columns``."""
        return self.spread("doc_tokens").select(
            "doc_id", drop_null_elements(col("tokens")).alias("tokens"), *columns
        )

    def deliveries(self, *columns: str) -> DataFrame:
        """Return the ingested documents: any extra ``columns``, followed by ``doc_id`` and ``tokens``."""
        return parse_token_lines(self.spread("token_lines").select(*columns, "line"))

    def requests(self) -> DataFrame:
        """Return the saved search requests: ``request_id`` and ``tokens`` without nulls."""
        return self.read("search_requests").withColumn(
            "tokens", drop_null_elements(col("tokens"))
        )

    def stop_words(self) -> DataFrame:
        """Return the stop words as ``term``."""
        return self.read("stop_words").withColumnRenamed("word", "term")

    def word_list(self) -> DataFrame:
        """Return the manually maintained word list as ``term_id`` and ``term``."""
        return parse_word_list(self.read("word_list"))

    def dictionary(self) -> DataFrame:
        """Return the ``term_id`` and ``term`` of each column of the count matrix."""
        return self.read("term_dictionary").withColumnRenamed("term_no", "term_id")

    def count_rows(self) -> DataFrame:
        """Parse the well-formed lines of the dense count matrix into sparse rows with their ``line_id``."""
        return TF_FORMAT.parse(self.spread("tf_lines"))

    def cells(self) -> DataFrame:
        """Return the wide sparse matrix as ``row_id, col_id, value``."""
        return self.read("matrix_cells").withColumnRenamed("weight", "value")

    def tall_rows(self, *columns: str) -> DataFrame:
        """Return the complete, finite rows of the tall matrix: ``row_id``, ``vec`` and any extra ``columns``."""
        valid_df = self.read("tall_rows").filter(
            is_finite_vector(col("vec"), TALL_WIDTH)
        )
        return valid_df.select("row_id", "vec", *columns)

    def embeddings(self) -> DataFrame:
        """Return the complete, finite embeddings as ``vec_id`` and ``vec``."""
        df = self.read("embeddings").select(
            "vec_id", col("embedding").cast("array<double>").alias("vec")
        )
        return df.filter(is_finite_vector(col("vec"), EMBEDDING_WIDTH))

    def _location(self, name: str) -> Location:
        return Location(self._spark, f"{self._folder}/{name}.parquet")
