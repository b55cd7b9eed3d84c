"""Streaming jobs over token lines with ``file_name``, ``line_no``, ``arrived_at`` and ``line``.

Each micro-batch appends only its own delta to the job's table, so write volume does not grow with table size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termspace.functions.scores import idf
from termspace.operators.counting import document_frequency, term_statistics
from termspace.operators.dictionary import get_next_term_id
from termspace.operators.latent import LatentSpace
from termspace.operators.records import LINE_KEY, LINE_VERSION
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import index_rows, latest_rows
from termspace.runtime.workspace import materialize, materialize_and_measure
from termspace.sources.text_files import parse_token_lines
from termspace.streaming.job import VersionedTableJob


def _deduplicate_documents(stream: DataFrame) -> DataFrame:
    """Deduplicate lines by ``LINE_KEY``, however late the duplicates arrive, and return their ``tokens``."""
    return parse_token_lines(
        stream.select(*LINE_KEY, "line").dropDuplicates(LINE_KEY)
    ).select("tokens")


class TermStatisticsJob(VersionedTableJob):
    """Maintains each term's occurrence count ``n`` and document frequency ``df``.

    Each new document changes every term's IDF, so IDF is computed at read time from the stored document count.
    """

    schema = "term string, n bigint, df bigint"

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DataFrame:
        term_stats, metadata = cls.table_in(spark, folder).snapshot()
        return term_stats.withColumn("idf", idf(col("df"), metadata.get("n_docs", 0)))

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_documents(stream)

    @staticmethod
    def _combine(term_stats: DataFrame) -> DataFrame:
        return term_stats.groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("df").alias("df")
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        docs, metrics = materialize_and_measure(batch)
        n_docs = self.table.facts().get("n_docs", 0) + metrics["n_rows"]
        self.table.append(term_statistics(docs), batch_id=batch_id, n_docs=n_docs)


class IncrementalDictionaryJob(VersionedTableJob):
    """Assigns each term a stable ``term_id`` when it first appears, and counts the lines that contain it.

    Terms in the initial ``dictionary`` keep their ids; all others are flagged ``is_new``.
    """

    schema = "term string, term_id bigint, is_new boolean, n_lines bigint"

    def __init__(self, spark: SparkSession, folder: str, dictionary: DataFrame):
        super().__init__(spark, folder)
        if not self.table.exists():
            initial_terms = dictionary.withColumns(
                {"is_new": lit(False), "n_lines": lit(0)}
            )
            self.table.replace(initial_terms, next_id=get_next_term_id(dictionary))

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_documents(stream)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("term", "term_id", "is_new").agg(
            F.sum("n_lines").alias("n_lines")
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_terms = Lookup(
            document_frequency(batch).withColumnRenamed("df", "n_lines"), "term"
        )
        existing_terms = self.table.read(
            lambda df: batch_terms.join(df, "left_semi")
        ).drop("n_lines")
        terms = materialize(existing_terms.join(batch_terms.table, "term", "right"))
        has_id = col("term_id").isNotNull()
        next_id = self.table.facts()["next_id"]
        unmatched_terms = terms.filter(~has_id).withColumn("is_new", lit(True))
        new_terms, n_new = index_rows(unmatched_terms, ["term"], "term_id", next_id)
        self.table.append(
            terms.filter(has_id).unionByName(new_terms),
            batch_id=batch_id,
            next_id=next_id + n_new,
        )


class DocumentVectorsJob(VersionedTableJob):
    """Upserts each document's latent vector, keeping the latest version per ``doc_id`` regardless of batch order."""

    schema = "doc_id bigint, vec array<double>, arrived_at timestamp, file_name string, line_no bigint"

    def __init__(self, spark: SparkSession, folder: str, space: LatentSpace):
        super().__init__(spark, folder)
        self._space = space

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DataFrame:
        return super().read(spark, folder).select("doc_id", "vec")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return parse_token_lines(stream)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return latest_rows(df, ["doc_id"], LINE_VERSION)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(self._space.fold_in(self._combine(batch)), batch_id=batch_id)
