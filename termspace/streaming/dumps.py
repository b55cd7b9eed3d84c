"""Streaming jobs over dump lines with ``file_name``, ``line_no`` and ``line``.

Redelivered lines are deduplicated. Late data must never be dropped, so these jobs cannot use a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import DataStreamWriter

from termspace.functions.markup import extract_row_date
from termspace.operators.analysis import analyse_dump, remove_words, tokenize
from termspace.operators.counting import explode_tokens
from termspace.operators.records import LINE_KEY, extract_documents
from termspace.runtime.ordering import top_k_rows_per_group
from termspace.sources.filesystem import Location
from termspace.streaming.job import StreamJob, VersionedTableJob


class TokenLogJob(StreamJob):
    """Appends each document's stemmed tokens to a Parquet table, with the source file name and line number."""

    schema = "file_name string, line_no bigint, doc_id bigint, tokens array<string>"

    def __init__(self, spark: SparkSession, folder: str, stop_words: DataFrame):
        super().__init__(spark, folder)
        self._stop_words = stop_words

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DataFrame:
        if not Location(spark, f"{folder}/table").exists():
            return spark.createDataFrame([], cls.schema)
        return spark.read.schema(cls.schema).parquet(f"{folder}/table")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        docs = analyse_dump(
            stream.select(*LINE_KEY, "line").dropDuplicates(LINE_KEY), self._stop_words
        )
        return docs.writeStream.format("parquet").option("path", f"{self.folder}/table")


class DailyTopWordsJob(VersionedTableJob):
    """Maintains the ``k`` most frequent unstemmed words for each document creation date.

    The state store holds a count per day and word, and each micro-batch emits the updated counts. Counts never
    decrease, so a day's new top ``k`` can be computed from its previous top ``k`` and those updates alone.
    """

    schema = "day date, place int, term string, n bigint"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, stop_words: DataFrame, k: int = 10
    ):
        super().__init__(spark, folder)
        self._stop_words = stop_words
        self._k = k

    def _prepare(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(*LINE_KEY, "line").dropDuplicates(LINE_KEY)
        dated_lines = lines.select(
            extract_row_date(col("line")).alias("day"), "line"
        ).filter(col("day").isNotNull())
        docs = remove_words(tokenize(extract_documents(dated_lines)), self._stop_words)
        return (
            explode_tokens(docs, "day")
            .groupBy("day", "term")
            .agg(count("*").alias("n"))
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (
            self.table.read()
            .drop("place")
            .unionByName(self._leaders(batch).drop("place"))
        )
        latest_counts = candidates.groupBy("day", "term").agg(F.max("n").alias("n"))
        self.table.replace(self._leaders(latest_counts), batch_id=batch_id)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_k_rows_per_group(counts, ["day"], [desc("n"), "term"], self._k)
