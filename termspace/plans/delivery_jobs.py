"""Incremental ingestion jobs: audit incoming files, merge them into stores, or process them as streams.

An inbox is a directory of Parquet files with one row per ingested line. Multiple streaming jobs can consume the same
inbox, each with its own state directory. A streaming job stops after processing all available data, unless ``every``
sets a processing-time trigger interval such as ``1 minute``.
"""

from pyspark.sql import DataFrame, SparkSession

from termspace.linalg.layouts import to_dense
from termspace.operators.lsa import LsaModel
from termspace.operators.records import audit_files, repeated_ids
from termspace.plans.maintenance import CountedCorpusStore, DocumentStore
from termspace.sources.matrix_files import DenseFormat
from termspace.sources.parquet import save_table
from termspace.sources.text_files import (
    INGESTED_LINES_SCHEMA,
    read_ingested_lines,
    read_dictionary,
)
from termspace.streaming.dumps import DailyTopWordsJob, TokenLogJob
from termspace.streaming.job import StreamJob
from termspace.streaming.matrices import IncrementalRFactorJob, IncrementalSvdJob
from termspace.streaming.tokens import (
    DocumentVectorsJob,
    IncrementalDictionaryJob,
    TermStatisticsJob,
)


def audit_dump(spark: SparkSession, dump: str, output: str) -> None:
    """Report invalid lines per dump file in OUTPUT/files, and duplicate ids in OUTPUT/repeated_ids."""
    lines = read_ingested_lines(spark, dump)
    save_table(audit_files(lines), f"{output}/files")
    save_table(repeated_ids(lines), f"{output}/repeated_ids")


def merge_documents(spark: SparkSession, dump: str, store: str, delivery: str) -> None:
    """Upsert dump files into a document store, keeping the latest text for each id."""
    DocumentStore(spark, store).merge(read_ingested_lines(spark, dump), delivery)


def merge_tokens(spark: SparkSession, tokens: str, store: str, delivery: str) -> None:
    """Upsert token lines into a corpus store and update its document frequencies."""
    CountedCorpusStore(spark, store).merge(read_ingested_lines(spark, tokens), delivery)


def deliver(spark: SparkSession, files: str, inbox: str) -> None:
    """Append the lines of dump or token files to an inbox. A file can be resent after complete lines are appended."""
    read_ingested_lines(spark, files).write.mode("append").parquet(inbox)


def _run_streaming_job(job: StreamJob, stream: DataFrame, every: str | None) -> None:
    if every:
        job.start(stream, processingTime=every).awaitTermination()
    else:
        job.catch_up(stream)


def _read_delivery_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return spark.readStream.schema(INGESTED_LINES_SCHEMA).parquet(inbox)


def _read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.text(path).toDF("line")


def stream_tokens(
    spark: SparkSession,
    inbox: str,
    state: str,
    stop_words: DataFrame,
    every: str | None = None,
) -> None:
    """Append the stemmed tokens of an inbox's dump lines to a table."""
    _run_streaming_job(
        TokenLogJob(spark, state, stop_words),
        _read_delivery_stream(spark, inbox),
        every,
    )


def stream_top_words(
    spark: SparkSession,
    inbox: str,
    state: str,
    stop_words: DataFrame,
    k: int = 10,
    every: str | None = None,
) -> None:
    """Maintain the K most frequent words per day in an inbox's dump lines."""
    _run_streaming_job(
        DailyTopWordsJob(spark, state, stop_words, k),
        _read_delivery_stream(spark, inbox),
        every,
    )


def stream_statistics(
    spark: SparkSession, inbox: str, state: str, every: str | None = None
) -> None:
    """Maintain the count, document frequency and IDF of every term in an inbox's token lines."""
    _run_streaming_job(
        TermStatisticsJob(spark, state), _read_delivery_stream(spark, inbox), every
    )


def stream_dictionary(
    spark: SparkSession,
    inbox: str,
    dictionary: str,
    state: str,
    every: str | None = None,
) -> None:
    """Extend an initial dictionary with stable ids for the new terms in an inbox's token lines."""
    _run_streaming_job(
        IncrementalDictionaryJob(spark, state, read_dictionary(spark, dictionary)),
        _read_delivery_stream(spark, inbox),
        every,
    )


def stream_vectors(
    spark: SparkSession, inbox: str, model: str, state: str, every: str | None = None
) -> None:
    """Maintain document vectors for an inbox's token lines, projected into a saved model's latent space."""
    _run_streaming_job(
        DocumentVectorsJob(spark, state, LsaModel.load(spark, model).space()),
        _read_delivery_stream(spark, inbox),
        every,
    )


def stream_r(
    spark: SparkSession,
    arrivals: str,
    state: str,
    columns: int,
    every: str | None = None,
) -> None:
    """Maintain the R factor of a dense matrix whose rows arrive in new files."""
    rows = to_dense(
        DenseFormat(columns, weights=True).parse(_read_text_stream(spark, arrivals)),
        columns,
    )
    _run_streaming_job(IncrementalRFactorJob(spark, state, columns), rows, every)


def stream_svd(
    spark: SparkSession,
    arrivals: str,
    state: str,
    columns: int,
    rank: int = 100,
    every: str | None = None,
) -> None:
    """Maintain the top singular values and right vectors of a dense count matrix whose rows arrive in new files."""
    _run_streaming_job(
        IncrementalSvdJob(spark, state, columns, rank),
        _read_text_stream(spark, arrivals),
        every,
    )
