"""Queries that replay a full table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termspace.functions.arrays import join_with_commas
from termspace.linalg.layouts import explode_dense_rows
from termspace.queries.latent import stored_space
from termspace.runtime.workspace import new_scratch_path
from termspace.sources.tables import TALL_WIDTH, TF_FORMAT, TableReader
from termspace.streaming.dumps import DailyTopWordsJob, TokenLogJob
from termspace.streaming.matrices import IncrementalRFactorJob, IncrementalSvdJob
from termspace.streaming.tokens import (
    DocumentVectorsJob,
    IncrementalDictionaryJob,
    TermStatisticsJob,
)


def stream_xml_to_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stemmed tokens of each deduplicated dump line."""
    reader = TableReader(spark, folder)
    job = TokenLogJob(spark, new_scratch_path(spark, "token-log"), reader.stop_words())
    return (
        job.catch_up(reader.as_stream("dump_lines"))
        .result()
        .withColumn("tokens", join_with_commas(col("tokens")))
    )


def stream_daily_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequent words per creation date, including late-arriving records."""
    reader = TableReader(spark, folder)
    job = DailyTopWordsJob(
        spark, new_scratch_path(spark, "daily-words"), reader.stop_words(), k=10
    )
    return (
        job.catch_up(reader.as_stream("dump_lines"))
        .result()
        .withColumnRenamed("term", "word")
    )


def stream_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, document frequency and IDF of each term in the incoming token lines."""
    job = TermStatisticsJob(spark, new_scratch_path(spark, "term-statistics"))
    return job.catch_up(TableReader(spark, folder).as_stream("token_lines")).result()


def stream_dictionary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the stored dictionary with incoming terms and count the lines that contain each term."""
    reader = TableReader(spark, folder)
    job = IncrementalDictionaryJob(
        spark, new_scratch_path(spark, "dictionary"), reader.dictionary()
    )
    return (
        job.catch_up(reader.as_stream("token_lines"))
        .result()
        .withColumnRenamed("term_id", "term_no")
    )


def stream_lsa_fold_in(spark: SparkSession, folder: str) -> DataFrame:
    """Project the latest version of each incoming document into the stored latent space."""
    job = DocumentVectorsJob(
        spark, new_scratch_path(spark, "vectors"), stored_space(spark, folder)
    )
    return explode_dense_rows(
        job.catch_up(TableReader(spark, folder).as_stream("token_lines")).result(),
        "component",
    )


def stream_r_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tall matrix's R factor incrementally and return its upper triangle."""
    job = IncrementalRFactorJob(spark, new_scratch_path(spark, "r-factor"), TALL_WIDTH)
    return job.catch_up(TableReader(spark, folder).as_stream("tall_rows")).result()


def stream_truncated_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top 100 singular values of the count matrix incrementally."""
    job = IncrementalSvdJob(
        spark, new_scratch_path(spark, "svd"), TF_FORMAT.width, rank=100
    )
    return (
        job.catch_up(TableReader(spark, folder).as_stream("tf_lines"))
        .result()
        .drop("energy")
    )
