"""Readers and writers for Parquet tables consumed by downstream jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from termspace.runtime.session import run_concurrently
from termspace.sources.filesystem import Location, replacing

_LAYOUT_FILE = "_LAYOUT.json"
_POSTINGS_SCHEMA = "term string, doc_id bigint, tf bigint, df bigint, bucket int"


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, replacing any existing output, and return a DataFrame that reads it back."""
    with replacing(frame.sparkSession, path) as folder:
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_tables(folder: str, **frames: DataFrame) -> dict[str, DataFrame]:
    """Write several tables concurrently with ``save_table``, each to ``folder/<name>``."""
    spark = next(iter(frames.values())).sparkSession
    writes = (
        partial(save_table, frame, f"{folder}/{name}") for name, frame in frames.items()
    )
    return dict(zip(frames, run_concurrently(spark, *writes)))


def _term_bucket(term: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(term), lit(n_buckets)).cast("int")


def save_postings(postings: DataFrame, path: str, n_buckets: int = 16) -> None:
    """Write ``term, doc_id, tf, df`` postings so that a single term can be read without a full scan.

    The output is partitioned by term hash and sorted, so Parquet statistics can skip other terms in a partition.
    Range partitioning also includes ``doc_id``, so a very frequent term is spread across many tasks and files.
    """
    sort_cols = ["bucket", "term", "doc_id"]
    bucketed = postings.select(
        "term",
        "doc_id",
        "tf",
        "df",
        _term_bucket(col("term"), n_buckets).alias("bucket"),
    )
    writer = (
        bucketed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .write.partitionBy("bucket")
    )
    with replacing(postings.sparkSession, path) as folder:
        # Without truncation, one very long term would make Parquet omit a row group's statistics.
        writer.option("parquet.statistics.truncate.length", 64).parquet(folder)
        Location(postings.sparkSession, f"{folder}/{_LAYOUT_FILE}").create_json(
            {"n_buckets": n_buckets}
        )


def read_postings(spark: SparkSession, path: str, term: str | None = None) -> DataFrame:
    """Read the postings written by ``save_postings``, optionally filtered to a single term."""
    postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)
    if term is not None:
        n_buckets = Location(spark, f"{path}/{_LAYOUT_FILE}").read_json()["n_buckets"]
        postings = postings.filter(
            (col("bucket") == _term_bucket(lit(term), n_buckets))
            & (col("term") == term)
        )
    return postings.drop("bucket")
