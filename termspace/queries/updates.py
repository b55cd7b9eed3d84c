"""Incremental updates that merge deliveries into stored tables and models."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termspace.functions.arrays import join_with_commas
from termspace.linalg.layouts import create_small_df
from termspace.operators import dictionary
from termspace.operators.lsa import fit_counts
from termspace.plans.maintenance import CorpusStore, CountedCorpusStore, DocumentStore
from termspace.plans.model_jobs import add_documents
from termspace.queries.shapes import bigint
from termspace.runtime.workspace import new_scratch_path
from termspace.sources.tables import TableReader
from termspace.sources.text_files import write_dictionary


def upsert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dump into the document table in three deliveries and return the resulting table."""
    store = DocumentStore(spark, new_scratch_path(spark, "documents"))
    for delivery_index, lines in enumerate(
        TableReader(spark, folder).as_deliveries("dump_lines", 3)
    ):
        store.merge(lines, delivery=f"delivery-{delivery_index}")
    return store.documents().drop("arrived_at")


def merge_token_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the token lines into the stored corpus and return each document with its merge action."""
    tables = TableReader(spark, folder)
    store = CorpusStore(spark, new_scratch_path(spark, "corpus")).create(
        tables.corpus()
    )
    store.merge(tables.read("token_lines"), delivery="token_lines")
    return store.documents().select(
        "doc_id", "action", join_with_commas(col("tokens")).alias("tokens")
    )


def refresh_idf_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's stored document frequency before and after merging the token lines, and its new IDF."""
    tables = TableReader(spark, folder)
    store = CountedCorpusStore(spark, new_scratch_path(spark, "corpus")).create(
        tables.corpus()
    )
    old_frequencies = store.frequencies().select("term", col("df").alias("old_df"))
    store.merge(tables.read("token_lines"), delivery="token_lines")
    new_frequencies = store.frequencies().withColumnRenamed("df", "new_df")
    return old_frequencies.join(new_frequencies, "term", "full").fillna(
        0, ["old_df", "new_df"]
    )


def extend_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Append new terms from the deliveries to the stored dictionary, then write and return the full dictionary."""
    tables = TableReader(spark, folder)
    extended = dictionary.extend_dictionary(tables.dictionary(), tables.deliveries())
    write_dictionary(extended, new_scratch_path(spark, "dictionary"))
    return extended.select("term", col("term_id").alias("term_no"), "is_new")


def append_documents_to_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model of the corpus, add the delivered documents, and return the updated singular values."""
    tables = TableReader(spark, folder)
    path = new_scratch_path(spark, "model")
    fit_counts(tables.corpus().select("tokens")).model().save(path)
    model = add_documents(tables.deliveries(), path, delivery="token_lines")
    singular_values = create_small_df(
        spark, component=np.arange(len(model.sigma), dtype=np.int32), sigma=model.sigma
    )
    return singular_values.withColumns(
        {"n_docs": bigint(model.n_docs), "n_terms": bigint(model.n_terms)}
    )
