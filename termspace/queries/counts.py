"""Format conversions and decompositions of the dense count matrix in ``tf_lines``."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, signum, size, substring_index, when

from termspace.functions.arrays import format_sparse_vector
from termspace.functions.scores import score_sort_key
from termspace.linalg.exact import (
    Spectrum,
    predict_top_entries,
    compute_row_residuals,
    sparse_r_factor,
)
from termspace.linalg.layouts import (
    explode_dense_rows,
    distribute_matrix,
    create_small_df,
    explode_sparse_rows,
)
from termspace.operators.coherence import get_top_term_indices, compute_topic_coherence
from termspace.operators.search import scan_nearest
from termspace.plans import matrix_jobs
from termspace.queries.shapes import by_component
from termspace.runtime.batches import to_vectors
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import top_k_rows_per_group
from termspace.runtime.workspace import materialize, new_scratch_path
from termspace.sources import text_files
from termspace.sources.tables import TF_FORMAT, TableReader

RANK = 100


def _fit_exact_model(rows: DataFrame) -> Spectrum:
    return Spectrum.from_r(sparse_r_factor(rows, TF_FORMAT.width)).truncated(RANK)


def export_dense_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Export each stored document as a line of dense term counts over the stored dictionary and return the lines."""
    reader = TableReader(spark, folder)
    output_path = new_scratch_path(spark, "counts")
    matrix_jobs.export_dense_counts(reader.corpus(), reader.dictionary(), output_path)
    doc_id = substring_index("line", ",", 1).cast("bigint")
    return text_files.read_lines(spark, output_path).select(
        doc_id.alias("doc_id"), "line"
    )


def dense_text_to_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return valid lines as sparse rows. Malformed lines are quarantined with a rejection reason."""
    lines = TableReader(spark, folder).spread("tf_lines")
    valid_rows = matrix_jobs.load_dense_counts(
        lines, new_scratch_path(spark, "sparse"), TF_FORMAT.width
    ).accepted
    entries = format_sparse_vector(col("indices"), col("values"))
    return valid_rows.select(
        "line_id", "row_id", size("indices").alias("nnz"), entries.alias("entries")
    )


def tf_file_to_tfidf_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full TF-IDF matrix as dense lines and return the weight of each non-zero count."""
    lines = TableReader(spark, folder).spread("tf_lines")
    rows = matrix_jobs.reweigh_dense_counts(
        lines, new_scratch_path(spark, "tfidf"), TF_FORMAT.width
    )
    return explode_sparse_rows(rows, "term_no", "tfidf").select(
        "line_id", "term_no", "row_id", "tfidf"
    )


def name_matrix_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each matrix column's term from a dictionary file, with its document frequency and total count."""
    reader = TableReader(spark, folder)
    dictionary_path = new_scratch_path(spark, "dictionary")
    text_files.write_dictionary(reader.dictionary(), dictionary_path)
    entries = explode_sparse_rows(reader.count_rows(), "term_id")
    totals = entries.groupBy("term_id").agg(
        count("*").alias("df"), F.sum("value").alias("n")
    )
    term_stats = text_files.read_dictionary(spark, dictionary_path).join(
        totals, "term_id", "left"
    )
    return term_stats.fillna(0, ["df", "n"]).withColumnRenamed("term_id", "term_no")


def tf_file_to_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Return Sigma and V of the rank-100 randomized SVD. U is written alongside them with its row ids."""
    matrix_path = TableReader(spark, folder).as_text_files("tf_lines")
    svd = matrix_jobs.decompose_dense_counts(
        spark, matrix_path, new_scratch_path(spark, "svd"), width=TF_FORMAT.width
    )
    loadings = explode_dense_rows(svd.right_vectors(), "component", "loading")
    sigma = by_component(svd.sigma).alias("sigma")
    return loadings.select(
        "component", col("col_id").alias("term_no"), sigma, "loading"
    )


def singular_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact singular values above 1e-5 times the largest, with their cumulative energy ratio."""
    r_factor = sparse_r_factor(TableReader(spark, folder).count_rows(), TF_FORMAT.width)
    return Spectrum.from_r(r_factor, floor=1e-5).singular_values(spark)


def lsa_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 terms by absolute loading for each leading component of the exact SVD.

    Each component's sign is normalized so that its top term has a positive loading.
    """
    reader = TableReader(spark, folder)
    model = _fit_exact_model(reader.count_rows())
    loadings = explode_dense_rows(
        distribute_matrix(spark, model.v, "term_id"), "component", "loading"
    )
    top_loadings = top_k_rows_per_group(
        loadings,
        ["component"],
        [score_sort_key(F.abs("loading")).desc(), "term_id"],
        10,
    )
    sign = signum(
        first("loading").over(Window.partitionBy("component").orderBy("place"))
    )
    topic_terms = top_loadings.withColumn("loading", col("loading") * sign).join(
        reader.dictionary(), "term_id"
    )
    return topic_terms.select(
        "component",
        "place",
        "term",
        "loading",
        by_component(model.sigma).alias("sigma"),
    )


def lsa_topic_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the topic coherence (-1 to 1) of the top 10 terms of each leading component of the exact SVD."""
    rows = materialize(
        TableReader(spark, folder).count_rows().select("indices", "values")
    )
    model = _fit_exact_model(rows)
    coherence = compute_topic_coherence(rows, get_top_term_indices(model.v))
    components = np.arange(len(model.sigma), dtype=np.int32)
    return create_small_df(
        spark, component=components, sigma=model.sigma, coherence=coherence
    )


def lsa_related_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's 5 nearest neighbours by cosine similarity between rows of ``V * Sigma``.

    Terms with a near-zero latent vector are excluded.
    """
    reader = TableReader(spark, folder)
    model = _fit_exact_model(reader.count_rows())
    norms = np.linalg.norm(model.v * model.sigma, axis=1)
    term_ids = np.flatnonzero(norms > 1e-6 * model.sigma.max(initial=0))
    unit_vectors = model.v[term_ids] * model.sigma / norms[term_ids, None]

    candidates = scan_nearest(
        create_small_df(spark, doc_id=term_ids, vec=to_vectors(unit_vectors)),
        term_ids,
        unit_vectors,
        6,
    )
    neighbours = candidates.toDF("term_id", "rank", "other_id", "score").filter(
        col("term_id") != col("other_id")
    )
    dictionary_df = reader.dictionary()
    top_neighbours = top_k_rows_per_group(neighbours, ["term_id"], ["rank"], 5).join(
        dictionary_df, "term_id"
    )
    return top_neighbours.join(
        dictionary_df.toDF("other_id", "other_term"), "other_id"
    ).select("term", "place", "other_term", "score")


def lsa_suggested_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 terms absent from each row, ranked by their predicted score in the exact rank-100 model."""
    reader = TableReader(spark, folder)
    rows = materialize(reader.count_rows().drop("row_id"))
    predictions = predict_top_entries(
        rows, _fit_exact_model(rows).v, k=5, above=0.001
    ).withColumnRenamed("col_id", "term_id")
    return (
        Lookup(reader.dictionary(), "term_id")
        .join(predictions)
        .select("line_id", "place", "term", "score")
    )


def lsa_row_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's L2 norm and its reconstruction error under the exact rank-100 model.

    Residuals below 0.1% of the norm are reported as 0.
    """
    rows = materialize(TableReader(spark, folder).count_rows().drop("row_id"))
    residual = when(col("residual") < 0.001 * col("norm"), 0.0).otherwise(
        col("residual")
    )
    return compute_row_residuals(rows, _fit_exact_model(rows).v).withColumn(
        "residual", residual
    )
