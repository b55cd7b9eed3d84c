"""Jobs that build, convert and decompose stored term matrices. Each overwrites its previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit, when

from termspace.linalg.exact import sparse_r_factor
from termspace.linalg.layouts import explode_dense_rows, distribute_matrix, to_dense
from termspace.linalg.sparse import SparseMatrix
from termspace.linalg.svd import Decomposition, SvdSettings, randomized_svd
from termspace.operators.analysis import analyse_dump
from termspace.operators.dictionary import count_matrix, get_next_term_id
from termspace.operators.weights import TfIdf, reweigh_counts
from termspace.plans.factor_jobs import save_decomposition, store_qr
from termspace.plans.text_jobs import LoadResult
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import top_k_rows
from termspace.runtime.session import run_concurrently
from termspace.runtime.workspace import materialize, materialize_and_measure
from termspace.sources.matrix_files import DenseFormat, write_sparse_matrix
from termspace.sources.parquet import save_table
from termspace.sources.text_files import (
    read_dictionary,
    read_lines,
    read_token_lines,
    write_dictionary,
)


def build_tfidf_matrix(
    spark: SparkSession,
    dump: str,
    output: str,
    stop_words: DataFrame,
    dense: bool = False,
    greedy: bool = False,
    spaced: bool = False,
) -> DataFrame:
    """Write the TF-IDF matrix of an XML dump to OUTPUT/matrix, and its column names to OUTPUT/dictionary.

    The matrix has one line per document, in sparse format unless ``dense`` is set. Returns the sparse rows with
    their ``terms`` and ``counts``.
    """
    tfidf = TfIdf.fit(analyse_dump(read_lines(spark, dump), stop_words, greedy, spaced))
    dictionary, n_terms = tfidf.dictionary()
    rows = materialize(tfidf.rows(dictionary).withColumnRenamed("doc_id", "row_id"))
    write_matrix = (
        DenseFormat(n_terms, weights=True).write if dense else write_sparse_matrix
    )
    run_concurrently(
        spark,
        lambda: write_matrix(rows, f"{output}/matrix"),
        lambda: write_dictionary(dictionary, f"{output}/dictionary"),
    )
    return rows


def export_dense_counts(docs: DataFrame, dictionary: DataFrame, output: str) -> None:
    """Write documents as a dense count matrix with one column per dictionary index."""
    rows = count_matrix(
        docs.select(col("doc_id").alias("row_id"), "tokens"), dictionary
    )
    DenseFormat(get_next_term_id(dictionary)).write(rows, output)


def export_token_counts(
    spark: SparkSession, tokens: str, dictionary: str, output: str
) -> None:
    """Write token lines as a dense count matrix with one column per dictionary index."""
    export_dense_counts(
        read_token_lines(spark, tokens), read_dictionary(spark, dictionary), output
    )


def _resolve_dense_format(lines: DataFrame, width: int | None) -> DenseFormat:
    return DenseFormat.of_most_lines(lines) if width is None else DenseFormat(width)


def load_dense_counts(
    lines: DataFrame, output: str, width: int | None = None
) -> LoadResult:
    """Load a dense count matrix into the sparse table OUTPUT/rows, writing malformed lines to OUTPUT/rejected."""
    count_format = _resolve_dense_format(lines, width)
    is_rejected = col("defect").isNotNull()
    validated, metrics = materialize_and_measure(
        count_format.check(lines).withColumn("line", when(is_rejected, col("line"))),
        rejected=count_if(is_rejected),
    )
    valid_rows = (
        validated.filter(~is_rejected)
        .drop("line", "defect")
        .withColumn("size", lit(count_format.width))
    )
    return LoadResult(
        save_table(valid_rows, f"{output}/rows"),
        save_table(
            validated.filter(is_rejected).select(*lines.columns, "defect"),
            f"{output}/rejected",
        ),
        metrics["n_rows"] - metrics["rejected"],
        metrics["rejected"],
    )


def reweigh_dense_counts(
    lines: DataFrame, output: str, width: int | None = None
) -> DataFrame:
    """Convert a dense count matrix to a dense TF-IDF matrix.

    Returns the weights as sparse rows with one entry per nonzero count.
    """
    count_format = _resolve_dense_format(lines, width)
    rows = materialize(reweigh_counts(materialize(count_format.parse(lines))))
    DenseFormat(count_format.width, weights=True).write(rows, output)
    return rows


def factor_dense_matrix(
    spark: SparkSession, matrix: str, output: str, width: int | None = None
) -> None:
    """Write the QR factorization of a tall, dense, real-valued matrix to OUTPUT/q and OUTPUT/r."""
    lines = read_lines(spark, matrix)
    float_format = DenseFormat(_resolve_dense_format(lines, width).width, weights=True)
    store_qr(
        to_dense(materialize(float_format.parse(lines)), float_format.width),
        float_format.width,
        output,
    )


def factor_dump(
    spark: SparkSession,
    dump: str,
    output: str,
    stop_words: DataFrame,
    size: int = 1000,
    greedy: bool = False,
    spaced: bool = False,
) -> DataFrame:
    """Write the R factor of an XML dump's TF-IDF matrix to OUTPUT/r, and its column names to OUTPUT/dictionary.

    The columns are the top SIZE terms by document frequency. Q is not computed, so they may be linearly dependent.
    Returns the upper triangle of R as ``i, j, term, value``.
    """
    tfidf = TfIdf.fit(
        analyse_dump(read_lines(spark, dump), stop_words, greedy, spaced).select(
            "tokens"
        )
    )
    top_terms = top_k_rows(tfidf.statistics(), [desc("df"), "term"], size)
    dictionary, metrics = materialize_and_measure(
        top_terms.withColumn("term_id", col("place") - 1)
    )
    factor = sparse_r_factor(tfidf.rows(dictionary), metrics["n_rows"])
    write_dictionary(dictionary, f"{output}/dictionary")
    r = save_table(distribute_matrix(spark, factor.r, "i"), f"{output}/r")
    upper_triangle = explode_dense_rows(r, "term_id").filter(col("i") <= col("term_id"))
    with_terms = Lookup(dictionary.select("term_id", "term"), "term_id").join(
        upper_triangle
    )
    return with_terms.select(
        col("i").cast("int"), col("term_id").alias("j"), "term", "value"
    )


def decompose_dense_counts(
    spark: SparkSession,
    matrix: str,
    output: str,
    settings: SvdSettings = SvdSettings(),
    width: int | None = None,
) -> Decomposition:
    """Write the truncated SVD of a dense count matrix to OUTPUT/u, OUTPUT/sigma and OUTPUT/v."""
    lines = read_lines(spark, matrix)
    count_format = _resolve_dense_format(lines, width)
    svd = randomized_svd(
        SparseMatrix.from_rows(
            count_format.parse(lines), count_format.width, settings.width
        ),
        settings,
    )
    save_decomposition(svd, output)
    return svd
