"""Queries that expose the intermediate results of individual pipeline steps, for inspecting data between stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, posexplode

from termspace.functions import text
from termspace.functions.arrays import join_with_commas
from termspace.linalg import blocks, layouts, products, qr, svd
from termspace.operators import records
from termspace.operators.analysis import tokenize
from termspace.operators.lsa import fit_counts
from termspace.queries.shapes import decomposition_entries
from termspace.runtime.workspace import new_scratch_path
from termspace.sources import text_files
from termspace.sources.matrix_files import DenseFormat
from termspace.sources.parquet import save_table
from termspace.sources.tables import TALL_WIDTH, TableReader


def read_token_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid line of the token files into a document id and its tokens."""
    docs = text_files.read_token_lines(
        spark, TableReader(spark, folder).as_text_files("token_lines")
    )
    return docs.withColumn("tokens", join_with_commas(col("tokens")))


def read_word_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the word list file and return each word with its assigned term id."""
    return text_files.read_word_list(
        spark, TableReader(spark, folder).as_text_files("word_list")
    )


def filter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file name and line number of each dump line that contains a valid record."""
    return records.filter_records(TableReader(spark, folder).read("dump_lines")).select(
        *records.LINE_KEY
    )


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's id and raw, unmodified text."""
    return records.extract_fields(TableReader(spark, folder).dump_lines())


def strip_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the XML entities in each record's text with spaces, so words around a line break are not merged."""
    return records.extract_documents(
        TableReader(spark, folder).dump_lines(), entity_replacement=" "
    )


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw words of each plain-text document, joined by single spaces."""
    docs = tokenize(TableReader(spark, folder).spread("documents"), text.raw_words)
    return docs.select("doc_id", array_join("tokens", " ").alias("words"))


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's stemmed tokens, before stop word removal."""
    docs = tokenize(
        records.extract_documents(TableReader(spark, folder).dump_lines()),
        text.stemmed_tokens,
    )
    return docs.select("doc_id", join_with_commas(col("tokens")).alias("stems"))


def write_dense_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the tall matrix through sparse rows and the dense text format, and return its entries."""
    dense_format = DenseFormat(TALL_WIDTH, weights=True)
    output_path = new_scratch_path(spark, "matrix")
    dense_format.write(
        layouts.to_sparse(TableReader(spark, folder).tall_rows()), output_path
    )
    return layouts.explode_dense_rows(
        layouts.to_dense(dense_format.read(spark, output_path), TALL_WIDTH), "j"
    )


def block_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stack the tall matrix into blocks of 500 rows and return the entries of each block."""
    blocks_df = blocks.stack_blocks(
        blocks.block_rows(TableReader(spark, folder).tall_rows())
    )
    return layouts.explode_dense_rows(
        blocks_df.select("block_id", posexplode("matrix").alias("i", "vec")), "j"
    )


def outer_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of the per-row sparse-dense outer products that ``transpose_multiply`` sums."""
    reader = TableReader(spark, folder)
    return products.outer_products(reader.cells(), reader.tall_rows())


def merge_r(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tall matrix's R factor by merging the R factors of small, randomly assigned row blocks."""
    blocked_rows = blocks.assign_random_blocks(
        TableReader(spark, folder).tall_rows(), TALL_WIDTH
    )
    return (
        qr.r_factor(qr.compute_block_r_factors(blocked_rows, TALL_WIDTH), TALL_WIDTH)
        .entries(spark)
        .drop("n_rows")
    )


def qr_reconstruct(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the tall matrix from R and a saved Q, reporting each row's maximum absolute error."""
    rows = TableReader(spark, folder).tall_rows()
    factors = qr.tall_skinny_qr(rows, TALL_WIDTH)
    reconstructed = qr.reconstruct(
        save_table(factors.q(), new_scratch_path(spark, "q")), factors.r, rows
    )
    return layouts.explode_dense_rows(reconstructed, "j").select(
        "row_id", "j", "value", "residual"
    )


def randomized_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Return the randomized SVD factors ``u``, ``s`` and ``v`` of the full count matrix, with no power iterations.

    Also writes the dictionary that maps the rows of ``v`` to terms.
    """
    model = fit_counts(
        TableReader(spark, folder).corpus(), svd.SvdSettings(power_iterations=0)
    )
    text_files.write_dictionary(model.dictionary, new_scratch_path(spark, "dictionary"))
    return decomposition_entries(model.svd)
