"""Queries over the XML dump in ``dump_lines``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, substring_index

from termspace.functions.markup import extract_row_text
from termspace.functions.porter import stem_words
from termspace.functions.text import raw_words
from termspace.operators import records
from termspace.operators.analysis import analyse_dump, tokenize
from termspace.operators.counting import term_counts, top_terms
from termspace.operators.sketches import estimate_vocabulary_size
from termspace.operators.weights import build_idf_table
from termspace.plans import matrix_jobs, text_jobs
from termspace.plans.dump_to_model import build_model
from termspace.runtime.ordering import top_k_rows
from termspace.runtime.workspace import new_scratch_path
from termspace.sources.tables import TableReader
from termspace.sources.text_files import read_lines


def _prepare_dump_files(spark: SparkSession, folder: str) -> str:
    return TableReader(spark, folder).as_text_files("dump_lines")


def _load_analysed_dump(spark: SparkSession, folder: str) -> DataFrame:
    return analyse_dump(
        read_lines(spark, _prepare_dump_files(spark, folder)),
        TableReader(spark, folder).stop_words(),
    )


def extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's id and cleaned text, plus the text from a greedy match up to the line's last quote."""
    lines = TableReader(spark, folder).dump_lines()
    greedy_text = records.clean_text(extract_row_text(col("line"), greedy=True))
    documents = records.extract_documents(lines.withColumn("greedy_text", greedy_text))
    return documents.select("doc_id", "text", "greedy_text")


def preview_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 4 cleaned records, ordered by id and text."""
    return top_k_rows(
        records.extract_documents(TableReader(spark, folder).dump_lines()),
        ["doc_id", "text"],
        4,
    )


def parse_xml_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse well-formed XML rows into a typed table with decoded text. All other lines are quarantined."""
    return text_jobs.load_documents(
        spark, _prepare_dump_files(spark, folder), new_scratch_path(spark, "documents")
    ).accepted


def dump_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's valid records and its rejected lines by rejection reason."""
    return records.audit_files(TableReader(spark, folder).dump_lines(*records.LINE_KEY))


def repeated_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids that appear on more than one line, with their distinct file and text counts."""
    return records.repeated_ids(
        TableReader(spark, folder).dump_lines(*records.LINE_KEY)
    )


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and approximate distinct counts of raw words, per file and overall."""
    texts = (
        TableReader(spark, folder)
        .dump_lines("file_name")
        .withColumnRenamed("line", "text")
    )
    return estimate_vocabulary_size(tokenize(texts, raw_words), "file_name")


def raw_word_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct raw words in the unparsed dump files."""
    return text_jobs.list_raw_words(
        spark, _prepare_dump_files(spark, folder), new_scratch_path(spark, "words")
    ).toDF("word")


def xml_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each raw word in the decoded text."""
    return text_jobs.count_words(
        spark, _prepare_dump_files(spark, folder), new_scratch_path(spark, "counts")
    ).toDF("word", "n")


def xml_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequent raw words in the decoded text."""
    top_words_df = text_jobs.top_words(
        spark,
        _prepare_dump_files(spark, folder),
        new_scratch_path(spark, "top-words"),
        k=10,
    )
    return top_terms(top_words_df, 10).toDF("place", "word", "n")


def xml_most_frequent_word(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent raw word in the decoded text, including ties."""
    top_words_df = text_jobs.most_frequent_words(
        spark, _prepare_dump_files(spark, folder), new_scratch_path(spark, "top-word")
    )
    return top_words_df.toDF("word", "n")


def stem_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word with its stem, its count and the total count of all words sharing that stem."""
    counts = term_counts(
        tokenize(records.extract_documents(TableReader(spark, folder).dump_lines()))
    )
    stemmed = counts.select(
        col("term").alias("word"), stem_words(col("term"))[0].alias("stem"), "n"
    )
    return stemmed.withColumn("stem_n", F.sum("n").over(Window.partitionBy("stem")))


def xml_to_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the dump into token files and return the line written for each document."""
    output_path = new_scratch_path(spark, "tokens")
    text_jobs.tokenize_dump(
        spark,
        _prepare_dump_files(spark, folder),
        output_path,
        TableReader(spark, folder).stop_words(),
    )
    doc_id = substring_index("line", ",", 1).cast("bigint")
    return read_lines(spark, output_path).select(
        doc_id.alias("doc_id"), col("line").alias("token_line")
    )


def xml_to_idf_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stem's document frequency, IDF and smoothed IDF."""
    return build_idf_table(_load_analysed_dump(spark, folder))


def xml_to_tfidf_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the TF-IDF matrix and return one row per entry, with its term id and term."""
    dump_path = _prepare_dump_files(spark, folder)
    stop_words = TableReader(spark, folder).stop_words()
    rows = matrix_jobs.build_tfidf_matrix(
        spark, dump_path, new_scratch_path(spark, "tfidf"), stop_words
    )
    entries = inline(arrays_zip("indices", "terms", "counts", "values")).alias(
        "term_id", "term", "tf", "tfidf"
    )
    return rows.select(col("row_id").alias("doc_id"), entries)


def _compute_r_factor(spark: SparkSession, folder: str, n_terms: int) -> DataFrame:
    dump_path = _prepare_dump_files(spark, folder)
    stop_words = TableReader(spark, folder).stop_words()
    return matrix_jobs.factor_dump(
        spark, dump_path, new_scratch_path(spark, "r-factor"), stop_words, n_terms
    )


def xml_to_r_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the R factor of the TF-IDF matrix over the top 20 stems by document frequency."""
    return _compute_r_factor(spark, folder, 20)


def xml_to_stored_r_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the R factor over the top 1,000 stems by document frequency, even if it is rank-deficient."""
    return _compute_r_factor(spark, folder, 1000)


def compare_analysis_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's count and document frequency for each combination of analysis settings.

    The settings are greedy text extraction and replacing XML entities with spaces, each on or off.
    """
    dump_path = _prepare_dump_files(spark, folder)
    stop_words = TableReader(spark, folder).stop_words()
    return text_jobs.compare_settings(
        spark, dump_path, new_scratch_path(spark, "terms"), stop_words
    )


def xml_to_lsa_model(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the rank-100 LSA model with the staged job and return its singular values and matrix shape."""
    dump_path = _prepare_dump_files(spark, folder)
    stop_words = TableReader(spark, folder).stop_words()
    return build_model(
        spark, dump_path, new_scratch_path(spark, "model"), stop_words
    ).drop("energy")
