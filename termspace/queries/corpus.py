"""Tokenization, vocabulary and term weighting queries over ``documents``, ``doc_tokens`` and ``token_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    size,
)

from termspace.functions.arrays import join_with_commas, format_sparse_vector
from termspace.operators import analysis, cooccurrence, counting, dictionary
from termspace.operators.related import find_related_documents
from termspace.operators.search import search_by_terms
from termspace.operators.sketches import estimate_frequent_terms
from termspace.operators.weights import TfIdf
from termspace.plans import text_jobs
from termspace.runtime.workspace import materialize, new_scratch_path
from termspace.sources import parquet, text_files
from termspace.sources.tables import TableReader


def _load_tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.tokenize(TableReader(spark, folder).spread("documents"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per lowercase token in each plain-text document, with its position."""
    tokens_df = _load_tokenized_documents(spark, folder).select(
        "doc_id", posexplode_outer("tokens").alias("pos", "token")
    )
    return tokens_df.filter(col("pos").isNotNull())


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove stop words from each plain-text document and count the retained and removed tokens."""
    docs = _load_tokenized_documents(spark, folder).withColumn(
        "n_tokens", size("tokens")
    )
    n_kept = size("tokens").cast("bigint")
    return analysis.remove_words(docs, TableReader(spark, folder).stop_words()).select(
        "doc_id",
        array_join("tokens", " ").alias("kept"),
        n_kept.alias("n_kept"),
        (col("n_tokens") - n_kept).alias("n_removed"),
    )


def document_table_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the term frequency and TF-IDF weight of each unstemmed word in each plain-text document."""
    return (
        TfIdf.fit(_load_tokenized_documents(spark, folder))
        .cells()
        .select("doc_id", "term", "tf", "tfidf")
    )


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return size statistics for the stored corpus, including its document-term matrix shape and non-zero count."""
    return counting.corpus_size(TableReader(spark, folder).corpus())


def build_term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ids to the stored corpus's terms in code point order, write the dictionary file and read it back."""
    output_path = new_scratch_path(spark, "dictionary")
    text_files.write_dictionary(
        dictionary.build_dictionary(TableReader(spark, folder).corpus()), output_path
    )
    return text_files.read_dictionary(spark, output_path)


def select_word_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write the most frequent terms as a word list and return them with their cumulative token coverage."""
    word_list_df = dictionary.build_word_list(
        materialize(counting.term_counts(TableReader(spark, folder).corpus()))
    )
    text_files.write_word_list(word_list_df, new_scratch_path(spark, "word-list"))
    return word_list_df


def keep_listed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each stored document to the tokens in the word list and count the dropped tokens."""
    reader = TableReader(spark, folder)
    docs = analysis.keep_words(
        reader.corpus().withColumn("n_tokens", size("tokens")), reader.word_list()
    )
    n_dropped = (col("n_tokens") - size("tokens")).cast("bigint")
    return docs.select(
        "doc_id",
        join_with_commas(col("tokens")).alias("kept"),
        n_dropped.alias("n_dropped"),
    )


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each stored document's tokens as term ids and write the dictionary needed to decode them."""
    docs = TableReader(spark, folder).corpus()
    dictionary_df = dictionary.build_dictionary(docs)
    text_files.write_dictionary(dictionary_df, new_scratch_path(spark, "dictionary"))
    return dictionary.encode_tokens(docs, dictionary_df).withColumn(
        "term_ids", join_with_commas(col("term_ids"))
    )


def documents_containing_words(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the document frequency in the stored corpus of each word in the word list."""
    reader = TableReader(spark, folder)
    doc_frequencies = counting.count_documents_containing(
        reader.corpus(), reader.word_list()
    )
    return doc_frequencies.select(col("term").alias("word"), "term_id", "df")


def word_document_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sparse term-document counts to a postings table optimized for term lookups and read it back."""
    output_path = new_scratch_path(spark, "postings")
    parquet.save_postings(
        TfIdf.fit(TableReader(spark, folder).corpus()).cells(), output_path
    )
    return parquet.read_postings(spark, output_path)


def term_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shared document count and the dot product of count vectors for each pair of word list terms."""
    reader = TableReader(spark, folder)
    return cooccurrence.term_cooccurrence(reader.corpus(), reader.word_list())


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 terms by TF-IDF weight for each stored document."""
    return TfIdf.fit(TableReader(spark, folder).corpus()).keywords(10)


def tfidf_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by TF-IDF cosine similarity for each search request."""
    reader = TableReader(spark, folder)
    return search_by_terms(TfIdf.fit(reader.corpus()), reader.requests(), k=10)


def tfidf_related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5 nearest neighbours with a TF-IDF cosine similarity of at least 0.7."""
    return find_related_documents(
        TfIdf.fit(TableReader(spark, folder).corpus()), k=5, threshold=0.7
    )


def token_files_to_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each term in the incoming token files, then write and return the counts."""
    tokens_path = TableReader(spark, folder).as_text_files("token_lines")
    return text_jobs.count_terms(spark, tokens_path, new_scratch_path(spark, "counts"))


def token_files_to_word_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a bag-of-words vector for each incoming token line, restricted to the word list."""
    tokens_path, word_list_path = map(
        TableReader(spark, folder).as_text_files, ("token_lines", "word_list")
    )
    bags = text_jobs.build_word_bags(
        spark, tokens_path, word_list_path, new_scratch_path(spark, "bags")
    )
    counts = map_values("bag")
    n_tokens = aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)
    return bags.select(
        "doc_id",
        format_sparse_vector(map_keys("bag"), counts).alias("bag"),
        n_tokens.alias("n_tokens"),
    )


def word_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the word list's token coverage for each incoming token file."""
    reader = TableReader(spark, folder)
    return counting.compute_word_list_coverage(
        reader.deliveries("file_name"), reader.word_list(), "file_name"
    )


def union_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Union the vocabularies of the stored corpus and the incoming token files, flagging each term's sources."""
    reader = TableReader(spark, folder)
    return dictionary.union_vocabularies(
        stored=reader.corpus(), delivered=reader.deliveries()
    )


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms that account for at least 0.1% of the incoming tokens, with approximate counts."""
    return estimate_frequent_terms(TableReader(spark, folder).deliveries(), share=0.001)
