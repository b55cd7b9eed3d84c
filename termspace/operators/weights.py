"""TF-IDF weighting: term frequency times ``ln(N / df)``, where ``N`` includes empty documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from termspace.functions.arrays import count_elements
from termspace.functions.scores import score_sort_key, idf, idf_smoothed
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import IndexedRows, index_rows
from termspace.runtime.workspace import materialize_and_measure


def _frequencies(rows: DataFrame, keys: Column, key_name: str) -> tuple[DataFrame, int]:
    """Count the rows per key and the total rows in one pass, by appending a null sentinel key to every row."""
    exploded = rows.select(explode(concat(keys, array(lit(None)))).alias(key_name))
    total_rows = F.max(when(col(key_name).isNull(), col("df")))
    counts, metrics = materialize_and_measure(
        exploded.groupBy(key_name).agg(F.count("*").alias("df")), total=total_rows
    )
    return counts.dropna(), metrics["total"] or 0


def build_idf_table(docs: DataFrame) -> DataFrame:
    """Return ``df``, ``idf`` and ``idf_smoothed`` per ``term``. The corpus is scanned once and not materialized."""
    counts, n_docs = _frequencies(docs, array_distinct("tokens"), "term")
    return counts.withColumns(
        {"idf": idf(col("df"), n_docs), "idf_smoothed": idf_smoothed(col("df"), n_docs)}
    )


def reweigh_counts(rows: DataFrame) -> DataFrame:
    """Convert the ``values`` of sparse count rows to TF-IDF weights. The input is scanned twice."""
    counts, n_rows = _frequencies(rows, col("indices"), "index")
    with_idf = Lookup(
        counts.select("index", idf(col("df"), n_rows).alias("idf")), "index"
    ).each(rows, "indices")
    return with_idf.withColumn(
        "values", zip_with("values", "idf", lambda count, weight: count * weight)
    ).drop("idf")


@dataclass(frozen=True)
class TfIdf:
    """A TF-IDF model fitted to a corpus.

    ``bags`` holds each document as a bag of words: ``tokens`` is replaced by the distinct ``terms`` and their
    ``counts``. It is materialized, so text analysis runs only once regardless of how the weights are used.
    """

    bags: DataFrame
    n_docs: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "TfIdf":
        with_counts = docs.withColumn("bag", count_elements(col("tokens")))
        bags = with_counts.withColumns(
            {"terms": col("bag.item"), "counts": col("bag.n")}
        ).drop("tokens", "bag")
        bags, metrics = materialize_and_measure(bags)
        return cls(bags, metrics["n_rows"])

    def statistics(self) -> DataFrame:
        """Return ``df`` and ``idf`` for each ``term``."""
        counts = (
            self.bags.select(explode("terms").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("df"))
        )
        return counts.withColumn("idf", idf(col("df"), self.n_docs))

    def dictionary(self, common_first: bool = False) -> IndexedRows:
        """Return the term statistics with a zero-based ``term_id``, in code point order or by descending ``df``."""
        return index_rows(
            self.statistics(),
            [desc("df"), "term"] if common_first else ["term"],
            "term_id",
        )

    def cells(self) -> DataFrame:
        """Return one row per document and distinct ``term`` in it, with ``tf``, ``df``, ``idf`` and ``tfidf``."""
        counts = self.bags.select(
            "*", inline(arrays_zip("terms", "counts")).alias("term", "tf")
        )
        with_idf = Lookup(self.statistics(), "term").join(
            counts.drop("terms", "counts")
        )
        return with_idf.withColumn("tfidf", col("tf") * col("idf"))

    def rows(self, dictionary: DataFrame) -> DataFrame:
        """Return sparse TF-IDF rows over a dictionary of ``term``, ``term_id`` and ``idf``, dropping unknown terms.

        ``indices`` are sorted ascending, ``values`` holds the weights, and ``terms`` and ``counts`` align with both.
        """
        joined = Lookup(dictionary.select("term", "term_id", "idf"), "term").each(
            self.bags, "terms"
        )
        matched = F.filter(
            arrays_zip("term_id", "terms", "counts", "idf"),
            lambda entry: entry["term_id"].isNotNull(),
        )
        entries = col("entries")
        array_cols = {
            "indices": entries["term_id"],
            "values": transform(entries, lambda entry: entry["counts"] * entry["idf"]),
            "terms": entries["terms"],
            "counts": entries["counts"],
        }
        return (
            joined.withColumn("entries", sort_array(matched))
            .withColumns(array_cols)
            .drop("term_id", "idf", "entries")
        )

    def weighted_bags(self, idfs: Lookup | None = None) -> DataFrame:
        """Return the bags with TF-IDF ``weights``. With another corpus's ``idfs``, unknown terms get weight 0."""
        weights = zip_with(
            "counts", "idf", lambda count, weight: coalesce(count * weight, lit(0.0))
        )
        return (
            (idfs or self.idf_lookup())
            .each(self.bags, "terms")
            .withColumn("weights", weights)
            .drop("idf")
        )

    def idf_lookup(self) -> Lookup:
        return Lookup(self.statistics().select("term", "idf"), "term")

    def keywords(self, k: int) -> DataFrame:
        """Return each document's top ``k`` terms by ``tfidf`` with their rank as ``place``, sorting within the row."""

        def to_sortable_struct(term: Column, weight: Column) -> Column:
            return struct(
                (-score_sort_key(weight)).alias("rank"),
                term.alias("term"),
                weight.alias("tfidf"),
            )

        top_k = F.slice(
            sort_array(zip_with("terms", "weights", to_sortable_struct)), 1, k
        )
        exploded = self.weighted_bags().select(
            "doc_id", posexplode(top_k).alias("position", "entry")
        )
        return exploded.select(
            "doc_id", (col("position") + 1).alias("place"), "entry.term", "entry.tfidf"
        )
