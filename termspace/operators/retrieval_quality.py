"""Evaluate ranking quality, using labels as relevance judgments and each label's combined text as its query."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from termspace.functions.arrays import squared_l2_norm
from termspace.functions.scores import score_sort_key
from termspace.linalg.layouts import collect_matrix
from termspace.linalg.products import multiply, sum_vectors
from termspace.operators.classification import collect_distinct_labels
from termspace.operators.counting import explode_tokens
from termspace.operators.latent import LatentSpace
from termspace.operators.weights import TfIdf
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import index_rows
from termspace.runtime.workspace import materialize

_METRICS_SCHEMA = (
    "method string, n_relevant bigint, average_precision double, r_precision double"
)


def evaluate_retrieval(
    docs: DataFrame, space: LatentSpace, label_col: str
) -> DataFrame:
    """Compute ``n_relevant``, ``average_precision`` and ``r_precision`` per label and ``method``.

    ``method`` is ``tfidf`` or ``latent``. Each query ranks all labelled documents by cosine similarity, which is 0 for
    a zero vector. Scores are compared at nine decimal places, with ties broken by ascending id. Unlabelled documents
    contribute only to the IDF.
    """
    labels = collect_distinct_labels(docs, label_col)
    if not labels:
        return docs.sparkSession.createDataFrame(
            [], f"{label_col} string, {_METRICS_SCHEMA}"
        )
    label_array = lit(labels)
    docs = docs.select(
        "doc_id",
        "tokens",
        (array_position(label_array, col(label_col)) - 1).alias("own"),
    )
    tfidf_products = _compute_tfidf_products(docs, len(labels)).withColumn(
        "method", lit("tfidf")
    )
    latent_products = _compute_latent_products(docs, space, len(labels)).withColumn(
        "method", lit("latent")
    )
    metrics = _compute_ranking_metrics(tfidf_products.unionByName(latent_products))
    return metrics.select(
        get(label_array, col("ranking.request")).alias(label_col), "ranking.method", "*"
    ).drop("ranking")


def _compute_tfidf_products(docs: DataFrame, n_labels: int) -> DataFrame:
    """Return each labelled document's TF-IDF norm (``length``) and dot products with the unit query vectors (``vec``).

    The dot products are linear in the token counts, so they are computed as a projection with one dimension per query.
    """
    corpus = TfIdf.fit(docs.withColumn("words", col("tokens")))
    idfs = corpus.idf_lookup()
    counts = (
        explode_tokens(docs.dropna(subset="own"), "own").groupBy("own", "term").count()
    )
    weights = materialize(
        idfs.join(counts)
        .withColumn("weight", col("count") * col("idf"))
        .filter("weight > 0")
    )
    query_norms = Lookup(
        weights.groupBy("own").agg(sqrt(F.sum(col("weight") ** 2)).alias("length")),
        "own",
    )
    entry = struct("own", col("idf") * col("weight") / col("length"))
    term_vectors = (
        query_norms.join(weights)
        .groupBy("term")
        .agg(map_from_entries(collect_list(entry)).alias("vec"))
    )
    dense_vec = transform(
        sequence(lit(0), lit(n_labels - 1)), lambda i: zeroifnull(col("vec")[i])
    )
    doc_norm = sqrt(squared_l2_norm(col("weights"))).alias("length")
    with_norms = corpus.weighted_bags(idfs).select(
        "doc_id", "own", doc_norm, col("words").alias("tokens")
    )
    return LatentSpace(term_vectors.withColumn("vec", dense_vec), n_labels).fold_in(
        with_norms.dropna(subset="own")
    )


def _compute_latent_products(
    docs: DataFrame, space: LatentSpace, n_labels: int
) -> DataFrame:
    """Return each labelled document's latent norm (``length``) and dot products with the unit query vectors (``vec``)."""
    projected = materialize(space.fold_in(docs.dropna(subset="own")))
    label_sums = sum_vectors(projected.withColumn("value", lit(1)), "own", space.width)
    queries = collect_matrix(label_sums, "own", (n_labels, space.width))
    query_norms = np.linalg.norm(queries, axis=1)
    with_norms = projected.withColumn("length", sqrt(squared_l2_norm(col("vec"))))
    return multiply(with_norms, queries.T / np.where(query_norms > 0, query_norms, 1))


def _compute_ranking_metrics(products: DataFrame) -> DataFrame:
    """Compute the metrics for each ``ranking`` using one distributed sort, so no task has to hold a full ranking."""
    scores = (
        materialize(products)
        .select("*", posexplode("vec").alias("request", "product"))
        .select(
            struct("method", "request").alias("ranking"),
            score_sort_key(zeroifnull(try_divide("product", "length")))
            .cast("bigint")
            .alias("score"),
            "doc_id",
            (col("own") == col("request")).alias("is_relevant"),
        )
    )
    ranked = index_rows(scores, ["ranking", desc("score"), "doc_id"], "line").rows
    hits = index_rows(ranked.filter("is_relevant"), ["line"], "hit").rows
    ranking_offsets = ranked.groupBy("ranking").agg(F.min("line").alias("first_line"))
    hit_stats = hits.groupBy("ranking").agg(
        F.min("hit").alias("first_hit"), count("*").alias("n_relevant")
    )
    rank = col("line") - col("first_line") + 1
    cumulative_hits = col("hit") - col("first_hit") + 1
    return (
        Lookup(ranking_offsets.join(hit_stats, "ranking"), "ranking")
        .join(hits, reread=True)
        .groupBy("ranking", "n_relevant")
        .agg(
            avg(cumulative_hits / rank).alias("average_precision"),
            avg((rank <= col("n_relevant")).cast("double")).alias("r_precision"),
        )
    )
