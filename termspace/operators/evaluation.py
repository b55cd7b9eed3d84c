"""Evaluate how well an LSA model generalizes to unseen documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    posexplode,
    size,
    try_divide,
)

from termspace.functions.arrays import squared_l2_norm, count_elements
from termspace.functions.scores import deterministic_uniform
from termspace.linalg.svd import SvdSettings
from termspace.operators.counting import distinct_terms
from termspace.operators.lsa import LSA_SETTINGS, LsaModel, fit_counts
from termspace.runtime.lookup import Lookup


def _project_documents(model: LsaModel, docs: DataFrame) -> DataFrame:
    """Project documents into a count-based model as ``vec``.

    Also adds ``squares``, the sum of each document's squared term counts, including out-of-vocabulary terms.
    """
    if model.uses_idf:
        raise ValueError(
            "unknown terms have no IDF, so only a model of counts can be measured against new text"
        )
    return model.space().fold_in(
        docs.withColumn("squares", squared_l2_norm(count_elements(col("tokens"))["n"]))
    )


def compute_energy_by_rank(
    docs: DataFrame, settings: SvdSettings = LSA_SETTINGS, holdout: float = 0.2
) -> DataFrame:
    """Fit on a training split and return the fraction of squared counts explained per rank, for train and holdout.

    Both fractions increase with rank. Once ``holdout_energy`` stops tracking ``train_energy``, additional components
    only overfit individual documents.
    """
    is_holdout = deterministic_uniform(col("doc_id"), settings.seed) < holdout
    fit = fit_counts(docs.filter(~is_holdout).select("tokens"), settings)
    holdout_docs = docs.filter(is_holdout).select("tokens")
    # Most terms are rare and absent from the holdout set. Drop them to avoid storing and shuffling unused vectors.
    holdout_dictionary = fit.dictionary.join(
        distinct_terms(holdout_docs).hint("merge"), "term", "left_semi"
    )
    projected = _project_documents(
        LsaModel.of(fit.svd, holdout_dictionary), holdout_docs
    )

    coordinates = projected.select(
        "squares", posexplode("vec").alias("component", "value")
    )
    agg_exprs = F.sum(col("value") ** 2).alias("captured"), F.sum("squares").alias(
        "squares"
    )
    component_energy = coordinates.groupBy("component").agg(*agg_exprs)
    cumulative_energy = F.sum("captured").over(Window.orderBy("component"))
    by_component = fit.svd.singular_values().join(component_energy, "component", "left")
    return by_component.select(
        (col("component") + 1).alias("rank"),
        col("energy").alias("train_energy"),
        try_divide(cumulative_energy, col("squares")).alias("holdout_energy"),
    )


def measure_drift(model: LsaModel, docs: DataFrame, group_col: str) -> DataFrame:
    """Per ``group_col``, compute the out-of-vocabulary token rate and the fraction of squared counts explained.

    A rising ``unknown_share`` or falling ``energy`` on new documents indicates that the model needs updating.
    """
    with_ids = Lookup(model.terms.select("term", "term_id"), "term").each(
        docs.select(group_col, "tokens"), "tokens"
    )
    with_counts = with_ids.withColumns(
        {"length": size("tokens"), "known": size(array_compact("term_id"))}
    )
    grouped = _project_documents(model, with_counts.drop("term_id")).groupBy(group_col)
    return grouped.agg(
        count("*").alias("n_docs"),
        (1 - try_divide(F.sum("known"), F.sum("length"))).alias("unknown_share"),
        try_divide(F.sum(squared_l2_norm(col("vec"))), F.sum("squares")).alias(
            "energy"
        ),
    )
