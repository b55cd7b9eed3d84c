"""Connected components of a distributed graph, by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from termspace.runtime.skew import salted_join
from termspace.runtime.workspace import materialize, materialize_and_measure

_ROWS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list ``node, other``, which must have no self-loops.

    A component is labelled with one of its node ids. Each iteration contracts every node into the minimum of itself
    and its neighbours under some ordering. A new random ordering shrinks any graph by a constant factor, so even a
    long chain takes a logarithmic number of iterations. Each ordering is used twice, which collapses a star of any size.
    """
    contractions = []
    while (symmetric_edges := _materialize_symmetric_edges(edges)) is not None:
        parents = materialize(
            _select_parents(symmetric_edges, order=len(contractions) // 2)
        )
        contractions.append(parents)
        with_parents = salted_join(symmetric_edges, parents, ["node"], ["other"])
        by_edge = with_parents.groupBy(
            least("node", "other"), greatest("node", "other")
        )
        edges = by_edge.agg(
            F.min("parent").alias("node"), F.max("parent").alias("other")
        ).filter("node != other")
    if not contractions:
        return edges.select("node", col("other").alias("component")).limit(0)

    labels = contractions.pop().toDF("node", "component")
    for parents in reversed(contractions):
        with_labels = salted_join(
            parents,
            labels.withColumnRenamed("node", "parent"),
            ["parent"],
            ["node"],
            "left",
        )
        labels = with_labels.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def _materialize_symmetric_edges(edges: DataFrame) -> DataFrame | None:
    """Materialize the distinct edges in both directions, coalesced by row count. Return None if there are no edges."""
    both_directions = edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )
    symmetric_edges, metrics = materialize_and_measure(both_directions.distinct())
    return (
        symmetric_edges.coalesce(metrics["n_rows"] // _ROWS_PER_TASK + 1)
        if metrics["n_rows"]
        else None
    )


def _select_parents(symmetric_edges: DataFrame, order: int) -> DataFrame:
    """Select the ``parent`` of each ``node``: the minimum of itself and its neighbours.

    An ``order`` of 0 compares node ids directly. Any other value compares hashes salted with that value.
    """
    candidates = symmetric_edges.select(
        "node", explode(array("node", "other")).alias("choice")
    )
    sort_key = xxhash64("choice", lit(order)) if order else col("choice")
    return candidates.groupBy("node").agg(min_by("choice", sort_key).alias("parent"))
