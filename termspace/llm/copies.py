"""Shared steps of near-duplicate detection: collapse exact duplicates before the search and cluster links after it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    nvl,
    struct,
    zeroifnull,
)

from termspace.llm.components import connected_components
from termspace.runtime.skew import salted_join
from termspace.runtime.workspace import (
    ROW_KEY,
    materialize,
    materialize_and_measure,
    with_row_key,
)

LINK_SUMMARY_SCHEMA = "node bigint, n_links bigint, other bigint"


def summarize_links(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate links between rows of ``node, n_copies`` into one ``LINK_SUMMARY_SCHEMA`` row per linked node.

    ``other`` is the smallest node reachable through these links. A task therefore emits n rows instead of n² pairs
    for a group of n near-duplicates, while preserving link counts and connectivity.
    """
    nodes, endpoints = np.unique(
        batch["node"].to_numpy()[np.concatenate([left, right])], return_inverse=True
    )
    n_links = np.bincount(
        endpoints, batch["n_copies"].to_numpy()[np.concatenate([right, left])]
    ).astype(np.int64)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch([nodes, n_links, nodes[roots]], ["node", "n_links", "other"])


class ExactDuplicates:
    """Groups rows of ``id`` and ``digest`` into exact duplicates. Rows with a null digest never match.

    Any other columns must be identical for rows with the same digest. ``nodes`` has one row per digest, with a numeric
    ``node`` id, the row count ``n_copies``, the minimum id ``first_id`` and the other columns.
    """

    def __init__(self, df: DataFrame):
        self._rows = with_row_key(df)
        shared_cols = [
            any_value(name).alias(name)
            for name in df.columns
            if name not in ("id", "digest")
        ]
        aggregates = [
            F.min(ROW_KEY).alias("node"),
            count("*").alias("n_copies"),
            F.min("id").alias("first_id"),
        ]
        deduplicated = (
            self._rows.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(*aggregates, *shared_cols)
        )
        self.nodes, metrics = materialize_and_measure(deduplicated)
        self.n_nodes: int = metrics["n_rows"]

    def classes(self, links: DataFrame) -> DataFrame:
        """Cluster digests using ``LINK_SUMMARY_SCHEMA`` rows, returning ``digest, n_links, class_id, leads``.

        ``n_links`` is the number of other rows linked to each row with that digest, including exact duplicates.
        ``class_id`` is the smallest id in the cluster. ``leads`` marks the cluster's single representative digest,
        which has a row with that id.
        """
        links = materialize(links)
        components = connected_components(
            links.select("node", "other").filter("node != other")
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = self.nodes.select("node", "digest", "n_copies", "first_id")
        linked = materialize(
            nodes.join(link_counts.hint("merge"), "node").join(
                components.hint("merge"), "node"
            )
        )
        sort_key = struct(col("first_id").isNull(), "first_id", "digest")
        representatives = linked.groupBy("component").agg(
            F.min(sort_key).alias("leader")
        )
        clustered = salted_join(
            linked.select("digest", "n_links", "component"),
            representatives,
            ["component"],
            ["digest"],
        )
        return nodes.join(clustered.hint("merge"), "digest", "left").select(
            "digest",
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
            coalesce("leader.first_id", "first_id").alias("class_id"),
            (coalesce("leader.digest", "digest") == col("digest")).alias("leads"),
        )

    def members(self, clusters: DataFrame) -> DataFrame:
        """Return the ``id``, ``n_links`` and ``class_id`` of every input row."""
        joined = salted_join(
            self._rows.select("id", "digest", ROW_KEY),
            clusters,
            ["digest"],
            [ROW_KEY],
            "left",
        )
        return joined.select(
            "id",
            zeroifnull("n_links").alias("n_links"),
            nvl("class_id", "id").alias("class_id"),
        )
