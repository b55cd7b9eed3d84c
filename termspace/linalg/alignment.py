"""Orthogonal Procrustes alignment of one model's vectors to another's axes (Schönemann, 1966).

Models fitted on similar data span similar subspaces, but their axes can differ by an arbitrary rotation or
reflection. Their coordinates are comparable only after alignment.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termspace.linalg.summaries import tree_summarize
from termspace.runtime.batches import map_batches, to_matrix, to_vectors
from termspace.runtime.lookup import Lookup
from termspace.runtime.workspace import materialize

# Vectors with a smaller norm are treated as zero, so their cosine similarity is undefined.
MIN_NORM = 1e-9


def align_vectors(
    vectors: DataFrame, width: int, targets: DataFrame, target_width: int, key: str
) -> DataFrame:
    """Rotate each ``vec`` to minimize the total squared distance to ``targets``, joined on the unique ``key``.

    Norms and angles are preserved, and the output vectors have ``target_width`` elements. ``similarity`` is the cosine
    similarity between a rotated vector and its target: low if the vector has drifted, and null if either is missing or
    has near-zero norm. Only the small cross-product of the two matrices is collected to the driver.
    """
    if width > target_width:
        raise ValueError(
            f"vectors of {width} values cannot be rotated into {target_width}"
        )
    target_lookup = Lookup(targets.select(key, col("vec").alias("target")), key)
    joined_df = materialize(target_lookup.join(vectors, "left"))

    def compute_cross_product(batch: pa.RecordBatch) -> np.ndarray:
        return to_matrix(batch["vec"], width).T @ to_matrix(
            batch["target"], target_width
        )

    shape = (width, target_width)
    matched_df = joined_df.select("vec", "target").dropna(subset="target")
    cross_cov = (
        tree_summarize(matched_df, shape, compute_cross_product, np.add).matrix
        if width
        else np.zeros(shape)
    )
    u, _, vt = np.linalg.svd(cross_cov, full_matrices=False)
    rotation = u @ vt

    def rotate_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        rotated = to_matrix(batch["vec"], width) @ rotation
        target_matrix = np.zeros((len(batch), target_width))
        has_target = batch["target"].is_valid().to_numpy(zero_copy_only=False)
        target_matrix[has_target] = to_matrix(batch["target"].drop_null(), target_width)
        norms = np.linalg.norm([rotated, target_matrix], axis=2)
        similarities = np.vecdot(rotated, target_matrix) / norms.clip(MIN_NORM).prod(
            axis=0
        )
        return [
            to_vectors(rotated),
            pa.array(similarities, mask=norms.min(axis=0) < MIN_NORM),
        ]

    return map_batches(
        joined_df,
        rotate_batch,
        "vec array<double>, similarity double",
        drops=["target"],
    )
