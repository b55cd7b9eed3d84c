"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and an Adam optimizer."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from termspace.llm.buffers import utf8
from termspace.runtime.workspace import materialize

CLASSES = (0, 1)


class TrainingExamples(NamedTuple):
    """UTF-8 encoded texts and their labels."""

    texts: pa.Array
    labels: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds of label 1, with add-one smoothing."""
        return float(
            np.log((self.labels.sum() + 1) / (len(self.labels) - self.labels.sum() + 1))
        )


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> TrainingExamples:
    """Collect a stratified sample of untruncated texts, with up to half of ``max_rows`` and ``max_bytes`` per class.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the column ``label``. Rows with a null id or a
    label other than 0 and 1 are ignored. Examples are deduplicated by (text, label), and a null text is treated as
    empty. Sampling is hash-based, so the result does not depend on how the inputs are partitioned.
    """
    labelled = (
        labels.select("doc_id", col(label).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    negative, positive = (
        labelled.filter(col("label") == c).orderBy(*sort_keys).limit(max_rows // 2)
        for c in CLASSES
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(negative.union(positive)), "doc_id"
    )
    texts = sampled_docs.select(utf8(col("text")).alias("text"), "label").distinct()
    candidates = materialize(
        texts.withColumn("draw", xxhash64(lit(seed), "text", "label"))
    )

    sizes = (
        candidates.select("draw", "label", length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    remaining_bytes = dict.fromkeys(CLASSES, max_bytes // 2)
    selected_hashes = []
    for row_hash, class_id, n_bytes in sizes:
        if n_bytes <= remaining_bytes[class_id]:
            remaining_bytes[class_id] -= n_bytes
            selected_hashes.append(row_hash)
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        candidates.join(broadcast(selected_df), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    return TrainingExamples(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates ``weights`` in place.

    The learning rate decays linearly to zero over ``n_steps``.
    """

    def __init__(self, weights: list[np.ndarray], learning_rate: float, n_steps: int):
        self._weights = weights
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._step = 0

    def update(self, gradients: list[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._step / self._n_steps)
        self._step += 1
        bias_correction = np.sqrt(1 - 0.99**self._step) / (1 - 0.9**self._step)
        for weight, mean, mean_sq, gradient in zip(
            self._weights, self._means, self._squares, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient * gradient - mean_sq)
            weight -= learning_rate * bias_correction * mean / (np.sqrt(mean_sq) + 1e-8)
