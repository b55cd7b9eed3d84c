"""Classify documents by their L2-normalized latent vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from termspace.functions.scores import deterministic_uniform
from termspace.linalg.kernels import sum_rows_by_key
from termspace.linalg.summaries import tree_summarize
from termspace.runtime.batches import map_batches, to_matrix
from termspace.runtime.workspace import materialize, materialize_and_measure

MAX_LABELS = 10_000


def collect_distinct_labels(
    rows: DataFrame, label: str, max_labels: int = MAX_LABELS
) -> list[str]:
    """Return the sorted distinct labels. Raise above ``max_labels`` to avoid collecting an id column by mistake."""
    labels = sorted(
        row[0] for row in rows.select(label).dropna().distinct().take(max_labels + 1)
    )
    if len(labels) > max_labels:
        raise ValueError(
            f"{label} has over {max_labels} different values; raise max_labels if that is intended"
        )
    return labels


def _features(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Return the L2-normalized vectors with a constant column appended for the intercept."""
    vectors = to_matrix(batch["vec"], width)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.ones(len(batch))]
    )


@dataclass(frozen=True)
class RidgeClassifier:
    """One-vs-rest ridge classifier that predicts the label with the highest score.

    Latent vectors are low-dimensional and dense, so the normal equations can be built in a single pass and solved
    exactly, whereas logistic regression would need dozens of passes over the data.
    """

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        width: int,
        label: str,
        penalty: float = 1.0,
        max_labels: int = MAX_LABELS,
    ) -> "RidgeClassifier":
        labels = collect_distinct_labels(rows, label, max_labels)
        if not labels:
            raise ValueError("training needs at least one labelled row")
        shape = (width + 1 + len(labels), width + 1)

        def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
            features = _features(batch, width)
            sums = np.zeros(shape)
            label_ids, label_sums = sum_rows_by_key(
                pc.index_in(batch[label], pa.array(labels)).to_numpy(), features
            )
            sums[: width + 1], sums[width + 1 + label_ids] = (
                features.T @ features,
                label_sums,
            )
            return sums

        gram, rhs = np.split(
            tree_summarize(
                rows.select("vec", label), shape, summarize_batch, np.add
            ).matrix,
            [width + 1],
        )
        return cls(
            labels, np.linalg.solve(gram + penalty * np.diag([1] * width + [0]), rhs.T)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace ``vec`` with the ``predicted`` label."""
        labels, weights = self.labels, self.weights

        def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            return [
                pa.array(labels).take(
                    (_features(batch, len(weights) - 1) @ weights).argmax(axis=1)
                )
            ]

        return map_batches(rows, predict_batch, "predicted string", drops=["vec"])


@dataclass(frozen=True)
class EvaluationResult:
    """The classifier, each document's ``role`` and ``predicted`` label, and the holdout accuracy (None without one)."""

    classifier: RidgeClassifier
    predictions: DataFrame
    accuracy: float | None


def train_and_evaluate(
    docs: DataFrame,
    width: int,
    label: str,
    holdout: float = 0.2,
    seed: int = 42,
    max_labels: int = MAX_LABELS,
) -> EvaluationResult:
    """Hold out a random fraction of the labelled documents, train on the rest and predict all, labelled or not."""
    role = (
        when(col(label).isNull(), "unlabelled")
        .when(deterministic_uniform(col("doc_id"), seed) < holdout, "holdout")
        .otherwise("train")
    )
    docs = materialize(docs.withColumn("role", role))
    classifier = RidgeClassifier.fit(
        docs.filter(col("role") == "train"), width, label, max_labels=max_labels
    )
    is_correct = when(
        col("role") == "holdout", (col("predicted") == col(label)).cast("double")
    )
    predictions, metrics = materialize_and_measure(
        classifier.predict(docs), accuracy=avg(is_correct)
    )
    return EvaluationResult(classifier, predictions, metrics["accuracy"])
