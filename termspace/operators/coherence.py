"""Topic coherence, which separates interpretable latent components from noise by how their top terms co-occur."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termspace.functions.scores import SCORE_SCALE
from termspace.linalg.layouts import dense_batch_size
from termspace.linalg.summaries import MatrixSummary, tree_summarize
from termspace.runtime.batches import list_bounds


def get_top_term_indices(v: np.ndarray, k: int = 10) -> np.ndarray:
    """Return one row per column of ``v`` with the indices of its top ``k`` entries by magnitude.

    Magnitudes are rounded to nine decimals, and ties are broken by the lower index.
    """
    return np.argsort(-np.rint(np.abs(v.T) * SCORE_SCALE), kind="stable")[:, :k]


def _count_cooccurrences(rows: DataFrame, terms: np.ndarray) -> MatrixSummary:
    """For each pair of columns in ``terms``, count the sparse rows in which both are nonzero."""

    def count_slice(batch: pa.RecordBatch) -> np.ndarray:
        columns = (
            pc.index_in(batch["indices"].flatten(), pa.array(terms))
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = np.arange(len(batch)).repeat(
            np.diff(list_bounds(batch["indices"]))
        )
        is_present = (columns >= 0) & (batch["values"].flatten().to_numpy() != 0)
        indicators = np.zeros((len(batch), len(terms)))
        indicators[row_indices[is_present], columns[is_present]] = 1
        return indicators.T @ indicators

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        slice_size = dense_batch_size(len(terms))
        return sum(
            count_slice(batch.slice(start, slice_size))
            for start in range(0, len(batch), slice_size)
        )

    return tree_summarize(
        rows.select("indices", "values"), (len(terms), len(terms)), count_batch, np.add
    )


def compute_topic_coherence(rows: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Return each topic's mean normalized pointwise mutual information (NPMI) over its term pairs (Bouma, 2009).

    Each row of ``topics`` holds two or more column indices. A pair scores -1 if its columns never co-occur, 0 if they
    are independent and 1 if they only occur together. Empty rows count towards the total. All topics are scored in
    a single pass without shuffling any rows, regardless of the matrix width.
    """
    if not len(topics):
        return np.zeros(0)
    terms, term_indices = np.unique(topics, return_inverse=True)
    counts, n_rows = _count_cooccurrences(rows, terms)
    probs = counts / max(n_rows, 1)
    left, right = (
        term_indices[:, side] for side in np.triu_indices(topics.shape[1], 1)
    )
    p_joint = probs[left, right]
    p_independent = probs[left, left] * probs[right, right]
    scores = np.where(p_joint == 1, 1.0, -1.0)
    is_defined = (p_joint > 0) & (p_joint < 1)
    scores[is_defined] = np.log(
        p_joint[is_defined] / p_independent[is_defined]
    ) / -np.log(p_joint[is_defined])
    return scores.mean(axis=1)
