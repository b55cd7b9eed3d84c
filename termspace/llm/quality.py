"""Byte-level text quality classifier: a small convolutional network over overlapping chunks of the full text.

Bytes are embedded, then each chunk is convolved and max-pooled. A hidden layer maps the pooled activations to chunk
features, which are averaged over all chunks to produce one probability. The filters are too short to detect repeated
words, so an extra embedding is added to bytes that repeat an earlier substring of their chunk.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from termspace.llm.buffers import (
    sizes_to_offsets,
    enumerate_runs,
    flat_bytes,
    map_texts,
)
from termspace.llm.training import CLASSES, Adam, TrainingExamples, sigmoid

CHUNK_BYTES = 96
CHUNK_STRIDE = 88
FILTER_BYTES = 4
REPEAT_BYTES = 6

_PADDING_SYMBOL = 256
_N_SYMBOLS = 257
_EMBEDDING_WIDTH = 8
_N_FILTERS = 32
_N_FEATURES = 16
_CHUNKS_PER_BATCH = 128
_TEXT_BATCH_BYTES = 4 << 20
_TEXTS_PER_CLASS = 24
_CHUNKS_PER_TEXT = 6
_SHIFTED_FRACTION = 0.3
_N_LETTERS = 26


class _Chunks:
    """Overlapping chunks covering every byte of the texts. A text's last chunk is aligned to its end, or padded."""

    def __init__(self, texts: pa.Array):
        data, bounds = flat_bytes(texts)
        sizes = np.diff(bounds)
        last_start = np.maximum(sizes - CHUNK_BYTES, 0)
        self.counts = -(-last_start // CHUNK_STRIDE) + 1
        self.firsts = sizes_to_offsets(self.counts)[:-1]
        self.owners, chunk_indices = enumerate_runs(self.counts)
        self._starts = bounds[self.owners] + np.minimum(
            chunk_indices * CHUNK_STRIDE, last_start[self.owners]
        )
        self._sizes = sizes[self.owners]
        self._windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)

    def symbols(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return the selected chunks as a matrix with one column per chunk."""
        in_bounds = np.arange(CHUNK_BYTES)[:, None] < self._sizes[indices]
        return np.where(
            in_bounds, self._windows[self._starts[indices]].T, np.intp(_PADDING_SYMBOL)
        )


def _shift_letters(symbols: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Augment a random subset of chunks with a Caesar shift, which changes their words but preserves structure."""
    n_chunks = symbols.shape[1]
    letters = symbols - ord("a")
    shifts = rng.integers(_N_LETTERS, size=n_chunks) * (
        rng.random(n_chunks) < _SHIFTED_FRACTION
    )
    return np.where(
        (letters >= 0) & (letters < _N_LETTERS),
        (letters + shifts) % _N_LETTERS + ord("a"),
        symbols,
    )


def _mark_repeats(symbols: np.ndarray) -> np.ndarray:
    """Add ``_N_SYMBOLS`` to each byte that ends an n-gram of length ``REPEAT_BYTES`` seen earlier in its chunk."""
    n_ngrams = len(symbols) - REPEAT_BYTES + 1
    ngrams = sum(
        symbols[offset : offset + n_ngrams] * _N_SYMBOLS**offset
        for offset in range(REPEAT_BYTES)
    )
    sorted_keys = np.sort(
        (ngrams.T << 8 | np.arange(REPEAT_BYTES - 1, len(symbols))).copy()
    )
    chunk_ids, ranks = np.nonzero(sorted_keys[:, 1:] >> 8 == sorted_keys[:, :-1] >> 8)
    marked = symbols.copy()
    marked[sorted_keys[chunk_ids, ranks + 1] & 0xFF, chunk_ids] += _N_SYMBOLS
    return np.where(symbols == _PADDING_SYMBOL, symbols, marked)


class QualityModel(NamedTuple):
    """The weights of the network."""

    embeddings: np.ndarray
    repeat_embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        n_steps: int = 600,
        lr: float = 0.015,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on balanced batches of high-quality (label 1) and low-quality texts, resampling chunks at each step.

        Letter shifting and post-pooling noise keep the network from overfitting a small training set.
        If either class is missing, the model predicts the smoothed fraction of label 1, or 0.5 with no examples.
        """
        rng = np.random.default_rng(seed)
        model = cls._untrained(rng)
        if not examples.has_both_classes:
            model.output_bias[:] = examples.prior_log_odds
            return model
        chunks = _Chunks(examples.texts)
        indices_by_class = [
            np.flatnonzero(examples.labels == label) for label in CLASSES
        ]
        optimizer = Adam(list(model), lr, n_steps)
        for _ in range(n_steps):
            batch = np.concatenate(
                [rng.choice(indices, _TEXTS_PER_CLASS) for indices in indices_by_class]
            )
            text_ids = np.repeat(batch, _CHUNKS_PER_TEXT)
            symbols = chunks.symbols(
                chunks.firsts[text_ids] + rng.integers(chunks.counts[text_ids])
            )
            noise = rng.standard_normal((len(text_ids), _N_FILTERS), np.float32)
            optimizer.update(
                model.gradients(
                    _shift_letters(symbols, rng), examples.labels[batch], noise
                )
            )
        return model

    def score(self, text: Column) -> Column:
        """Return the probability that each text is high quality, using all its bytes. Null is scored as empty text.

        A score depends only on its text, whatever the length, so duplicate rows get the same score. Empty input
        returns no rows.
        """
        return map_texts(
            text,
            lambda texts: pa.array(self.probabilities(texts)),
            "double",
            _TEXT_BATCH_BYTES,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute ``score`` for an in-memory array of texts."""
        chunks = _Chunks(texts)
        logits = np.zeros(len(chunks.owners))
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            # A fixed batch shape keeps floating-point rounding consistent, so scores do not depend on neighboring texts.
            batch = np.arange(start, start + _CHUNKS_PER_BATCH).clip(
                max=len(logits) - 1
            )
            pooled = self._convolve(_mark_repeats(chunks.symbols(batch))).max(axis=0)
            logits[batch] = (self._features(pooled) * self.output).sum(axis=1)
        return sigmoid(
            np.bincount(chunks.owners, logits, len(texts)) / chunks.counts
            + self.output_bias
        )

    @classmethod
    def _untrained(cls, rng: np.random.Generator) -> "QualityModel":
        fan_in = FILTER_BYTES * _EMBEDDING_WIDTH
        weights = [
            rng.normal(0, 0.3, (_N_SYMBOLS, _EMBEDDING_WIDTH)),
            rng.normal(0, 0.3, _EMBEDDING_WIDTH),
            rng.normal(0, fan_in**-0.5, (fan_in, _N_FILTERS)),
            rng.normal(0, _N_FILTERS**-0.5, (_N_FILTERS, _N_FEATURES)),
            np.full(_N_FEATURES, 0.3),
            np.zeros(_N_FEATURES),
            np.zeros(1),
        ]
        return cls(*(weight.astype(np.float32) for weight in weights))

    def _inputs(self) -> np.ndarray:
        """Return the full embedding table: all symbols, followed by their repeat-marked variants."""
        return np.vstack([self.embeddings, self.embeddings + self.repeat_embedding])

    def _convolve(self, symbols: np.ndarray) -> np.ndarray:
        """Return activations of shape (position, chunk, filter), using one lookup table per filter offset."""
        first_table, *other_tables = self._inputs() @ self.filters.reshape(
            FILTER_BYTES, _EMBEDDING_WIDTH, -1
        )
        activations = first_table.take(
            symbols[: len(symbols) - len(other_tables)], axis=0
        )
        for offset, table in enumerate(other_tables, 1):
            activations += table.take(
                symbols[offset : offset + len(activations)], axis=0
            )
        return activations

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray, noise: np.ndarray | float = 0.0
    ) -> list[np.ndarray]:
        """Return the mean cross-entropy gradient for each weight. Texts must have equally many ``symbols`` columns."""
        symbols = _mark_repeats(symbols)
        inputs = self._inputs()
        activations = self._convolve(symbols)
        max_positions = activations.argmax(axis=0)
        pooled = activations.max(axis=0) + noise
        features = self._features(pooled)
        n_chunks = len(features)
        mean_features = features.reshape(len(labels), -1, _N_FEATURES).mean(axis=1)
        errors = sigmoid(
            mean_features @ self.output + self.output_bias
        ) - labels.astype(np.float32)

        grad_features = np.outer(
            errors.repeat(n_chunks // len(labels)) / n_chunks, self.output
        ) * (features > 0)
        grad_pooled = grad_features @ self.hidden.T
        chunk_ids = np.arange(n_chunks)[:, None]
        window_symbols = sliding_window_view(symbols, FILTER_BYTES, axis=0)[
            max_positions, chunk_ids
        ].ravel()
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_WIDTH
        )
        grad_inputs = np.stack(
            [
                np.bincount(window_symbols, column, len(inputs))
                for column in grad_windows.T
            ],
            axis=1,
        )
        return [
            grad_inputs[:_N_SYMBOLS] + grad_inputs[_N_SYMBOLS:],
            grad_inputs[_N_SYMBOLS:].sum(axis=0),
            np.einsum(
                "cfw,cf->wf",
                inputs[window_symbols].reshape(*grad_pooled.shape, -1),
                grad_pooled,
            ),
            pooled.T @ grad_features,
            grad_features.sum(axis=0),
            mean_features.T @ errors / len(labels),
            errors.mean(keepdims=True),
        ]
