"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word vector is the sum of the embeddings of its character n-grams and of the word itself. Word vectors are
mean-pooled per text and passed to a linear softmax layer, which is trained jointly with the embeddings. This handles
unseen misspellings, since they share most of their n-grams with the correctly spelled word.

Each subword is hashed to a row of a single embedding table. A training step updates only the rows its batch uses.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from termspace.llm.buffers import (
    ASCII_WHITESPACE,
    EncodedWords,
    sizes_to_offsets,
    enumerate_runs,
    flat_bytes,
    tokenize_lowercase,
    map_texts,
    slice_by_size,
    splitmix64,
    iter_text_batches,
)
from termspace.llm.training import CLASSES, Adam, TrainingExamples, sigmoid

NGRAM_SIZES = (3, 4, 5, 6)
# Digits and symbols that can substitute for letters, such as $ and @, are not treated as separators.
SEPARATORS = ASCII_WHITESPACE + b"\"'(),.:;?![]{}<>|/"

_N_BUCKETS = 1 << 21
_EMBEDDING_DIM = 8
# Added to the word count when pooling, so that a single spurious match cannot dominate a very short text.
_SMOOTHING_WORDS = 30
# Confidence margins in standard deviations: the higher count is lowered and the other raised before comparing them.
_NEGATIVE_Z_SCORE = 2.6
_POSITIVE_Z_SCORE = 2
_CHUNK_BYTES = 2 << 20
_BATCH_BYTES = 1 << 20
# Embedding scale of a subword with no class association, relative to the most discriminative subword.
_MIN_SCALE = 0.02
_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.5
_MIN_EPOCHS = 3


def _iter_subword_buckets(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for each n-gram size of the padded ``<word>``, then for the whole words."""
    padded = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        flat_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = pc.utf8_length(padded).to_numpy()
    word_ids, positions = enumerate_runs(lengths)
    remaining = lengths[word_ids] - positions
    hashes = code_points
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + code_points[size - 1 :]
        if size in NGRAM_SIZES:
            starts = np.flatnonzero(remaining >= size)
            yield word_ids[starts], _hash_to_bucket(hashes[starts])
    char_hashes = splitmix64(code_points + (positions.astype(np.uint64) << 32))
    yield np.arange(len(words)), _hash_to_bucket(
        np.add.reduceat(char_hashes, sizes_to_offsets(lengths)[:-1])
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return splitmix64(hashes).view(np.int64) & (_N_BUCKETS - 1)


def _count_words(words: EncodedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word index and count of each distinct (text, word) pair."""
    text_ids, _ = enumerate_runs(np.diff(words.bounds))
    pairs, counts = np.unique(text_ids << 32 | words.codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _estimate_log_ratios(examples: TrainingExamples) -> np.ndarray:
    """Return a conservative estimate of each bucket's absolute log frequency ratio between the two classes."""
    counts = np.zeros((len(CLASSES), _N_BUCKETS), np.float32)
    offset = 0
    for texts in iter_text_batches(examples.texts, _CHUNK_BYTES):
        words = tokenize_lowercase(texts, SEPARATORS)
        text_ids, codes, _ = _count_words(words)
        labels = examples.labels[offset + text_ids]
        doc_freqs = [
            np.bincount(codes[labels == label], minlength=len(words.distinct))
            for label in CLASSES
        ]
        for word_ids, buckets in _iter_subword_buckets(words.distinct):
            for label in CLASSES:
                np.add.at(
                    counts[label],
                    buckets,
                    doc_freqs[label][word_ids].astype(np.float32),
                )
        offset += len(texts)
    totals = counts.sum(axis=1, keepdims=True) + 1
    lower_bound = np.maximum(np.sqrt(counts) - _NEGATIVE_Z_SCORE / 2, 0) ** 2 / totals
    upper_bound = (np.sqrt(counts) + _POSITIVE_Z_SCORE / 2) ** 2 / totals
    return np.log(np.maximum(lower_bound / upper_bound[::-1], 1).max(axis=0))


def _get_pooling_divisors(words: EncodedWords) -> np.ndarray:
    """Return smoothed word counts in hundreds, which keeps vectors of rare but predictive words near unit length."""
    return (np.diff(words.bounds) + _SMOOTHING_WORDS) / 100


def _predict_probabilities(
    pulls: np.ndarray, bias: float, texts: pa.Array
) -> np.ndarray:
    """Return each text's probability of label 1, given per-bucket log-odds weights (``pulls``) and the bias."""
    words = tokenize_lowercase(texts, SEPARATORS)
    n_words = len(words.distinct)
    word_logits = sum(
        np.bincount(ids, pulls[buckets], n_words)
        for ids, buckets in _iter_subword_buckets(words.distinct)
    )
    text_ids, _ = enumerate_runs(np.diff(words.bounds))
    return sigmoid(
        np.bincount(text_ids, word_logits[words.codes], len(texts))
        / _get_pooling_divisors(words)
        + bias
    )


class _Batch:
    """A mini-batch that stores texts as bags of words, and each distinct word as a bag of subword ``buckets``."""

    def __init__(self, texts: pa.Array):
        words = tokenize_lowercase(texts, SEPARATORS)
        text_ids, codes, counts = _count_words(words)
        word_ids, buckets = map(
            np.concatenate, zip(*_iter_subword_buckets(words.distinct))
        )
        is_used = np.zeros(_N_BUCKETS, bool)
        is_used[buckets] = True
        self.buckets = np.flatnonzero(is_used).astype(np.int32)
        self._entries = (np.cumsum(is_used, dtype=np.int32) - 1)[
            buckets[np.argsort(word_ids, kind="stable")]
        ]
        self._word_bounds = sizes_to_offsets(np.bincount(word_ids))
        self._rows = text_ids.astype(np.int32)
        self._codes = codes.astype(np.int32)
        self._n_texts = len(texts)
        self._shares = (counts / _get_pooling_divisors(words)[text_ids]).astype(
            np.float32
        )

    def averages(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the subword values of each word, then mean-pool the words of each text."""
        word_values = np.add.reduceat(
            bucket_values.take(self._entries), self._word_bounds[:-1]
        )
        return np.bincount(
            self._rows, self._shares * word_values[self._codes], self._n_texts
        )

    def gradient(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients through ``averages`` to the subword values."""
        word_grads = np.bincount(self._codes, self._shares * text_grads[self._rows])
        return np.bincount(
            self._entries, word_grads.repeat(np.diff(self._word_bounds))
        ).astype(np.float32)


class _EmbeddingTable:
    """Trainable bucket embeddings. Each is its ``scales`` entry times an unscaled vector with uniform weight decay.

    Updates are sparse: only the rows used by a batch change, with per-row AdaGrad learning rates (Duchi et al., 2011).
    """

    def __init__(self, scales: np.ndarray, batches: list[_Batch], decay: float):
        self._scales = scales
        self._squares = np.full(_N_BUCKETS, decay**2, np.float32)
        self._unscaled = np.zeros((_N_BUCKETS, _EMBEDDING_DIM), np.float32)
        batch_counts = np.zeros(_N_BUCKETS, np.float32)
        for batch in batches:
            batch_counts[batch.buckets] += 1
        self.used = np.flatnonzero(batch_counts)
        # Weight decay applies only when a row is updated, so split each epoch's decay across the batches that use it.
        self._decays = decay / np.maximum(batch_counts, 1)

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        return self._unscaled.take(buckets, axis=0) * self._scales[buckets, None]

    def update(self, buckets: np.ndarray, gradients: np.ndarray) -> None:
        unscaled = self._unscaled.take(buckets, axis=0)
        gradients = (
            gradients * self._scales[buckets, None]
            + self._decays[buckets, None] * unscaled
        )
        self._squares[buckets] = squares = self._squares[buckets] + np.einsum(
            "ij,ij->i", gradients, gradients
        )
        self._unscaled[buckets] = (
            unscaled
            - gradients * (_EMBEDDING_LEARNING_RATE / np.sqrt(squares))[:, None]
        )


class ToxicityModel(NamedTuple):
    """Embeddings of the hash ``buckets`` seen in training, and the softmax layer. Unseen buckets have zero vectors."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        n_steps: int = 80,
        decay: float = 0.3,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on toxic (label 1) and clean texts with balanced class weights, for at least ``n_steps``.

        Every subword in the examples gets an embedding. Toxicity usually depends on only a few words, so fitting all
        other words as freely would overfit. The weight decay (``decay``) therefore regularizes a subword more
        strongly the weaker its association with either class.

        If a class is missing, every text scores the smoothed prior of label 1, which is 0.5 with no examples at all.
        """
        rng = np.random.default_rng(seed)
        output = rng.normal(0, 0.1, (_EMBEDDING_DIM, len(CLASSES))).astype(np.float32)
        if not examples.has_both_classes:
            bias = np.array([0, examples.prior_log_odds])
            return cls(
                np.zeros(0, np.int64), np.zeros((0, _EMBEDDING_DIM)), output, bias
            )
        labels = examples.labels
        order = rng.permutation(len(examples.labels))
        batch_rows = [
            order[s]
            for s in slice_by_size(
                pc.binary_length(examples.texts).to_numpy()[order], _BATCH_BYTES
            )
        ]
        batches = [_Batch(examples.texts.take(rows)) for rows in batch_rows]
        log_ratios = _estimate_log_ratios(examples)
        n_steps = max(n_steps, _MIN_EPOCHS * len(batches))
        table = _EmbeddingTable(
            np.maximum(log_ratios / max(log_ratios.max(), 1), _MIN_SCALE),
            batches,
            decay,
        )

        sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
        bias = np.zeros(len(CLASSES))
        optimizer = Adam([output, bias], _LEARNING_RATE, n_steps)
        class_signs = np.float32([-1, 1])
        for rows, batch in islice(cycle(zip(batch_rows, batches)), n_steps):
            embeddings = table.rows(batch.buckets)
            logit_weights = output @ class_signs
            log_odds = batch.averages(embeddings @ logit_weights) + bias @ class_signs
            errors = (sigmoid(log_odds) - labels[rows]) * sample_weights[rows]
            bucket_grads = batch.gradient(errors)
            table.update(batch.buckets, np.outer(bucket_grads, logit_weights))
            output_grads = (
                np.outer(bucket_grads @ embeddings, class_signs)
                + decay * len(rows) / len(labels) * output
            )
            optimizer.update([output_grads, errors.sum() * class_signs])
        return cls(table.used, table.rows(table.used), output, bias)

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic. Null texts and texts without words use only the bias.

        Texts are scored independently and without truncation, so duplicate rows get the same score and an empty
        input yields no rows.
        """
        scorer = self._scorer()
        return map_texts(
            text, lambda texts: pa.array(scorer(texts)), "double", _CHUNK_BYTES
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute ``score`` locally for an in-memory array of texts."""
        return self._scorer()(texts)

    def _scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Build a scorer that applies the linear layer before pooling, so tasks need one weight per bucket (8 MiB)."""
        bucket_weights = np.zeros(_N_BUCKETS, np.float32)
        bucket_weights[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return partial(
            _predict_probabilities, bucket_weights, self.bias[1] - self.bias[0]
        )
