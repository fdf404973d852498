"""A convolutional text classifier (Kim, 2014) implemented in NumPy.

A word's embedding is the sum of hashed embeddings of the word, its prefixes and its suffixes, so the model
generalizes to unseen forms of a known stem. Filters of several widths are convolved over the full text. K-max pooling
keeps each filter's top three activations, which distinguishes an isolated match from repeated ones, and feeds a
logistic output unit.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shipmatch.llm.arrays import (
    lengths_to_offsets,
    iter_text_chunks,
    mix64,
    parent_row_indices,
    concat_ranges,
    find_run_starts,
)
from shipmatch.llm.words import ALPHANUMERIC_MASK, TokenizedTexts
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

HASH_BITS = 20
PREFIX_BYTES = (3, 4, 5, 6, 7, 8, 10)
SUFFIX_BYTES = (4,)
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
POOLING_TOP_K = 3
POSITIONS_PER_BATCH = 1 << 14
TEXTS_PER_STEP = 32
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)


class TextBatch:
    """A batch of texts encoded as one sequence of word ids, with the feature hash ``buckets`` of each distinct word.

    Word id 0 is padding and maps to bucket 0, whose embedding is always zero. Padding follows each text, so no
    filter spans two texts and even an empty text has enough positions to pool.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, ALPHANUMERIC_MASK)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), np.int64)
        representatives[word_ids] = np.arange(len(words))
        starts = words.starts[representatives]
        lengths = words.lengths[representatives]

        spans = [(starts, lengths)]
        spans += [(starts, np.full_like(starts, size)) for size in PREFIX_BYTES]
        spans += [
            (starts + lengths - size, np.full_like(starts, size))
            for size in SUFFIX_BYTES
        ]
        self.buckets = np.zeros((len(spans), len(representatives) + 1), np.int32)
        for feature_index, (span_starts, span_lengths) in enumerate(spans):
            eligible = np.flatnonzero(span_lengths <= lengths)
            hashes = mix64(
                words.hash_bytes(span_starts[eligible], span_lengths[eligible])
                + np.uint64(feature_index)
            )
            self.buckets[feature_index, eligible + 1] = hashes >> np.uint64(
                64 - HASH_BITS
            )

        self.bounds = lengths_to_offsets(
            words.counts + POOLING_TOP_K + _MAX_FILTER_WIDTH - 1
        )
        self.sequence = np.zeros(self.bounds[-1], np.int32)
        self.sequence[concat_ranges(self.bounds[:-1], words.counts)] = word_ids + 1

    def distinct_buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, bucket) pairs in the batch as two parallel arrays."""
        text_indices = parent_row_indices(np.diff(self.bounds))
        pairs = np.sort(
            text_indices << HASH_BITS | self.buckets[:, self.sequence], axis=None
        )
        return np.divmod(pairs[find_run_starts(pairs)], 1 << HASH_BITS)


class TextCnn:
    """The CNN model. ``filters`` has one row per filter over a window of embeddings, zero-padded beyond its width."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
        self.reach = (
            np.arange(_MAX_FILTER_WIDTH * DIMENSIONS) < widths * DIMENSIONS
        ).astype(np.float32)
        filters = rng.normal(0, 0.2, self.reach.shape)
        # Training initializes embedding dimension 0 with the log ratio for label 1, so all filters weight it positively.
        filters[:, ::DIMENSIONS] = (
            rng.uniform(0.2, 0.8, (len(widths), _MAX_FILTER_WIDTH)) / widths
        )
        self.embeddings = np.zeros((1 << HASH_BITS, DIMENSIONS), np.float32)
        self.filters = filters.astype(np.float32) * self.reach
        self.offsets = -np.tile(
            np.linspace(0, 1, FILTERS_PER_WIDTH), len(FILTER_WIDTHS)
        )[:, None]
        self.weights = np.full((len(widths), POOLING_TOP_K), 0.05)
        self.bias = np.full(1, -2.0)

    def _windows(self, batch: TextBatch) -> np.ndarray:
        """Return the sliding window of concatenated word embeddings that starts at each position."""
        vectors = sum(
            self.embeddings.take(buckets, axis=0) for buckets in batch.buckets
        )
        return sliding_window_view(
            vectors.take(batch.sequence, axis=0).ravel(), _MAX_FILTER_WIDTH * DIMENSIONS
        )[::DIMENSIONS]

    def _pool(
        self, batch: TextBatch, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k activations after ReLU and their positions, both shaped (text, filter, rank)."""
        activations = np.empty((len(self.filters), len(windows)), np.float32)
        for start in range(0, len(windows), POSITIONS_PER_BATCH):
            chunk = slice(start, start + POSITIONS_PER_BATCH)
            activations[:, chunk] = (
                self.filters @ np.ascontiguousarray(windows[chunk]).T
            )
        shape = (len(batch.bounds) - 1, len(self.filters), POOLING_TOP_K)
        filter_indices = np.arange(len(self.filters))
        top_k = np.empty(shape)
        positions = np.empty(shape, np.int64)
        for text_index, (start, stop) in enumerate(pairwise(batch.bounds)):
            text_activations = np.ascontiguousarray(
                activations[:, start : stop - _MAX_FILTER_WIDTH + 1]
            )
            for rank in range(POOLING_TOP_K):
                positions[text_index, :, rank] = max_positions = (
                    text_activations.argmax(axis=1)
                )
                top_k[text_index, :, rank] = text_activations[
                    filter_indices, max_positions
                ]
                text_activations[filter_indices, max_positions] = -np.inf
        return (
            np.maximum(top_k + self.offsets, 0),
            positions + batch.bounds[:-1, None, None],
        )

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -((pooled * self.weights).sum(axis=(1, 2)) + self.bias))
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        batch = TextBatch(texts)
        return self._probabilities(self._pool(batch, self._windows(batch))[0])

    def gradients(
        self, batch: TextBatch, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean log loss gradients: dense ones by parameter name, then embedding buckets and their gradients."""
        windows = self._windows(batch)
        pooled, positions = self._pool(batch, windows)
        logit_grads = (self._probabilities(pooled) - labels)[:, None, None] / len(
            labels
        )
        top_k_grads = logit_grads * self.weights * (pooled > 0)
        dense_grads = {
            "filters": np.einsum("tfr,tfrw->fw", top_k_grads, windows[positions])
            * self.reach,
            "offsets": top_k_grads.sum(axis=(0, 2))[:, None],
            "weights": (logit_grads * pooled).sum(axis=0),
            "bias": logit_grads.sum(axis=(0, 1)),
        }
        word_grads = (top_k_grads[..., None] * self.filters[:, None]).reshape(
            -1, DIMENSIONS
        )
        word_ids, word_grads = _sum_by_key(
            batch.sequence[positions[..., None] + np.arange(_MAX_FILTER_WIDTH)].ravel(),
            word_grads,
        )
        buckets, bucket_grads = _sum_by_key(
            batch.buckets[:, word_ids].ravel(),
            np.tile(word_grads, (len(batch.buckets), 1)),
        )
        return dense_grads, buckets[buckets > 0], bucket_grads[buckets > 0]


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(rows[order], starts)


def _compute_bucket_log_ratios(
    minibatches: Sequence[tuple[TextBatch, np.ndarray]],
) -> np.ndarray:
    """Return each bucket's log ratio of frequency in label 1 versus label 0 texts, discounted for sampling noise.

    Max pooling only propagates gradients to words that already activate a filter most strongly. Initializing from
    these ratios (Li et al., 2017) lets the model find the few discriminative words in a long text immediately.
    """
    counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    for batch, labels in minibatches:
        text_indices, buckets = batch.distinct_buckets()
        np.add.at(
            counts.ravel(), labels[text_indices] << HASH_BITS | buckets, np.float32(1)
        )
    expected = (counts[0] + 1) * (counts[1].sum() + 1) / (counts[0].sum() + 1)
    lower_bound = np.maximum(np.sqrt(counts[1]) - 1.25, 0) ** 2
    return np.log(np.maximum((lower_bound + 0.1) / (expected + 0.1), 1))


def train(
    texts: pa.Array,
    labels: np.ndarray,
    epochs: int = 3,
    min_steps: int = 200,
    seed: int = 0,
) -> TextCnn:
    """Train the network on binary (0/1) labels with Adagrad. The texts should already be shuffled.

    With no training texts, the returned model gives every input the same low score.
    """
    model = TextCnn(seed)
    rng = np.random.default_rng(seed)
    chunks = [
        chunk
        for start in range(0, len(texts), TEXTS_PER_STEP)
        for chunk in iter_text_chunks(texts[start:][:TEXTS_PER_STEP])
    ]
    minibatches = list(
        zip(
            map(TextBatch, chunks),
            np.split(
                labels.astype(np.int64), np.cumsum([len(chunk) for chunk in chunks])
            ),
        )
    )
    if not minibatches:
        return model
    model.embeddings[1:, 0] = _compute_bucket_log_ratios(minibatches)[1:]

    dense_accumulators = {}
    bucket_accumulators = np.full(1 << HASH_BITS, 1e-3, np.float32)
    epoch_orders = [
        rng.permutation(len(minibatches))
        for _ in range(max(epochs, -(-min_steps // len(minibatches))))
    ]
    for batch_index in np.concatenate(epoch_orders):
        dense_grads, buckets, bucket_grads = model.gradients(*minibatches[batch_index])
        for name, gradient in dense_grads.items():
            dense_accumulators[name] = dense_accumulators.get(name, 1e-3) + gradient**2
            getattr(model, name)[...] -= (
                0.1 * gradient / np.sqrt(dense_accumulators[name])
            )
        bucket_accumulators[buckets] += (bucket_grads**2).sum(axis=1)
        model.embeddings[buckets] -= (
            0.1 * bucket_grads / np.sqrt(bucket_accumulators[buckets, None])
        )
    return model
