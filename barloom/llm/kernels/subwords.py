"""A fastText-style linear classifier over averaged embeddings of hashed n-grams (Joulin et al., 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.kernels.arrays import text_slices
from barloom.llm.kernels.words import (
    WHITE_SPACE,
    build_translation_table,
    iter_ngram_hashes,
    split_words,
)

# Scale down output layer updates: it receives the full gradient at every step, while an embedding gets a fraction.
OUTPUT_DAMPING = 0.02
_WORD_BYTES = build_translation_table(WHITE_SPACE, lower=False)


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for feature extraction, model size and training.

    For small datasets, ``epochs`` is increased, up to ``max_epochs``, to reach about ``min_steps`` steps.
    """

    word_grams: tuple[int, ...] = (1, 2)
    character_grams: tuple[int, ...] = (2, 3, 4)
    echo_distances: tuple[int, ...] = (1, 2, 3)
    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 8_000
    max_epochs: int = 100
    learning_rate: float = 4.0
    seed: int = 42


def features(
    texts: pa.Array, settings: Settings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every occurrence of each n-gram type, preserving case and punctuation.

    Averaged embeddings cannot detect repetition of an out-of-vocabulary word. To capture it, a word n-gram that
    starts and ends with the same word is also counted in a repetition bucket shared by all such n-grams of that
    length.
    """
    words = split_words(texts, _WORD_BYTES)
    char_bounds = np.flatnonzero(np.append(words.data & 0xC0 != 0x80, True))

    def get_text_indices(bounds: np.ndarray) -> np.ndarray:
        n_units = np.diff(np.searchsorted(bounds, words.bounds[words.first]))
        return np.repeat(np.arange(len(texts), dtype=np.int32), n_units)

    for bounds, ngram_sizes in (
        (words.bounds, settings.word_grams),
        (char_bounds, settings.character_grams),
    ):
        unit_text_idx = get_text_indices(bounds)
        for n, offset, hashes in iter_ngram_hashes(words.data, bounds, ngram_sizes):
            text_idx = unit_text_idx[offset:][: len(hashes)]
            is_within_text = text_idx == unit_text_idx[offset + n - 1 :][: len(hashes)]
            yield text_idx[is_within_text], (hashes >> 64 - settings.bucket_bits).view(
                np.int64
            )[is_within_text]

    text_idx = get_text_indices(words.bounds)
    word_hashes = np.zeros(len(words.origins), np.uint64)
    for _, offset, hashes in iter_ngram_hashes(words.data, words.bounds, [1]):
        word_hashes[offset : offset + len(hashes)] = hashes
    for distance in settings.echo_distances:
        is_repeat = (word_hashes[distance:] == word_hashes[:-distance]) & (
            text_idx[distance:] == text_idx[:-distance]
        )
        yield text_idx[distance:][is_repeat], np.full(is_repeat.sum(), distance)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


def _count_ngram_buckets(
    text: pa.Array, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's distinct buckets and their n-gram counts, storing counts in the smallest dtype that fits."""
    occurrences = np.concatenate(
        [[], *(buckets for _, buckets in features(text, settings))]
    ).astype(np.int32)
    buckets, counts = np.unique(occurrences, return_counts=True)
    return buckets, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def train(
    texts: pa.Array, labels: np.ndarray, settings: Settings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train on 0/1 labels with stochastic gradient descent and return the embeddings, output weights and biases.

    Each step reduces the softmax loss on one text. The learning rate decays linearly to zero.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(size=(settings.dimensions, 2)).astype(np.float32)
    biases = np.log(np.bincount(labels, minlength=2) + 1).astype(np.float32)
    ngram_bags = [
        _count_ngram_buckets(texts[i : i + 1], settings) for i in range(len(texts))
    ]
    epochs = max(
        settings.epochs,
        min(settings.min_steps // max(len(ngram_bags), 1), settings.max_epochs),
    )
    order = np.concatenate([rng.permutation(len(ngram_bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        buckets, counts = ngram_bags[example_idx]
        frequencies = counts / counts.sum(dtype=np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights + biases)
        error[labels[example_idx]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(frequencies, output_weights @ error)
        output_weights -= OUTPUT_DAMPING * np.outer(hidden, error)
        biases -= OUTPUT_DAMPING * error
    return embeddings, output_weights, biases


def mean_weights(
    texts: pa.Array, weights: np.ndarray, settings: Settings
) -> np.ndarray:
    """Return the mean bucket weight over each text's n-grams, or zero for a text with no n-grams."""
    sums = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for batch in text_slices(texts):
        text_range = np.arange(batch.stop - batch.start + 1, dtype=np.int32)
        for text_idx, buckets in features(texts[batch], settings):
            bounds = np.searchsorted(text_idx, text_range)
            non_empty_idx = np.flatnonzero(np.diff(bounds))
            sums[batch][non_empty_idx] += np.add.reduceat(
                weights.take(buckets), bounds[non_empty_idx], dtype=np.float64
            )
            counts[batch] += np.diff(bounds)
    return sums / np.maximum(counts, 1)
