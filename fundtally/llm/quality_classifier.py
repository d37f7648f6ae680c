"""A byte-level convolutional network for document quality scoring, implemented in NumPy.

Each text's UTF-8 bytes are split into overlapping chunks. Each chunk goes through a convolution,
max pooling and a hidden layer to produce a logit, and the sigmoid of the mean logit is the
document's probability. The model is tokenizer-free and language-agnostic.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fundtally.llm.expressions import doc_id, text_or_empty
from fundtally.llm.labelled import Sample

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
FILTER_WIDTH = 4
NUM_FILTERS = 16
HIDDEN_UNITS = 16

# This byte never occurs in valid UTF-8, so it can safely pad texts shorter than a chunk.
_PADDING = b"\xff"
# Chunks per inference batch, sized so that the feature maps fit in the CPU cache.
_SLAB = 32

_DOCUMENTS_PER_STEP = 48
_CHUNKS_PER_DOCUMENT = 2
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[k, b]`` holds the weights of byte ``b`` at kernel offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, steps: int = 800, seed: int = 0) -> "ByteNetwork":
        """Train with Adam on the log loss, sampling chunks at random offsets in each step.

        If either class is missing from the sample, the network predicts a constant: the smoothed
        fraction of label 1, which is 0.5 for an empty sample.
        """
        rng = np.random.default_rng(seed)
        num_positive = int(sample.labels.sum())
        num_negative = len(sample.labels) - num_positive
        weights = (
            rng.normal(0, 0.05, (FILTER_WIDTH, 256, NUM_FILTERS)),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.log([(num_positive + 1) / (num_negative + 1)]),
        )
        network = cls(*(layer.astype(np.float32) for layer in weights))
        if num_positive and num_negative:
            network._train(sample, steps, rng)
        return network

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        """Predict each text's probability of label 1. Empty text is scored as one padded chunk."""
        indexed_chunks = (
            (i, chunk) for i, text in enumerate(texts) for chunk in chunk_text(text)
        )
        index_batches = [np.zeros(0, int)]
        logits = [np.zeros(0)]
        while batch := list(islice(indexed_chunks, _SLAB)):
            pooled = self._responses(
                _chunks_to_matrix([chunk for _, chunk in batch])
            ).max(axis=0)
            index_batches.append(np.array([i for i, _ in batch]))
            logits.append(self._head(pooled)[1])
        doc_indices = np.concatenate(index_batches)
        return _sigmoid(
            np.bincount(doc_indices, np.concatenate(logits)) / np.bincount(doc_indices)
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss.

        Each label corresponds to the same number of consecutive ``chunks``.
        """
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = (feature_maps == pooled).argmax(axis=0)
        activations, logits = self._head(pooled)
        chunks_per_doc = len(chunks) // len(labels)
        errors = _sigmoid(logits.reshape(-1, chunks_per_doc).mean(axis=1)) - labels

        grad_logits = np.repeat(errors, chunks_per_doc) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros_like(self.filters)
        for offset, grad_table in enumerate(grad_filters):
            selected_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(grad_table, (selected_bytes, np.arange(NUM_FILTERS)), grad_pooled)
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution's feature maps, indexed by position, chunk and filter.

        On one-hot encoded bytes, convolution reduces to a sum of table lookups.
        """
        by_position = np.ascontiguousarray(chunks.T, np.intp)
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(by_position[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                by_position[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's hidden activations and logit, summed in a batch-invariant order."""
        activations = np.tanh(
            (pooled[:, :, None] * self.hidden).sum(axis=1) + self.hidden_bias
        )
        return activations, (activations * self.output).sum(axis=1) + self.output_bias

    def _train(self, sample: Sample, steps: int, rng: np.random.Generator) -> None:
        texts = [text.encode() for text in sample.texts]
        max_starts = np.array([max(0, len(text) - CHUNK_BYTES) for text in texts])
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(texts), size=_DOCUMENTS_PER_STEP)
            doc_indices = np.repeat(batch_indices, _CHUNKS_PER_DOCUMENT)
            starts = rng.integers(max_starts[doc_indices] + 1)
            chunks = _chunks_to_matrix(
                [
                    texts[i][start : start + CHUNK_BYTES]
                    for i, start in zip(doc_indices, starts)
                ]
            )
            grads = self.gradient(chunks, sample.labels[batch_indices])
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            for param, grad, m, v in zip(self, grads, first_moments, second_moments):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
                param -= learning_rate * (update + _WEIGHT_DECAY * param)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row's full text, without a shuffle."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(text.as_py() for text in texts))

    return docs.select(doc_id(), score(text_or_empty().cast("binary")).alias("score"))


def chunk_text(text: bytes) -> Iterator[bytes]:
    """Split text into overlapping chunks, aligning the last chunk to the end of the text."""
    last_start = max(0, len(text) - CHUNK_BYTES)
    for start in range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES):
        yield text[start : start + CHUNK_BYTES]
    yield text[last_start:]


def _chunks_to_matrix(chunks: list[bytes]) -> np.ndarray:
    padded = b"".join(chunk.ljust(CHUNK_BYTES, _PADDING) for chunk in chunks)
    return np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
