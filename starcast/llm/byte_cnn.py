"""Training and inference for a small byte-level convolutional text classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.arrays import (
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
)

WIDTH, EMBEDDING, FILTERS, HIDDEN = 6, 8, 48, 32
# Chunks overlap by WIDTH - 1 bytes, so each convolution window is fully contained in exactly one chunk.
CHUNK_STRIDE = 192
CHUNK_BYTES = CHUNK_STRIDE + WIDTH - 1
# This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF
CHUNKS_PER_BATCH = 32

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Chunks:
    """Fixed-size byte chunks. The chunks of text ``t`` are ``data[offsets[t]:offsets[t + 1]]``, always at least one."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def covering(cls, texts: pa.StringArray) -> "Chunks":
        data, byte_offsets = get_string_buffers(texts)
        counts = np.maximum(-(-np.diff(byte_offsets) // CHUNK_STRIDE), 1)
        text_ids = lengths_to_segment_ids(counts)
        starts = (
            byte_offsets[text_ids]
            + concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE
        )
        chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
            starts
        ]
        chunks[
            np.arange(CHUNK_BYTES) >= (byte_offsets[text_ids + 1] - starts)[:, None]
        ] = PADDING_BYTE
        return cls(chunks, lengths_to_offsets(counts))

    def thinned(self, texts: np.ndarray, max_chunks: int, phase: float) -> "Chunks":
        """Sample up to ``max_chunks`` evenly spaced chunks per index in ``texts``, offset by ``phase`` in [0, 1)."""
        counts = self.offsets[texts + 1] - self.offsets[texts]
        n_sampled = np.minimum(counts, max_chunks)
        positions = (
            concat_ranges(np.zeros_like(n_sampled), n_sampled) + phase
        ) * np.repeat(counts / n_sampled, n_sampled)
        return Chunks(
            self.data[
                np.repeat(self.offsets[texts], n_sampled) + positions.astype(np.int64)
            ],
            lengths_to_offsets(n_sampled),
        )


def probabilities(weights: Weights, texts: pa.StringArray) -> pa.DoubleArray:
    """Predict the probability of label 1 for each text, using all of its chunks."""
    return pa.array(_ForwardPass(weights, Chunks.covering(texts)).probability)


def train(
    chunks: Chunks, labels: np.ndarray, steps: int, seed: int, batch_size: int = 48
) -> Weights:
    """Fit all layers with Adam. With fewer than two classes, the model always predicts the smoothed class prior."""
    rng = np.random.default_rng(seed)
    weights = _init_weights(rng, prior=(labels.sum() + 1) / (len(labels) + 2))
    class_freqs = np.bincount(labels, minlength=2) / max(len(labels), 1)
    if not class_freqs.all():
        return weights
    # Use class-balanced sampling, corrected with importance weights to keep the probabilities calibrated.
    sample_weights = 2 * class_freqs[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=1 / sample_weights / len(labels)
    )
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        forward = _ForwardPass(
            weights, chunks.thinned(batch, 3, rng.random()), training=True
        )
        grad_logits = (
            (forward.probability - labels[batch]) * sample_weights[batch] / batch_size
        )
        learning_rate = 0.01 * min(step / 20, 1.02 - step / steps)
        for name, gradient in forward.gradients(grad_logits).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (update + 0.05 * weights[name])
    return weights


def _init_weights(rng: np.random.Generator, prior: float) -> Weights:
    weights = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING)),
        "filters": rng.normal(
            0, (WIDTH * EMBEDDING) ** -0.5, (FILTERS, WIDTH * EMBEDDING)
        ),
        "filter_bias": np.full(FILTERS, -1.0),
        "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN)),
        "hidden_bias": np.full(HIDDEN, 0.1),
        "output": np.zeros(HIDDEN),
        "output_bias": np.array([np.log(prior / (1 - prior))]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class _ForwardPass:
    """A forward pass that caches the activations needed for backpropagation.

    Filter activations are max-pooled per chunk and fed to a hidden layer along with the chunk's log fill ratio.
    Chunk outputs are combined in a length-weighted average, so text length does not bias the score.
    """

    def __init__(self, weights: Weights, chunks: Chunks, training: bool = False):
        self.weights = weights
        self.chunks = chunks
        self.owners = lengths_to_segment_ids(np.diff(chunks.offsets))
        pooled = np.empty((len(chunks.data), FILTERS), weights["filters"].dtype)
        self.peak_places = np.empty(pooled.shape, np.int16)
        for start in range(0, len(pooled), CHUNKS_PER_BATCH):
            row_slice = slice(start, start + CHUNKS_PER_BATCH)
            activations = self._responses(chunks.data[row_slice])
            pooled[row_slice] = activations.max(axis=0)
            if training:
                self.peak_places[row_slice] = (activations == pooled[row_slice]).argmax(
                    axis=0
                )
        fill_ratio = (
            np.maximum(
                (chunks.data[:, :CHUNK_STRIDE] != PADDING_BYTE).sum(axis=1), 1
            ).astype(pooled.dtype)
            / CHUNK_STRIDE
        )
        self.inputs = np.column_stack(
            [pooled + weights["filter_bias"], np.log(fill_ratio)]
        )
        self.hidden = np.maximum(
            self.inputs @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.shares = (
            fill_ratio
            / reduce_segments(np.add, fill_ratio.astype(np.float64), chunks.offsets)[
                self.owners
            ]
        )
        logits = reduce_segments(
            np.add, self.hidden @ weights["output"] * self.shares, chunks.offsets
        )
        self.probability = np.exp(-np.logaddexp(0, -(logits + weights["output_bias"])))

    def _responses(self, data: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (position, chunk, filter)."""
        embedded = self.weights["embedding"].take(data, axis=0).reshape(len(data), -1)
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        return windows.transpose(1, 0, 2) @ np.ascontiguousarray(
            self.weights["filters"].T
        )

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Backpropagate each text's logit gradient to the weights. Only windows selected by max pooling contribute."""
        weights = self.weights
        grad_output = (grad_logits[self.owners] * self.shares).astype(self.hidden.dtype)
        grad_hidden = grad_output[:, None] * weights["output"] * (self.hidden > 0)
        grad_pooled = grad_hidden @ weights["hidden"][:FILTERS].T
        rows = np.arange(len(grad_pooled))[:, None, None]
        windows = self.chunks.data[
            rows, self.peak_places[:, :, None] + np.arange(WIDTH)
        ]
        embedded = (
            weights["embedding"]
            .take(windows, axis=0)
            .reshape(len(windows), FILTERS, -1)
        )
        grad_embedded = (grad_pooled[:, :, None] * weights["filters"]).reshape(
            -1, EMBEDDING
        )
        byte_ids = windows.ravel().astype(np.intp)
        return {
            "embedding": np.column_stack(
                [np.bincount(byte_ids, column, 256) for column in grad_embedded.T]
            ),
            "filters": np.einsum("cf,cfw->fw", grad_pooled, embedded),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": self.inputs.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_output @ self.hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }
