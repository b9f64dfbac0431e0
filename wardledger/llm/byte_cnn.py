"""A small byte-level convolutional neural network over fixed-size chunks."""

from dataclasses import dataclass, fields

import numpy as np

from wardledger.llm.training import sigmoid

CHUNK_BYTES = 256
PADDING = 256
FILTER_WIDTH, FILTERS, HIDDEN_UNITS = 4, 32, 16

# Documents per class-balanced training batch, and chunks sampled per document.
BATCH_DOCUMENTS, BATCH_CHUNKS = 32, 2
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.01

# Randomly truncate this fraction of each batch, so that the network also learns to classify short texts.
SHORTENED_SHARE, SHORTEST_BYTES = 0.25, 8


@dataclass(frozen=True)
class ByteNetwork:
    """A 1D convolution over a chunk's bytes, followed by global max pooling, a hidden layer and a logit output.

    The input is one-hot, so the convolution is a sum of weight lookups: ``filters[offset, byte, filter]``. The hidden
    layer also receives the amount of padding as a feature, because short texts produce lower pooled activations.
    """

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random filters that predicts a probability of 0.5 for every chunk."""
        filters = rng.normal(-0.6, 0.5, (FILTER_WIDTH, PADDING + 1, FILTERS))
        filters[:, PADDING] = -0.6
        hidden = rng.normal(0, 0.05, (FILTERS + 1, HIDDEN_UNITS))
        weights = (
            filters,
            hidden,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters."""
        return [getattr(self, field.name) for field in fields(self)]

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of bytes."""
        return self._head(self._responses(chunks).max(axis=0), chunks)[-1]

    def gradients(self, documents: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean cross-entropy gradient for each of :attr:`weights`, averaging chunk logits per document."""
        chunks = documents.reshape(-1, CHUNK_BYTES)
        feature_maps = self._responses(chunks)
        max_positions = feature_maps.argmax(axis=0)
        inputs, activations, logits = self._head(feature_maps.max(axis=0), chunks)
        error = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(error, documents.shape[1]) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden[:FILTERS].T
        grad_filters = np.zeros_like(self.filters)
        for offset in range(FILTER_WIDTH):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_filters[offset], (input_bytes, np.arange(FILTERS)), grad_pooled
            )
        return [
            grad_filters,
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution's feature maps, with shape (positions, chunks, filters)."""
        by_position = chunks.T.astype(np.intp, order="C")
        n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(by_position[:n_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                by_position[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def _head(
        self, pooled: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        padding_feature = np.log(
            (CHUNK_BYTES + 1) / (np.count_nonzero(chunks != PADDING, axis=1) + 1)
        )
        inputs = np.column_stack([pooled, 4 * padding_feature])
        activations = np.tanh(inputs @ self.hidden + self.hidden_bias)
        return inputs, activations, activations @ self.output + self.output_bias


def train_network(
    documents: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on a (documents, chunks, bytes) array. If a class is missing, only the class prior is learned."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights
    ]
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        batch = np.concatenate(
            [rng.choice(indices, BATCH_DOCUMENTS // 2) for indices in class_indices]
        )
        chunk_indices = rng.integers(
            documents.shape[1], size=(BATCH_DOCUMENTS, BATCH_CHUNKS)
        )
        gradients = network.gradients(
            _randomly_truncate(documents[batch[:, None], chunk_indices], rng),
            labels[batch],
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            weight -= learning_rate * (update + WEIGHT_DECAY * weight)
    # The batches were class-balanced, so correct the output bias for the true class prior.
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def _randomly_truncate(documents: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    truncated_lengths = np.exp(
        rng.uniform(np.log(SHORTEST_BYTES), np.log(CHUNK_BYTES), len(documents))
    )
    lengths = np.where(
        rng.random(len(documents)) < SHORTENED_SHARE, truncated_lengths, CHUNK_BYTES
    )
    return np.where(np.arange(CHUNK_BYTES) < lengths[:, None, None], documents, PADDING)
