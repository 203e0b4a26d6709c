"""Gated attention network for multiple-instance learning (Ilse et al., 2018).

Each instance is encoded independently and assigned a gated attention weight within its bag. The
bag is scored from the weighted mean of the encodings. Only bags have labels.
"""

from typing import NamedTuple, Self

import numpy as np

from cellreel.llm.arrays import RaggedArray, sigmoid

BATCH_BAGS = 64
LEARNING_RATE = 0.01
WEIGHT_PENALTY = 0.002


class ForwardPass(NamedTuple):
    """Forward pass outputs. The first four fields are per instance, and the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttentionNetwork(NamedTuple):
    """Network weights. Each input bag is a non-empty ``RaggedArray`` row of feature vectors."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, hidden_dim: int, rng: np.random.Generator
    ) -> Self:
        """Initialize random weights with a zeroed output layer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        def zeros(size: int) -> np.ndarray:
            return np.zeros(size, np.float32)

        attention_params = (
            init_weights(hidden_dim, hidden_dim),
            init_weights(hidden_dim, hidden_dim),
            init_weights(hidden_dim),
        )
        return cls(
            init_weights(n_features, hidden_dim),
            zeros(hidden_dim),
            *attention_params,
            zeros(hidden_dim),
            zeros(1)
        )

    def forward(self, bags: RaggedArray) -> ForwardPass:
        encoded = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        exp_logits = np.exp(
            attn_logits
            - bags.spread(np.maximum.reduceat(attn_logits, bags.bounds[:-1]))
        )
        attention = exp_logits / bags.spread(bags.sum(exp_logits))
        pooled = bags.sum(attention[:, None] * encoded)
        scores = sigmoid(pooled @ self.output + self.output_bias)
        return ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradient(self, bags: RaggedArray, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean cross-entropy over bags with respect to each weight."""
        encoded, content, gate, attention, pooled, scores = self.forward(bags)
        d_logit = ((scores - labels) / len(bags)).astype(scores.dtype)
        d_pooled = bags.spread(d_logit[:, None] * self.output)
        d_attn_logits = attention * (d_pooled * (encoded - bags.spread(pooled))).sum(
            axis=1
        )
        d_gated = d_attn_logits[:, None] * self.attention
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = attention[:, None] * d_pooled
        d_encoded += d_content @ self.content.T + d_gate @ self.gate.T
        d_encoded *= 1 - encoded**2
        return type(self)(
            encoder=bags.values.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_attn_logits @ (content * gate),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )


def train(
    bags: RaggedArray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    hidden_dim: int,
    steps: int,
    seed: int,
) -> GatedAttentionNetwork:
    """Fit a network with Adam on batches of bags sampled in proportion to ``sample_weights``."""
    rng = np.random.default_rng(seed)
    network = GatedAttentionNetwork.untrained(bags.values.shape[1], hidden_dim, rng)
    if not len(bags):
        return network
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batches = rng.choice(
        len(bags), (steps, BATCH_BAGS), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches, start=1):
        grads = network.gradient(bags.take(batch), labels[batch])
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            if param is network.encoder:
                grad += WEIGHT_PENALTY * np.sign(param)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
