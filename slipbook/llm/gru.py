"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

The cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays are laid out
as (direction, feature, window), so each time step is a few matrix products over the whole batch.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

_MASK_VALUE = np.float32(-1e4)


@dataclass(frozen=True)
class Activations:
    """Forward pass values cached for backpropagation. `logits` has one value per window."""

    inputs: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Each direction's gates are stacked as update, reset, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, embeddings: np.ndarray, mask: np.ndarray) -> Activations:
    """Run the bidirectional GRU and attention pooling on `embeddings` (step, window, feature).

    Steps where `mask` is false are zeroed on input and excluded from pooling.
    """
    hidden_size = weights["recurrent"].shape[-1]
    embeddings = embeddings * mask[..., None]
    inputs = np.stack([embeddings, embeddings[::-1]], axis=1).swapaxes(2, 3)
    gates = weights["input"] @ inputs
    states = np.zeros(
        (len(embeddings) + 1, 2, hidden_size, embeddings.shape[1]), embeddings.dtype
    )
    candidate_proj = np.empty_like(states[1:])
    for step, gate in enumerate(gates):
        hidden_proj = weights["recurrent"] @ states[step]
        gate += weights["gate_bias"]
        update_reset = gate[:, : 2 * hidden_size]
        candidate = gate[:, 2 * hidden_size :]
        update_reset[:] = sigmoid(update_reset + hidden_proj[:, : 2 * hidden_size])
        candidate_proj[step] = hidden_proj[:, 2 * hidden_size :]
        np.tanh(
            candidate + update_reset[:, hidden_size:] * candidate_proj[step],
            out=candidate,
        )
        states[step + 1] = states[step] + update_reset[:, :hidden_size] * (
            candidate - states[step]
        )

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, _MASK_VALUE)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, outputs)
    logits = weights["output"] @ pooled + weights["output_bias"]
    return Activations(
        inputs, gates, candidate_proj, states, outputs, attention, pooled, logits
    )


def backward(
    weights: Weights, cache: Activations, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input embedding gradients by backpropagation through time."""
    hidden_size = weights["recurrent"].shape[-1]
    d_attention = (weights["output"] @ cache.outputs) * d_logits
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_outputs = weights["output"][:, None] * (cache.attention * d_logits)[:, None]
    d_outputs += weights["attention"][:, None] * d_scores[:, None]
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    prev_states = cache.states[:-1]
    update, reset, candidate = np.split(cache.gates, 3, axis=2)
    candidate_deriv = update * (1 - candidate**2)
    update_deriv = (candidate - prev_states) * update * (1 - update)
    reset_deriv = candidate_deriv * cache.recalled * reset * (1 - reset)
    d_input_proj = np.concatenate([update_deriv, reset_deriv, candidate_deriv], axis=2)
    d_hidden_proj = np.concatenate(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
    )
    recurrent_transposed = weights["recurrent"].swapaxes(1, 2)
    d_prev_state = 0
    for step in reversed(range(len(prev_states))):
        d_state = d_states[step] + d_prev_state
        d_state_per_gate = np.concatenate([d_state] * 3, axis=1)
        d_input_proj[step] *= d_state_per_gate
        d_hidden_proj[step] *= d_state_per_gate
        d_prev_state = (
            d_state * (1 - update[step]) + recurrent_transposed @ d_hidden_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_states.swapaxes(2, 3)).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sw,sfw->f", d_scores, cache.outputs),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = d_input_proj.swapaxes(2, 3) @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one bias-corrected update with learning rate `lr`."""
        self._steps += 1
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            self._weights[name] -= (
                lr * self._mean[name] / (np.sqrt(self._square[name]) + 1e-8)
            )
