"""A bidirectional gated recurrent unit (GRU) network for per-byte text classification, implemented in NumPy.

Text is split into consecutive windows of ``WINDOW_BYTES`` bytes, so that windows can be batched into one matrix and
the cost per byte is independent of text length. Each direction computes

    reset, update = sigmoid(inputs[byte] + state @ recurrent)
    candidate = tanh(inputs[byte] + reset * (state @ recurrent))
    state = update * state + (1 - update) * candidate

and a softmax layer over both directions' hidden states gives the byte's class probabilities. Array axes, where
present, are ordered as (position, gate, direction, window, hidden unit).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from venuelens.session import register_module_by_value

register_module_by_value(__name__)

WINDOW_BYTES = 64

# Pads a text's last window. This byte never occurs in UTF-8, and its saturated update gate leaves the state unchanged.
_PADDING_BYTE = 0xFF
_GATE_SATURATION_LOGIT = 40.0
_RESET, _KEEP, _PROPOSAL = range(
    3
)  # Indices of the reset gate, update gate and candidate state.
_INFERENCE_BATCH_SIZE = 256
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.03


class Network(NamedTuple):
    """GRU weights. ``inputs`` has one row per byte value and direction, with the forward direction first."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_network(n_classes: int, hidden_size: int, rng: np.random.Generator) -> Network:
    shapes = (
        (3, 2 * 256, hidden_size),
        (3, 2, hidden_size, hidden_size),
        (2, n_classes, hidden_size),
        (n_classes, 1),
    )
    network = Network(
        *(
            rng.normal(0, 0.4 / hidden_size**0.5, shape).astype(np.float32)
            for shape in shapes
        )
    )
    network.inputs[_KEEP] += 1
    network.inputs[_KEEP, _PADDING_BYTE::256] = _GATE_SATURATION_LOGIT
    return network


def to_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split UTF-8 texts into padded windows. Return the windows, one per row, and each window's source text index."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * WINDOW_BYTES, bytes([_PADDING_BYTE]))
        for text, n in zip(texts, window_counts, strict=True)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), window_counts
    )


def pooled_probabilities(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Mean-pool the per-byte class probabilities of each text. Empty texts get all zeros."""
    windows, text_indices = to_windows(texts)
    totals = np.zeros((len(texts), len(network.bias)))
    for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
        batch = slice(start, start + _INFERENCE_BATCH_SIZE)
        np.add.at(
            totals,
            text_indices[batch],
            byte_probabilities(network, windows[batch]).sum(axis=0).T,
        )
    return totals / np.maximum(1, [[len(text)] for text in texts])


def byte_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (position, class, window), with padding masked to zero."""
    return (
        _softmax(network, _compute_hidden_states(network, _input_indices(windows)))
        * (windows.T != _PADDING_BYTE)[:, None]
    )


def train(
    windows: np.ndarray, labels: np.ndarray, hidden_size: int, steps: int, seed: int
) -> Network:
    """Train a network with Adam and class-balanced sampling. Every class up to the highest label must have a window.

    Most windows are randomly truncated so that the network also learns to classify short texts.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), hidden_size, rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    batches = rng.choice(
        len(windows),
        (steps, _TRAINING_BATCH_SIZE),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    for step, batch in enumerate(batches, 1):
        length_mask = np.arange(WINDOW_BYTES) < rng.integers(
            2, WINDOW_BYTES + WINDOW_BYTES // 4, (len(batch), 1)
        )
        grads = compute_gradients(
            network, np.where(length_mask, windows[batch], _PADDING_BYTE), labels[batch]
        )
        clip_scale = 1 / max(
            1, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        )
        step_size = (
            _LEARNING_RATE
            * min(1, 2 - 2 * (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments, strict=True
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the weight gradients of the mean per-byte cross-entropy using backpropagation through time."""
    input_ids, tape = _input_indices(windows), []
    states = _compute_hidden_states(network, input_ids, tape)
    valid_mask = (windows.T != _PADDING_BYTE).astype(states.dtype)
    d_logits = _softmax(network, states)
    d_logits[:, labels, np.arange(len(windows))] -= 1
    d_logits *= valid_mask[:, None] / valid_mask.sum()
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ network.output

    d_inputs, d_hidden_projs = np.empty(
        (2, len(input_ids), 3, *states.shape[1:]), states.dtype
    )
    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    d_state = 0
    for position in reversed(range(len(input_ids))):
        (reset, update, candidate), candidate_proj = tape[position]
        d_state = d_state + d_states[position]
        d_input = d_inputs[position]
        d_hidden_proj = d_hidden_projs[position]
        d_candidate = d_state * (1 - update)
        d_input[_PROPOSAL] = d_candidate * (1 - candidate * candidate)
        d_input[_KEEP] = d_hidden_proj[_KEEP] = (
            d_candidate * update * (states[position] - candidate)
        )
        d_hidden_proj[_PROPOSAL] = d_input[_PROPOSAL] * reset
        d_input[_RESET] = d_hidden_proj[_RESET] = (
            d_hidden_proj[_PROPOSAL] * (1 - reset) * candidate_proj
        )
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)

    unit_grads = d_inputs.transpose(1, 4, 0, 2, 3).reshape(3, states.shape[-1], -1)
    byte_grads = [
        [np.bincount(input_ids.ravel(), unit, network.inputs.shape[1]) for unit in gate]
        for gate in unit_grads
    ]
    return Network(
        inputs=np.array(byte_grads, states.dtype).swapaxes(1, 2),
        recurrent=(states[:-1, None].swapaxes(3, 4) @ d_hidden_projs).sum(axis=0),
        output=(d_direction_logits @ states[1:]).sum(axis=0),
        bias=d_logits.sum(axis=(0, 2))[:, None],
    )


def _input_indices(windows: np.ndarray) -> np.ndarray:
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _compute_hidden_states(
    network: Network, input_ids: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the initial zero state followed by the hidden state after each step.

    If ``tape`` is given, each step's activations are appended to it for backpropagation.
    """
    states = np.empty(
        (len(input_ids) + 1, *input_ids.shape[1:], network.inputs.shape[-1]),
        network.inputs.dtype,
    )
    states[0] = 0
    for step_ids, state, next_state in zip(
        input_ids, states[:-1], states[1:], strict=True
    ):
        gates = network.inputs.take(step_ids, axis=1)
        hidden_proj = state @ network.recurrent
        (reset, update, candidate), sigmoid_gates = gates, gates[:_PROPOSAL]
        sigmoid_gates += hidden_proj[:_PROPOSAL]
        _sigmoid_in_place(sigmoid_gates)
        candidate += reset * hidden_proj[_PROPOSAL]
        np.tanh(candidate, out=candidate)
        np.subtract(state, candidate, out=next_state)
        next_state *= update
        next_state += candidate
        if tape is not None:
            tape.append((gates, hidden_proj[_PROPOSAL]))
    return states


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(network: Network, states: np.ndarray) -> np.ndarray:
    direction_logits = network.output @ states[1:].swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
