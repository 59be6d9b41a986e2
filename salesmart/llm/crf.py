"""Batched exact inference for a linear-chain conditional random field (CRF)."""

import math

import numpy as np


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected count of each transition.

    ``scores`` has one row of label scores per position, and ``transitions[a, b]`` scores label
    ``b`` after ``a``. Consecutive ``offsets`` delimit the sequences, which are independent.
    """
    scores_by_label = np.ascontiguousarray(scores.T)
    emissions = np.exp(scores_by_label - scores_by_label.max(axis=0))
    transition_weights = np.exp(transitions)
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[offsets] = True

    forward = _compute_forward_messages(emissions, transition_weights, is_boundary[1:])
    backward = _compute_forward_messages(
        emissions[:, ::-1], transition_weights.T, is_boundary[-2::-1]
    )[:, ::-1]
    prefix_weights = forward * emissions
    suffix_weights = backward * emissions
    marginals = prefix_weights * backward

    left = prefix_weights[:, :-1]
    right = suffix_weights[:, 1:]
    pair_weights = ~is_boundary[1:-1] / (transition_weights.T @ left * right).sum(
        axis=0
    )
    return (marginals / marginals.sum(axis=0)).T, transition_weights * (
        left * pair_weights @ right.T
    )


def _compute_forward_messages(
    emissions: np.ndarray, transition_weights: np.ndarray, is_last: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position of each sequence, up to a scale factor.

    The chain is split into about sqrt(n) blocks that are processed together. The first pass
    computes each block's transfer matrix, which gives every block its incoming message. The second
    pass propagates those messages within the blocks. So n positions take O(sqrt(n)) vectorized
    steps, even for a single sequence.
    """
    n_labels, n_positions = emissions.shape
    block_size = math.isqrt(n_positions) + 1

    def to_blocks(values: np.ndarray) -> np.ndarray:
        padded = np.ones((len(values), block_size * block_size), values.dtype)
        padded[:, :n_positions] = values
        return np.ascontiguousarray(
            padded.reshape(-1, block_size, block_size).transpose(2, 0, 1)
        )

    steps = list(zip(to_blocks(emissions), to_blocks(is_last[None]), strict=True))

    def propagate(
        messages: np.ndarray, emission: np.ndarray, reset_mask: np.ndarray
    ) -> np.ndarray:
        messages = transition_weights.T @ (messages * emission)
        np.copyto(messages, 1, where=reset_mask)
        return messages / messages.reshape(-1, block_size).sum(axis=0)

    transfer_matrices = np.eye(n_labels)[:, :, None]
    for step in steps:
        transfer_matrices = propagate(transfer_matrices, *step)

    incoming = [np.ones(n_labels)]
    for matrix in transfer_matrices.transpose(2, 0, 1)[:-1]:
        message = incoming[-1] @ matrix
        incoming.append(message / message.sum())

    step_messages = [np.transpose(incoming)]
    for step in steps[:-1]:
        step_messages.append(propagate(step_messages[-1], *step))
    return np.transpose(step_messages, (1, 2, 0)).reshape(n_labels, -1)[:, :n_positions]
