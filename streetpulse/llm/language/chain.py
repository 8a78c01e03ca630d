"""Forward-backward algorithm over a batch of concatenated linear chains.

Arrays have shape (labels, positions). ``first`` is a boolean mask marking the start of each chain.
"""

import numpy as np

# Positions are split into chunks (lanes) of this length, and each step is vectorized across lanes.
_LANE = 128
_CONVERGENCE_TOLERANCE = 1e-12


def compute_posteriors(
    scores: np.ndarray, transitions: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts.

    ``scores`` and ``transitions`` (from row to column) are log-potentials.
    """
    emissions = np.exp(scores - scores.max(axis=0))
    transition_potentials = np.exp(transitions - transitions.max())
    last = np.roll(first, -1)
    forward_messages = _propagate_messages(emissions, transition_potentials.T, first)
    backward_messages = _propagate_messages(
        emissions[:, ::-1], transition_potentials, last[::-1]
    )[:, ::-1]

    forward = forward_messages * emissions
    backward = emissions * backward_messages
    marginals = forward * backward_messages
    left, right = forward[:, :-1], backward[:, 1:]
    edge_scale = ~first[1:] / (left * (transition_potentials @ right)).sum(axis=0)
    return marginals / marginals.sum(axis=0), transition_potentials * (
        (left * edge_scale) @ right.T
    )


def _propagate_messages(
    emissions: np.ndarray, transition_potentials: np.ndarray, first: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized message into each position from the earlier ones in its chain.

    Each lane is initialized with the preceding lane's final message from the previous sweep, and
    sweeps repeat until these boundary messages converge. Chains mix quickly, so two sweeps are
    enough in practice, and a very long text costs no more per word than many short ones.
    """
    n_labels, length = emissions.shape
    padding = -length % _LANE
    padded = np.pad(emissions, [(0, 0), (0, padding)], constant_values=1)
    emissions_by_step = np.ascontiguousarray(
        padded.reshape(n_labels, -1, _LANE).transpose(2, 0, 1)
    )
    is_chain_start = np.ascontiguousarray(
        np.pad(first, (0, padding)).reshape(-1, _LANE).T
    )
    messages = np.empty_like(emissions_by_step)
    boundary_messages = np.ones(emissions_by_step.shape[1:])
    while True:
        message = boundary_messages.copy()
        for step in range(_LANE):
            np.copyto(message, 1, where=is_chain_start[step])
            messages[step] = message
            message *= emissions_by_step[step]
            message = transition_potentials @ (message / message.sum(axis=0))
        if np.allclose(
            boundary_messages[:, 1:],
            message[:, :-1],
            rtol=_CONVERGENCE_TOLERANCE,
            atol=0,
            equal_nan=True,
        ):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
        boundary_messages[:, 1:] = message[:, :-1]
