"""The cube method of balanced sampling (Deville and Tillé, 2004), applied within a single task.

Each unit has a size and an inclusion probability. The flight phase performs a random walk on the
probabilities within the null space of two constraints: the expected total size and the expected
number of units. Each step ends when a probability reaches 0 or 1, and preserves every probability
in expectation. The landing phase resolves the few units that remain undecided.
"""

import numpy as np

# The flight phase stops at this many undecided units. Landing scores all 2 ** LANDING_UNITS outcomes.
LANDING_UNITS = 14
# Size error tolerated above the best outcome's, as a fraction of the undecided units' mean size.
_LANDING_SLACK = 0.02
_EPSILON = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return probabilities that preserve both totals, with at most ``LANDING_UNITS`` undecided.

    Any three units have a direction that preserves the expected size and count, so many triples
    are updated at once. Units are grouped by similar size, smallest first. A very large unit stays
    undecided until the end, and this order leaves other large units to offset it during landing.
    """
    probs = probs.astype(np.float64)
    units = np.argsort(sizes, kind="stable")
    while len(units := units[is_undecided(probs[units])]) > LANDING_UNITS:
        num_triples = max(1, (len(units) - LANDING_UNITS) // 3)
        triples = units[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _EPSILON, updated.round(), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve undecided units: minimize size error, then count error, then sample by likelihood."""
    units = np.flatnonzero(is_undecided(probs))
    if not len(units):
        return probs
    outcomes = (np.arange(1 << len(units))[:, None] >> np.arange(len(units))) & 1
    errors = outcomes - probs[units]
    size_errors = abs((errors * sizes[units]).sum(axis=1))
    is_balanced = (
        size_errors <= size_errors.min() + _LANDING_SLACK * sizes[units].mean()
    )
    count_errors = np.floor(abs(errors.sum(axis=1)) + _EPSILON)
    is_balanced &= count_errors == count_errors[is_balanced].min()
    likelihood = (1 - abs(errors[is_balanced])).prod(axis=1) + np.finfo(float).tiny
    selection = probs.copy()
    selection[units] = rng.choice(
        outcomes[is_balanced], p=likelihood / likelihood.sum()
    )
    return selection


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` that keeps its probabilities in [0, 1]."""
    distance_to_bound = np.where(direction > 0, 1 - probs, probs)
    with np.errstate(divide="ignore"):
        return (distance_to_bound / abs(direction)).min(axis=1)
