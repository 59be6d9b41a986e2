"""SetSketch (Ertl, 2021): compact, mergeable sketches for estimating set similarity.

Every element draws an exponentially distributed sample for each register. A register stores the
minimum over all elements, quantized to exponentially spaced levels so that it fits in 16 bits.
The sketch of a union is the register-wise maximum, and two sketches match in a register with a
probability of at least approximately the Jaccard similarity of their sets.
"""

import numpy as np

from salesmart.llm.arrays import changes, mix64, owners

# Prime, so that stepping through the registers by any stride visits them all.
N_REGISTERS = 241
REGISTER_TYPE = np.dtype("<u2")

_BASE = 1.001
_RATE = 20
_SIMILARITY_GRID = np.linspace(0, 1, 65)
# Reject a similarity whose log-likelihood is more than this below the maximum (five sigma).
_REJECTION_THRESHOLD = 12.5


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each set of 64-bit hashes delimited by ``offsets``.

    Each element's samples are drawn in ascending order using exponential spacings. The element is
    pruned once a sample exceeds all minima of its set, so large sets cost little more than one
    sample per element.
    """
    minima = np.full((len(offsets) - 1, N_REGISTERS), np.inf)
    upper_bounds = np.full(len(minima), np.inf)
    set_ids = owners(offsets)
    registers = (hashes % N_REGISTERS).astype(np.int16)
    strides = ((hashes >> 32) % (N_REGISTERS - 1) + 1).astype(np.int16)
    samples = np.zeros(len(hashes))

    for remaining in range(N_REGISTERS, 0, -1):
        hashes = mix64(hashes + 1)
        uniform = ((hashes >> 11).view(np.int64) + 1) * 2.0**-53
        samples -= np.log(uniform) / (_RATE * remaining)
        active = np.flatnonzero(samples < upper_bounds[set_ids])
        if not len(active):
            break
        if len(active) < len(samples):
            state = (hashes, set_ids, strides, registers, samples)
            hashes, set_ids, strides, registers, samples = (
                values[active] for values in state
            )
        np.minimum.at(minima.reshape(-1), set_ids * N_REGISTERS + registers, samples)
        active_sets = set_ids[changes(set_ids)]
        upper_bounds[active_sets] = minima[active_sets].max(axis=1)
        registers += strides
        registers -= np.int16(N_REGISTERS) * (registers >= N_REGISTERS)

    levels = 1 - np.log(np.maximum(minima, 1e-300)) / np.log(_BASE)
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum-likelihood Jaccard estimates between one set and others, from sketches and sizes.

    The likelihood uses the counts of higher, lower and equal registers. This is more accurate
    than the fraction of equal registers alone, especially for sets of different sizes.
    """

    def __init__(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        self._higher = np.count_nonzero(sketch > other_sketches, axis=1)
        self._lower = np.count_nonzero(sketch < other_sketches, axis=1)
        self._share = size / (size + other_sizes)
        self._most = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
        best_indices = self._log_likelihood(
            _SIMILARITY_GRID[:, None] * self._most
        ).argmax(axis=0)
        self.jaccard = _SIMILARITY_GRID[best_indices] * self._most

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return whether each similarity could plausibly be at least ``threshold``."""
        at_threshold = self._log_likelihood(np.minimum(threshold, self._most))
        is_plausible = (
            self._log_likelihood(self.jaccard) - at_threshold <= _REJECTION_THRESHOLD
        )
        return (self._most >= threshold) & ((self.jaccard >= threshold) | is_plausible)

    def _log_likelihood(self, jaccard: np.ndarray) -> np.ndarray:
        def compute_p_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = size_fraction - (1 - size_fraction) * jaccard
            return -np.log1p(-exclusive_fraction * (1 - 1 / _BASE)) / np.log(_BASE)

        p_higher = compute_p_higher(self._share)
        p_lower = compute_p_higher(1 - self._share)
        probs = (p_higher, p_lower, 1 - p_higher - p_lower)
        counts = (self._higher, self._lower, N_REGISTERS - self._higher - self._lower)
        return sum(
            n * np.log(np.maximum(p, 1e-12)) for n, p in zip(counts, probs, strict=True)
        )
