"""SetSketch (Ertl, 2021): registers that are mergeable like HyperLogLog's and locality-sensitive like MinHash's.

Each element generates an exponentially distributed value for every register. A register stores the minimum,
quantised to its logarithm in a base close to 1, which fits in 16 bits.
"""

import math

import numpy as np

from loyalens.llm.arrays import splitmix64

REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")

_BASE = 1.001
_RATE = 20.0
_STREAM_STEP = 0x9E3779B97F4A7C15
_NEWTON_STEPS = 4


def sketch_sets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers per set, given the sets' concatenated 64-bit hashes. Empty sets get all zeros.

    Each element's values are drawn in ascending order, as exponentially spaced points assigned to random registers.
    Sampling stops once a point exceeds every register minimum of its set, which happens immediately in a large set.
    """
    minima = np.full(len(sizes) * REGISTERS, np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_point = np.zeros(len(elements))
    num_drawn, batch_size = 0, 1
    while len(elements):
        draws = splitmix64(
            elements
            + np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * _STREAM_STEP
        )
        points = -np.log(((draws >> 11).view(np.int64) + 0.5) * 2.0**-53)
        for point in points:
            point += last_point
            last_point = point
        register_indices = (draws & (REGISTERS - 1)).view(
            np.int64
        ) + set_ids * REGISTERS
        np.minimum.at(minima, register_indices.ravel(), points.ravel())
        active = np.flatnonzero(
            last_point < minima.reshape(-1, REGISTERS).max(axis=1)[set_ids]
        )
        elements = elements[active]
        set_ids = set_ids[active]
        last_point = last_point[active]
        num_drawn += batch_size
        batch_size = min(num_drawn // 2 + 1, REGISTERS)
    levels = np.floor(1 - np.log(minima / (REGISTERS * _RATE)) / math.log(_BASE))
    return (
        levels.clip(0, np.iinfo(REGISTER_TYPE).max)
        .astype(REGISTER_TYPE)
        .reshape(-1, REGISTERS)
    )


def merge(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of the union of their sets."""
    return sketches.max(axis=0)


def choose_band_width(threshold: float, miss_probability: float) -> int:
    """Return the widest LSH band whose false negative rate at the Jaccard ``threshold`` is within ``miss_probability``."""
    widths = range(1, REGISTERS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (REGISTERS // w) <= miss_probability
        ),
        default=1,
    )


class JointLikelihood:
    """Likelihood of the Jaccard similarity between one set and each of several others, given registers and set sizes.

    A register is higher in the first set, higher in the second, or equal, with probabilities that depend only on
    the similarity and the two sizes. The three counts follow a multinomial distribution.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        num_higher = (registers > other_registers).sum(axis=1, dtype=np.uint16)
        num_lower = (registers < other_registers).sum(axis=1, dtype=np.uint16)
        self._counts = np.array(
            [num_higher, num_lower, REGISTERS - num_higher - num_lower], float
        )
        relative_size = size / (size + other_sizes)
        self._shares = np.array([relative_size, 1 - relative_size])
        self.ceiling = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)

    def _outcomes(self, similarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities of the three outcomes and their derivatives."""
        remainder = 1 - (self._shares - self._shares[::-1] * similarity) * (
            1 - 1 / _BASE
        )
        unequal_probs = -np.log(remainder) / math.log(_BASE)
        derivatives = (
            -self._shares[::-1] * (1 - 1 / _BASE) / (remainder * math.log(_BASE))
        )
        probs = np.maximum(
            [*unequal_probs, 1 - unequal_probs[0] - unequal_probs[1]], 1e-12
        )
        return probs, np.array([*derivatives, -derivatives[0] - derivatives[1]])

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        return (self._counts * np.log(self._outcomes(similarity)[0])).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarity by Newton's method, starting from the fraction of equal registers."""
        similarity = np.minimum(
            (self._counts[2] + 0.5) / (REGISTERS + 1),
            self.ceiling * (1 - 1 / REGISTERS),
        )
        for _ in range(_NEWTON_STEPS):
            probs, derivatives = self._outcomes(similarity)
            scores = derivatives / probs
            step = (self._counts * scores).sum(axis=0) / (
                self._counts * scores**2
            ).sum(axis=0)
            similarity += np.minimum(
                np.maximum(step, -0.9 * similarity), 0.9 * (self.ceiling - similarity)
            )
        return similarity

    def may_reach(self, threshold: float, miss_probability: float) -> np.ndarray:
        """Return a mask of the pairs for which a likelihood ratio test cannot rule out reaching ``threshold``.

        By the Chernoff bound, the false negative rate is at most about ``miss_probability``.
        """
        estimate = self.estimate()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.minimum(threshold, self.ceiling)
        )
        is_plausible = (estimate >= threshold) | (
            log_likelihood_ratio <= -math.log(miss_probability)
        )
        return is_plausible & (self.ceiling >= threshold)
