"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element is hashed to one exponentially distributed value per register. A register stores the
minimum, quantised to a power of `BASE` so that it fits in a byte. Similar sets match in many
registers, and the sketch of a union is the register-wise maximum of the input sketches.
"""

import math

import numpy as np

from txmetrics.llm.arrays import splitmix64

NUM_REGISTERS = 256
BASE = 2 ** (1 / 6)
# With this rate and base, one-byte registers support cardinalities from one to billions.
RATE = 20
MAX_REGISTER_VALUE = 255


def sketch(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set from concatenated sets of 64-bit hashes.

    Each element's values are generated in ascending order as Poisson arrival times and assigned
    to random registers. Sampling stops once the element can no longer lower any register's
    minimum, so a large set costs about one draw per element, regardless of the register count.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    last_arrivals = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(n_draws, n_draws + 1 + n_draws // 4, dtype=np.uint64)
        bits = splitmix64(elements + splitmix64(draw_indices)[:, None])
        intervals = -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
        intervals[0] += last_arrivals
        arrivals = np.cumsum(intervals, axis=0) if len(draw_indices) > 1 else intervals
        register_indices = set_indices * NUM_REGISTERS + (
            bits.view(np.int64) & NUM_REGISTERS - 1
        )
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), arrivals.reshape(-1)
        )
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_arrivals = arrivals[-1, active]
        n_draws += len(draw_indices)
    registers = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / math.log(BASE))
    return np.clip(registers, 0, MAX_REGISTER_VALUE).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate <= `miss_rate` at `similarity`.

    Falls back to one register per band if no width qualifies.
    """
    match_probability = math.log1p(similarity * (BASE - 1)) / math.log(BASE)
    valid_widths = (
        width
        for width in range(1, NUM_REGISTERS + 1)
        if (1 - match_probability**width) ** (NUM_REGISTERS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def hash_bands(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of `width` registers to a 64-bit LSH bucket key."""
    n_used = NUM_REGISTERS // width * width
    hashes = splitmix64(
        registers[:, :n_used] + (np.arange(n_used, dtype=np.uint64) << np.uint64(8))
    )
    return (
        hashes.reshape(len(registers), n_used // width, width)
        .sum(axis=2)
        .view(np.int64)
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum likelihood estimate of the Jaccard similarity to each of the other sets.

    Let u and v be the two set sizes as fractions of their sum. A register's minimum comes only
    from the first set with probability u - vJ, only from the second with probability v - uJ, and
    from both otherwise. The observed fractions are corrected for ties caused by quantisation; the
    likelihood is then maximised at the root of a quadratic.
    """
    p_greater, p_less = (
        (1 - BASE ** -(mask.sum(axis=1, dtype=np.int16) / NUM_REGISTERS))
        * BASE
        / (BASE - 1)
        for mask in (registers > other_registers, registers < other_registers)
    )
    u = size / (size + other_sizes)
    v = 1 - u
    u_term = u * u * (1 - p_greater)
    v_term = v * v * (1 - p_less)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * p_greater * p_less * (u * v) ** 2
    )
    return np.maximum((u_term + v_term - sqrt_discriminant) / (2 * u * v), 0)
