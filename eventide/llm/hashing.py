"""Hashes of words and of word sequences, computed for a whole text at once with numpy."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Letters A-Z become lower case; ASCII punctuation, control characters and white space separate words.
PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation + string.whitespace).encode() + bytes(range(9)),
    string.ascii_lowercase.encode() + bytes(len(string.punctuation + string.whitespace) + 9),
)


@lru_cache(maxsize=8)
def _powers_up_to(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def powers(count: int, base: int = BASE) -> np.ndarray:
    """base ** 0, 1, 2 ... (count of them), modulo 2 ** 64."""
    return _powers_up_to(1 << max(16, count.bit_length()), base)[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Values spread so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of `text`, without regard to case and punctuation."""
    data = np.frombuffer(text.translate(PLAIN), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 0, out=inside[1:-1])
    ends = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = ends[::2], ends[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(len(data) + 1, pow(BASE, -1, 1 << 64))[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` words; none if there are fewer words."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k, power in enumerate(powers(width)):
        total += words[k : k + count] * power
    return mixed(total)
