"""Word shingle sets as sorted arrays of 64-bit hashes, and their min-max
signatures.

A signature keeps, for each of ``PERMUTATIONS`` random linear maps of the
hashes, both the smallest and the largest value. Under one map the two
extremes are reached by (almost) independent members of the set, so each
is an unbiased one-bit test of the Jaccard similarity and one evaluation
serves twice.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
PERMUTATIONS = 64
ROWS_PER_BAND = 4

_RNG = np.random.default_rng(20240101)
_WORD_FACTORS = _RNG.integers(1, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MAP_FACTORS = _RNG.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MAP_OFFSETS = _RNG.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_BAND_FACTORS = _RNG.integers(1, 2**63, (2 * PERMUTATIONS // ROWS_PER_BAND, ROWS_PER_BAND),
                              dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's ``WIDTH``-word shingles.

    Words are runs of characters other than space and the controls 0x09-0x0D,
    with A-Z lower-cased. A text of fewer words is one shingle; a text without
    words, or null, has the empty set.
    """
    words = (text or "").encode().lower().split()  # bytes methods: ASCII rules only
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < WIDTH:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - WIDTH + 1
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        total += hashes[i:i + n] * factor
    return np.unique(_mixed(total))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the min-max signature of a non-empty set."""
    signature = np.empty(2 * PERMUTATIONS, np.uint64)
    for i in range(PERMUTATIONS):
        values = shingles * _MAP_FACTORS[i] + _MAP_OFFSETS[i]
        values ^= values >> np.uint64(29)
        signature[2 * i] = values.min()
        signature[2 * i + 1] = values.max()
    # A band takes extremes of one kind from different maps, never both of one map.
    rows = signature.reshape(-1, ROWS_PER_BAND, 2).transpose(0, 2, 1).reshape(-1, ROWS_PER_BAND)
    return _mixed((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a & b| >= percent * |a | b|, counted on the full sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    common = int(np.count_nonzero(large[at] == small))
    return 100 * common >= percent * (len(a) + len(b) - common)


BINS = 512


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for each of ``BINS`` ranges of hashes: from the smallest member in
    it, 0 if it has none. Small sets are compared almost exactly, large ones
    with a deviation of about two hundredths."""
    edges = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << np.uint64(55))
    full = np.diff(edges, append=len(shingles)) > 0
    out = np.zeros(BINS, np.uint8)
    out[full] = (shingles[edges[full]] >> np.uint64(20)) % np.uint64(255) + np.uint64(1)
    return out


def likely_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of sketches (rows) whose estimated similarity is ``least`` or more."""
    left_full, right_full = ((side > 0).astype(np.float32) for side in (left, right))
    either = left_full.sum(1)[:, None] + right_full.sum(1)[None, :] - left_full @ right_full.T
    equal = np.array([np.count_nonzero((right == row) & (row > 0), axis=1) for row in left])
    return np.nonzero(equal >= least * either)
