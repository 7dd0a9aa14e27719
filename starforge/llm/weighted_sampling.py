"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from starforge.llm.arrays import HASH_MULTIPLIER

# Elements are processed in chunks of this size so the working arrays fit in the CPU cache.
_CHUNK_SIZE = 128
# Multipliers from the MurmurHash3 finalizer.
_MIX_A = np.uint32(0x85EBCA6B)
_MIX_B = np.uint32(0xC2B2AE35)


def compute_weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature of a set of 64-bit hashes with positive weights.

    Each of the `num_samples` values is a hash of the selected element and its quantized log weight.
    """
    order = np.argsort(elements)
    elements = elements[order].view(np.uint64)
    log_weights = np.log(weights[order]).astype(np.float32)
    seeds = (
        (np.arange(1, 5 * num_samples + 1, dtype=np.uint64) * HASH_MULTIPLIER >> 32)
        .astype(np.uint32)
        .reshape(5, num_samples, 1)
    )
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    rows = np.arange(num_samples)
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk = elements[start : start + _CHUNK_SIZE]
        # The names r, c, beta, t and a follow the paper's notation.
        u1, u2, u3, u4, beta = _hash_to_uniform(chunk, seeds)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(log_weights[start : start + _CHUNK_SIZE] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        argmin = log_a.argmin(axis=1)
        is_new_min = log_a[rows, argmin] < min_log_a
        min_log_a[is_new_min] = log_a[rows, argmin][is_new_min]
        signature[is_new_min] = (
            chunk[argmin]
            + t[rows, argmin].astype(np.int64).view(np.uint64) * HASH_MULTIPLIER
        )[is_new_min]
    return signature


def compute_lsh_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of a signature to an LSH key. Keys from different bands collide only by chance."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for column in signature.reshape(num_bands, -1).T:
        keys = keys * HASH_MULTIPLIER + column
    return keys.view(np.int64)


def _hash_to_uniform(elements: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Deterministically hash each (seed, element) pair to a uniform value in the open interval (0, 1)."""
    bits = elements.astype(np.uint32) ^ seeds
    bits *= _MIX_A
    bits ^= bits >> 15
    bits += (elements >> 32).astype(np.uint32)
    bits *= _MIX_B
    bits ^= bits >> 13
    bits *= _MIX_A
    # Use the top 23 bits as the mantissa of a float in [1, 2); setting the lowest bit excludes exactly 1.
    bits >>= 9
    bits |= np.uint32(0x3F800001)
    return bits.view(np.float32) - np.float32(1)
