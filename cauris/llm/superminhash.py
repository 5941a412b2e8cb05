"""Compute word shingles and their SuperMinHash signatures (Ertl, 2017) on executors."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from cauris.session import register_pickle_by_value

register_pickle_by_value(__name__)

_UNSET = np.iinfo(np.uint64).max

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of `shingle_size` words.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_size`
    words has one shingle, and a text with no words has none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    num_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles = _mix64(shingles) + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def compute_signatures(sets: Sequence[np.ndarray], signature_size: int) -> np.ndarray:
    """Return one SuperMinHash signature of `signature_size` slots per set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity. Each
    element seeds its own permutation of the slots and generates j plus a random fraction for the
    slot at rank j; each slot keeps its minimum. An element's values are therefore correlated, which
    gives lower variance than standard MinHash. All elements advance one rank at a time, and a set
    stops early once all its slots are filled, because later ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets), signature_size), _UNSET)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    rng_state = np.concatenate(sets)
    permutations = np.tile(
        np.arange(signature_size, dtype=np.min_scalar_type(signature_size)),
        (len(rng_state), 1),
    )
    element_ids = np.arange(len(rng_state))
    for rank in range(signature_size):
        rng_state = rng_state + _GAMMA
        bits = _mix64(rng_state)
        swap_indices = rank + ((bits >> 32) * (signature_size - rank) >> 32).astype(
            np.int64
        )
        slots = permutations[element_ids, swap_indices]
        permutations[element_ids, swap_indices] = permutations[element_ids, rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * signature_size + slots,
            (rank << 32) | (bits & 0xFFFFFFFF),
        )
        active_sets, inverse = np.unique(set_ids, return_inverse=True)
        is_active = (signatures[active_sets].max(axis=1) == _UNSET)[inverse]
        if not is_active.any():
            break
        rng_state = rng_state[is_active]
        set_ids = set_ids[is_active]
        element_ids = element_ids[is_active]
    return signatures


def band_keys(
    sets: Sequence[np.ndarray], num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return each set's LSH bucket keys, one hash per band of `rows_per_band` signature slots."""
    bands = compute_signatures(sets, num_bands * rows_per_band).reshape(
        len(sets), num_bands, rows_per_band
    )
    keys = _mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = _mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
