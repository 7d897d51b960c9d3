"""Bit votes of hashed terms and Hamming distances, on numpy arrays inside tasks."""

from __future__ import annotations

import numpy as np

_ROWS = 255  # this many 0/1 votes still fit an unsigned byte


def count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the unsigned 64-bit ``hashes`` have each bit set, lowest bit first.

    ``hashes`` has shape (n,) or (n, words); the result has 64 counts per word.
    Work memory does not grow with n: votes are summed 255 rows at a time.
    """
    table = np.ascontiguousarray(hashes, dtype="<u8").reshape(len(hashes), -1)
    width = table.shape[1] * 64
    total = np.zeros(width, np.int64)
    for at in range(0, len(table), _ROWS * 64):
        part = table[at:at + _ROWS * 64]
        votes = np.unpackbits(part.view(np.uint8), axis=1, bitorder="little")
        for low in range(0, len(votes), _ROWS):
            total += np.add.reduce(votes[low:low + _ROWS], axis=0, dtype=np.uint8)
    return total


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """The 0/1 ``flags``, lowest bit first, as unsigned 64-bit words."""
    return np.packbits(flags.astype(np.uint8), bitorder="little").view("<u8")


def link_near(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between ``prints`` at most ``radius`` bits apart.

    Returns the two ends of each tree edge as positions. Every fingerprint is
    compared with those not reached yet, so memory stays linear and no list of
    all linked pairs is built.
    """
    rest = np.arange(len(prints))
    left, right = [], []
    queue: list[int] = []
    while len(rest):
        at = queue.pop() if queue else int(rest[0])
        if not queue and len(rest) and rest[0] == at:
            rest = rest[1:]
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= radius
        found = rest[near]
        if len(found):
            rest = rest[~near]
            left.append(np.full(len(found), at))
            right.append(found)
            queue.extend(found.tolist())
    none = np.zeros(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)
