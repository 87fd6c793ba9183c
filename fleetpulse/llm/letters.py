"""Texts as arrays of folded letters, for models that work on whole texts at array speed."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACE = 32


@lru_cache(maxsize=1)
def _fold() -> np.ndarray:
    """Each code point's lower-case letter, or a space for anything that is no letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x32000):  # letters end here, with the supplementary ideographs
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(text: str | None) -> np.ndarray:
    """Code points of ``text`` in lower case, all else folded to single spaces, one at each end."""
    codes = _fold()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.concatenate([[SPACE], codes, [SPACE]]).astype(np.uint32)
    return codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))]


@lru_cache(maxsize=1)
def _weights() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits before."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def word_hashes(codes: np.ndarray, *prefixes: int) -> list[np.ndarray]:
    """64-bit hashes of the words in ``letters``, then of their first letters for each length in ``prefixes``."""
    spaces = np.flatnonzero(codes == SPACE)
    if len(spaces) < 2:
        return [np.zeros(0, np.uint64)] * (1 + len(prefixes))
    place = np.arange(len(codes)) - np.repeat(spaces, np.diff(spaces, append=len(codes)))
    terms = mixed(codes.astype(np.uint64) + np.uint64(1 << 32)) * _weights()[place % 64]
    terms[spaces] = 0
    parts = [terms, *(np.where(place <= length, terms, np.uint64(0)) for length in prefixes)]
    return [mixed(np.add.reduceat(part, spaces[:-1])) for part in parts]
