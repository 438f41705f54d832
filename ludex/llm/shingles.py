"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE = 5

_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_RUN = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


_UP = _powers(_BASE, _RUN + 1)
_DOWN = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), _RUN + 1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, with A-Z as a-z; words end at ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    gaps = np.flatnonzero(np.concatenate([[True], _SEPARATOR[data], [True]])) - 1
    starts, ends = gaps[:-1] + 1, gaps[1:]
    full = ends > starts
    starts, ends = starts[full], ends[full]
    if len(data) <= _RUN:
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * _UP[:len(data)], dtype=np.uint64)])
        hashes = (sums[ends] - sums[starts]) * _DOWN[starts]
    else:  # too long for the table of powers: each word from its own start
        hashes = np.fromiter((_one_word(data[a:b]) for a, b in zip(starts, ends)), np.uint64, len(starts))
    return mixed(hashes ^ (ends - starts).astype(np.uint64))


def _one_word(data: np.ndarray) -> int:
    total = 0
    for start in range(0, len(data), _RUN):
        part = data[start:start + _RUN]
        value = int((_BYTE_VALUES[part] * _UP[:len(part)]).sum(dtype=np.uint64))
        total += value * pow(int(_BASE), start, 1 << 64)
    return total % (1 << 64)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of five words.

    A text of fewer words has its whole sequence as its one shingle, a text
    without words none.
    """
    words = word_hashes((text or "").encode("utf-8", "replace"))
    if not len(words):
        return words
    runs = max(len(words) - SHINGLE + 1, 1)
    total = np.full(runs, min(len(words), SHINGLE), np.uint64)
    for place in range(min(SHINGLE, len(words))):
        total += words[place:place + runs] * _PLACES[place]
    return np.unique(mixed(total))
