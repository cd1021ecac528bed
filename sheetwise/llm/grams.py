"""Vectorised hashes of words, n-grams and long spans, shared by the text operators.

All hashes are unsigned 64-bit numbers in numpy arrays. A word's number comes from xxhash; longer
units are built from the numbers of their parts by multiplying, adding and mixing, so each costs a
few array operations whatever its length.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_SHIFT = np.uint64(32)
_BYTE_VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole number (a bijection)."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    values ^= values >> _SHIFT
    values *= _MULTIPLIER
    return values ^ (values >> _SHIFT)


class WordNumbers(dict):
    """Word (bytes) to its 64-bit number, remembered while at most ``limit`` words are held."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def byte_numbers(text: bytes) -> np.ndarray:
    return _BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]


def gram_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive numbers, by its start; empty if there are fewer."""
    if len(numbers) < length:
        return np.empty(0, dtype=np.uint64)
    done, whole, covered, power, width = None, numbers, 0, 1, length
    while width:
        if width & 1:
            if done is None:
                done = whole
            else:
                size = len(numbers) - covered - power + 1
                done = mixed(done[:size] * _MULTIPLIER + whole[covered:covered + size])
            covered += power
        width >>= 1
        if width:
            size = len(numbers) - 2 * power + 1
            whole = mixed(whole[:size] * _MULTIPLIER + whole[power:power + size])
            power *= 2
    return done


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` neighbours, by the first one's place."""
    power = 1
    while 2 * power <= width:
        values = np.minimum(values[:-power], values[power:])
        power *= 2
    rest = width - power
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class _Powers:
    """Powers of the span hash's base and of its inverse modulo 2^64, grown as longer texts come."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, size: int) -> None:
        if len(cls.up) < size:
            room = max(size, 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(room, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))


def span_hashes(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of numbers[start:end] for each pair of places, whatever the lengths."""
    _Powers.reach(len(numbers) + 1)
    sums = np.zeros(len(numbers) + 1, dtype=np.uint64)
    np.cumsum(numbers * _Powers.up[:len(numbers)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _Powers.down[starts] + (ends - starts).astype(np.uint64))


def shared_paths(numbers: np.ndarray, lengths: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of texts into paths: runs of neighbours whose least seed hash stands in one place.

    ``numbers`` holds texts one after the other, ``lengths`` their sizes. Equal windows have the same
    least hash of ``seed`` consecutive numbers wherever they stand, so windows need comparing only
    between paths of equal anchor. Returns anchors, content hashes of the whole paths, the number of
    the text, the first window's place in it, and the number of windows. Texts shorter than a window
    have none. A path never holds one window twice.
    """
    ends = np.cumsum(lengths)
    fits = np.flatnonzero(lengths >= window)
    first, last = (ends - lengths)[fits], ends[fits] - window + 1
    if not len(fits):
        none = np.empty(0, dtype=np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    grams = gram_hashes(numbers, seed)
    least = sliding_minimum(grams, window - seed + 1)
    leaves = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])
    cuts = np.unique(np.concatenate((np.flatnonzero(leaves) + 1, first, last)))
    starts, sizes = cuts[:-1], np.diff(cuts)
    text = np.searchsorted(first, starts, side="right") - 1
    inside = (text >= 0) & (starts < last[text])
    starts, sizes, text = starts[inside], sizes[inside], text[inside]
    content = span_hashes(mixed(numbers), starts, starts + sizes + window - 1)
    return least[starts], content, fits[text], starts - first[text], sizes
