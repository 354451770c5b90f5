"""Fingerprints of all windows of a byte string at once."""

from __future__ import annotations

import numpy as np

_WORD = 1 << 64
#: Odd, so that it has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, _WORD - 1, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least `length` of each; kept between calls."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, pow(_BASE, -1, _WORD))):
            row = np.full(2 * length, base, np.uint64)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


class WindowHashes:
    """Polynomial fingerprints of any window of `data`, from running sums.

    Equal windows have equal 64-bit fingerprints wherever they lie. The data
    are a row of bytes or, with `unit` 4, of 32-bit symbols; windows are
    counted in these.
    """

    def __init__(self, data: bytes, unit: int = 1) -> None:
        if unit == 1:
            values = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
        else:
            values = np.frombuffer(data, "<u4").astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1)
        powers, self._inverse = _grown(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of data[start:end] for each pair."""
        return self._mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """Fingerprints of all windows of one length, by start."""
        n = len(self._sums) - length
        return self._mixed((self._sums[length:] - self._sums[:n]) * self._inverse[:n])

    @staticmethod
    def _mixed(sums: np.ndarray) -> np.ndarray:
        """Spread the entropy over all bits, so that the smallest fingerprint is a fair pick."""
        sums ^= sums >> np.uint64(31)
        sums *= np.uint64(0xBF58476D1CE4E5B9)
        sums ^= sums >> np.uint64(29)
        return sums


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    if covered < width:
        values = np.minimum(values[:len(values) - (width - covered)], values[width - covered:])
    return values
