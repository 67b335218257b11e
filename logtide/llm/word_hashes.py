"""Word positions and 64-bit fingerprints of many texts at once, in numpy.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Everything here works on the UTF-8 bytes
of one Arrow string array, so no Python object is made per word.  Callers keep
the arrays small (see :func:`text_slices`): peak memory is about 60 times the
bytes of one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: White space and every other ASCII character but letters and digits.
NOT_LETTERS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15 | 5
_WORD_BASE = 0xC2B2AE3D27D4EB4D | 5
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, factor % (1 << 64), dtype=np.uint64)
            row[0] = 1
            tables.append(np.cumprod(row, dtype=np.uint64))
        have = (tables[0], tables[1])
        if size <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Fingerprint of each ``values[start:end]``, equal for equal content anywhere."""
    power, inverse = _power_table(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], dtype=np.uint64, out=sums[1:])
    h = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each ``data[start:end]`` of a byte array."""
    return _range_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_BASE)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``slice_bytes`` of text each; a longer text stands alone."""
    sizes = np.nan_to_num(np.asarray(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False),
                                     dtype=np.float64))
    group = (np.cumsum(sizes) // slice_bytes).astype(np.int64)
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    yield from ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


class Words:
    """Words of an Arrow string array: byte ranges, owner rows and fingerprints.

    ``first`` has one more entry than there are rows; row ``r`` owns words
    ``first[r]`` to ``first[r + 1]``.  A null text has no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACES):
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = raw[offsets[0]:offsets[-1]]
        space = gaps[self.data]
        word = ~space
        begins = word.copy()
        begins[1:] &= space[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        begins[edges] = word[edges]
        ends = word.copy()
        ends[:-1] &= space[1:]
        last = self.offsets[1:][self.offsets[1:] > 0] - 1
        ends[last] = word[last]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        source = _LOWER[self.data] if lower else self.data
        self._values = _BYTE_VALUES[source]
        self.hashes = _range_hashes(self._values, self.starts, self.ends, _BYTE_BASE)

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Fingerprints of the first ``n_bytes`` of every word."""
        ends = np.minimum(self.starts + n_bytes, self.ends)
        return mix(_range_hashes(self._values, self.starts, ends, _BYTE_BASE))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def run_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``n`` words inside one text.

        Returns the index of each run's first word and its fingerprint, in
        text order.
        """
        total = len(self.hashes)
        if total < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.arange(total - n + 1)
        row = np.repeat(np.arange(len(self.first) - 1), self.counts())
        at = at[row[:total - n + 1] == row[n - 1:]]
        return at, _range_hashes(self.hashes, at, at + n, _WORD_BASE)
