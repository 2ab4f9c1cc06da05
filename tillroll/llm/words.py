"""Words of whole texts as 64-bit hashes, found in all texts of a batch at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.texts import BLOCK_BYTES, flat

_ODD = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Letters A to Z, digits and every character beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Everything but white space of ASCII.
UNSPACED = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers over the whole range; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64; kept for the usual block size."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """For :func:`span_hashes`: sums of the bytes' numbers, each times its power."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_ODD, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings from ``starts`` to ``ends``, wherever they stand."""
    back = powers(pow(_ODD, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts])


@dataclass
class Words:
    """The words of a column of texts, in order. A-Z are lower-cased; a null has no words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  #: for each text, its first word; at the end, the number of words
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, inside: np.ndarray) -> Words:
        """``inside`` says for each byte whether it belongs to a word."""
        raw, ends = flat(texts)
        data = _LOWER[raw]
        word = np.zeros(len(data) + 1, bool)
        word[:-1] = inside[data]
        begins = word[:-1].copy()
        begins[1:] &= ~word[:-2]
        text_starts = ends[:-1][ends[:-1] < len(data)]
        begins[text_starts] = word[text_starts]  # a word doesn't go on into the next text
        starts = np.flatnonzero(begins)
        stops = np.ones(len(data) + 1, bool)
        stops[:-1] = ~word[:-1] | begins
        stops = np.flatnonzero(stops)
        word_ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
        return cls(data, starts, word_ends, np.searchsorted(starts, ends), span_hashes(prefix_hashes(data), starts, word_ends))

    def __getitem__(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode()

    def grams(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words, by its first word; runs may cross into the next text."""
        count = max(0, len(self.hashes) - size + 1)
        sums = np.full(count, size, np.uint64)
        for i in range(size):
            sums = sums * np.uint64(_ODD) + self.hashes[i : i + count]
        return mix(sums)
