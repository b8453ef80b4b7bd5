"""64-bit hashes of the words and word shingles of one text, computed with numpy.

A text is handled as UTF-8 bytes.  The hash of a word comes from a prefix
polynomial: with ``total[i]`` the sum of ``byte * BASE**position`` over the first
``i`` bytes, a word's value is a difference of two totals, shifted back to
position 0.  All arithmetic is modulo 2**64, where every odd base has an inverse.

Hashes stand for the words themselves.  Two different shingles share a hash with
a chance of about 5e-20.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

#: Bytes hashed at once, unless one word is longer.
BLOCK = 1 << 19

#: Turns A-Z into a-z and white space (space, tab, line feed, vertical tab, form feed, carriage return) into spaces.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 12), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def as_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; null counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends (bytes) of the words between white space, with A-Z lower-cased."""
    data = np.frombuffer(data.tobytes().translate(FOLD), np.uint8)
    gap = np.ones(len(data) + 2, bool)
    np.equal(data, 32, out=gap[1:-1])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(data[low:high] * powers(BASE, high - low), out=total[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((total[b] - total[a]) * powers(INVERSE, high - low)[a])
        i = j
    return out, starts, ends


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in ascending order."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; fewer words make one run, none make none."""
    n = len(hashes)
    if not n:
        return hashes
    wide = min(size, n)
    total = np.full(n - wide + 1, wide, np.uint64)
    for k in range(wide):
        total = total * SHINGLE_BASE + hashes[k:n - wide + 1 + k]
    return mix(total)
