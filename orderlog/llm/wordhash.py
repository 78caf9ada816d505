"""Hashes of words and word sequences for whole batches of texts, in numpy.

Words are the runs of bytes between ASCII white space.  Hashes are polynomial
sums modulo 2**64, so the hash of any run of words follows from two prefix sums,
whatever its length.  They depend on the words alone, not on the process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_CHUNK = 1 << 20  # bytes hashed at a time
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(12, (n - 1).bit_length())
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= _CHUNK * 2:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chunk_hashes(data: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word."""
    raw = np.frombuffer(data, np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    if fold_case:
        raw = raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power(_BYTE_BASE, len(raw)), out=sums[1:])
    back = _power(pow(_BYTE_BASE, -1, 1 << 64), len(raw) + 1)[start]
    return mix((sums[end] - sums[start]) * back + (end - start).astype(np.uint64)), start


def _pieces(data: bytes) -> Iterator[bytes]:
    """A long text cut between words."""
    at = 0
    while len(data) - at > _CHUNK:
        cut = at + _CHUNK
        while cut < len(data) and data[cut] not in b" \t\n\x0b\x0c\r":
            cut += 1
        yield data[at:cut]
        at = cut
    yield data[at:]


def hashed_words(texts: Iterable[str | None], fold_case: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, a few megabytes at a time.

    Yields (hashes, bounds): text i of the group has hashes[bounds[i]:bounds[i + 1]].
    A long text is a group of its own.  Null texts have no words.  ``fold_case``
    treats A-Z as a-z.
    """
    group: list[bytes] = []
    size = 0

    def flush():
        hashes, start = _chunk_hashes(b" ".join(group) + b" ", fold_case)
        ends = np.cumsum([len(x) + 1 for x in group])
        return hashes, np.concatenate([[0], np.searchsorted(start, ends)])

    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if group and size + len(data) > _CHUNK:
            yield flush()
            group, size = [], 0
        if len(data) > _CHUNK:
            hashes = np.concatenate([_chunk_hashes(p, fold_case)[0] for p in _pieces(data)])
            yield hashes, np.array([0, len(hashes)])
        else:
            group.append(data)
            size += len(data) + 1
    if group:
        yield flush()


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_WORD_BASE, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _power(pow(_WORD_BASE, -1, 1 << 64), n))


def span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from ``start`` to ``end`` (exclusive), for spans of any length."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_WORD_BASE, len(words)), out=sums[1:])
    back = _power(pow(_WORD_BASE, -1, 1 << 64), len(words) + 1)[start]
    return mix((sums[end] - sums[start]) * back + (end - start).astype(np.uint64))
