"""Hashing the words of many texts at once with numpy, straight from Arrow's string buffers.

Words are runs of bytes other than ASCII white space; A-Z count as lower case.  All
functions work on flat arrays with offsets per document, and walk the bytes in pieces of
bounded size, so one very long text needs no more memory per byte than many short ones.
"""

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_POWERS[0]) < n:
        for i, b in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, b, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the offsets of its values; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, or of its first `stem` bytes, and each document's offsets."""
    hashes, places, at, end = [], [], 0, len(data)
    while at < end:
        stop = _word_break(data, bounds, min(at + PIECE, end))
        c = data[at:stop]
        space = SPACE[c]
        fresh = np.zeros(len(c) + 1, bool)
        inside = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, stop, "right")] - at
        fresh[inside] = True
        fresh[-1] = True
        before = np.concatenate(([True], space[:-1])) | fresh[:-1]
        after = np.concatenate((space[1:], [True])) | fresh[1:]
        first, last = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
        if stem:
            last = np.minimum(last, first + stem)
        power, inverse = powers(len(c) + 1)
        total = np.zeros(len(c) + 1, np.uint64)
        np.cumsum((LOWER[c] + np.uint64(1)) * power[:-1], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * inverse[first]))
        places.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def _word_break(data: np.ndarray, bounds: np.ndarray, stop: int) -> int:
    """The first position from `stop` on where no word is cut."""
    if stop >= len(data):
        return len(data)
    limit = int(bounds[np.searchsorted(bounds, stop)])
    while stop < limit:
        found = np.flatnonzero(SPACE[data[stop:min(stop + 4096, limit)]])
        if len(found):
            return stop + int(found[0])
        stop = min(stop + 4096, limit)
    return limit


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words per document; a shorter document is one shingle."""
    n = np.diff(offsets)
    count = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    out = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], count)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    salts = [np.uint64(int(x)) for x in mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)]
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        total += padded[at + j] * salts[j]
    for d in np.flatnonzero((n > 0) & (n < size)):
        own = words[offsets[d]:offsets[d + 1]]
        total[out[d]] = sum(int(w) * int(s) for w, s in zip(own, salts)) % (1 << 64)
    return mix(total), out


def record_pieces(batches, limit: int = 4 << 20):
    """Cut record batches so that each holds about `limit` bytes, or one long row."""
    for batch in batches:
        step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
