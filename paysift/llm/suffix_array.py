"""Suffix arrays by induced sorting, vectorised with numpy, and capped common prefixes.

Suffixes are classified as smaller or larger than their right neighbour.  The leftmost
smaller ones (those after a larger one) are put in order first, and all others are induced
from them in two linear sweeps over the buckets of first symbols.  A sweep handles a whole
bucket at a time, since everything a bucket induces keeps the bucket's order.
"""

import numpy as np

from paysift.llm.hashing import powers


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, ordered by at least their first `depth` symbols."""
    s = symbols.astype(np.int16 if symbols.max(initial=0) < 1 << 15 else np.int64)
    n = len(s)
    if n < 2:
        return np.arange(n)
    index = np.arange(n)
    changes = np.append(s[:-1] != s[1:], True)
    turn = np.minimum.accumulate(np.where(changes, index, n)[::-1])[::-1]
    smaller = (turn < n - 1) & (s[turn] < s[np.minimum(turn + 1, n - 1)])
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        leftmost = _sort_leftmost(s, smaller, leftmost, depth)
    return _induce(s, smaller, leftmost)


def _sort_leftmost(s, smaller, leftmost, depth):
    """Name the substrings between leftmost-smaller positions in sorted order, then order the
    string of names: by doubling the compared length, as its alphabet is large."""
    n = len(s)
    place = np.full(n, -1)
    place[leftmost] = np.arange(len(leftmost))
    order = _induce(s, smaller, leftmost)
    order = place[order][place[order] >= 0]
    end = np.append(leftmost[1:] + 1, n)
    power, inverse = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((s.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    content = (total[end] - total[leftmost]) * inverse[leftmost]
    length = end - leftmost
    fresh = (content[order][1:] != content[order][:-1]) | (length[order][1:] != length[order][:-1])
    name = np.empty(len(order), np.int64)
    name[order] = np.concatenate(([0], np.cumsum(fresh)))
    step = 1
    while name.max() < len(name) - 1 and step <= depth:
        ahead = np.zeros(len(name), np.int64)
        ahead[:-step or None] = name[step:] + 1
        name = np.unique(name * (len(name) + 1) + ahead, return_inverse=True)[1]
        step *= 2
    return leftmost[np.argsort(name, kind="stable")]


def _induce(s, smaller, leftmost):
    """Order all suffixes from the ordered leftmost-smaller ones."""
    n, top = len(s), int(s.max()) + 1
    out = np.full(n, -1)
    tail = np.cumsum(np.bincount(s, minlength=top))
    head = np.concatenate(([0], tail[:-1]))
    larger_end, smaller_start = head.copy(), tail.copy()

    def place(found, kind, ends, direction):
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        if not len(before):
            return
        symbol = s[before]
        order = np.argsort(symbol, kind="stable")
        before, symbol = before[order], symbol[order]
        first = np.flatnonzero(np.concatenate(([True], symbol[1:] != symbol[:-1])))
        count = np.diff(np.append(first, len(symbol)))
        rank = np.arange(len(symbol)) - np.repeat(first, count)
        out[ends[symbol] + (rank if direction > 0 else -1 - rank)] = before
        ends[symbol[first]] += direction * count

    place(np.array([n]), False, larger_end, 1)
    by_symbol = leftmost[np.argsort(s[leftmost], kind="stable")]
    cut = np.searchsorted(s[by_symbol], np.arange(top + 1))
    for c in range(top):
        done = head[c]
        while done < larger_end[c]:
            wave, done = out[done:larger_end[c]], larger_end[c]
            place(wave, False, larger_end, 1)
        place(by_symbol[cut[c]:cut[c + 1]], False, larger_end, 1)
    for c in range(top - 1, -1, -1):
        done = tail[c]
        while done > smaller_start[c]:
            wave, done = out[smaller_start[c]:done][::-1], smaller_start[c]
            place(wave, True, smaller_start, -1)
        place(out[head[c]:larger_end[c]][::-1], True, smaller_start, -1)
    return out


def common_prefixes(symbols: np.ndarray, order: np.ndarray, cap: int) -> np.ndarray:
    """For every position, the longest prefix its suffix shares with a neighbour in `order`,
    up to `cap` symbols and to the next 0, which ends a text: the permuted common-prefix array, looking both ways."""
    n = len(order)
    values = np.concatenate((symbols.astype(np.int64), np.zeros(cap + 8, np.int64)))
    left, right = order[:-1], order[1:]
    shared = np.zeros(max(n - 1, 0), np.int64)
    alive = np.arange(max(n - 1, 0))
    width = 4
    words = sum(values[k:k + n + cap] << (16 * k) for k in range(width))
    ended = np.minimum.accumulate(np.where(values == 0, np.arange(len(values)), len(values))[::-1])[::-1]
    for k in range(0, cap, width):
        alive = alive[words[left[alive] + k] == words[right[alive] + k]]
        if not len(alive):
            break
        shared[alive] += width
    for _ in range(width - 1):
        more = (shared < cap) & (values[left + shared] == values[right + shared])
        shared[more] += 1
    shared = np.minimum(np.minimum(shared, cap), np.minimum(ended[left] - left, ended[right] - right))
    longest = np.zeros(n, np.int64)
    longest[left] = shared
    longest[right] = np.maximum(longest[right], shared)
    return longest
