"""Suffix arrays by induced sorting, with numpy doing each bucket's work at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of a byte string, sorted by at least their first ``depth`` bytes.

    Suffixes that agree on more than that may come in any order, but stand
    together.  Each suffix is smaller or larger than the next one; those that
    are smaller and follow a larger one are the leftmost smaller ones.  Sorting
    them induces the order of all others in two linear passes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    chars = np.append(text.astype(np.int16) + 1, 0).astype(np.int16)
    leftmost = _leftmost_smaller(chars)
    if len(leftmost) > 1:
        leftmost = _sort_leftmost(chars, leftmost, depth)
    return _induce(chars, leftmost)[1:]


def _leftmost_smaller(chars: np.ndarray) -> np.ndarray:
    """Positions whose suffix is smaller than the next one while the suffix before is larger; the end counts."""
    n = len(chars)
    change = np.flatnonzero(chars[1:] != chars[:-1])
    smaller_runs = chars[change] < chars[change + 1]
    smaller = np.ones(n, bool)
    smaller[: n - 1] = np.repeat(smaller_runs, np.diff(change, prepend=-1))
    return np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def _sort_leftmost(chars: np.ndarray, leftmost: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost smaller suffixes in order.

    A first induction sorts the substrings between them.  Equal substrings
    share a name; pairs of names then rank strings twice as long, and so on
    until all names differ or cover ``depth`` bytes.
    """
    order = _induce(chars, leftmost)
    number = np.full(len(chars), -1, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    order = number[order]
    order = order[order >= 0]
    ends = np.append(leftmost[1:], len(chars) - 1)
    lengths = ends - leftmost + 1
    padded = np.concatenate([chars, np.full(8, -1, np.int16)])
    a, b = order[:-1], order[1:]
    same = lengths[a] == lengths[b]
    at = np.flatnonzero(same)
    step = 0
    while len(at):
        left, right = leftmost[a[at]] + step, leftmost[b[at]] + step
        equal = padded[left] == padded[right]
        same[at[~equal]] = False
        step += 1
        at = at[equal]
        at = at[lengths[a[at]] > step]
    names = np.empty(len(leftmost), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    width = 1
    while names.max() + 1 < len(names) and 2 * width < depth:  # a name covers two bytes at least
        follower = np.full(len(names), -1, np.int64)
        follower[:-width] = names[width:]
        pairs = names * (len(names) + 1) + follower + 1
        order = _order(pairs)
        ranked = pairs[order]
        names[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        width *= 2
    return leftmost[_order(names)]


def _induce(chars: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the given order of the leftmost smaller ones implies."""
    size = int(chars.max()) + 1
    seeds = _by_char(chars, leftmost, size)
    larger: list[list[np.ndarray]] = [[] for _ in range(size)]
    for c in range(size):
        for wave in _waves(larger[c]):
            _send(chars, wave, c, larger, upward=True, same=True)
        _send(chars, seeds[c], c, larger, upward=True, same=False)
    smaller: list[list[np.ndarray]] = [[] for _ in range(size)]
    smaller[0] = [np.array([len(chars) - 1])]
    for c in range(size - 1, -1, -1):
        for wave in _waves(smaller[c]):
            _send(chars, wave, c, smaller, upward=False, same=True)
        for wave in reversed(larger[c]):
            _send(chars, wave[::-1], c, smaller, upward=False, same=False)
    return np.concatenate([part for c in range(size) for part in (*larger[c], *(w[::-1] for w in reversed(smaller[c])))])


def _waves(bucket: list[np.ndarray]) -> Iterator[np.ndarray]:
    """What a bucket holds, then what that has added to it, and so on: a run of one character fills its own bucket."""
    done = 0
    while done < len(bucket):
        bucket[done:] = [np.concatenate(bucket[done:])]
        done += 1
        yield bucket[done - 1]


def _order(keys: np.ndarray) -> np.ndarray:
    """A stable argsort; keys with room for their position below them are sorted as plain numbers, which is faster."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _by_char(chars: np.ndarray, positions: np.ndarray, size: int) -> list[np.ndarray]:
    first = chars[positions]
    order = np.argsort(first, kind="stable")
    return np.split(positions[order], np.cumsum(np.bincount(first, minlength=size))[:-1])


def _send(chars: np.ndarray, wave: np.ndarray, c: int, buckets: list, upward: bool, same: bool) -> None:
    """Put the suffixes that start one place before ``wave`` into their buckets, in order."""
    before = wave[wave > 0] - 1
    if not len(before):
        return
    first = chars[before]
    fit = (first > c) if upward else (first < c)
    if same:
        fit |= first == c
    before, first = before[fit], first[fit]
    if not len(before):
        return
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    edges = np.flatnonzero(first[1:] != first[:-1]) + 1
    for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(first)], strict=True):
        buckets[first[start]].append(before[start:stop])


def repeats(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of ``order``, whether it shares ``depth`` bytes with the one before it; False for the first.

    A few spread bytes rule out most pairs.  The rest are compared in text
    order, where common prefixes shrink by one byte at most from a suffix to
    the next: a run of suffixes whose predecessors run along with them is
    compared once, from its start to ``depth`` bytes behind its end.
    """
    shared = np.zeros(len(order), bool)
    at = np.flatnonzero(np.maximum(order[1:], order[:-1]) + depth <= len(text)) + 1
    for step in {depth - 1, depth // 2, depth // 4, 3 * depth // 4, 0, depth // 8}:
        at = at[text[order[at] + step] == text[order[at - 1] + step]]
    if not len(at):
        return shared
    at = at[_order(order[at])]
    here, there = order[at], order[at - 1]
    starts = np.append(0, np.flatnonzero((np.diff(here) != 1) | (np.diff(there) != 1)) + 1)
    members = np.diff(starts, append=len(at))
    sizes = members - 1 + depth
    for block in _blocks(sizes, 1 << 21):
        size, first = sizes[block], starts[block]
        offset = np.cumsum(size) - size
        inner = np.arange(size.sum()) - np.repeat(offset, size)
        differ = text[np.repeat(here[first], size) + inner] != text[np.repeat(there[first], size) + inner]
        seen = np.concatenate([[0], np.cumsum(differ)])
        own = np.arange(first[0], first[-1] + members[block][-1])
        position = own - np.repeat(first, members[block]) + np.repeat(offset, members[block])
        shared[at[own]] = seen[position + depth] == seen[position]
    return shared


def _blocks(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices of ``sizes`` that add up to about ``most``."""
    group = (np.cumsum(sizes) - sizes) // most
    edges = (np.flatnonzero(np.diff(group)) + 1).tolist()
    for start, stop in zip([0, *edges], [*edges, len(sizes)], strict=True):
        yield slice(start, stop)
