"""Suffix arrays by induced sorting, in numpy.

Induced sorting fills one symbol's bucket after another, so each bucket is handled by a few
array operations instead of one step for each suffix.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.batches import span_hashes


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one. ``text`` ends with its only smallest symbol."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = text[change] < text[change + 1]
    return np.append(np.repeat(rising, np.diff(change, prepend=-1)), True)


def _scatter(out: np.ndarray, edge: np.ndarray, values: np.ndarray, symbols: np.ndarray, step: int) -> None:
    """Append each value to its symbol's bucket, in order: upwards from ``edge`` or downwards."""
    order = np.argsort(symbols, kind="stable")  # linear for symbols of up to 16 bits
    counts = np.bincount(symbols, minlength=len(edge))
    within = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    out[np.repeat(edge, counts) + step * within] = values[order]
    edge += step * counts


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of ``seeds``, the leftmost smaller suffixes."""
    sizes = np.bincount(text)
    head = np.cumsum(sizes) - sizes
    low, high = head.copy(), head + sizes - 1
    # The symbol before each suffix, doubled, plus 1 if the suffix from there is a smaller one.
    prior = np.zeros(len(text), np.uint16 if len(sizes) < 1 << 15 else np.int64)
    prior[1:] = text[:-1].astype(prior.dtype) * 2 + smaller[:-1]
    out = np.zeros(len(text), np.int64)
    placed = np.split(seeds[np.argsort(text[seeds], kind="stable")], np.cumsum(np.bincount(text[seeds], minlength=len(sizes)))[:-1])
    symbols = np.flatnonzero(sizes).tolist()
    for c in symbols:  # larger suffixes, from the smallest bucket up
        done, first = [], head[c]
        while first < low[c]:
            turn = out[first : low[c]]
            first = low[c]
            done.append(turn)
            own = turn[prior[turn] == 2 * c] - 1
            out[first : first + len(own)] = own
            low[c] += len(own)
        turn = np.concatenate([*done, placed[c]])
        codes = prior[turn]
        next_ = (codes > 2 * c + 1) & (codes & 1 == 0)
        _scatter(out, low, turn[next_] - 1, codes[next_] >> 1, 1)
    for c in symbols[::-1]:  # smaller suffixes, from the largest bucket down
        done, last = [], head[c] + sizes[c] - 1
        while last > high[c]:
            turn = out[high[c] + 1 : last + 1][::-1]
            last = high[c]
            done.append(turn)
            own = turn[prior[turn] == 2 * c + 1] - 1
            high[c] -= len(own)
            out[high[c] + 1 : last + 1] = own[::-1]
        turn = np.concatenate([*done, out[head[c] : low[c]][::-1]])
        codes = prior[turn]
        next_ = (codes < 2 * c) & (codes & 1 == 1)
        _scatter(out, high, turn[next_] - 1, codes[next_] >> 1, -1)
    out[0] = len(text) - 1
    return out


def _rank_runs(rank: np.ndarray, depth: int | None) -> np.ndarray:
    """Ranks of all suffixes of a text of names. ``rank`` holds the rank of each name, which is how many
    places have smaller ones. Runs of names double in length until all differ or, as a name
    stands for two symbols or more, ``depth`` symbols are covered."""
    run, ties = 1, np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    while len(ties) and (depth is None or 2 * run < depth):
        later = np.where(ties + run < len(rank), rank[np.minimum(ties + run, len(rank) - 1)] + 1, 0)
        keys = rank[ties] * (len(rank) + 1) + later
        order = np.argsort(keys)
        ties, keys = ties[order], keys[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.flatnonzero(new)
        group = np.flatnonzero(np.diff(rank[ties], prepend=-1))
        place = np.arange(len(ties)) - np.repeat(group, np.diff(np.append(group, len(ties))))
        sizes = np.diff(np.append(first, len(ties)))
        rank[ties] += np.repeat(place[first], sizes)
        ties = ties[np.repeat(sizes > 1, sizes)]
        run *= 2
    return rank


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of ``text`` (small integers above 0) in order.

    Suffixes are classified; the substrings between leftmost smaller ones are sorted by
    induction and named; the text of names is sorted by ranking ever longer runs of names; and the
    whole array is induced from that. With ``depth``, suffixes that agree on so many symbols
    may come in any order among themselves.
    """
    text = np.append(text, 0)
    text = text.astype(np.min_scalar_type(int(text.max())))
    smaller = smaller_types(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = induce(text, smaller, seeds)
        order = order[is_seed[order]]
        end = np.zeros(len(text), np.int64)
        end[seeds] = np.minimum(np.append(seeds[1:], len(text) - 1) + 1, len(text))
        names = np.zeros(len(text), np.uint64)
        names[seeds] = span_hashes(text, seeds, end[seeds])
        names = names[order]
        changed = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        rank = np.zeros(len(text), np.int64)
        rank[order] = np.repeat(changed, np.diff(np.append(changed, len(order))))
        seeds = seeds[np.argsort(_rank_runs(rank[seeds], depth), kind="stable")]
    return induce(text, smaller, seeds)[1:]


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For each start in ``order``, in the order of the text, how much of its next ``size`` bytes it has in
    common with the start before it in ``order``, counted in steps of 8 bytes, or ``size`` if all.
    Every start has ``size`` bytes after it."""
    words = np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))
    total, alike = np.zeros(max(0, len(order) - 1), np.int64), np.arange(max(0, len(order) - 1))
    for at in [*range(0, size - 7, 8), *([size - 8] if size % 8 else [])]:
        alike = alike[words[order[alike + 1] + at] == words[order[alike] + at]]
        total[alike] += 8
    total[alike] = size
    length = np.zeros(len(data), np.int64)
    length[order[1:]] = total
    return length
