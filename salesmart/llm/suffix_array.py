"""A suffix array over the words of one shard of training documents."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """All suffixes of ``tokens`` in sorted order.

    Tokens are non-negative integers. Each document ends with a unique sentinel token, so
    comparisons never cross a document boundary.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized search for the suffixes of ``query`` at ``starts``, one word per step.

        Returns rows ``(i, first, end, length)``: the suffixes ``order[first:end]`` share a prefix
        of exactly ``length`` words, at least ``min_lengths[i]``, with the query suffix at
        ``starts[i]``. In the query, -1 marks the end of a text or a word missing from the shard.
        """
        active = np.arange(len(starts))
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.order))
        matches = [np.empty((0, 4), np.int64)]
        depth = 0
        while len(active):
            targets = query[starts[active] + depth]
            next_low = self._first_not_below(targets, low, high, depth)
            next_high = self._first_not_below(targets + 1, next_low, high, depth)
            for first, end in ((low, next_low), (next_high, high)):
                if (finished := (first < end) & (min_lengths[active] <= depth)).any():
                    lengths = np.full(finished.sum(), depth)
                    matches.append(
                        np.column_stack(
                            [active[finished], first[finished], end[finished], lengths]
                        )
                    )
            can_extend = next_low < next_high
            active = active[can_extend]
            low = next_low[can_extend]
            high = next_high[can_extend]
            depth += 1
        return np.concatenate(matches)

    def _first_not_below(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary search for lower bounds at ``depth``, in ranges that share all earlier tokens."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only remaining ties."""
    size = len(tokens)
    bits_per_token = max(int(tokens.max()).bit_length(), 1)
    prefix_len = min(63 // bits_per_token, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= bits_per_token
        keys[: size - shift] |= tokens[shift:]

    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_len]
        prefix_len *= 2
    return order
