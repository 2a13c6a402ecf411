"""Suffix sorting in linear steps by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence


def sort_suffixes(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in ascending order.

    ``symbols`` are small non-negative numbers, and the last one must be smaller than all others.

    Suffixes start out grouped by their first symbol. Groups are then taken in descending order. Each
    member points to the nearest earlier position of a lower group; what stands between is known to be
    larger, so that position's prefix grows by the member's, and it moves to a new group just above the
    one it leaves (further up the more members point to it). When all groups are done, suffixes of a group
    share their longest Lyndon prefix, and the rest of each is a smaller suffix, so one ascending pass puts
    every suffix in its place.
    """
    n = len(symbols)
    counts = [0] * (max(symbols) + 2)
    for c in symbols:
        counts[c + 1] += 1
    for c in range(1, len(counts)):
        counts[c] += counts[c - 1]
    group = [counts[c] for c in symbols]  # a group is named by the place of its first suffix
    members: dict[int, list[int]] = {}
    for i, g in enumerate(group):
        members.setdefault(g, []).append(i)
    end = dict.fromkeys(members, 0)
    first = [0] * (n + 1)  # of the group that ends at a place
    for g, held in members.items():
        end[g] = g + len(held)
        first[g + len(held)] = g
    before = [-1] * n
    place = n
    while place:
        g = first[place]
        pointed: dict[int, int] = {}
        for s in members.pop(g):
            if group[s] != g:
                continue
            j = s - 1
            while j >= 0 and group[j] >= g:
                j = before[j]
            before[s] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moved.setdefault((group[j], -times), []).append(j)
        for (old, _), leaving in sorted(moved.items()):
            top = end[old]
            new = top - len(leaving)
            if new == old:
                continue
            for j in leaving:
                group[j] = new
            members[new] = leaving
            end[new], end[old] = top, new
            first[top], first[new] = new, old
        place = g
    out = [0] * n
    out[0] = n - 1
    free = list(range(n))
    free[group[n - 1]] += 1
    placed = bytearray(n)
    placed[n - 1] = 1
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = before[j]
    return out
