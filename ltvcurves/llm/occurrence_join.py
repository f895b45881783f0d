"""Find sets that overlap enough among a bounded group, by counting occurrences in inverted lists."""

from __future__ import annotations

import numpy as np


def needed_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The smallest intersection of sets of these sizes with a Jaccard similarity of ``percent`` or more."""
    return -(-percent * (a + b) // (100 + percent))


def link_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index of a set it is linked with, directly or over others.

    Sets are sorted arrays of distinct values. Each one looks up its values'
    inverted lists, and a partner must occur in a required number of them. The
    longest lists are set aside; the short ones are merged, which leaves few
    candidates, and only those are looked up in the long ones by binary search.
    Sets that are linked already are not compared again.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")  # partners looked for are never larger
    _, values = np.unique(np.concatenate([np.zeros(0, np.uint64), *[sets[i] for i in order]]), return_inverse=True)
    owners = np.repeat(np.arange(len(order)), sizes[order])
    by_value = np.argsort(values, kind="stable")
    postings, lengths = owners[by_value], np.bincount(values)
    starts = np.cumsum(lengths) - lengths
    sizes, group = sizes[order], np.arange(len(order))
    end = np.cumsum(sizes)
    for x in range(1, len(order)):
        own = values[end[x] - sizes[x]:end[x]]
        own = own[lengths[own] > 1]
        own = own[np.argsort(lengths[own], kind="stable")]
        required = -(-percent * int(sizes[x]) // 100)
        if len(own) < required:
            continue
        longest = int(lengths[own[-1]])
        n_long = min(required - 1, int(required / (0.01 * np.log2(longest) + 1)))
        short, long = own[:len(own) - n_long], own[len(own) - n_long:]
        count = np.bincount(np.concatenate([postings[starts[v]:starts[v] + lengths[v]] for v in short]), minlength=x)[:x]
        found = np.flatnonzero((count >= required - n_long) & (group[:x] != group[x]) & (100 * sizes[:x] >= percent * sizes[x]))
        total = count[found]
        for v in long if len(found) else ():
            listed = postings[starts[v]:starts[v] + lengths[v]]
            total = total + (listed[np.minimum(np.searchsorted(listed, found), len(listed) - 1)] == found)
        for other in np.unique(group[found[total >= needed_overlap(sizes[x], sizes[found], percent)]]):
            group[group == other] = group[x]
    smallest = np.full(len(order), len(order))
    np.minimum.at(smallest, group, order)
    linked = np.zeros(len(order), np.int64)
    linked[order] = smallest[group]
    return linked
