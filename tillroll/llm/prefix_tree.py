"""A prefix tree over ordered sets that finds all sets similar to a given one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class PrefixTree:
    """Sets as sequences in one global order, most frequent members first, so that similar sets share
    long paths. ``sizes`` are the full sizes: members that occur in no other set may be left out of
    the sequences."""

    def __init__(self, sizes: np.ndarray, sequences: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = sorted(range(len(sequences)), key=lambda i: sequences[i].tolist())
        paths = [sequences[i] for i in self.order]
        self.sizes = [int(sizes[i]) for i in self.order]
        self.lengths = [len(p) for p in paths]
        self.shared = [0]  # nodes that a path shares with the one before
        for a, b in zip(paths, paths[1:]):
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            self.shared.append(int(differ[0]) if len(differ) else n)
        tails = [p[s:] for p, s in zip(paths, self.shared)]
        self.at = np.cumsum([0, *map(len, tails)]).tolist()
        self.members, self.nodes = np.unique(np.concatenate(tails), return_inverse=True)
        # Each tail starts a subtree: where it ends, its longest path and its smallest set.
        count = len(paths)
        self.end, self.longest, self.smallest = [count] * count, self.lengths[:], self.sizes[:]
        above: list[int] = []
        for i in range(count + 1):
            while above and (i == count or self.shared[i] <= self.shared[above[-1]]):
                done = above.pop()
                self.end[done] = i
                if above:
                    self.longest[above[-1]] = max(self.longest[above[-1]], self.longest[done])
                    self.smallest[above[-1]] = min(self.smallest[above[-1]], self.smallest[done])
            above.append(i)

    def similar(self, size: int, sequence: np.ndarray, skip) -> Iterator[int]:
        """Numbers of the sets whose intersection with the given set is at least ``percent`` % of
        the union. Sets for which ``skip(number)`` holds are passed over.

        The walk is depth first. The overlap counted on a path is kept where paths branch, and a
        subtree is left out if the members still to come cannot make up for those missed."""
        place = np.minimum(np.searchsorted(self.members, sequence), len(self.members) - 1)
        found = np.zeros(len(self.members), np.int32)
        found[place[self.members[place] == sequence]] = 1
        hits = np.zeros(len(self.nodes) + 1, np.int64)
        np.cumsum(found[self.nodes], out=hits[1:])
        percent, own = self.percent, len(sequence)
        path: list[tuple[int, int, int]] = []  # depth, first node and overlap where a tail starts
        i, count = 0, len(self.order)
        while i < count:
            depth = self.shared[i]
            while path and path[-1][0] >= depth and len(path) > 1:
                path.pop()
            overlap = 0
            if path and depth:
                from_depth, node, before = path[-1]
                overlap = before + int(hits[node + depth - from_depth] - hits[node])
            most = overlap + min(own - overlap, self.longest[i] - depth)
            if (100 + percent) * most < percent * (size + self.smallest[i]):
                i = self.end[i]
                continue
            path.append((depth, self.at[i], overlap))
            number = self.order[i]
            overlap += int(hits[self.at[i + 1]] - hits[self.at[i]])
            if (100 + percent) * overlap >= percent * (size + self.sizes[i]) and not skip(number):
                yield number
            i += 1
