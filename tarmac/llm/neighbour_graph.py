"""A directed graph over vectors of equal length in which greedy walks find near ones.

Nearness is the inner product.  Points join in growing batches: a beam search over the
graph so far proposes neighbours, and pruning keeps those that no kept one stands for.
Points of a batch, and queries, move side by side as rows of arrays.
"""

from __future__ import annotations

import numpy as np

#: Edges out of a point after pruning, and the most it may gather before the next pruning.
DEGREE = 32
MOST_DEGREE = 48
#: How much nearer a kept neighbour must be to a candidate to stand for it.
RELAXED = 1.2
BUILD_BEAM = 48
#: Points that a search visits at a time, and searches that run side by side.
STRIDE = 4
ABREAST = 256
#: A batch is at most this share of the points that are in the graph already.
GROWTH = 0.25


class NeighbourGraph:
    """Graph of the rows of ``points``, which all have about the same norm."""

    def __init__(self, points: np.ndarray, beam: int = BUILD_BEAM):
        n = len(points)
        self.points = np.vstack([points, np.zeros((1, points.shape[1]))]).astype(np.float32)
        self.edges = np.full((n + 1, MOST_DEGREE), n)  # n stands for no neighbour
        self.start = int((points @ points.mean(axis=0)).argmax())
        order = np.random.default_rng(11).permutation(n)
        order = np.concatenate([[self.start], order[order != self.start]])
        done = 1
        while done < n:
            batch = order[done:done + min(ABREAST, 1 + int(done * GROWTH))]
            near, _ = self.search(self.points[batch], beam)
            self.edges[batch, :DEGREE] = self._pruned(batch, near)
            self._link_back(batch)
            done += len(batch)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points found for each query, nearest first, and their inner products.

        Missing ones have the number of points as their place and an inner product of -inf.
        """
        parts = [self._walk(queries[i:i + ABREAST], beam) for i in range(0, len(queries), ABREAST)]
        if not parts:
            return np.empty((0, beam), np.int64), np.empty((0, beam), np.float32)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        none, rows = len(self.points) - 1, np.arange(len(queries))
        found = np.full((len(queries), beam), none)
        score = np.full((len(queries), beam), -np.inf, np.float32)
        ahead = np.zeros((len(queries), beam), bool)  # found, but its neighbours not yet looked at
        found[:, 0], ahead[:, 0] = self.start, none > 0
        score[:, 0] = queries @ self.points[self.start]
        seen = np.zeros((len(queries), none + 1), np.int16)
        seen[:, self.start] = seen[:, none] = -1
        while len(rows := rows[ahead[rows].any(axis=1)]):
            waiting = np.where(ahead[rows], score[rows], -np.inf)
            pick = np.argpartition(-waiting, min(STRIDE, beam) - 1, axis=1)[:, :STRIDE]
            at = found[rows[:, None], pick]
            at[~ahead[rows[:, None], pick]] = none
            ahead[rows[:, None], pick] = False
            near = self.edges[at].reshape(len(rows), -1)
            # A point that several of the visited ones lead to counts where it was written last.
            mark = np.arange(1, near.shape[1] + 1, dtype=np.int16)
            new = seen[rows[:, None], near] == 0
            at_row, at_place = np.nonzero(new)
            seen[rows[at_row], near[at_row, at_place]] = mark[at_place]
            new[at_row, at_place] = seen[rows[at_row], near[at_row, at_place]] == mark[at_place]
            seen[rows[at_row], near[at_row, at_place]] = -1
            at_row, at_place = np.nonzero(new)
            gained = np.full(near.shape, -np.inf, np.float32)
            gained[at_row, at_place] = np.einsum("nd,nd->n", self.points[near[at_row, at_place]], queries[rows[at_row]])
            found_now = np.concatenate([found[rows], near], axis=1)
            score_now = np.concatenate([score[rows], gained], axis=1)
            best = np.argpartition(-score_now, beam - 1, axis=1)[:, :beam]
            found[rows] = np.take_along_axis(found_now, best, axis=1)
            score[rows] = np.take_along_axis(score_now, best, axis=1)
            ahead[rows] = np.take_along_axis(np.concatenate([ahead[rows], new], axis=1), best, axis=1)
        found[score == -np.inf] = none
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)

    def _pruned(self, owners: np.ndarray, near: np.ndarray) -> np.ndarray:
        """For each owner, the candidates that stay: the nearest, then the nearest it doesn't stand for."""
        none = len(self.points) - 1
        own, theirs = self.points[owners], self.points[near]
        away = ((theirs - own[:, None]) ** 2).sum(axis=2)
        away[(near == none) | (near == owners[:, None])] = np.inf
        norms = (theirs ** 2).sum(axis=2)
        between = norms[:, :, None] + norms[:, None] - 2 * theirs @ theirs.transpose(0, 2, 1)
        kept, every, left = np.full((len(owners), DEGREE), none), np.arange(len(owners)), away.copy()
        for i in range(DEGREE):
            pick = left.argmin(axis=1)
            alive = left[every, pick] < np.inf
            if not alive.any():
                break
            kept[alive, i] = near[every, pick][alive]
            left[RELAXED ** 2 * between[every, pick] <= away] = np.inf
            left[every, pick] = np.inf
        return kept

    def _link_back(self, batch: np.ndarray) -> None:
        """Edges back from the neighbours of new points; full lists are pruned."""
        none = len(self.points) - 1
        to, came = self.edges[batch, :DEGREE].ravel(), np.repeat(batch, DEGREE)
        came, to = came[to < none], to[to < none]
        while len(to):
            order = np.argsort(to, kind="stable")
            to, came = to[order], came[order]
            owner, first = np.unique(to, return_index=True)
            turn = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
            now = turn < DEGREE  # more newcomers than that wait for the next turn
            added = np.full((len(owner), DEGREE), none)
            added[np.searchsorted(owner, to[now]), turn[now]] = came[now]
            both = np.sort(np.concatenate([self.edges[owner], added], axis=1), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = none
            both.sort(axis=1)
            self.edges[owner] = both[:, :MOST_DEGREE]
            full = np.flatnonzero(both[:, MOST_DEGREE] < none)
            for part in np.split(full, range(ABREAST, len(full), ABREAST)):
                self.edges[owner[part], :DEGREE] = self._pruned(owner[part], both[part])
                self.edges[owner[part], DEGREE:] = none
            to, came = to[~now], came[~now]
