"""A cover tree for inner products, searched for the best scores inside given windows.

One more component lifts all vectors to the same length, so that they lie on a sphere and the angle to a query
orders them by inner product. Each node holds a centre and the largest angle from it to any vector below. Its
children are centres as far apart as possible; they are added until their covering angle has halved or
``FAN_OUT`` of them are there. Angles add up at most, so a node's covering angle bounds every score below it.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

FAN_OUT = 16
LEAF = 1024
# Rounding of the bounds, as a part of the largest possible score. Scores themselves are exact.
SLACK = 1e-6


def exact_products(vectors: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of whole numbers, none above ``bound``; beyond what a double holds they are worked out in whole numbers of any length."""
    if bound < 2 ** 53:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query.tolist()]
    return np.array([sum(int(a) * b for a, b in zip(row, whole)) for row in vectors.tolist()], dtype=np.int64)


class Node(NamedTuple):
    """``below`` is a range of child nodes, or of vectors if the node is a leaf."""
    leaf: bool
    below: tuple[int, int]


class Wanted(NamedTuple):
    """A window of scores, both ends included."""
    low: int
    high: int


class CoverTree:
    """``vectors`` hold whole numbers as doubles; ``ids`` and ``labels`` belong to their rows."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        lengths = np.sqrt((vectors ** 2).sum(axis=1))
        self.length, self.component = lengths.max(initial=0.0), np.abs(vectors).max(initial=0)
        lifted = np.column_stack((vectors, np.sqrt(np.maximum(self.length ** 2 - lengths ** 2, 0)))) / (self.length or 1.0)
        order = np.arange(len(vectors))
        self.nodes = [Node(True, (0, len(vectors)))]
        centres, angles = [0], [np.pi]
        waiting = [0] if len(vectors) > LEAF else []
        while waiting:
            at = waiting.pop()
            begin, end = self.nodes[at].below
            rows = order[begin:end].copy()
            nearest, child, picked = self._spread(lifted[rows])
            if nearest.max() == 0 or len(picked) == 1:
                continue  # copies of one vector
            by_child = np.argsort(child, kind="stable")
            order[begin:end] = rows[by_child]
            edges = begin + np.searchsorted(child[by_child], np.arange(len(picked) + 1))
            first = len(self.nodes)
            for c, centre in enumerate(picked):
                self.nodes.append(Node(True, (int(edges[c]), int(edges[c + 1]))))
                centres.append(int(rows[centre]))
                angles.append(float(nearest[child == c].max()))
                if edges[c + 1] - edges[c] > LEAF:
                    waiting.append(len(self.nodes) - 1)
            self.nodes[at] = Node(False, (first, len(self.nodes)))
        self.centres, self.angles = vectors[centres] if len(vectors) else vectors, np.array(angles)
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]

    @staticmethod
    def _spread(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Centres far apart, and for each point its angle to the nearest centre and which one that is."""
        angle = lambda c: np.arccos(np.clip(points @ points[c], -1, 1))
        picked, nearest = [0], angle(0)
        child, start = np.zeros(len(points), dtype=int), nearest.max()
        while len(picked) < FAN_OUT and nearest.max() > start / 2:
            picked.append(int(nearest.argmax()))
            other = angle(picked[-1])
            closer = other < nearest
            closer[picked[-1]] = True
            nearest, child = np.where(closer, other, nearest), np.where(closer, len(picked) - 1, child)
        return nearest, child, picked

    def search(self, query: np.ndarray, own_id: int, label: int, same_label: bool, windows: list[Wanted], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window the ids and scores of its ``k`` best vectors with (or without) the label; ties go to smaller ids."""
        low, high = (np.array(edge, dtype=np.float64) for edge in zip(*windows))
        need = low.copy()  # a score below it changes nothing in that window
        best = [(np.array([], dtype=np.int64), np.array([], dtype=np.int64)) for _ in windows]
        largest = float(np.sqrt(query @ query)) * self.length
        bound = float(np.abs(query).sum()) * self.component
        heap = [(-np.inf, -np.inf, 0)]
        while heap and len(self.ids):
            upper, lower, at = heapq.heappop(heap)
            if (-upper < need).all():
                break
            if ((-upper < need) | (lower > high)).all():
                continue
            begin, end = self.nodes[at].below
            if not self.nodes[at].leaf:
                towards = np.arccos(np.clip(self.centres[begin:end] @ query / (largest or 1.0), -1, 1))
                uppers = largest * (np.cos(np.maximum(towards - self.angles[begin:end], 0)) + SLACK)
                lowers = largest * (np.cos(np.minimum(towards + self.angles[begin:end], np.pi)) - SLACK)
                for node in zip((-uppers).tolist(), lowers.tolist(), range(begin, end)):
                    heapq.heappush(heap, node)
                continue
            fits = ((self.labels[begin:end] == label) == same_label) & (self.ids[begin:end] != own_id)
            scores, ids = exact_products(self.vectors[begin:end], query, bound)[fits], self.ids[begin:end][fits]
            if not len(scores):
                continue
            highest = scores.max()
            for w, wanted in enumerate(windows):
                if highest < need[w]:
                    continue
                inside = (scores >= max(wanted.low, need[w])) & (scores <= wanted.high)
                if inside.any():
                    all_ids, all_scores = np.concatenate((best[w][0], ids[inside])), np.concatenate((best[w][1], scores[inside]))
                    top = np.lexsort((all_ids, -all_scores))[:k]
                    best[w] = all_ids[top], all_scores[top]
                    if len(top) == k:
                        need[w] = max(need[w], float(all_scores[top[-1]]))
        return best
