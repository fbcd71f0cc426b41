"""A tree of boxes over the points of one grid tile, to find what holds them without testing every pair.

Points are laid along a Z curve, and every 4, 16, 64 ... neighbours share a box. Rectangles and polygons
go down from the largest box: one that holds or misses a whole box is settled there, so only outlines
are followed down to single points.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
# Rectangles, and edges of polygons, that go down the tree together.
BLOCK = 1 << 11
EDGES = 1 << 11

Boxes = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _curve_bits(values: np.ndarray) -> np.ndarray:
    """The rank of each value as 16 bits with a gap after each."""
    bits = np.searchsorted(np.sort(values), values) * 65535 // len(values)
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        bits = (bits | bits << shift) & mask
    return bits


def _reduced(reduce: np.ufunc, values: np.ndarray) -> np.ndarray:
    return reduce.reduceat(values, np.arange(0, len(values), FANOUT))


def _levels(reduce: np.ufunc, values: np.ndarray) -> list[np.ndarray]:
    """``values`` of the points, reduced for the boxes of every level, the largest box first."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(_reduced(reduce, levels[-1]))
    return levels[::-1]


def point_tree(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, Boxes]:
    """The order of the points in the tree, and per level the boxes' least x, greatest x, least y and greatest y.

    The last level is the points themselves. There must be a point.
    """
    order = np.argsort(_curve_bits(x) | _curve_bits(y) << 1, kind="stable")
    x, y = x[order], y[order]
    return order, list(zip(_levels(np.minimum, x), _levels(np.maximum, x), _levels(np.minimum, y), _levels(np.maximum, y)))


def _down(item: np.ndarray, node: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item with every child of its node, on a level of ``nodes`` nodes; items that share a node still follow each other."""
    child = (node * FANOUT + np.arange(FANOUT)[:, None]).ravel()
    real = child < nodes
    return np.tile(item, FANOUT)[real], child[real]


def first_holders(boxes: Boxes, min_x: np.ndarray, min_y: np.ndarray, max_x: np.ndarray, max_y: np.ndarray) -> np.ndarray:
    """For each point of the tree, the first of the rectangles that holds it, edges included; their number if none does."""
    none = len(min_x)
    first = np.full(len(boxes[-1][0]), none)
    for at in range(0, none, BLOCK):
        latest = _levels(np.maximum, first)  # where every point has an earlier rectangle, no later one counts
        zone = np.arange(at, min(at + BLOCK, none))
        node, found = np.zeros(len(zone), dtype=np.int64), np.full(1, none)
        for level, (x0, x1, y0, y1) in enumerate(boxes):
            if level:
                zone, node = _down(zone, node, len(x0))
                found = np.repeat(found, FANOUT)[:len(x0)]
            some = ((zone < latest[level][node]) & (zone < found[node]) & (min_x[zone] <= x1[node]) & (max_x[zone] >= x0[node])
                    & (min_y[zone] <= y1[node]) & (max_y[zone] >= y0[node]))
            zone, node = zone[some], node[some]
            whole = (min_x[zone] <= x0[node]) & (max_x[zone] >= x1[node]) & (min_y[zone] <= y0[node]) & (max_y[zone] >= y1[node])
            np.minimum.at(found, node[whole], zone[whole])
            zone, node = zone[~whole], node[~whole]
        first = np.minimum(first, found)
    return first


def polygon_sums(boxes: Boxes, weights: np.ndarray, edges: tuple[np.ndarray, ...], sizes: np.ndarray) -> np.ndarray:
    """The summed ``weights`` of the tree's points that each polygon covers.

    ``edges`` (ax, ay, bx, by) of all closed rings follow each other, ``sizes`` of them a polygon. A point is covered
    if it lies on an edge, or if the edges to its right that pass its height are odd in number.
    """
    sums, found = _levels(np.add, weights), np.zeros(len(sizes), dtype=np.int64)
    ends, polygons = np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
    at = 0
    while at < len(sizes):
        start = ends[at] - sizes[at]
        to = max(at + 1, int(np.searchsorted(ends, start + EDGES, "right")))
        found += _block_sums(boxes, sums, [e[start:ends[to - 1]] for e in edges], polygons[start:ends[to - 1]], len(sizes))
        at = to
    return found


def _block_sums(boxes: Boxes, sums: list[np.ndarray], edges: list[np.ndarray], polygons: np.ndarray, count: int) -> np.ndarray:
    ax, ay, bx, by = edges
    left, right, low, high = np.minimum(ax, bx), np.maximum(ax, bx), np.minimum(ay, by), np.maximum(ay, by)
    found, (xs, _, ys, _) = np.zeros(count, dtype=np.int64), boxes[-1]
    edge, node = np.arange(len(ax)), np.zeros(len(ax), dtype=np.int64)
    for level, (x0, x1, y0, y1) in enumerate(boxes):
        if level:
            edge, node = _down(edge, node, len(x0))
        some = (high[edge] >= y0[node]) & (low[edge] <= y1[node]) & (right[edge] >= x0[node])
        edge, node = edge[some], node[some]
        pairs = polygons[edge] * len(x0) + node
        new = np.diff(pairs, prepend=-1) != 0
        pairs, pair = pairs[new], np.cumsum(new) - 1
        # A box that no edge meets lies inside or outside as a whole, as its first point does.
        met = np.bincount(pair, left[edge] <= x1[node], len(pairs)) > 0 if level < len(boxes) - 1 else np.zeros(len(pairs), dtype=bool)
        settled = ~met[pair]
        e, p, own = edge[settled], node[settled] * FANOUT ** (len(boxes) - 1 - level), pair[settled]
        px, py = xs[p], ys[p]
        side = (bx[e] - ax[e]) * (py - ay[e]) - (by[e] - ay[e]) * (px - ax[e])
        crosses = ((ay[e] > py) != (by[e] > py)) & ((side > 0) == (by[e] > ay[e]))
        touches = (side == 0) & (left[e] <= px) & (px <= right[e]) & (low[e] <= py) & (py <= high[e])
        covered = (np.bincount(own, crosses, len(pairs)) % 2 == 1) | (np.bincount(own, touches, len(pairs)) > 0)
        polygon, box = np.divmod(pairs[covered], len(x0))
        np.add.at(found, polygon, sums[level][box])
        edge, node = edge[~settled], node[~settled]
    return found
