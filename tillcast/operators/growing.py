"""Growing regression trees from binned inputs, for forests and for boosting.

Inputs are binned once into bytes. A tree then grows level by level: one pass over the rows sums
the target per node, input and bin, and the best split of every node follows from these sums. Of two
sibling nodes only the smaller one is summed; the other has what is left of their parent's sums.
Inputs with few values are joined into columns whose bins are the combinations that occur. One sum
over such a column gives the sums of all its inputs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

BINS = 64
# Nodes split at once. More nodes of a level are taken in turns, each followed down to its leaves.
NODES_AT_ONCE = 64
# Two columns are summed together for nodes that have more than so many rows on average.
PAIRED_ROWS = 4000


@dataclass(frozen=True)
class Growth:
    """``l2`` draws the values of small leaves towards zero; a leaf has at least ``min_rows`` rows."""

    max_depth: int
    min_rows: int = 1
    l2: float = 0.0


@dataclass
class Tree:
    """Nodes, the root first; leaves have no children (-1). Rows with an input of at most
    ``threshold`` go left. ``cover`` is the number of training rows that reach a node."""

    feature: list[int]
    threshold: list[float]
    left_child: list[int]
    right_child: list[int]
    prediction: list[float]
    cover: list[float]


def single_leaf(value: float, cover: float) -> Tree:
    return Tree([-1], [0.0], [-1], [-1], [value], [cover])


def bin_inputs(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """One row of bytes per input; bin b holds the values above cut b - 1 and up to cut b."""
    return np.stack([np.searchsorted(c, column).astype(np.uint8) for c, column in zip(cuts, values.T)], axis=1).T


@dataclass
class Joined:
    """Inputs in one column of bytes: row i of ``bins`` has the bin of ``inputs[i]`` for each bin of the column."""

    column: np.ndarray
    inputs: list[int]
    bins: np.ndarray


def join_inputs(bins: np.ndarray) -> list[Joined]:
    """All inputs in few columns of at most ``BINS`` bins, those with the fewest values together."""
    joined: list[Joined] = []
    for number in np.argsort(bins.max(axis=1, initial=0), kind="stable").tolist():
        size = int(bins[number].max(initial=0)) + 1
        for other in joined:
            if len(np.unique(other.column[:5000] * np.int64(size) + bins[number, :5000])) > BINS:
                continue
            both = other.column * np.int64(size) + bins[number]
            found = np.flatnonzero(np.bincount(both))
            if len(found) <= BINS:
                place = np.zeros(other.bins.shape[1] * size, dtype=np.uint8)
                place[found] = np.arange(len(found))
                other.column = place[both]
                other.bins = np.vstack([other.bins[:, found // size], found % size])
                other.inputs.append(number)
                break
        else:
            joined.append(Joined(np.ascontiguousarray(bins[number]), [number], np.arange(size)[None]))
    return joined


@dataclass
class Source:
    """A column of bytes to sum over. ``upto`` adds its bins up to the sums of the rows up to each bin
    of its inputs, which lie at ``places`` among the bins of all inputs; the column of a single input has none."""

    column: np.ndarray
    places: np.ndarray
    upto: np.ndarray | None


def _sources(joined: list[Joined], features: np.ndarray, sizes: np.ndarray) -> list[Source]:
    """The columns that hold ``features``."""
    place = dict(zip(features.tolist(), zip((np.cumsum(sizes) - sizes).tolist(), sizes.tolist())))
    sources = []
    for one in joined:
        held = [(bins, *place[number]) for number, bins in zip(one.inputs, one.bins) if number in place]
        if held:
            places = np.concatenate([np.arange(start, start + size) for _, start, size in held])
            upto = None if len(one.inputs) == 1 else np.hstack([bins[:, None] <= np.arange(size) for bins, _, size in held]).astype(float)
            sources.append(Source(one.column, places, upto))
    return sources


def _pairs(sources: list[Source]) -> list[tuple[np.ndarray, list[Source]]]:
    """Two columns at a time as one of all combinations of their bins, with both columns."""
    pairs = [sources[i : i + 2] for i in range(0, len(sources), 2)]
    return [(pair[0].column if len(pair) == 1 else pair[0].column * np.uint16(BINS) + pair[1].column, pair) for pair in pairs]


def _of(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``, faster as it skips the check of places."""
    return values.take(places, mode="wrap")


def _sums(pairs: list[tuple], upto: np.ndarray, own: np.ndarray, slots: np.ndarray, weight: np.ndarray, target: np.ndarray) -> None:
    """Weight and target of the rows ``own`` summed into ``upto``: per node and bin those of the rows
    up to this bin, the bins of all inputs side by side."""
    nodes, values = upto.shape[1], (_of(weight, own), _of(target, own))
    # One sum over the combinations of two columns is cheaper where there are fewer of them than rows.
    together = len(own) > PAIRED_ROWS * nodes
    shape = (nodes, BINS, BINS) if together else (nodes, BINS)
    first = slots * math.prod(shape[1:])

    def add(column: np.ndarray) -> list[np.ndarray]:
        at = first + _of(column, own)
        return [np.bincount(at, value, math.prod(shape)).reshape(shape) for value in values]

    for column, pair in pairs:
        if together:
            both = add(column)
            found = [[sums.sum(axis=axis) for sums in both] for axis in (2, 1)][-len(pair) :]
        else:
            found = [add(source.column) for source in pair]
        for source, both in zip(pair, found):
            for into, sums in zip(upto, both):
                if source.upto is None:
                    np.cumsum(sums[:, : len(source.places)], axis=1, out=into[:, source.places[0] : source.places[-1] + 1])
                else:
                    into[:, source.places] = sums[:, : len(source.upto)] @ source.upto


def _splits(upto: np.ndarray, last: int, growth: Growth) -> tuple[np.ndarray, ...]:
    """Per node the place of the best split among all bins, whether it gains anything, and rows and
    target on both of its sides."""
    (rows, aim), total, small = upto, upto[:, :, last], growth.l2 + 1e-12
    others = total[0][:, None] - rows
    few = (rows < growth.min_rows) | (others < growth.min_rows)
    gain = aim * aim
    gain /= rows + small
    rest = total[1][:, None] - aim
    rest *= rest
    others += small
    rest /= others
    gain += rest
    gain[few] = 0.0
    best, nodes = np.argmax(gain, axis=1), np.arange(len(gain))
    unsplit = total[1] * total[1] / (total[0] + small)
    gains = gain[nodes, best] - unsplit > 1e-9 + 1e-12 * unsplit  # more than rounding explains
    left = upto[:, nodes, best]
    return best, gains, np.stack([left, total - left], axis=2)


def _leave(ends: np.ndarray, nodes: np.ndarray, going_on: np.ndarray, own: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of nodes that aren't ``going_on`` end there; returns the others, with places among the nodes that are."""
    if going_on.all():
        return own, slots
    goes_on = _of(going_on, slots)
    left, kept = np.flatnonzero(~goes_on), np.flatnonzero(goes_on)
    ends[_of(own, left)] = _of(nodes, _of(slots, left))
    return _of(own, kept), _of(np.cumsum(going_on) - 1, _of(slots, kept))


def grow(
    bins: np.ndarray, cuts: list[np.ndarray], target: np.ndarray, weight: np.ndarray, features: np.ndarray, growth: Growth,
    joined: list[Joined] | None = None,
) -> tuple[Tree, np.ndarray]:
    """A tree over ``features``, and the node where each row ends. Rows of weight 0 are only led
    through it. ``bins`` are best stored row by row. Callers that grow many trees from the same rows pass their ``joined`` inputs."""
    sizes = np.array([len(cuts[f]) + 1 for f in features])
    pairs, all_bins, last = _pairs(_sources(join_inputs(bins) if joined is None else joined, features, sizes)), int(sizes.sum()), sizes[0] - 1
    feature_of = np.repeat(features, sizes)
    bin_of = (np.arange(all_bins) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint8)
    by_row = np.ascontiguousarray(bins.T).ravel()
    weighted, drawn = weight * target, weight > 0
    found, splits, count = [np.array([[weight.sum()], [weighted.sum()]])], [], 1
    ends = np.zeros(len(target), dtype=np.int64)
    waiting = []
    if growth.max_depth:
        upto, counted = np.empty((2, 1, all_bins)), np.flatnonzero(drawn)
        _sums(pairs, upto, counted, np.zeros(len(counted), dtype=np.int64), weight, weighted)
        waiting = [(0, np.array([0]), np.arange(len(target)), ends.copy(), upto)]
    while waiting:
        depth, nodes, own, slots, upto = waiting.pop()
        best, gains, sides = _splits(upto, last, growth)
        parents = np.flatnonzero(gains)
        own, slots = _leave(ends, nodes, gains, own, slots)
        if not len(parents):
            continue
        best, sides = best[parents], sides[:, parents]
        splits.append((nodes[parents], best, count + 2 * np.arange(len(parents))))
        found.append(sides.reshape(2, -1))  # left and right child of each parent in turn
        first_child, count = count, count + 2 * len(parents)
        goes_right = _of(by_row, own * len(bins) + _of(feature_of[best], slots)) > _of(bin_of[best], slots)
        # The smaller child of each parent, then the larger one of each.
        smaller = (sides[0, :, 1] < sides[0, :, 0]).astype(np.int64)
        children = first_child + np.concatenate([2 * np.arange(len(parents)) + side for side in (smaller, 1 - smaller)])
        in_larger = goes_right != _of(smaller.astype(bool), slots)
        if depth + 1 == growth.max_depth:
            ends[own] = _of(children, slots + len(parents) * in_larger)
            continue
        below = np.empty((2, len(children), all_bins))
        chosen = np.flatnonzero(_of(drawn, own) & ~in_larger)
        _sums(pairs, below[:, : len(parents)], _of(own, chosen), _of(slots, chosen), weight, weighted)
        np.subtract(upto[:, parents], below[:, : len(parents)], out=below[:, len(parents) :])
        large = below[0, :, last] >= 2 * growth.min_rows
        own, slots = _leave(ends, children, large, own, slots + len(parents) * in_larger)
        children, below = children[large], below if large.all() else below[:, large]
        for start in range(0, len(children), NODES_AT_ONCE):
            turn = slice(start, start + NODES_AT_ONCE)
            rows = slice(None) if len(children) <= NODES_AT_ONCE else np.flatnonzero((slots >= start) & (slots < start + NODES_AT_ONCE))
            waiting.append((depth + 1, children[turn], own[rows], slots[rows] - start, below[:, turn]))
    rows, aim = np.concatenate(found, axis=1)
    feature, left_child, threshold = np.full(count, -1), np.full(count, -1), np.zeros(count)
    cut_of = np.concatenate([np.append(cuts[f], np.inf) for f in features])
    for nodes, best, left in splits:
        feature[nodes], left_child[nodes], threshold[nodes] = feature_of[best], left, cut_of[best]
    right_child = np.where(left_child < 0, -1, left_child + 1)
    columns = feature, threshold, left_child, right_child, aim / (rows + growth.l2 + 1e-12), rows
    return Tree(*(column.tolist() for column in columns)), ends
