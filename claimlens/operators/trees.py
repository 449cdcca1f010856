"""Growing regression trees over binned features, in memory.

Several processes can share the rows: at every tree level each sums residuals
and counts by node, feature and bin, they exchange these sums, and all of them
grow the same tree.  Helper processes import this module, which needs no Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from claimlens.operators.in_step import run_in_step

# The rows of a task are shared by up to so many processes.
PROCESSES = 4
ROWS_PER_PROCESS = 10_000
# Features with few bins are counted together, in up to so many joint bins.
JOINT_BINS = 128


@dataclass(frozen=True)
class BoostingSpec:
    rounds: int
    depth: int
    rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    # Added to a leaf's row count, which draws the values of small leaves towards zero.
    penalty: float = 1.0
    seed: int = 42


def _gain(left_sum, left_n, total, n, penalty: float):
    """By how much a split lowers the penalised squared error."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return (left_sum ** 2 / (left_n + penalty) + (total - left_sum) ** 2 / (n - left_n + penalty)
                - total ** 2 / (n + penalty))


class _Ends:
    """Values of the rows whose level no other row has, ready for a search of the ends.

    Of such rows in a node that count equally often, the one with the highest or
    the lowest value gains most when split off, so no other needs a look.
    """

    def __init__(self, alone: np.ndarray, weighted: np.ndarray, weight: np.ndarray):
        used = alone & (weight > 0)
        self.high, self.low = np.where(used, weighted, -np.inf), np.where(used, weighted, np.inf)
        self.kinds = max(1, int(weight.max(initial=0)))
        self.kind = np.maximum(weight.astype(np.int64) - 1, 0)


class _Rows:
    """The rows of one task, in the order of their levels."""

    def __init__(self, bins: np.ndarray, level: np.ndarray, label: np.ndarray, cuts: list[np.ndarray]):
        # Rows come in any order; the same rows shall give the same trees.
        order = np.lexsort((*bins.T, label, level))
        self.bins, self.level, self.label = bins[order], level[order], label[order]
        self.known = int((~np.isnan(level)).sum())
        code = np.cumsum(np.diff(self.level[:self.known], prepend=np.nan) != 0)
        sharing = np.bincount(code)[code]
        self.alone = np.append(sharing == 1, np.zeros(len(label) - self.known, bool))
        self.shared = np.flatnonzero(sharing > 1)
        self.code = code[self.shared]
        self.first_bins = np.arange(len(label)) * len(cuts)
        self.sizes = np.array([len(c) + 1 for c in cuts])
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        groups: list[tuple[np.ndarray, list[int]]] = []
        for f in np.argsort(self.sizes, kind="stable"):
            if groups and np.prod(self.sizes[[*groups[-1][1], f]]) <= JOINT_BINS:
                place, members = groups.pop()
                groups.append((place * self.sizes[f] + self.bins[:, f], [*members, f]))
            else:
                groups.append((self.bins[:, f].astype(np.int64), [f]))
        # A feature has at most 256 bins.  Bytes keep these columns in the processor's cache.
        self.joint = [(place.astype(np.uint8), *self._parts_below(members)) for place, members in groups]

    def _parts_below(self, members: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """For features counted together, which joint bins lie in each bin of a feature or a lower one; the places of these bins."""
        bins = np.indices(self.sizes[members]).reshape(len(members), -1)
        inside = [own[:, None] <= np.arange(self.sizes[f]) for f, own in zip(members, bins)]
        return np.hstack(inside).astype(float), np.concatenate([np.arange(self.starts[f], self.starts[f + 1]) for f in members])

    def below(self, rows: np.ndarray, slot: np.ndarray, weighted: np.ndarray, weight: np.ndarray | None,
              nodes: int) -> np.ndarray:
        """For each node and bin, the sum and count of the given rows in that bin of its feature or a lower one.

        Without a ``weight`` every row counts once.
        """
        found = np.empty((2 * nodes, self.starts[-1]))
        for place, inside, columns in self.joint:
            cells = len(inside)
            at = slot * cells
            at += place.take(rows)
            sums = np.concatenate([np.bincount(at, values, nodes * cells) for values in (weighted, weight)])
            found[:, columns] = sums.reshape(2 * nodes, cells) @ inside
        return found.reshape(2, nodes, -1)

    def best_levels(self, slot: np.ndarray, weighted: np.ndarray, weight: np.ndarray, ends: _Ends, total: np.ndarray,
                    n: np.ndarray, penalty: float) -> np.ndarray:
        """For each node the gain of the best level to split off, that level, its sum and its count."""
        single = self._best_single(slot, weighted, ends, total, n, penalty)
        if not len(self.shared):
            return single
        shared = self._best_shared(slot[self.shared], weighted[self.shared], weight[self.shared], total, n, penalty)
        return np.where(single[0] > shared[0], single, shared)

    def _best_single(self, slot: np.ndarray, weighted: np.ndarray, ends: _Ends, total: np.ndarray, n: np.ndarray,
                     penalty: float) -> np.ndarray:
        """The best among levels that one row has."""
        found, nodes, kinds = np.zeros((4, len(n))), len(n), ends.kinds
        key = slot if kinds == 1 else slot * kinds + ends.kind
        sums = np.full((2, (nodes + 1) * kinds), [[-np.inf], [np.inf]])
        np.maximum.at(sums[0], key, ends.high)
        np.minimum.at(sums[1], key, ends.low)
        sums = np.concatenate(sums.reshape(2, nodes + 1, kinds)[:, :nodes], 1)
        counts = np.tile(np.arange(1.0, kinds + 1), 2)
        usable = np.isfinite(sums) & (counts < n[:, None])
        sums[~usable] = 0
        gain = np.where(usable, _gain(sums, counts, total[:, None], n[:, None], penalty), 0)
        best, each = gain.argmax(1), np.arange(nodes)
        found[0], found[2], found[3] = gain[each, best], sums[each, best], counts[best]
        wanted = np.full((nodes + 1, kinds), np.nan)
        wanted[each, best % kinds] = np.where(found[0] > 0, found[2], np.nan)
        rows = np.flatnonzero(wanted.ravel()[key] == weighted)
        rows = rows[np.isfinite(ends.high[rows])]
        found[1][slot[rows]] = self.level[rows]
        return found

    def _best_shared(self, slot: np.ndarray, weighted: np.ndarray, weight: np.ndarray, total: np.ndarray, n: np.ndarray,
                     penalty: float) -> np.ndarray:
        """The best among levels that several rows share."""
        found, nodes = np.zeros((4, len(n))), len(n)
        # A stable sort keeps equal levels together within each node.
        order = np.argsort(slot.astype(np.uint16), kind="stable")
        order = order[:np.count_nonzero(slot < nodes)]
        if not len(order):
            return found
        node, code = slot[order], self.code[order]
        new = np.append(True, (node[1:] != node[:-1]) | (code[1:] != code[:-1]))
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        sums, counts = np.bincount(group, weighted[order]), np.bincount(group, weight[order])
        node = node[starts]
        gain = np.where((counts > 0) & (counts < n[node]), _gain(sums, counts, total[node], n[node], penalty), 0)
        edges = np.flatnonzero(np.diff(node, prepend=-1))
        found[0][node[edges]] = np.maximum.reduceat(gain, edges)
        best = np.flatnonzero(gain == found[0][node])
        found[1:, node[best]] = self.level[self.shared[order[starts[best]]]], sums[best], counts[best]
        return found


def _grow(data: _Rows, rest: np.ndarray, weight: np.ndarray, allowed: np.ndarray, cuts: list[np.ndarray], spec: BoostingSpec,
          exchange: Callable[[np.ndarray], np.ndarray]):
    """Grow one tree on the residuals; nodes are numbered as in a heap.

    ``weight`` says how often each row counts.  Returns the tree's tests and
    values and the node where each row ends.
    """
    size, width, cells = 2 ** (spec.depth + 1) - 1, data.bins.shape[1], data.starts[-1]
    feature, threshold, value = np.full(size, -1, np.int16), np.zeros(size), np.zeros(size)
    node, slot, weighted = np.zeros(len(rest), np.int64), np.zeros(len(rest), np.int64), rest * weight
    feature_of, bins, used = np.repeat(np.arange(width), data.sizes), data.bins.ravel(), weight > 0
    once, ends = weight.max(initial=0) <= 1, _Ends(data.alone, weighted, weight) if allowed[width] else None
    total, n = exchange(np.array([[weighted.sum()], [weight.sum()]])).sum(0)
    value[0] = total[0] / max(n[0] + spec.penalty, 1e-9)
    places, above = np.zeros(1, np.int64), None
    for _ in range(spec.depth):
        nodes = len(places)
        if not nodes:
            break
        if above is None:
            fewer, rows = np.zeros(1, np.int64), np.flatnonzero(used)
            counted = slot[rows]
        else:
            # Nodes come in pairs.  Only the smaller of each is counted; the other has the rest of their parent.
            fewer = np.arange(0, nodes, 2) + (n[1::2] < n[::2])
            chosen = np.zeros(nodes + 1, bool)
            chosen[fewer] = True
            rows = np.flatnonzero(chosen.take(slot) & used)
            counted = slot.take(rows) >> 1
        part = len(fewer) * cells
        sent = [data.below(rows, counted, weighted.take(rows), None if once else weight.take(rows), len(fewer)).ravel()]
        if allowed[width]:
            sent.append(data.best_levels(slot, weighted, weight, ends, total, n, spec.penalty).ravel())
        sent = exchange(np.concatenate(sent))
        below = np.empty((2, nodes, cells))
        below[:, fewer] = sent[:, :2 * part].sum(0).reshape(2, len(fewer), cells)
        if above is not None:
            below[:, fewer ^ 1] = above - below[:, fewer]
        left, left_n = below
        gain = _gain(left, left_n, total[:, None], n[:, None], spec.penalty)
        gain[(left_n == 0) | (left_n == n[:, None]) | ~allowed[feature_of]] = 0
        best, each = gain.argmax(1), np.arange(nodes)
        gain, left, left_n, tested = gain[each, best], left[each, best], left_n[each, best], feature_of[best]
        bin_of = best - data.starts[tested]
        limit = np.array([cuts[f][min(b, len(cuts[f]) - 1)] if len(cuts[f]) else 0.0 for f, b in zip(tested, bin_of)])
        if allowed[width]:
            levels = sent[:, 2 * part:].reshape(-1, 4, nodes)
            level_gain, level, level_sum, level_n = levels[levels[:, 0].argmax(0), :, each].T
            by_level = level_gain > gain
            gain, tested, limit = np.maximum(gain, level_gain), np.where(by_level, width, tested), np.where(by_level, level, limit)
            left, left_n = np.where(by_level, level_sum, left), np.where(by_level, level_n, left_n)
        split = gain > 1e-12
        feature[places[split]], threshold[places[split]] = tested[split], limit[split]
        # The children of split nodes, left and right in turn.
        above = below[:, split]
        total = np.stack((left, total - left), 1)[split].ravel()
        n = np.stack((left_n, n - left_n), 1)[split].ravel()
        children = np.stack((2 * places + 1, 2 * places + 2), 1)[split].ravel()
        value[children] = total / np.maximum(n + spec.penalty, 1e-9)
        # Rows in no open node have a last entry of their own.
        at = np.append(np.minimum(tested, width - 1), 0).take(slot)
        at += data.first_bins
        right = bins.take(at) > np.append(bin_of, 0).astype(np.uint8).take(slot)
        by_level = np.append(tested == width, False)
        if by_level.any():
            alone = np.flatnonzero(by_level.take(slot))
            right[alone] = data.level[alone] != limit[slot[alone]]
        # Where rows of each node go, left and right: to its children, or nowhere.
        after, slot_of = np.repeat(np.arange(size), 2), np.full(size, len(children))
        after[(2 * places[split, None] + [0, 1]).ravel()] = children
        slot_of[children] = np.arange(len(children))
        node *= 2
        node += right
        node = after.take(node)
        slot = slot_of.take(node)
        places = children
    return feature, threshold, value * spec.rate, node


def _boost(data: _Rows, spec: BoostingSpec, cuts: list[np.ndarray], draw, exchange) -> tuple[float, list]:
    """The mean label and the trees; ``draw`` gives a round's random number of each row."""
    start, n = exchange(np.array([data.label.sum(), len(data.label)], float)).sum(0)
    start /= max(n, 1)
    guess, trees = np.full(len(data.label), start), []
    for number in range(spec.rounds):
        common = np.random.default_rng([spec.seed, number, 0])
        used = (draw(number) < spec.row_share).astype(float) if spec.row_share < 1 else np.ones(len(guess))
        allowed = np.zeros(len(cuts) + 1, bool)
        allowed[common.permutation(len(allowed))[:max(1, round(spec.feature_share * len(allowed)))]] = True
        *tree, node = _grow(data, data.label - guess, used, allowed, cuts, spec, exchange)
        guess += tree[2][node]
        trees.append(tree)
    return start, trees


@dataclass(frozen=True)
class _Draw:
    """Random numbers of a task's rows, or of some of them: the same however many processes share the rows."""

    seed: int
    task: int
    count: int
    own: np.ndarray | slice = slice(None)

    def __call__(self, number: int) -> np.ndarray:
        return np.random.default_rng([self.seed, number, self.task + 1]).random(self.count)[self.own]


def _boost_part(bins: np.ndarray, level: np.ndarray, label: np.ndarray, cuts: list[np.ndarray], spec: BoostingSpec,
                draw: _Draw, exchange) -> tuple[float, list]:
    return _boost(_Rows(bins, level, label, cuts), spec, cuts, draw, exchange)


def _boost_together(data: _Rows, spec: BoostingSpec, cuts: list[np.ndarray], draw: _Draw, processes: int) -> tuple[float, list]:
    """As ``_boost``, by several processes.  Each takes its part of the levels, and of the rows without one."""
    part = np.cumsum(np.diff(data.level, prepend=np.nan) != 0) % processes
    parts = []
    for process in range(processes):
        own = np.flatnonzero(part == process)
        parts.append((data.bins[own], data.level[own], data.label[own], cuts, spec, replace(draw, own=own)))
    return run_in_step(_boost_part, parts, int(2 * data.starts[-1] + 4) * 2 ** spec.depth)
