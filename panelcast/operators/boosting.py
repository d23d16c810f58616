"""Leaf-wise regression trees, many fits grown together.

Trees grow best split first, up to a number of leaves. A node's best split depends only on its own rows, so the nodes
of a level are searched together, and best-first growth then chooses among the splits found: a node whose parent isn't
chosen can't come back, and is dropped. One job adds up histograms of the binned features for the large open nodes of
all fits. Once every open node has few rows, one shuffle brings the rows of each together and a task finishes its
subtree, so small nodes don't cost a job per level.

The candidates, backtest folds and refits of a training run take part in the same jobs. Each fit has copies of its rows,
which stay where their subtree was finished: the task knows their leaves, so no row walks down a finished tree again.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_package, work_dir

BINS = 64
# Features are counted in groups with up to this many combinations of their bins.
CELLS = BINS * BINS
BLOCK_ROWS = 250_000
# Nodes up to this many rows are finished by one task each. The limit is lower where a core's share of the rows is: a node
# may exceed that by WORTH_A_JOB, for which a task needs about as long as a further job over all rows.
SMALL_NODE_ROWS = 4_000_000
WORTH_A_JOB = 500_000
FEW_ROWS = 50_000
# Trees of up to this many levels over more than FEW_ROWS rows cost less by a job per level than by a shuffle of the rows.
SHALLOW = 4
# From this many rows on, a node is counted by groups of features.
GROUPED_ROWS = 4_000
# Rows that one task finishes, where there are more than enough for all cores.
TASK_ROWS = 4_000_000
TREES_PER_CHECKPOINT = 25
MAX_FITS = 62
MIN_GAIN = 1e-12
# The least gain of a tree's splits, as a share of that of the tree before; a wrong guess costs time only.
GAIN_KEPT = 0.6


@dataclass(frozen=True)
class TreeShape:
    """Limits on the growth of a tree; a ``max_depth`` of 0 or less is none."""

    num_leaves: int = 31
    min_rows: int = 20
    max_depth: int = -1
    min_gain: float = MIN_GAIN


@dataclass
class Tree:
    """A tree under growth, one list item per node. Nodes without ``searched`` are open: their best split is unknown."""

    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)  # rows with a bin up to this one go left
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    count: list[int] = field(default_factory=list)
    total: list[float] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    searched: list[bool] = field(default_factory=list)

    def add(self, count: int, total: float, depth: int, shape: TreeShape) -> int:
        can_split = count >= 2 * shape.min_rows and (shape.max_depth <= 0 or depth < shape.max_depth)
        node = len(self.feature)
        for name, value in (("feature", -1), ("cut", 0), ("left", node), ("right", node), ("gain", 0.0), ("count", count),
                            ("total", total), ("depth", depth), ("searched", not can_split)):
            getattr(self, name).append(value)
        return node

    def split(self, node: int, found: tuple, shape: TreeShape) -> None:
        """Takes the best split of an open node, or makes it a leaf."""
        gain, feature, cut, n_left, left_total = found
        self.searched[node] = True
        if gain > shape.min_gain:
            depth = self.depth[node] + 1
            self.gain[node], self.feature[node], self.cut[node] = gain, feature, cut
            self.left[node] = self.add(n_left, left_total, depth, shape)
            self.right[node] = self.add(self.count[node] - n_left, self.total[node] - left_total, depth, shape)

    def graft(self, node: int, subtree: Tree) -> list[int]:
        """Puts a subtree, whose root is this node, in its place. Returns the new numbers of its nodes."""
        place = [node, *range(len(self.feature), len(self.feature) + len(subtree.feature) - 1)]
        base = self.depth[node]
        for name in ("feature", "cut", "gain", "count", "total", "searched"):
            own, new = getattr(self, name), getattr(subtree, name)
            own[node] = new[0]
            own.extend(new[1:])
        self.depth.extend(base + d for d in subtree.depth[1:])
        for own, new in ((self.left, subtree.left), (self.right, subtree.right)):
            own[node] = place[new[0]]
            own.extend(place[c] for c in new[1:])
        return place

    def chosen(self, num_leaves: int) -> list[int]:
        """Nodes that best-first growth splits, as far as splits are known; of equal gains, the older node goes first."""
        heap, out = [(-self.gain[0], 0)], []
        while heap and len(out) < num_leaves - 1:
            gain, node = heapq.heappop(heap)
            if gain < 0:
                out.append(node)
                for child in (self.left[node], self.right[node]):
                    heapq.heappush(heap, (-self.gain[child], child))
        return out

    def open_nodes(self, num_leaves: int) -> list[int]:
        """Open nodes that may still be split."""
        parents = self.chosen(num_leaves)
        within = [0] + [c for n in parents for c in (self.left[n], self.right[n])]
        return [n for n in within if not self.searched[n]]


class Groups:
    """Features whose bins are held side by side in the bits of one code, as far as there are few enough codes."""

    def __init__(self, sizes: list[int]):
        bits = [max(size - 1, 1).bit_length() for size in sizes]
        self.members: list[list[int]] = []
        for f in sorted(range(len(sizes)), key=lambda f: bits[f]):
            if self.members and 1 << sum(bits[m] for m in self.members[-1]) + bits[f] <= CELLS:
                self.members[-1].append(f)
            else:
                self.members.append([f])
        self.shapes = [[1 << bits[f] for f in own] for own in self.members]
        self.n_features = len(sizes)
        # for every feature its group, and the place and mask of its bits
        self.place = {f: (g, sum(bits[m] for m in own[i + 1:]), (1 << bits[f]) - 1)
                      for g, own in enumerate(self.members) for i, f in enumerate(own)}

    def codes(self, bins: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(self.members), len(bins[0])), np.uint16)
        for f, (group, shift, _) in self.place.items():
            out[group] |= bins[f].astype(np.uint16) << shift
        return out

    def halves(self, codes: np.ndarray, rows: np.ndarray, feature: int, cut: int) -> tuple[np.ndarray, np.ndarray]:
        """The given rows with a bin up to ``cut``, and the others."""
        group, shift, mask = self.place[feature]
        goes_left = (codes[group].take(rows) >> shift & mask) <= cut
        return rows.take(np.flatnonzero(goes_left)), rows.take(np.flatnonzero(~goes_left))

    def leaf_rows(self, tree: dict[str, list], codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves of a tree with the rows that reach them."""
        todo = [(0, np.arange(codes.shape[1]))]
        while todo:
            node, own = todo.pop()
            if tree["feature"][node] < 0:
                yield node, own
            elif len(own):
                left, right = self.halves(codes, own, tree["feature"][node], tree["cut"][node])
                todo += [(tree["right"][node], right), (tree["left"][node], left)]

    def large_histogram(self, codes: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum of weights for every feature and bin, over one node's rows. ``weights`` follow ``rows``."""
        out = np.zeros((self.n_features, BINS))
        for code, own, shape in zip(codes, self.members, self.shapes):
            cells = np.bincount(code.take(rows), weights, np.prod(shape)).reshape(shape)
            for axis, f in enumerate(own):
                out[f, :shape[axis]] = cells.sum(axis=tuple(a for a in range(len(shape)) if a != axis))
        return out

    def histograms(self, codes: np.ndarray, rows: np.ndarray, slot: np.ndarray, weights: np.ndarray, n_slots: int) -> np.ndarray:
        """The same for many small nodes at once; ``slot`` numbers the node of each row."""
        out, first = np.empty((n_slots, self.n_features, BINS)), slot * BINS
        own = [code.take(rows) for code in codes]
        for f, (group, shift, mask) in self.place.items():
            out[:, f] = np.bincount(first + (own[group] >> shift & mask), weights, n_slots * BINS).reshape(n_slots, BINS)
        return out


class Weights:
    """Residuals as whole numbers of small steps, each with a large unit added, so that one sum gives residuals and rows.

    Sums are exact in these steps. A step is the mean size of a residual divided by 2**52 / rows**2 or more: a 4,000th for
    a million rows, far below what separates two splits.
    """

    def __init__(self, residual: np.ndarray):
        rows_bits = len(residual).bit_length()
        self.unit = 2.0 ** (53 - rows_bits)
        self.step = max(float(np.abs(residual).sum()) / (self.unit / 2 - len(residual)), 1e-300)
        self.values = np.rint(residual / self.step) + self.unit

    def apart(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of residuals and numbers of rows."""
        counts = np.rint(sums / self.unit)
        return (sums - counts * self.unit) * self.step, counts


def best_splits(sums: np.ndarray, counts: np.ndarray, n_features: int, min_rows: np.ndarray) -> list[tuple]:
    """For every slot: gain, feature, cut, rows to the left and their sum. The first feature and lowest cut win ties."""
    sums, counts = (a.reshape(-1, n_features, BINS) for a in (sums, counts))
    left, n_left = sums.cumsum(axis=2), counts.cumsum(axis=2)
    total, n = left[:, :, -1:], n_left[:, :, -1:]
    n_right = n - n_left
    allowed = (n_left >= min_rows[:, None, None]) & (n_right >= min_rows[:, None, None])
    gains = left**2 / np.maximum(n_left, 1) + (total - left) ** 2 / np.maximum(n_right, 1) - total**2 / np.maximum(n, 1)
    gains = np.where(allowed, gains, 0.0).reshape(len(sums), -1)
    best = gains.argmax(axis=1)
    row = np.arange(len(best))
    return list(zip(gains[row, best].tolist(), (best // BINS).tolist(), (best % BINS).tolist(),
                    n_left.reshape(len(sums), -1)[row, best].astype(int).tolist(), left.reshape(len(sums), -1)[row, best].tolist()))


def grow_subtree(groups: Groups, codes: np.ndarray, residual: np.ndarray, shape: TreeShape) -> tuple[Tree, np.ndarray]:
    """The whole tree over some rows, level by level, and the node where each row ends.

    Of two siblings only the smaller one is counted: the other has what is left of their parent's histogram.
    """
    tree, rows, known, weights = Tree(), {0: np.arange(len(residual))}, {}, Weights(residual)
    tree.add(len(residual), float(residual.sum()), 0, shape)
    families = [(None, 0, 0)]
    while open_nodes := set(tree.open_nodes(shape.num_leaves)):
        families = [f for f in families if open_nodes & set(f[1:])]
        found = np.empty((len(families), groups.n_features, BINS))
        few = []
        for i, (_, small, _) in enumerate(families):
            if len(rows[small]) > GROUPED_ROWS:
                found[i] = groups.large_histogram(codes, rows[small], weights.values.take(rows[small]))
            else:
                few.append(i)
        if few:
            parts = [rows[families[i][1]] for i in few]
            own = np.concatenate(parts)
            found[few] = groups.histograms(codes, own, np.repeat(np.arange(len(few)), list(map(len, parts))), weights.values.take(own), len(few))
        level = {}
        for (parent, small, large), counted in zip(families, found):
            level[small] = counted
            if large != small:
                level[large] = known[parent] - counted
        known, families = {n: h for n, h in level.items() if n in open_nodes}, []
        splits = best_splits(*weights.apart(np.stack(list(known.values()))), groups.n_features, np.full(len(known), shape.min_rows))
        for node, split in zip(known, splits):
            tree.split(node, split, shape)
            if tree.feature[node] >= 0:
                left, right = tree.left[node], tree.right[node]
                rows[left], rows[right] = groups.halves(codes, rows.pop(node), tree.feature[node], tree.cut[node])
                families.append((node, *sorted((left, right), key=lambda n: tree.count[n])))
    ends = np.empty(len(residual), np.int32)
    for node, own in rows.items():
        ends[own] = node
    return tree, ends


@dataclass
class Block:
    """Some rows of one fit: coded features, one line per group, and what the fit has yet to explain."""

    fit: int
    number: int
    codes: np.ndarray
    residual: np.ndarray


@dataclass
class Finished:
    """Rows of one fit after a tree: for each node they were dealt by, its number of rows, and where in its subtree each ends."""

    block: Block
    nodes: list[tuple[int, int]]
    ends: np.ndarray

    def after(self, values: dict[tuple[int, int], np.ndarray]) -> Block:
        """The rows with the finished tree in the fit's predictions."""
        block, first, residual = self.block, 0, self.block.residual.copy()
        for node, n in self.nodes:
            residual[first:first + n] -= values[block.fit, node].take(self.ends[first:first + n])
            first += n
        return Block(block.fit, block.number, block.codes, residual)


class Forest:
    """Fits that grow their trees together, each over its own blocks of rows.

    ``totals`` are the sums of their targets, 0 by default. With ``once``, a fit has one tree, and rows aren't kept after it.
    """

    def __init__(self, blocks, groups: Groups, shapes: list[TreeShape], counts: list[int], totals: list[float] | None = None,
                 once: bool = False):
        self.blocks, self.groups, self.shapes, self.counts, self.once = blocks, groups, shapes, counts, once
        self.totals = totals or [0.0] * len(counts)
        self.held = [blocks]  # persisted rows that the present blocks come from
        self.least: dict[int, float] = {}
        self.n_grown = 0

    def grow(self, rates: dict[int, float]) -> dict[int, dict[str, np.ndarray]]:
        """One more tree for every fit that has a rate, by which the tree's values are multiplied.

        The tree before gives a guess of a gain that every split exceeds, so that growth passes over lesser ones. If
        that leaves a tree with fewer leaves than it may have, it is grown again without the guess.
        """
        shapes = [replace(s, min_gain=max(MIN_GAIN, self.least.get(f, 0.0))) for f, s in enumerate(self.shapes)]
        self.n_grown += 1
        trees, finished, places = self.grown(list(rates), shapes)
        short = [f for f, t in trees.items()
                 if shapes[f].min_gain > MIN_GAIN and len(t.chosen(shapes[f].num_leaves)) < shapes[f].num_leaves - 1]
        if short:
            again, *others = self.grown(short, self.shapes)
            trees |= again
            for unused in (finished, others[0]):
                if unused is not None:
                    unused.unpersist()
            finished = None
        out = {f: self.finish(t, f, rates[f]) for f, t in trees.items()}
        # a tree with room for all leaves of its depth has no lesser splits to pass over
        self.least = {f: GAIN_KEPT * t["least_gain"] for f, t in out.items()
                      if not 0 < self.shapes[f].max_depth <= math.log2(self.shapes[f].num_leaves)}
        if not self.once:
            self.update(out, trees, rates, finished, places)
        return out

    def update(self, out: dict[int, dict], trees: dict[int, Tree], rates: dict[int, float], finished, places: dict) -> None:
        """Puts the new trees into the predictions, and gives up the rows of fits without one."""
        context, groups = self.blocks.context, self.groups
        if finished is not None:
            every = {f: self.node_values(t, f, rates[f]) for f, t in trees.items()}
            values = context.broadcast({(f, n): every[f][place] for (f, n), place in places.items()})
            new = finished.map(lambda found: found[2].after(values.value))
            unused, self.held = self.held, [finished]
        else:
            sent = context.broadcast(out)

            def after(block: Block) -> Block:
                residual, tree = block.residual.copy(), sent.value[block.fit]
                for leaf, rows in groups.leaf_rows(tree, block.codes):
                    residual[rows] -= tree["value"][leaf]
                return Block(block.fit, block.number, block.codes, residual)

            new = self.blocks.filter(lambda b: b.fit in sent.value).map(after).persist(StorageLevel.MEMORY_AND_DISK)
            if self.n_grown % TREES_PER_CHECKPOINT == 0:
                new.checkpoint()
            # these rows are first read by the next tree's jobs, from the ones before
            unused, self.held = self.held[:-1], [self.held[-1], new]
        for rdd in unused:
            rdd.unpersist()
        self.blocks = new

    def release(self) -> None:
        for rdd in self.held:
            rdd.unpersist()

    def grown(self, fits: list[int], shapes: list[TreeShape]) -> tuple[dict[int, Tree], object, dict]:
        """The trees; if tasks finished them, also the rows with their ends and the numbers of every subtree's nodes."""
        trees = {}
        for fit in fits:
            trees[fit] = Tree()
            # a boosted fit starts from its mean and every leaf adds a share of its own, so its residuals always add up to 0
            trees[fit].add(self.counts[fit], self.totals[fit], 0, shapes[fit])
        share = sum(self.counts[f] for f in fits) // self.blocks.context.defaultParallelism
        small = min(SMALL_NODE_ROWS, share + WORTH_A_JOB)
        limit = {f: 0 if 0 < shapes[f].max_depth <= SHALLOW and self.counts[f] > FEW_ROWS else small for f in fits}
        known: dict[tuple[int, int], np.ndarray] = {}
        while open_nodes := {f: nodes for f, t in trees.items() if (nodes := t.open_nodes(shapes[f].num_leaves))}:
            large = {f: big for f, nodes in open_nodes.items()
                     if (big := [n for n in nodes if trees[f].count[n] > limit[f]])}
            if not large:
                return trees, *self.complete(trees, open_nodes, shapes)
            known = self.search(trees, large, shapes, known)
        return trees, None, {}

    def sent(self, trees: dict[int, Tree]) -> dict[int, dict[str, list]]:
        return {f: {n: getattr(t, n) for n in ("feature", "cut", "left", "right")} for f, t in trees.items()}

    def search(self, trees: dict[int, Tree], nodes: dict[int, list[int]], shapes: list[TreeShape],
               known: dict[tuple[int, int], np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
        """Finds the best split of open nodes from the histograms of all blocks, and returns these.

        ``known`` has those of the nodes' parents, so that only the smaller one of two siblings is counted.
        """
        sent, groups = self.sent({f: trees[f] for f in nodes}), self.groups
        families = {}
        for f, own in nodes.items():
            tree = trees[f]
            parents = {c: p for p in range(len(tree.feature)) if tree.feature[p] >= 0 for c in (tree.left[p], tree.right[p])}
            for n in own:
                p = parents.get(n)
                small = n if p is None else min(tree.left[p], tree.right[p], key=lambda c: tree.count[c])
                families[f, n] = (p, small)
        place = {key: i for i, key in enumerate(dict.fromkeys((f, small) for (f, _), (_, small) in families.items()))}

        def count(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
            total = np.zeros((2, len(place), groups.n_features, BINS))
            for block in blocks:
                if block.fit in sent:
                    weights = Weights(block.residual)
                    for node, rows in groups.leaf_rows(sent[block.fit], block.codes):
                        if (block.fit, node) in place and len(rows):
                            total[:, place[block.fit, node]] += weights.apart(
                                groups.large_histogram(block.codes, rows, weights.values.take(rows)))
            yield total

        # few partitions are added up by the driver itself, many in two steps
        counted = self.blocks.mapPartitions(count).treeReduce(np.add, 1 if self.blocks.getNumPartitions() <= 32 else 2)
        found = {}
        for (f, n), (parent, small) in families.items():
            own = counted[:, place[f, small]]
            found[f, n] = own if n == small else known[f, parent] - own
        sums, counts = np.stack(list(found.values()), axis=1)
        min_rows = np.array([shapes[f].min_rows for f, _ in found])
        for (fit, node), split in zip(found, best_splits(sums, counts, groups.n_features, min_rows)):
            trees[fit].split(node, split, shapes[fit])
        return found

    def complete(self, trees: dict[int, Tree], nodes: dict[int, list[int]], shapes: list[TreeShape]) -> tuple[object, dict]:
        """Brings the rows of every small open node together and finishes its subtree there.

        Rows of nodes that are finished already go along, to any task.
        """
        sent, groups, once = self.sent(trees), self.groups, self.once
        left = {(f, n): replace(shapes[f], max_depth=shapes[f].max_depth - trees[f].depth[n] if shapes[f].max_depth > 0 else -1)
                for f, chosen in nodes.items() for n in chosen}
        sizes = {(f, n): trees[f].count[n] for f, n in left}
        # as many tasks for every core; the largest nodes are dealt first, each to the task with the fewest rows so far
        cores = self.blocks.context.defaultParallelism
        n_tasks = cores * -(-sum(self.counts[f] for f in trees) // (TASK_ROWS * cores))
        loads, task = [(0, i) for i in range(n_tasks)], {}
        for key in sorted(sizes, key=sizes.get, reverse=True):
            load, task[key] = heapq.heappop(loads)
            heapq.heappush(loads, (load + sizes[key], task[key]))

        def deal(block: Block) -> Iterator[tuple]:
            if block.fit in sent:
                for node, rows in groups.leaf_rows(sent[block.fit], block.codes):
                    key = block.fit, node
                    if len(rows) and (key in task or not once):
                        yield task.get(key, (block.number + node) % n_tasks), (
                            key, block.number, block.codes.take(rows, axis=1), block.residual.take(rows))

        def finish(number: int, dealt: Iterator[tuple]) -> Iterator[tuple]:
            parts: dict[int, dict[int, list]] = {}
            for _, ((fit, node), *part) in dealt:
                parts.setdefault(fit, {}).setdefault(node, []).append(part)
            for fit in sorted(parts):
                own, subtrees, done = parts.pop(fit), {}, []
                for node in sorted(own):
                    _, codes, residual = zip(*sorted(own.pop(node), key=lambda p: p[0]))
                    codes, residual = np.concatenate(codes, axis=1), np.concatenate(residual)
                    if (fit, node) in left:
                        subtrees[node], ends = grow_subtree(groups, codes, residual, left[fit, node])
                    else:
                        ends = np.zeros(len(residual), np.int32)
                    done.append((node, codes, residual, ends))
                if once:
                    yield fit, subtrees
                    continue
                order, codes, residual, ends = zip(*done)
                yield fit, subtrees, Finished(Block(fit, number, np.concatenate(codes, axis=1), np.concatenate(residual)),
                                              list(zip(order, map(len, ends))), np.concatenate(ends))

        finished = self.blocks.flatMap(deal).partitionBy(n_tasks, int).mapPartitionsWithIndex(finish)
        if not once:
            finished.persist(StorageLevel.MEMORY_AND_DISK)
        if not once and self.n_grown % TREES_PER_CHECKPOINT == 0:
            finished.checkpoint()
        places = {(f, n): [n] for f, t in trees.items() for n, feature in enumerate(t.feature) if feature < 0}
        for fit, subtrees in finished.map(lambda found: found[:2]).collect():
            for node, subtree in subtrees.items():
                places[fit, node] = trees[fit].graft(node, subtree)
        return finished, places

    def node_values(self, tree: Tree, fit: int, rate: float) -> np.ndarray:
        """What a row adds to its prediction by the node where it ends, which may lie below a leaf of the finished tree."""
        inner, values = set(tree.chosen(self.shapes[fit].num_leaves)), np.zeros(len(tree.feature))
        todo = [(0, None)]
        while todo:
            node, value = todo.pop()
            if value is None and node not in inner:
                value = rate * tree.total[node] / max(tree.count[node], 1)
            if value is not None:
                values[node] = value
            if tree.feature[node] >= 0:
                todo += [(tree.left[node], value), (tree.right[node], value)]
        return values

    def finish(self, tree: Tree, fit: int, rate: float) -> dict[str, np.ndarray]:
        """The chosen part of a tree, with the value that every leaf adds to a prediction."""
        inner = set(tree.chosen(self.shapes[fit].num_leaves))
        order, place = [0], {0: 0}
        for node in order:
            if node in inner:
                for child in (tree.left[node], tree.right[node]):
                    place[child] = len(order)
                    order.append(child)
        split = [n in inner for n in order]
        return {
            "feature": np.array([tree.feature[n] if s else -1 for n, s in zip(order, split)]),
            "cut": np.array([tree.cut[n] for n in order]),
            "left": np.array([place[tree.left[n]] if s else place[n] for n, s in zip(order, split)]),
            "right": np.array([place[tree.right[n]] if s else place[n] for n, s in zip(order, split)]),
            "value": np.array([rate * tree.total[n] / max(tree.count[n], 1) for n in order]),
            "depth": max(tree.depth[n] for n in order),
            "least_gain": min((tree.gain[n] for n in inner), default=0.0) if len(inner) == self.shapes[fit].num_leaves - 1 else 0.0,
        }


def bin_edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Upper edges of every feature's bins: approximate quantiles, which are values of the rows."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(c) for c in features]).first()
    return [np.unique(np.array(found[c] or [], dtype=float)) for c in features]


def coded_rows(rows: DataFrame, edges: list[np.ndarray], groups: Groups):
    """The rows as an RDD of numbered parts with codes, target and fits: growth keeps arrays between jobs, which no column can."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            columns = pa.Table.from_batches(held).combine_chunks()
            if any(c.null_count for c in columns.columns):
                raise ValueError("a row to fit has a missing value")
            arrays = [c.to_numpy() for c in columns.columns]
            codes = groups.codes([np.searchsorted(e, a) for e, a in zip(edges, arrays)])
            return pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "target": [arrays[-2].tobytes()], "member": [arrays[-1].tobytes()]})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield block()
                held.clear()
        if sum(map(len, held)):
            yield block()

    def unpack(part: int, packed: Iterator) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for i, row in enumerate(packed):
            yield ((part << 32) + i, np.frombuffer(row["codes"], np.uint16).reshape(len(groups.members), -1),
                   np.frombuffer(row["target"]), np.frombuffer(row["member"], np.int64))

    return rows.mapInArrow(pack, "codes binary, target binary, member binary").rdd.mapPartitionsWithIndex(unpack)


def fit_together(rows: DataFrame, features: list[str], target: str, members: list[Column], shapes: list[TreeShape],
                 rates: list[float], n_trees: list[int], first_rate: float | None = None) -> list[tuple[float, list[dict], int]]:
    """Boosted trees for several fits, each over the rows its condition in ``members`` holds for.

    Returns each fit's mean target, its trees and its number of rows. Bins come from the rows that all fits share,
    if there are any, so none learns from rows outside its own. ``first_rate`` is the rate of first trees, if another.
    """
    if len(members) > MAX_FITS:
        raise ValueError(f"at most {MAX_FITS} fits can grow together")
    coded, groups, edges, counts, starts = prepare(rows, features, target, members)

    def by_fit(part: tuple) -> Iterator[Block]:
        number, codes, values, member = part
        for fit, start in enumerate(starts):
            own = np.flatnonzero(member >> fit & 1)
            if len(own):
                yield Block(fit, number, codes.take(own, axis=1), values.take(own) - start)

    forest = Forest(coded.flatMap(by_fit).persist(StorageLevel.MEMORY_AND_DISK), groups, shapes, counts)
    grown: list[list[dict]] = [[] for _ in members]
    for done in range(max(n_trees)):
        now = {i: rates[i] if done or first_rate is None else first_rate for i, n in enumerate(n_trees) if done < n}
        for fit, tree in forest.grow(now).items():
            grown[fit].append(with_thresholds(tree, edges))
    for rdd in forest.held:
        rdd.unpersist()
    return [(starts[i], grown[i], counts[i]) for i in range(len(members))]


def fit_bagged(rows: DataFrame, features: list[str], target: str, shape: TreeShape, n_trees: int,
               seed: int = 0) -> tuple[list[dict], int]:
    """Trees that each learn from as many rows as there are, drawn with replacement, and the number of rows."""
    coded, groups, edges, [n_rows], [mean] = prepare(rows, features, target, [F.lit(True)])
    coded.persist(StorageLevel.MEMORY_AND_DISK)

    def drawn(trees: range):
        def draw(part: tuple) -> Iterator[Block]:
            number, codes, values, _ = part
            for i, tree in enumerate(trees):
                times = np.random.default_rng([seed, tree, number]).poisson(1.0, len(values))
                own = np.repeat(np.arange(len(values)), times)
                yield Block(i, number, codes.take(own, axis=1), values.take(own) - mean)

        return coded.flatMap(draw)

    def size(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        total = np.zeros((2, n_trees))
        for block in blocks:
            total[:, block.fit] += len(block.residual), block.residual.sum()
        yield total

    counts, totals = drawn(range(n_trees)).mapPartitions(size).treeReduce(np.add)
    cores, grown = rows.sparkSession.sparkContext.defaultParallelism, []
    at_once = max(4, cores * TASK_ROWS // n_rows)
    for first in range(0, n_trees, at_once):
        now = range(first, min(first + at_once, n_trees))
        forest = Forest(drawn(now), groups, [shape] * len(now), [int(counts[t]) for t in now], [float(totals[t]) for t in now], once=True)
        for tree in forest.grow(dict.fromkeys(range(len(now)), 1.0)).values():
            grown.append(with_thresholds(tree | {"value": tree["value"] + mean}, edges))
    coded.unpersist()
    return grown, n_rows


def prepare(rows: DataFrame, features: list[str], target: str, members: list[Column]) -> tuple:
    """Coded rows with their groups of features and bin edges, and every fit's number of rows and mean target."""
    spark = rows.sparkSession
    ship_package(spark)
    work_dir(spark)
    flags = [F.coalesce(m, F.lit(False)) for m in members]
    member = sum((F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(flags)), F.lit(0)).cast("long")
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias("_target"),
                       member.alias("_member")).where("_member > 0")
    in_fit = [F.col("_member").bitwiseAND(F.lit(1 << i)) > 0 for i in range(len(members))]
    sums = rows.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(m).alias(f"n{i}") for i, m in enumerate(in_fit)],
                    *[F.avg(F.when(m, F.col("_target"))).alias(f"m{i}") for i, m in enumerate(in_fit)]).first()
    counts = [sums[f"n{i}"] for i in range(len(members))]
    if not all(counts):
        raise ValueError("no rows to fit")
    everywhere = rows.where(F.col("_member") == (1 << len(members)) - 1)
    edges = bin_edges(everywhere if everywhere.limit(1).count() else rows, features)
    groups = Groups([len(e) + 1 for e in edges])
    n_parts = max(spark.sparkContext.defaultParallelism, -(-sums["n"] // BLOCK_ROWS))
    return coded_rows(rows.repartition(n_parts), edges, groups), groups, edges, counts, [sums[f"m{i}"] for i in range(len(members))]


def with_thresholds(tree: dict[str, np.ndarray], edges: list[np.ndarray]) -> dict:
    """A finished tree with the feature values of its cuts, as plain lists."""
    threshold = [float(edges[f][c]) if f >= 0 else 0.0 for f, c in zip(tree["feature"], tree["cut"])]
    return {"threshold": threshold, "depth": tree["depth"]} | {n: tree[n].tolist() for n in ("feature", "left", "right", "value")}
