"""Decision trees over two categorical features, on NumPy arrays inside Spark tasks.

The inner nodes of a tree are numbered from 1, the children of ``k`` being ``2k`` and
``2k + 1``.  A tree keeps one number for each category of each feature; its bit ``k`` says that
node ``k`` sends the category right.  So a tree of depth 5 takes four bytes a category,
and a row finds its way by the two numbers of its categories.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPLITS = "tree int, node int, side int, go_right binary, low array<double>, high array<double>"
COUNTS = "tree int, node int, side int, first int, width int, counts binary"
# At most so many equal rows are drawn together.
MOST_ALIKE = 8
# Poisson draws for every 16-bit number, with each mean from 0 to MOST_ALIKE.
_CHANCES = [np.cumsum(np.exp(-float(mean)) * np.cumprod([1.0, *(mean / np.arange(1, 40))])) for mean in range(MOST_ALIKE + 1)]
POISSON = np.array([np.searchsorted(chances, (np.arange(65_536) + 0.5) / 65_536) for chances in _CHANCES], np.uint8)


def bootstrap(picks: np.ndarray, tree: int, alike: np.ndarray | int = 1) -> np.ndarray:
    """How often each row stands in the tree's bootstrap sample; ``picks`` holds a hash of each
    row, ``alike`` how many equal rows it stands for."""
    mixed = (picks ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    return POISSON[alike, mixed >> np.uint64(48)]


def reached(directions: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` that each row reaches; ``directions`` has a bit for each inner node."""
    node = np.ones(len(directions), directions.dtype)
    for _ in range(depth):
        node = 2 * node + (directions >> node & 1)
    return node.astype(np.int64)


def node_counts(rows: pa.Table, known: np.ndarray, depth: int, classes: int) -> Iterator[pa.RecordBatch]:
    """Bootstrap rows of every node at ``depth`` by category and label, in batches of one tree.

    ``rows`` has ``side`` (the feature counted), ``own`` and ``other`` (the categories of
    this feature and the other one), ``label``, ``pick`` and ``alike``.
    """
    sides = rows["side"].to_numpy()
    for side in np.unique(sides).tolist():
        at = sides == side
        own, other, label, picks, alike = (rows[c].to_numpy()[at] for c in ("own", "other", "label", "pick", "alike"))
        first, picks = int(own.min()), picks.view(np.uint64)
        width, nodes = int(own.max()) - first + 1, 2 ** depth
        cell = (own.astype(np.int64) - first) * classes + label
        for tree in range(known.shape[1]):
            node = reached(known[side, tree][own] | known[1 - side, tree][other], depth) - nodes
            counts = np.bincount(node * (width * classes) + cell, bootstrap(picks, tree, alike), nodes * width * classes)
            # Most clubs have few rows in a node, so one byte a count is often enough.
            size = next(size for size in (1, 2, 4) if counts.max() < 256 ** size)
            counts = counts.astype(f"<u{size}").reshape(nodes, -1)
            some = np.flatnonzero(counts.any(axis=1))
            columns = {"tree": np.full(len(some), tree), "node": some + nodes, "side": np.full(len(some), side),
                       "first": np.full(len(some), first), "width": np.full(len(some), width)}
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int32()) for c in columns.values()), pa.array([counts[k].tobytes() for k in some], pa.binary())],
                [*columns, "counts"])


def best_split(counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """The split of one feature's categories with the least Gini impurity: its purity, the
    categories that go right, and the label counts of both parts.

    Categories are ordered by their mean label and cut in two.  Those without rows go
    with the larger part.
    """
    sizes, total = counts.sum(axis=1), counts.sum(axis=0)
    seen = np.flatnonzero(sizes)
    go_right = np.zeros(len(counts), bool)
    if len(seen) < 2:
        return 0.0, go_right, total, total
    order = seen[np.argsort(counts[seen] @ np.arange(counts.shape[1]) / sizes[seen], kind="stable")]
    low = np.cumsum(counts[order], axis=0)[:-1]
    high = total - low
    purity = (low ** 2).sum(axis=1) / low.sum(axis=1) + (high ** 2).sum(axis=1) / high.sum(axis=1)
    cut = int(purity.argmax())
    go_right[:] = high[cut].sum() > low[cut].sum()
    go_right[order[:cut + 1]], go_right[order[cut + 1:]] = False, True
    return float(purity[cut]), go_right, low[cut], high[cut]


def split_nodes(batches: Iterable[pa.RecordBatch], bins: int, classes: int) -> pa.RecordBatch:
    """The better split of each node by either feature, from all its counts; where no split
    helps, all categories go left."""
    nodes: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for tree, node, side, first, width, counts in zip(*(column.to_pylist() for column in batch.columns)):
            if (tree, node) not in nodes:
                nodes[tree, node] = np.zeros((2, bins, classes))
            part = np.frombuffer(counts, f"<u{len(counts) // (width * classes)}").reshape(width, classes)
            nodes[tree, node][side, first:first + width] += part
    rows = []
    for (tree, node), sides in nodes.items():
        side, (purity, go_right, low, high) = max(enumerate(map(best_split, sides)), key=lambda split: split[1][0])
        total = sides[0].sum(axis=0)
        if purity <= (total ** 2).sum() / total.sum() * (1 + 1e-12):
            go_right, low, high = np.zeros(bins, bool), total, total
        rows.append((tree, node, side, np.packbits(go_right).tobytes(), low, high))
    kinds = pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                      ["tree", "node", "side", "go_right", "low", "high"])


def class_shares(known: np.ndarray, leaves: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The mean of the trees' class shares for each row."""
    depth = leaves.shape[1].bit_length() - 1
    total = np.zeros((len(first), leaves.shape[2]))
    for tree, shares in enumerate(leaves):
        total += shares[reached(known[0, tree][first] | known[1, tree][second], depth) - 2 ** depth]
    return total / len(leaves)
