"""The tree of all openings that conversations share.

Each distinct sequence of first turns is a node; conversations that start with it
are its members. The tree shows how much of a corpus a model would read again and
again, and which answers branch off the same opening.

Equal conversations are counted before anything else, so copies cost one row. The
distinct ones are sorted by their turns over many tasks. Each task joins neighbours
by union-find, the longest common opening first: every join makes a branching node,
and the turns between two joins are a chain. Nodes on the first or last path of a
task may go on in the next one; these paths alone, at most two for each task, meet
in one place, where equal nodes become one and pass their sums upwards.

Nulls: a turn without number comes first, a missing role or text is empty, and rows
without an id form the conversation -1. Repeated rows are turns of their own, and
turns with equal numbers follow the order of their digests. An empty table has no
nodes. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored

#: Turns that one task sorts into a tree.
TURNS_A_TASK = 500_000
#: Ids of copies that are joined to one text at a time.
IDS_AT_ONCE = 1 << 16

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
PARTIAL = NODE + ", node string, parent string, size long"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, the digests and lengths of its turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(F.lit(1), role, text).alias("high"), F.xxhash64(F.lit(2), text, role).alias("low"),
                    F.length(text).cast("long").alias("size"))
    gathered = rows.groupBy(F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: t.dropFields("turn")).alias("turns"))


def _distinct(rows: Iterator[pd.DataFrame]) -> tuple[list, list, list[int], list[int], list[str]]:
    """Sorted rows of copies as one entry a conversation: path, sizes, copies, smallest id, digest of all ids."""
    paths, sizes, counts, smallest, ends = [], [], [], [], []
    for batch in rows:
        for path, size, count, low, ids in zip(batch["path"], batch["sizes"], batch["n"], batch["low"], batch["ids"]):
            if paths and np.array_equal(paths[-1], path):
                counts[-1] += count
                ends[-1].update(b",")
            else:
                paths.append(path)
                sizes.append(size)
                counts.append(count)
                smallest.append(low)
                ends.append(hashlib.sha256())
            ends[-1].update(ids.encode())
    return paths, sizes, counts, smallest, [e.hexdigest() for e in ends]


def _shared_turns(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return (int(differ[0]) if len(differ) else n) // 2


class Forest:
    """Nodes as parallel lists; the first ones are the ends of the given conversations."""

    def __init__(self, depths: list[int], counts: list[int], smallest: list[int]):
        self.depth, self.count, self.conv = list(depths), list(counts), list(smallest)
        self.row = list(range(len(depths)))
        self.parent = [-1] * len(depths)

    def climb(self, node: int, depth: int) -> int:
        """The node at ``depth`` above ``node``, with the chain that leads there."""
        while self.depth[node] > depth:
            self.parent[node] = len(self.depth)
            for values, value in ((self.depth, self.depth[node] - 1), (self.count, self.count[node]),
                                  (self.conv, self.conv[node]), (self.row, self.row[node]), (self.parent, -1)):
                values.append(value)
            node = self.parent[node]
        return node

    def join(self, shared: list[int]) -> None:
        """Joins neighbours, where conversation i shares ``shared[i]`` turns with the one before it."""
        group, top = list(range(len(shared))), list(range(len(shared)))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for i in sorted(range(1, len(shared)), key=lambda i: -shared[i]):
            a, b = find(i - 1), find(i)
            upper, branch = self.climb(top[a], shared[i]), self.climb(top[b], shared[i] + 1)
            self.parent[branch] = upper
            self.count[upper] += self.count[branch]
            self.conv[upper] = min(self.conv[upper], self.conv[branch])
            group[b], top[a] = a, upper
        self.climb(top[find(0)], 0)

    def path(self, node: int) -> list[int]:
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found


def _sum_up(depth, parent, count, size, children, leaves, saved, waits) -> None:
    """Adds leaves, children and saved text of every node to its parent, the deepest first; nodes in ``waits`` stay open."""
    for v in np.argsort(-np.asarray(depth), kind="stable").tolist():
        if v in waits:
            continue
        if not children[v]:
            leaves[v] = 1
        saved[v] += (count[v] - 1) * size[v]
        if (p := parent[v]) >= 0:
            children[p] += 1
            leaves[p] += leaves[v]
            saved[p] += saved[v]


def _digests(path: np.ndarray) -> list[str]:
    """A digest for each opening of a path, the empty one first."""
    state, found = hashlib.blake2b(digest_size=16), []
    for d in range(len(path) // 2 + 1):
        if d:
            state.update(path[2 * d - 2:2 * d].tobytes())
        found.append(state.copy().hexdigest())
    return found


def _grow(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one task's sorted conversations; those on its first and last path carry digests and open sums."""
    paths, sizes, counts, smallest, ends = _distinct(rows)
    if not paths:
        return
    forest = Forest([len(p) // 2 for p in paths], counts, smallest)
    forest.join([0] + [_shared_turns(a, b) for a, b in zip(paths, paths[1:])])
    n = len(forest.depth)
    names: dict[int, str] = {}
    for row in (0, len(paths) - 1):
        names |= dict(zip(forest.path(row), reversed(_digests(paths[row]))))
    size = [int(sizes[r][d - 1]) if d else 0 for r, d in zip(forest.row, forest.depth)]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    _sum_up(forest.depth, forest.parent, forest.count, size, children, leaves, saved, names)
    above = [names.get(p) for p in forest.parent]
    yield pd.DataFrame({
        "conv_id": forest.conv, "depth": forest.depth,
        "parent_conv_id": pd.array([forest.conv[p] if p >= 0 else None for p in forest.parent], "Int64"),
        "n_convs": forest.count, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": ends + [NO_ENDS] * (n - len(ends)),
        "node": [names.get(v) for v in range(n)], "parent": above, "size": size})


def _meet(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Closes the sums of the nodes on the border paths of all tasks."""
    batches = list(rows)
    if not batches:
        return
    found = pd.concat(batches, ignore_index=True)
    at = {node: i for i, node in enumerate(found["node"])}
    parent = [at.get(p, -1) for p in found["parent"]]
    sums = {c: found[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens")}
    _sum_up(found["depth"], parent, found["n_convs"].tolist(), found["size"].tolist(), *sums.values(), ())
    conv = found["conv_id"].tolist()
    yield found.assign(**sums, parent_conv_id=pd.array([conv[p] if p >= 0 else None for p in parent], "Int64"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """All nodes of the tree over ``conv_id`` and ``turns`` as :func:`gather_turns` gives them.

    Per node: ``conv_id``, the smallest id among its members, and ``depth``, which
    together name it; ``parent_conv_id`` of the node one turn shorter; ``n_convs``
    members; ``n_children``; and for its whole subtree ``n_leaves`` and
    ``saved_tokens``, the characters that would not be read again if each node were
    read once. ``ends_sha256`` is the digest of the ids, in ascending order, of the
    members that end there.
    """
    spark = conversations.sparkSession
    path = F.flatten(F.transform("turns", lambda t: F.array(t["high"], t["low"])))
    copies = conversations.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes")).groupBy(
        "path", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    copies = stored(copies, "distinct_conversations")
    turns = copies.agg(F.sum(F.size("sizes"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-turns // TURNS_A_TASK))
    ordered = copies.repartitionByRange(tasks, "path").sortWithinPartitions("path", "part")
    grown = stored(ordered.mapInPandas(_grow, PARTIAL), "prefix_forests")
    border = grown.where("node is not null").groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    met = stored(border.repartition(1).mapInPandas(_meet, border.schema), "prefix_borders")
    columns = [c.split()[0] for c in NODE.split(", ")]
    inner = grown.where("node is null")
    below = inner.where("parent is not null").drop("parent_conv_id").join(
        met.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return inner.where("parent is null").select(columns).unionByName(below.select(columns)).unionByName(met.select(columns))
