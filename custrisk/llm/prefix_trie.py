"""A trie of conversation prefixes: which conversations begin alike, and how many tokens a shared cache would save.

Conversations are sorted as sequences of turns, so those with a common beginning are
neighbours, and the number of turns that two neighbours share is an edge between them.
Union-find over the edges, longest first, joins neighbours into components: each join makes
the node where they part, and what leads up to it is a chain of nodes with one child.

The sorted conversations are cut into ranges, and each range builds its own tree. Only
beginnings that reach over a range's border are unfinished there. They leave the range as
partial totals, a few for each border, which are added up and handed to their children.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrisk.llm.turns import runs, turn_hash
from custrisk.sources import storage

MARK = 32  # letters that stand for a turn: base64 of its hash and the bytes of its text
RANGE_TURNS = 250_000
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def sequences(turns: DataFrame) -> DataFrame:
    """conv_id and ``sequence``, the marks of its turns in order; a NULL ``turn`` only names a conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    size = F.unhex(F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    mark = F.base64(F.concat(turn_hash(role, text), size))
    marked = turns.select("conv_id", F.when(F.col("turn").isNotNull(), F.struct("turn", mark.alias("mark"))).alias("at"))
    ordered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return ordered.select("conv_id", F.array_join(F.transform("at", lambda x: x["mark"]), "").alias("sequence"))


def _shared(a: str, b: str) -> int:
    """How many turns two sequences have in common from the start."""
    n = min(len(a), len(b)) // MARK
    differ = (np.frombuffer(a.encode(), "u8", 4 * n) != np.frombuffer(b.encode(), "u8", 4 * n)).reshape(n, 4).any(axis=1)
    return int(differ.argmax()) if differ.any() else n


def _prefix_ids(sequence: str, depth: int) -> list[bytes]:
    """An id for each beginning of a sequence, up to ``depth`` turns."""
    found, ids = hashlib.sha256(), []
    for d in range(depth + 1):
        found.update(sequence[MARK * (d - 1) : MARK * d].encode() if d else b"")
        ids.append(found.digest()[:16])
    return ids


class Forest:
    """The tree of one range of sorted, distinct sequences.

    left, right: turns that its first and last sequence share with the ranges before and
    after; -1 if there is none. What an earlier range has seen too is not counted again.
    """

    def __init__(self, found: list[str], counts: list[int], firsts: list[int], left: int, right: int):
        self.sizes = [np.frombuffer(base64.b64decode(s), ">u8")[2::3].tolist() for s in found]
        self.left, self.right, self.last = left, right, len(found) - 1
        self.conv, self.depth, self.parent = array("q"), array("q"), array("q")
        self.n, self.children, self.leaves, self.saved = array("q"), array("q"), array("q"), array("q")
        self.start, self.stop = array("q"), array("q")  # the sequences below each node
        edges = [_shared(a, b) for a, b in zip(found, found[1:])]
        for i, (n, conv, onwards) in enumerate(zip(counts, firsts, [*edges, right])):
            self._add(conv, len(self.sizes[i]), n, 0, int(onwards < len(self.sizes[i])), 0, i, i)
        top = list(range(len(found)))  # the highest node of each component, kept at its root
        root = list(range(len(found)))
        for i in sorted(range(len(edges)), key=lambda i: -edges[i]):
            a, b = self._find(root, i), self._find(root, i + 1)
            root[b] = a  # a component's root is its first sequence
            top[a] = self._join(top[a], top[b], edges[i])
        self._rise(top[0], 0)

    @staticmethod
    def _find(root: list[int], i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def _fresh(self, start: int, depth: int) -> int:
        """1 if no earlier range has the node."""
        return int(start > 0 or depth > self.left)

    def _add(self, conv: int, depth: int, n: int, children: int, leaves: int, saved: int, start: int, stop: int) -> int:
        size = self.sizes[start][depth - 1] if depth else 0
        for column, value in zip(
            (self.conv, self.depth, self.parent, self.n, self.children, self.leaves, self.saved, self.start, self.stop),
            (conv, depth, -1, n, children, leaves, saved + (n - self._fresh(start, depth)) * size, start, stop),
        ):
            column.append(value)
        return len(self.conv) - 1

    def _rise(self, node: int, depth: int) -> int:
        """The node at ``depth`` above ``node``, through nodes with one child."""
        while self.depth[node] > depth:
            start, at = self.start[node], self.depth[node]
            above = self._add(self.conv[node], at - 1, self.n[node], self._fresh(start, at), self.leaves[node], self.saved[node], start, self.stop[node])
            self.parent[node] = node = above
        return node

    def _join(self, a: int, b: int, depth: int) -> int:
        """Hang the component of ``b`` below the node at ``depth`` above ``a``."""
        a, b = self._rise(a, depth), self._rise(b, depth + 1)
        self.parent[b] = a
        self.conv[a] = min(self.conv[a], self.conv[b])
        self.n[a] += self.n[b]
        self.children[a] += 1
        self.leaves[a] += self.leaves[b]
        self.saved[a] += self.saved[b] + self.n[b] * (self.sizes[self.start[a]][depth - 1] if depth else 0)
        self.stop[a] = self.stop[b]
        return a

    def columns(self, found: list[str]) -> dict[str, list]:
        """All nodes; ``node`` and ``parent`` are ids of unfinished ones, ``sequence`` of whole conversations."""
        first, last = _prefix_ids(found[0], max(self.left, 0)), _prefix_ids(found[-1], max(self.right, 0))

        def unfinished(i: int) -> bytes | None:
            if i < 0:
                return None
            if self.start[i] == 0 and self.depth[i] <= self.left:
                return first[self.depth[i]]
            return last[self.depth[i]] if self.stop[i] == self.last and self.depth[i] <= self.right else None

        nodes = [unfinished(i) for i in range(len(self.conv))]
        parents = [nodes[p] if p >= 0 else None for p in self.parent]
        return {
            "node": nodes,
            "parent": parents,
            "sequence": [hashlib.sha256(s.encode()).digest()[:16] for s in found] + [None] * (len(nodes) - len(found)),
            "conv_id": self.conv,
            "depth": self.depth,
            "parent_conv_id": [self.conv[p] if p >= 0 and k is None else None for p, k in zip(self.parent, parents)],
            **dict(zip(SUMS, (self.n, self.children, self.leaves, self.saved))),
        }


def _borders(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range, how many turns its ends share with the ranges beside it; two small numbers a range."""
    ends = ranges.groupBy("range").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    after = ends.select("range", "last", F.lead("first").over(Window.orderBy("range")).alias("next"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("last").to_pylist(), batch.column("next").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("range"), pa.array([-1 if b is None else _shared(a, b) for a, b in pairs], pa.int64())], ["range", "shared"])

    found, left = {}, -1
    for r in sorted(after.mapInArrow(compare, "range int, shared long").collect()):
        found[r[0]] = left, r[1]
        left = r[1]
    return found


def trie(found: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations of :func:`sequences`.

    Each distinct beginning of d turns, compared by role and text, is a node of depth d; its
    members are the conversations that begin so. The empty beginning is the root, unless there
    are no conversations. NULL roles and texts are empty; turns with one number are in the order
    of a hash; a repeated turn counts each time; conv_id must be a whole number, and
    conversations without one are left out.

    Returns conv_id (smallest member; with depth it names the node), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (summed over the node's subtree: the members but
    one times the bytes of the last text), and ``sequence``, an id where whole conversations
    end, else NULL. A worker holds one range of sequences, 32 bytes a turn.
    """
    distinct = found.where("conv_id is not null").groupBy("sequence").agg(F.count("*").alias("n"), F.min(F.col("conv_id").cast("long")).alias("conv_id"))
    distinct = storage.cut_lineage(distinct)
    turns = distinct.agg(F.sum(F.length("sequence"))).first()[0] or 0
    ranges = storage.cut_lineage(
        distinct.repartitionByRange(turns // MARK // RANGE_TURNS + 1, "sequence").sortWithinPartitions("sequence").withColumn("range", F.spark_partition_id())
    )
    borders = _borders(ranges)
    types = [*[pa.binary()] * 3, *[pa.int64()] * 7]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (filled := [b for b in batches if b.num_rows]):
            return
        rows = pa.Table.from_batches(filled)
        texts = rows["sequence"].to_pylist()
        forest = Forest(texts, rows["n"].to_pylist(), rows["conv_id"].to_pylist(), *borders[rows["range"][0].as_py()])
        columns = forest.columns(texts)
        for start in range(0, len(forest.conv), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[start : start + 50_000], t) for c, t in zip(columns.values(), types)], list(columns))

    nodes = storage.cut_lineage(
        ranges.mapInArrow(build, "node binary, parent binary, sequence binary, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in SUMS))
    )
    whole = nodes.where("node is null")
    merged = nodes.where("node is not null").groupBy("node", "depth").agg(
        *[F.max(c).alias(c) for c in ("parent", "sequence", "parent_conv_id")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS]
    )
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    names = ["conv_id", "depth", F.coalesce("merged_conv_id", "parent_conv_id").alias("parent_conv_id"), *SUMS, "sequence"]
    below = whole.where("parent is not null").unionByName(merged).join(parents, "parent", "left")
    return below.select(*names).unionByName(whole.where("parent is null").drop("node", "parent"))


def ends(found: DataFrame) -> DataFrame:
    """For each distinct whole conversation its id ``sequence`` and ``ends_sha256``, the digest of the ascending conv_ids that are it."""
    ids = found.where("conv_id is not null").select(
        F.unhex(F.substring(F.sha2(F.col("sequence").cast("binary"), 256), 1, 32)).alias("sequence"), F.col("conv_id").cast("long").alias("conv_id")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for sequence, parts in runs(batches, "sequence"):
            total, between = hashlib.sha256(), ""
            for part in parts:
                total.update((between + ",".join(map(str, part.column("conv_id").to_pylist()))).encode())
                between = ","
            rows.append((sequence, total.hexdigest()))
            if len(rows) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.string()))], ["sequence", "ends_sha256"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.string()))], ["sequence", "ends_sha256"])

    return ids.repartition("sequence").sortWithinPartitions("sequence", "conv_id").mapInArrow(digest, "sequence binary, ends_sha256 string")


def trie_digests(turns: DataFrame) -> DataFrame:
    """The trie of the conversations in ``turns``, with a digest of the conversations that end at each node."""
    found = storage.cut_lineage(sequences(turns))
    nodes = storage.cut_lineage(trie(found))
    ended = nodes.where("sequence is not null").join(ends(found), "sequence")
    others = nodes.where("sequence is null").withColumn("ends_sha256", F.sha2(F.lit(b""), 256))
    return ended.unionByName(others).drop("sequence")
