"""The prefix trie of conversations: which of them begin alike, and for how long.

Every conversation is the sequence of its turns. A node of the trie stands for the
conversations that share their first turns; its depth is the number of these turns. The trie
shows what training on whole conversations repeats, and where conversations branch.

Distinct sequences are sorted, so conversations that begin alike are neighbours. Blocks of
them become small forests: the turns that neighbours have in common are edges, and joining the
neighbours over these edges in descending depth with union-find makes a branching node at each
merge. A block's forest shares nodes only with the blocks beside it, along the beginnings of
its first and its last sequence. Only those nodes leave the task as parts. Their sums are
merged over all blocks, less what both sides of a seam have counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelake.llm.common import written

BLOCK = 10_000  # sequences in a forest
_KEY = 16  # bytes of a turn's key
_IDS = 1_000  # ids joined at once for a digest

_PARTS = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
_FOREST = f"kind string, task int, {_PARTS}, parent_conv_id long, sizes array<long>"


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, keys, sizes) for turns (conv_id, turn, role, text).

    `keys` joins a 16-byte key of role and text for each turn, `sizes` has the texts' UTF-8
    bytes. Turns are ordered by `turn`, NULL first; equal ones by role, then by key. A NULL role
    or text counts as empty, and rows without a conv_id are left out. `conversations` (conv_id)
    may name further ones, which have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary"))
    turn = F.struct(F.col("turn"), role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("keys"), F.col("turns.size").alias("sizes"))


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common from the start."""
    low, high = 0, min(len(a), len(b)) // _KEY
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _KEY : middle * _KEY] == b[low * _KEY : middle * _KEY]:
            low = middle
        else:
            high = middle - 1
    return low


def _names(keys: bytes, known: list[bytes]) -> list[bytes]:
    """The digest of each beginning of a sequence, the empty one first."""
    names = known or [hashlib.md5(b"").digest()]
    h = hashlib.md5(keys[: (len(names) - 1) * _KEY])
    for at in range((len(names) - 1) * _KEY, len(keys), _KEY):
        h.update(keys[at : at + _KEY])
        names.append(h.digest())
    return names


def _seam(before: tuple, after: tuple) -> Iterator[tuple]:
    """What the blocks that end and begin with these sequences both count, as parts to add."""
    (a, sizes), (b, _) = before, after
    common = _shared(a, b)
    names, twice = _names(a[: common * _KEY], []), 0
    for depth in range(common, -1, -1):
        twice += sizes[depth - 1] if depth else 0
        leaf = -1 if len(a) == common * _KEY else 0  # it goes on after the seam
        yield names[depth], names[depth - 1] if depth else None, depth, None, 0, -1 if depth < common else 0, leaf, twice


def _forest(block: list[tuple]) -> Iterator[tuple]:
    """(kind, parts..., parent_conv_id) of each node of a block of sorted (keys, sizes, conv_id, n)."""
    m = len(block)
    edge = [0] + [_shared(block[i - 1][0], block[i][0]) for i in range(1, m)]
    names: list[list[bytes]] = []
    for i, row in enumerate(block):
        names.append(_names(row[0], names[-1][: edge[i] + 1] if i else []))
    depth = [len(row[0]) // _KEY for row in block]
    conv, count = [row[2] for row in block], [row[3] for row in block]
    first, last, parent = list(range(m)), list(range(m)), [-1] * m
    leader, top = list(range(m)), list(range(m))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    for i in sorted(range(1, m), key=lambda i: -edge[i]):
        a, b = find(i - 1), find(i)
        left, right = top[a], top[b]
        if depth[left] > edge[i]:
            node = len(depth)
            for column, value in ((depth, edge[i]), (conv, conv[left]), (count, count[left]), (first, first[left]), (last, last[left]), (parent, -1)):
                column.append(value)
            parent[left] = node
            left = node
        parent[right] = left
        conv[left], count[left], last[left] = min(conv[left], conv[right]), count[left] + count[right], last[right]
        leader[b], top[a] = a, left

    children, leaves, saved = ([0] * len(depth) for _ in range(3))
    for v in sorted(range(len(depth)), key=lambda v: -depth[v]):
        name, sizes, up = names[first[v]], block[first[v]][1], parent[v]
        stop = depth[up] if up >= 0 else -1
        n_children, n_leaves, total = children[v], leaves[v] or 1, saved[v]
        inner = first[v] > 0 and last[v] < m - 1
        for d in range(depth[v], stop, -1):
            total += (count[v] - 1) * sizes[d - 1] if d else 0
            above = v if d > stop + 1 else up
            known = above >= 0 and first[above] > 0 and last[above] < m - 1
            kind = "part" if not inner else "node" if known else "orphan"
            yield kind, name[d], name[d - 1] if d else None, d, conv[v], count[v], n_children, n_leaves, total, conv[above] if known else None
            n_children = 1
        if up >= 0:
            children[up] += 1
            leaves[up] += n_leaves
            saved[up] += total


def _forests(sequences: DataFrame, block_size: int) -> DataFrame:
    """The nodes of all blocks, parts to add, and each task's first and last sequence."""

    def batch(rows: list[tuple], task: int) -> pa.RecordBatch:
        schema = pa.schema(
            [("kind", pa.string()), ("task", pa.int32()), ("node", pa.binary()), ("parent", pa.binary())]
            + [(c, pa.int64()) for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "parent_conv_id")]
            + [("sizes", pa.list_(pa.int64()))]
        )
        columns = list(zip(*((r[0], task, *r[1:]) for r in rows))) or [()] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def border(kind: str, row: tuple) -> tuple:
        return kind, row[0], *[None] * 8, row[1]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), None
        for rows in batches:
            for at in range(0, rows.num_rows, block_size):
                block = list(zip(*(c.to_pylist() for c in rows.slice(at, block_size).columns)))
                out = [(*r, None) for r in _forest(block)]
                if before:
                    out += [("part", *r, None, None) for r in _seam(before[:2], block[0][:2])]
                else:
                    out.append(border("1 first", block[0]))
                before = block[-1]
                yield batch(out, task)
        if before:
            yield batch([border("2 last", before)], task)

    distinct = sequences.groupBy("keys", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    parts = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = distinct.repartitionByRange(parts, "keys").sortWithinPartitions("keys")
    return laid_out.mapInArrow(grow, _FOREST)


def prefix_trie(sequences: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """One row for each node of the trie of `turn_sequences`.

    - node, parent: digests of the node's and its parent's turns; depth: how many turns.
    - conv_id, parent_conv_id: the smallest conversation of the node and of its parent.
    - n_convs: conversations that begin with these turns; n_children: different next turns.
    - n_leaves: nodes without children in the subtree, itself included.
    - saved_bytes: bytes of text in the subtree that repeat, summed over its nodes: each node's
      last text for every conversation but one.

    The root has depth 0 and no parent. Without conversations there is no node.
    """
    forests = written(_forests(sequences, block_size), "conversation-forests")

    def seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
        types = [pa.binary(), pa.binary(), *[pa.int64()] * 6]
        for batch in batches:
            for a, sizes, b in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*_seam((a, sizes), (b, None))), types)], names)

    # One row for each task's first and last sequence: few, however large the input.
    border = Window.orderBy("task", "kind")
    before = forests.where("kind in ('1 first', '2 last')").select(
        "kind", F.lag("node").over(border).alias("before"), F.lag("sizes").over(border).alias("sizes"), "node"
    )
    between = before.where("kind = '1 first' AND before IS NOT NULL").select("before", "sizes", "node").mapInArrow(seams, _PARTS)
    parts = forests.where("kind = 'part'").select(*between.columns).unionByName(between)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    merged = written(parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), "merged-nodes")

    orphans = forests.where("kind = 'orphan'").select(*merged.columns).unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    adopted = orphans.join(parents, "parent", "left")
    return forests.where("kind = 'node'").select(*adopted.columns).unionByName(adopted)


def sequence_ends(sequences: DataFrame) -> DataFrame:
    """(conv_id, node): the node at which each conversation ends."""
    return sequences.select("conv_id", F.unhex(F.md5("keys")).alias("node"))


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, sha256): the SHA-256 of each node's ascending conv_ids, joined by commas.

    The ids of a node may be very many: sorted runs are joined first, and their texts are then
    hashed one after another.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[tuple[bytes, int, list[str]]] = []
            for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not runs or runs[-1][0] != node or len(runs[-1][2]) == _IDS:
                    runs.append((node, conv_id, []))
                runs[-1][2].append(str(conv_id))
            yield pa.record_batch(
                [pa.array([r[0] for r in runs], pa.binary()), pa.array([r[1] for r in runs], pa.int64()), pa.array([",".join(r[2]) for r in runs], pa.string())],
                ["node", "first_id", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, h = None, None

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([last], pa.binary()), pa.array([h.hexdigest()], pa.string())], ["node", "sha256"])

        for batch in batches:
            for node, ids in zip(batch.column(0), batch.column(2)):
                node, ids = node.as_py(), ids.as_py().encode()
                if node != last:
                    if h:
                        yield row()
                    last, h = node, hashlib.sha256(ids)
                else:
                    h.update(b"," + ids)
        if h:
            yield row()

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = ends.select("node", "conv_id").repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id")
    runs = laid_out.mapInArrow(join, "node binary, first_id long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first_id").mapInArrow(digest, "node binary, sha256 string")
