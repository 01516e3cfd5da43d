"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. In each of several independent trees a document
descends from the root by its own minwise tokens: the path so far selects which of its minwise
hashes decides the next branch. Similar documents share a branch as often as they are similar,
so they tend to stay together while others part.

Documents with equal sets are one node of the search. The first trees only look for links to
close neighbours: rows sorted by path lay each tree out flat, and each row is compared with the
next ones. That joins most groups of copies at little cost. The later trees look for every
remaining link between different groups. Their small nodes are compared by sketches, and what
looks similar is confirmed on the full sets. Large nodes are compared on the full sets at once,
in blocks of bounded size, and give only links that join groups. So a large group of copies
costs a few links for each member and never all pairs, and no link is lost to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelake.llm.bitmaps import rows_matching, split_by_keys
from reelake.llm.common import read_table, written
from reelake.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
HASHES = 96
SKETCH = HASHES
DEPTH = 8
# A pair of similarity 0.8 shares a path of three tokens in half of the trees, so that 16
# trees miss about one pair in 60,000, and those of greater similarity far less often.
FIRST_TREES, LATER_TREES = 4, 16
NODE_DEPTH = 3
NEIGHBOURS = 24
BLOCK_SHINGLES = 2_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, (2, HASHES), dtype=np.uint32) | np.uint32(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: bytes | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = (text or b"").translate(_LOWER).split()
    if len(words) < words_each:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(h) - words_each + 1
    out = h[:n]
    for i in range(1, words_each):
        out = _mix(out * _ODD + h[i : i + n])
    return np.unique(out)


def _minwise(shingles: np.ndarray) -> bytes:
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        low = np.minimum(low, (short[at : at + 4096, None] * _SEEDS[0] + _SEEDS[1]).min(axis=0))
    return low.tobytes()


def shingle_signatures(docs: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, n_shingles, digest, minwise): equal digests mean equal shingle sets.

    A document without words has a digest of its own.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            sizes, digests, signatures = [], [], []
            for doc_id, text in zip(ids, batch.column(1)):
                s = shingle_set(text.as_py(), words_each)
                sizes.append(len(s))
                digests.append(xxhash.xxh128_digest(s.tobytes()) if len(s) else b"%r" % doc_id)
                signatures.append(_minwise(s))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "minwise"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, minwise binary")


def _node(minwise: np.ndarray, tree: int, depth: int) -> np.ndarray:
    """The node of a tree that each row of minwise tokens reaches at a depth."""
    node = _mix(np.full(len(minwise), tree + 1, np.uint64) * _ODD)
    for _ in range(depth):
        node = _mix(node * _ODD + minwise[np.arange(len(minwise)), node % np.uint64(HASHES)].astype(np.uint64))
    return node.view(np.int64)


def _sketch(minwise: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in (minwise[:, :SKETCH] & 0xFF).astype(np.uint8)], pa.binary())


def _tree_rows(sets: DataFrame, trees: range) -> DataFrame:
    """One row for each set and tree: its node and path, and what comparing it needs."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            minwise = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint32).reshape(n, HASHES)
            sketch, rows = _sketch(minwise), np.arange(n)
            for tree in trees:
                node = _mix(np.full(n, tree + 1, np.uint64) * _ODD)
                path = np.empty((n, DEPTH), ">u4")
                for depth in range(DEPTH):
                    path[:, depth] = minwise[rows, node % np.uint64(HASHES)]
                    node = _mix(node * _ODD + path[:, depth].astype(np.uint64))
                # The first two branches in full, of the later ones half of each hash.
                later = (path[:, 2:] & 0xFFFF).astype(">u2")
                keys = [bytes([tree]) + a.tobytes() + b.tobytes() for a, b in zip(path[:, :2], later)]
                columns = [pa.array(_node(minwise, tree, 2)), pa.array(keys, pa.binary()), *batch.columns[:3], sketch]
                yield pa.record_batch(columns, ["node", "path", "id", "component", "size", "sketch"])

    rows = sets.select("id", "component", F.col("n_shingles").alias("size"), "minwise")
    return rows.mapInArrow(descend, "node long, path binary, id long, component long, size long, sketch binary")


def _compare_neighbours(laid_out: DataFrame, similarity: float, nearest_only: bool) -> DataFrame:
    """Pairs (a, b) of each row and the next ones of its node that look similar by their sketches.

    `laid_out` has node, id, component, size and sketch, with the rows of a node together. Pairs
    within a component are left out, and component_a and component_b name those of the others.
    With `nearest_only` each row gives at most the first pair that it finds.
    """
    # Four standard deviations below the wanted similarity.
    least = SKETCH * (similarity - 4 * (similarity * (1 - similarity) / SKETCH) ** 0.5)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None  # the last rows of the batch before
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            old = kept.num_rows if kept else 0
            rows = pa.concat_tables([kept, rows]) if kept else rows
            kept = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
            n = rows.num_rows
            node, ids, component, size = (rows[c].to_numpy() for c in ("node", "id", "component", "size"))
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(n, SKETCH)
            done = np.zeros(n, bool)
            for k in range(1, min(NEIGHBOURS, n - 1) + 1):
                i = np.arange(max(0, old - k), n - k)  # pairs within the kept rows were seen before
                j = i + k
                near = (node[i] == node[j]) & (component[i] != component[j])
                near &= np.minimum(size[i], size[j]) >= similarity * np.maximum(size[i], size[j]) - 1e-9
                if nearest_only:
                    near &= ~done[i]
                i, j = i[near], j[near]
                alike = (sketch[i] == sketch[j]).sum(axis=1) >= least
                i, j = i[alike], j[alike]
                done[i] = True
                if len(i):
                    i, j = np.where(ids[i] < ids[j], i, j), np.where(ids[i] < ids[j], j, i)
                    columns = [pa.array(x) for x in (ids[i], ids[j], component[i], component[j])]
                    yield pa.record_batch(columns, ["a", "b", "component_a", "component_b"])

    return laid_out.mapInArrow(compare, "a long, b long, component_a long, component_b long").distinct()


@F.pandas_udf(BinaryType())
def _sketches_of(minwise: pd.Series) -> pd.Series:
    """The low byte of each of a row's minwise tokens."""
    return minwise.map(lambda m: m[::4])


def neighbour_pairs(sets: DataFrame, trees: range, similarity: float) -> DataFrame:
    """For each row of `sets` and each tree, the nearest row by path that looks similar."""
    rows = written(_tree_rows(sets, trees), "tree-paths")
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = rows.repartitionByRange(parts, "path", "id").sortWithinPartitions("path", "id")
    return _compare_neighbours(laid_out, similarity, True)


def mixed_nodes(sets: DataFrame, trees: range) -> DataFrame:
    """(node, id, component, n, shingles) of all nodes that hold more than one component.

    `n` is the node's number of rows, and `shingles` the sum of their sizes.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minwise = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint32).reshape(-1, HASHES)
            for tree in trees:
                yield pa.record_batch([pa.array(_node(minwise, tree, NODE_DEPTH)), *batch.columns[:3]], ["node", "id", "component", "size"])

    rows = sets.select("id", "component", F.col("n_shingles").alias("size"), "minwise")
    rows = written(rows.mapInArrow(descend, "node long, id long, component long, size long"), "tree-nodes")
    nodes = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    mixed = nodes.where("low < high").select("node", "n", "shingles")
    mixed = written(mixed, "nodes-of-several")
    # Few rows lie in such nodes, and only those move to the join.
    rows = rows_matching(rows, F.col("node"), mixed.select("node"))
    return rows.join(mixed, "node").select("node", "id", "component", "n", "shingles")


def _links_between(sets: list[np.ndarray], component: np.ndarray, side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join components, among sets of which `side` tells the two to compare.

    All sets are compared, those of the largest component only with others. Postings of the
    shingles give the exact intersection of one set with all others at once. Sets that have most
    in common with all others come first, as they join the most.
    """
    root = {c: c for c in component.tolist()}

    def find(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings, starts = owner[np.argsort(shingle, kind="stable")], np.cumsum(df) - df
    begins = np.cumsum(sizes) - sizes
    common = np.bincount(owner, weights=df[shingle], minlength=len(sets)) / np.maximum(sizes, 1)
    largest = np.unique(component, return_counts=True)
    largest = largest[0][np.argmax(largest[1])]
    left = len(root)
    for i in np.argsort(-common, kind="stable"):
        if left == 1:
            return
        if component[i] == largest:
            continue
        own = shingle[begins[i] : begins[i] + sizes[i]]
        lengths = df[own]
        at = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(postings[at], minlength=len(sets))
        similar = (100 * both >= percent * (sizes + sizes[i] - both)) & (component != component[i])
        similar &= (side != side[i]) | (side[0] == side[-1])
        for other in np.unique(component[similar]).tolist():
            a, b = find(int(component[i])), find(other)
            if a != b:
                root[b] = a
                left -= 1
                yield int(component[i]), other


def large_node_links(large: DataFrame, docs: DataFrame, words_each: int, similarity: float, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(component_a, component_b): exact links between the components of each node of `large`.

    A node is cut into blocks of about `block_shingles` shingles, and every two of its blocks
    meet in one task. Of the links there only those that join components are given.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    texts = rows_matching(texts, F.col("id"), large.select("id"))
    blocks = F.ceil(F.col("shingles") / block_shingles).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rows = large.select("node", "id", "component", own.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    rows = rows.select("node", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "component", "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sets, component, side = None, [], [], []

        def links() -> Iterator[pa.RecordBatch]:
            found = list(_links_between(sets, np.array(component), np.array(side), percent))
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], ["component_a", "component_b"])

        for batch in batches:
            for node, i, j, s, c, text in zip(*(batch.column(n) for n in ("node", "i", "j", "side", "component", "text"))):
                if (node.as_py(), i.as_py(), j.as_py()) != key:
                    if sets:
                        yield from links()
                    key, sets, component, side = (node.as_py(), i.as_py(), j.as_py()), [], [], []
                sets.append(shingle_set(text.as_py(), words_each))
                component.append(c.as_py())
                side.append(s.as_py())
        if sets:
            yield from links()

    laid_out = rows.join(texts, "id").repartition("node", "i", "j").sortWithinPartitions("node", "i", "j", "side")
    return laid_out.mapInArrow(link, "component_a long, component_b long").distinct()


def confirmed_links(pairs: DataFrame, docs: DataFrame, words_each: int, similarity: float) -> DataFrame:
    """The rows of `pairs` whose doc_ids a and b have similar enough full shingle sets.

    A task gets the text of each `a` once, followed by those of its partners.
    """
    percent = round(100 * similarity)
    names = pairs.columns

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, own = None, []
        for batch in batches:
            keep = []
            for i, (a, b, text) in enumerate(zip(batch.column("a"), batch.column("b"), batch.column("text"))):
                s = shingle_set(text.as_py(), words_each)
                if not b.is_valid:  # the text of `a` itself; rows that share its doc_id have one each
                    owner, own = a.as_py(), [*own, s] if a.as_py() == owner else [s]
                    continue
                both = [len(np.intersect1d(s, t, assume_unique=True)) for t in own]
                if any(100 * n >= percent * (len(s) + len(t) - n) for n, t in zip(both, own)):
                    keep.append(i)
            yield batch.select(names).take(pa.array(keep, pa.int64()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    texts = rows_matching(texts, F.col("id"), needed)
    texts = written(texts.join(needed, "id", "left_semi"), "texts-to-confirm")
    own = pairs.select("a").distinct().join(texts.toDF("a", "text"), "a")
    rows = pairs.join(texts.toDF("b", "text"), "b").unionByName(own, allowMissingColumns=True)
    return rows.repartition("a").sortWithinPartitions("a", "b").mapInArrow(confirm, ", ".join(f"{n} long" for n in names))


def near_duplicate_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for documents (doc_id, text).

    Documents whose shingle sets have at least `similarity` in common are linked; a component
    is named by the smallest doc_id in it, which is the one kept. Texts without words are
    linked with nothing. Rows with a NULL doc_id join the group of equal texts but link no
    others, and are never kept. Rows that share a doc_id count as linked.
    """
    signed = written(shingle_signatures(docs, words_each), "signatures")
    equal = signed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.first("minwise").alias("minwise"))
    sets = written(equal, "distinct-sets")
    usable = sets.where("n_shingles > 0 AND id IS NOT NULL")

    first = neighbour_pairs(usable.withColumn("component", F.col("id")), range(FIRST_TREES), similarity)
    joined = connected_components(confirmed_links(written(first, "pairs"), docs, words_each, similarity))
    known = usable.join(joined, usable["id"] == joined["node"], "left").withColumn("component", F.coalesce("component", "id"))
    known = written(known.select("id", "component", "n_shingles", "minwise"), "sets-so-far")

    mixed = written(mixed_nodes(known, range(FIRST_TREES, FIRST_TREES + LATER_TREES)), "mixed-nodes")
    sketches = known.select("id", F.col("n_shingles").alias("size"), _sketches_of("minwise").alias("sketch"))
    small = mixed.where(f"n <= {NEIGHBOURS + 1}").select("node", "id", "component").join(sketches, "id")
    later = _compare_neighbours(small.repartition("node").sortWithinPartitions("node"), similarity, False)
    more = confirmed_links(written(later, "pairs"), docs, words_each, similarity).select("component_a", "component_b")
    more = more.unionByName(large_node_links(mixed.where(f"n > {NEIGHBOURS + 1}"), docs, words_each, similarity))
    merged = connected_components(more.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
    merged = merged.toDF("component", "merged")
    joined = known.select(F.col("id").alias("node"), "component").join(merged, "component", "left")
    joined = joined.select("node", F.coalesce("merged", "component").alias("component"))

    named = sets.select("digest", "id").join(joined, F.col("id") == F.col("node"), "left")
    named = named.select("digest", F.coalesce("component", "id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "digest").join(named, "digest")
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One row of `docs` for each group of near duplicates, columns unchanged.

    Texts without words are near duplicates of nothing and stay. Rows that share a doc_id are one
    document, of which one row stays. Rows without a doc_id are compared with each other by
    their exact texts only.
    """
    groups = near_duplicate_groups(docs, **settings).where("doc_id IS NOT NULL").groupBy("doc_id")
    groups = groups.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("NOT kept OR n > 1")
    special = written(groups.select(F.col("doc_id").alias("_id"), "kept"), "documents-to-drop")
    # Most documents stay; only texts that may go move to a join.
    named = docs.where(docs["doc_id"].isNotNull())
    perhaps, others = split_by_keys(named, named["doc_id"].cast("long"), special.select("_id"))
    is_special = lambda x: x["doc_id"].cast("long") == F.col("_id")
    once = perhaps.join(special.select("_id"), is_special(perhaps), "left_anti")
    repeated = perhaps.join(special.where("kept").select("_id"), is_special(perhaps), "left_semi").dropDuplicates(["doc_id"])
    nameless = docs.where(docs["doc_id"].isNull()).dropDuplicates(["text"])
    return others.unionByName(once).unionByName(repeated).unionByName(nameless)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over pairs of words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words_each=2, similarity=0.8)
