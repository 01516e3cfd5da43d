import hashlib
import random

import pytest

from reelake.llm import conversation_trie as C

SCHEMA = "conv_id long, turn long, role string, text string, node string, n_convs int"


def by_brute_force(conversations):
    """(depth, smallest conversation) -> the node's numbers, from all beginnings of all sequences."""
    members: dict = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for prefix, found in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        out[len(prefix), min(found)] = (
            min(members[prefix[:-1]]) if prefix else None,
            len(found),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
        )
    return out


def found_nodes(turns, conversations=None, **settings):
    nodes = C.prefix_trie(C.turn_sequences(turns, conversations), **settings).collect()
    found = {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in nodes}
    assert len(found) == len(nodes)
    return found


# The turns below are made up for the tests.


@pytest.mark.parametrize("block_size", [1, 3, 10_000])
def test_nodes_equal_brute_force(spark, block_size):
    rng = random.Random(block_size)
    conversations = {c: [(rng.choice("ua"), rng.choice(["hi", "é", ""])) for _ in range(rng.randrange(6))] for c in range(150)}
    conversations |= {c: [("u", "hi")] * 40 for c in range(200, 230)}
    rows = [(c, i, role, text, "own", -1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found_nodes(spark.createDataFrame(rows, SCHEMA), everyone, block_size=block_size) == by_brute_force(conversations)


def test_odd_turns(spark):
    rows = [
        (1, 1, "u", None, None, None),
        (1, None, None, "first", None, None),
        (2, 0, "", "first", None, None),
        (2, 5, "u", "", None, None),
        (2, 5, "u", "", None, None),
        (None, 0, "u", "belongs to no conversation", None, None),
        (3, 0, "u", "long " * 50_000, None, None),
    ]
    same = [("", "first"), ("u", "")]
    expected = by_brute_force({1: same, 2: [*same, ("u", "")], 3: [("u", "long " * 50_000)]})
    assert found_nodes(spark.createDataFrame(rows, SCHEMA)) == expected


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert found_nodes(turns) == {}
    assert C.id_digests(C.sequence_ends(C.turn_sequences(turns))).count() == 0
    only = spark.createDataFrame([(4,), (9,)], "conv_id long")
    assert found_nodes(turns, only) == {(0, 4): (None, 2, 0, 1, 0)}


def test_digests_of_many_equal_conversations(spark):
    ids = [*range(5, 4000), 2**40]
    turns = spark.createDataFrame([(c, 0, "u", "same", None, None) for c in ids], SCHEMA)
    (row,) = C.id_digests(C.sequence_ends(C.turn_sequences(turns))).collect()
    assert row.sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
