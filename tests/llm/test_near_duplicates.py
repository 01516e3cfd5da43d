import random

import pytest

from reelake.llm import near_duplicates as N
from reelake.llm.common import read_table
from reelake.llm.components import connected_components
from tests.llm.builders import documents, no_documents, odd_documents


def shingles(text, k):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def by_brute_force(rows, k):
    """doc_id -> smallest doc_id reachable over links, comparing all pairs that share a shingle."""
    sets = {i: shingles(t, k) for i, t in rows}
    having: dict = {}
    for i, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(i)
    common: dict = {}
    for ids in having.values():
        for a in ids:
            for b in ids:
                if a < b:
                    common[a, b] = common.get((a, b), 0) + 1
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, b), n in common.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in sets}, {i: len(s) for i, s in sets.items()}


def by_links_to(center, texts, k):
    """As `by_brute_force`, where texts can only be similar to the one at `center`."""
    sets = [shingles(t, k) for t in texts]
    linked = [i for i, s in enumerate(sets) if 100 * len(s & sets[center]) >= 80 * len(s | sets[center])]
    return {i: min(linked) if i in linked else i for i in range(len(texts))}, linked


@pytest.mark.parametrize("k", [2, 5])
def test_groups_equal_brute_force(spark, k):
    rng = random.Random(k)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 150]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    groups, sizes = by_brute_force(enumerate(texts), k)
    found = N.near_duplicate_groups(documents(spark, texts), words_each=k).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {
        i: (g, sizes[i], g == i) for i, g in groups.items()
    }


def test_corpus_equals_brute_force(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").select("doc_id", "text").collect()
    groups, _ = by_brute_force([(r.doc_id, r.text) for r in docs], 2)
    assert {r.doc_id: r.component_id for r in N.document_near_duplicates(spark, sf_small).collect()} == groups


def test_original_with_thousands_of_copies_that_resemble_only_it(spark):
    rng = random.Random(3)
    original = [f"w{i}" for i in range(200)]
    copies = []
    for n in range(3000):
        copy = list(original)
        for at in rng.sample(range(200), 10):
            copy[at] = f"x{n}_{at}"
        copies.append(" ".join(copy))
    copies.insert(1234, " ".join(original))
    found = N.near_duplicate_groups(documents(spark, copies), words_each=2).collect()
    expected, _ = by_links_to(1234, copies, 2)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < 50


def test_links_across_blocks_of_a_node(spark):
    rng = random.Random(5)
    texts = [" ".join(f"b{i // 40}w{j}" if rng.random() > 0.03 else f"x{i}_{j}" for j in range(60)) for i in range(200)]
    docs = documents(spark, texts)
    rows = [(7, i, i, 200, 12_000) for i in range(200)]
    node = spark.createDataFrame(rows, "node long, id long, component long, n long, shingles long")
    expected, _ = by_brute_force(enumerate(texts), 5)
    for block in (1_000, 2_000_000):
        links = N.large_node_links(node, docs, 5, 0.8, block).collect()
        joined = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
        assert {i: joined.get(i, i) for i in range(200)} == expected


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = N.near_duplicate_groups(docs).collect()
    assert len(rows) == 15
    assert all(r.component_id == r.doc_id for r in rows if r.doc_id is not None)
    kept = N.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id is not None) == [(False, i) for i in range(12)]
    assert kept.where("doc_id IS NULL").count() == 1
    assert N.near_duplicate_groups(no_documents(spark)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}
