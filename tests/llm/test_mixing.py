import pytest

from reelake.llm import mixing as M
from tests.llm.builders import documents, no_documents, odd_documents


def fill_by_rounds(sizes, weights, share, limit):
    """Targets by resharing the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total, spent = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            add = min(left * weight[s] / total, limit * sizes[s] - target[s])
            target[s] += add
            spent += add
        open_ = {s for s in open_ if target[s] < limit * sizes[s] - 1e-9}
        left -= spent
    return target


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 1000, "c": 30, "d": 400, None: 7}, {"x": 3}, {"a": 0, "b": 10}]
)
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = [(s, n) for s, n in sizes.items()]
    found = {r.source: r.target for r in M.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert found == pytest.approx(fill_by_rounds(sizes, M.WEIGHTS, M.SHARE, M.MAX_REPEATS))


def test_each_source_comes_within_one_document_of_its_target(spark):
    texts = ["w " * (1 + (i * 37) % 90) for i in range(600)] + ["w " * 1000]
    docs = documents(spark, texts, sources=["hot", "hot", "hot", "rare", None])
    rows = M.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts)
    for source in ("hot", "rare", None):
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert max(r.copies for r in own) <= 2
    again = M.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, M.mix_sources(docs).collect()))


def test_repeated_documents_follow_the_mix(spark):
    docs = odd_documents(spark)
    taken = {r.doc_id: r.copies for r in M.mix_sources(docs).collect()}
    out = M.repeat_documents(docs)
    assert out.columns == [*docs.columns, "copy"]
    counted = {r.doc_id: r["count"] for r in out.where("doc_id not in (4, 6)").groupBy("doc_id").count().collect()}
    assert counted == {k: v for k, v in taken.items() if v and k not in (4, 6, None)}


def test_empty_table(spark):
    assert M.mix_sources(no_documents(spark)).count() == 0
    assert M.repeat_documents(no_documents(spark)).count() == 0
