import os

import pytest
from tokenizers import Tokenizer

from reelake.llm import token_counts as T
from reelake.llm.common import read_table
from tests.llm.builders import no_documents, odd_documents


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("frequent_words", [0, 5, 10_000])
def test_counts_equal_whole_texts(spark, definition, frequent_words):
    whole = Tokenizer.from_str(definition)
    docs = odd_documents(spark)
    expected: dict = {}
    for r in docs.collect():
        text = r.text or ""
        size, n = expected.get(r.doc_id, (0, 0))
        expected[r.doc_id] = (size + len(text.encode()), n + len(whole.encode(text, add_special_tokens=False).ids))
    found = T.count_tokens(docs, definition, frequent_words).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == expected
    assert len(found) == len(expected)


def test_corpus_equals_whole_texts(spark, definition, sf_small):
    whole = Tokenizer.from_str(definition)
    docs = read_table(spark, sf_small, "documents").select("doc_id", "text").collect()
    found = {r.doc_id: r.n_tokens for r in T.document_tokens(spark, sf_small).collect()}
    assert found == {r.doc_id: len(whole.encode(r.text or "", add_special_tokens=False).ids) for r in docs}


def test_empty_table(spark, definition):
    assert T.count_tokens(no_documents(spark), definition).count() == 0
