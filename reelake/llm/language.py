"""Language identification from averaged hashed subword embeddings.

A text is the mean of the embeddings of its byte n-grams, looked up by hash, and a linear
softmax over that mean gives the languages. Embeddings and softmax are trained together by
stochastic gradient descent in numpy. Part of the sample is held back to scale the scores into
probabilities and to find the score below which an answer is better rejected.

Since the softmax is linear in the mean, both collapse into one table (n-gram hash, language),
so scoring a text is one table lookup for each of its n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.common import in_test_fold, labelled_sample, read_table

DOCS_PER_LANGUAGE = 600
BUCKETS = 1 << 15
DIMENSIONS = 16
NGRAMS = (2, 3, 4)
UNKNOWN = "und"
_BLOCK = 1 << 19
# Everything but letters separates words; letters outside ASCII count as they are.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def ngram_hashes(text: bytes) -> np.ndarray:
    """Bucket of every n-gram of a text: lower-case letters, words parted by one blank."""
    letters = b" ".join([b"", *text.translate(_FOLD).split(), b""])
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    hashes, h = [], b
    for n in range(2, max(NGRAMS) + 1):
        h = h[: len(b) - n + 1] * np.uint32(0x01000193) + b[n - 1 :]
        if n in NGRAMS:
            hashes.append((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return np.concatenate(hashes)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # (bucket, language), temperature included
    bias: np.ndarray
    reject_below: float

    def probabilities(self, text: bytes) -> np.ndarray:
        """Probability of each language; whole texts are read, in blocks."""
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, max(1, len(text)), _BLOCK):
            h = ngram_hashes(text[at : at + _BLOCK])
            counts = np.bincount(h, minlength=BUCKETS) if len(h) > BUCKETS else None
            total += counts @ self.table if counts is not None else self.table[h].sum(axis=0, dtype=np.float64)
            n += len(h)
        return _softmax(total / max(1, n) + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _excerpts(text: str, rng: np.random.Generator) -> list[bytes]:
    """The whole text and a random short run of its words, so that short texts are learned too."""
    words = text.split()
    size = int(rng.integers(3, 40))
    at = int(rng.integers(0, max(1, len(words) - size)))
    return [text.encode("utf-8", "replace"), " ".join(words[at : at + size]).encode("utf-8", "replace")]


def train_language_model(
    sample: list[tuple[str, str]], epochs: int = 6, rate: float = 0.5, tolerated_errors: float = 0.01, seed: int = 0
) -> LanguageModel:
    """Fit on (text, language). An empty sample gives a model that knows only `und`."""
    languages = sorted({lang for _, lang in sample})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 0.0)
    rng = np.random.default_rng(seed)
    examples = []
    for i, (text, lang) in enumerate(sample):
        for part in _excerpts(text, rng):
            buckets, counts = np.unique(ngram_hashes(part), return_counts=True)
            if len(buckets):
                examples.append((buckets, (counts / counts.sum()).astype(np.float32), languages.index(lang), i % 5 == 0))
    fit, calibrate = [e for e in examples if not e[3]], [e for e in examples if e[3]]
    fit = fit or examples
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = epochs * len(fit), 0
    for _ in range(epochs):
        for k in rng.permutation(len(fit)):
            buckets, share, answer, _held = fit[k]
            now = rate * (1 - step / steps)
            mean = share @ embed[buckets]
            error = _softmax(mean @ out + bias)
            error[answer] -= 1
            pull = out @ error
            out -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
            # A row's gradient is scaled by how many n-grams share the mean, so that all rows move.
            embed[buckets] -= now * 50 * share[:, None] * pull
            step += 1
    table = embed @ out
    logits = np.array([share @ table[buckets] + bias for buckets, share, _, _ in calibrate or fit])
    answers = np.array([e[2] for e in calibrate or fit])
    loss = lambda t: -np.log(_softmax(logits * t)[np.arange(len(answers)), answers] + 1e-12).mean()
    scale = min(np.geomspace(0.1, 10, 41), key=loss)
    p = _softmax(logits * scale)
    return LanguageModel(languages, (table * scale).astype(np.float32), bias * scale, _threshold(p, answers, tolerated_errors))


def _threshold(p: np.ndarray, answers: np.ndarray, tolerated: float) -> float:
    """The lowest score from which upwards at most a share `tolerated` of answers is wrong."""
    order = np.argsort(-p.max(axis=1))
    wrong = np.cumsum(p.argmax(axis=1)[order] != answers[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(wrong <= tolerated)
    return float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """`docs` with a struct column `name`: lang_pred, score and rejected.

    Every row stays. A text that is NULL or has no letter is `und` with score 0 and rejected.
    Other texts get the likeliest language; `rejected` marks answers below the model's limit.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            if t is None:
                rows.append((UNKNOWN, 0.0, True))
                continue
            p = model.probabilities(t)
            best = int(p.argmax())
            rows.append((model.languages[best], float(p[best]), bool(p[best] < model.reject_below)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    with_letters = F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary"))
    return docs.withColumn(name, predict(with_letters))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the test fold."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(labelled_sample(docs.where(~in_test_fold(F.col("doc_id"))), "lang", DOCS_PER_LANGUAGE))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "language.*")
