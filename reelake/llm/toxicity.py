"""Toxicity scores from a weighted finite-state grammar of clauses.

A lexicon of insults is learned from labelled documents: words and word beginnings that occur
far more often in toxic ones. Small weighted transducers read the classes of the words of a
clause: one each for insults, threats, their target, negation and reported speech. Composed,
they form one machine that weighs an insult by what stands around it: more when aimed at
someone, less when negated or when somebody's words are reported. A threat aimed at someone has
a weight of its own, with or without an insult. A logistic curve fitted to the labels turns the
weight of all matched clauses into a score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.common import in_test_fold, labelled_sample, read_table

DOCS_PER_LABEL = 2500
PREFIXES = (4, 5, 6, 7)
# Least likelihood ratio statistic and log odds of a lexicon entry. With a hundred thousand
# candidate words, chance alone passes the first about once in a hundred samples.
LEAST_EVIDENCE, LEAST_ODDS = 28.0, 2.0
# Before any label speaks, a threat weighs like a usual insult; that counts as so many documents.
THREAT_PRIOR_DOCS = 5

# Classes that a word can have besides "insult", which is learned. Short everyday lists in
# English, German, French and Spanish.
CLASSES: dict[str, str] = {
    "threat": "kill hurt destroy beat burn attack umbringen töten schlagen tuer frapper matar golpear",
    "target": "you your you're they them he she du dein ihr tu toi vos tú usted ustedes",
    "object": "dich euch vous te",  # targets that stand before the verb
    "negation": "not never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca jamás",
    "report": "said says wrote claimed called quoted reported sagte schrieb disait écrit dijo escribió",
}
SYMBOLS = ("other", "insult", "threat", "target", "object", "negation", "report")

# A transducer: state -> symbol -> (next state, factor). Symbols left out keep the state and
# weigh 1. The factor applies to the weight of the word just read.
Transducer = dict[int, dict[str, tuple[int, float]]]
INSULT: Transducer = {0: {"insult": (1, 1.0)}, 1: {"insult": (1, 1.25)}}
THREAT: Transducer = {0: {"threat": (1, 1.0)}, 1: {"insult": (0, 1.5)}}
TARGET: Transducer = {
    0: {"target": (1, 1.0), "object": (1, 1.0)},
    1: {"insult": (1, 1.5)},
}
NEGATION: Transducer = {
    0: {"negation": (2, 1.0)},
    2: {"insult": (0, 0.5), "other": (1, 1.0), "threat": (2, 0.5), "target": (2, 0.5), "object": (2, 0.5)},
    1: {"insult": (0, 0.5), "other": (0, 1.0), "threat": (1, 0.5), "target": (1, 0.5), "object": (1, 0.5)},
}
REPORT: Transducer = {
    0: {"report": (1, 1.0)},
    1: {"insult": (1, 0.6), "threat": (1, 0.6), "target": (1, 0.6), "object": (1, 0.6)},
}
# Only the word that completes an aimed threat keeps its weight: a target after the threat with
# at most one word between, or a threat after an object with at most two.
AIMED: Transducer = {
    0: {"threat": (1, 0.0), "target": (0, 0.0), "object": (3, 0.0)},
    1: {"threat": (1, 0.0), "target": (0, 1.0), "object": (0, 1.0), "other": (2, 1.0)},
    2: {"threat": (1, 0.0), "target": (0, 1.0), "object": (0, 1.0), "other": (0, 1.0)},
    3: {"threat": (0, 1.0), "target": (3, 0.0), "object": (3, 0.0), "other": (4, 1.0)},
    4: {"threat": (0, 1.0), "target": (4, 0.0), "object": (3, 0.0), "other": (5, 1.0)},
    5: {"threat": (0, 1.0), "target": (5, 0.0), "object": (3, 0.0), "other": (0, 1.0)},
}

_WORD = re.compile(rb"[^\x00-\x26\x28-\x40\x5B-\x60\x7B-\x7F]+|[.!?;:\n]")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPLIT = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 or c == 39 else 32 for c in range(256))


def compose(*machines: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """The product of transducers that read the same symbols: factors multiply."""
    table = {}
    for state in product(*machines):
        for symbol in SYMBOLS:
            steps = [m[s].get(symbol, (s, 1.0)) for m, s in zip(machines, state)]
            table[state, symbol] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
    return table


GRAMMAR = compose(INSULT, THREAT, TARGET, NEGATION, REPORT, AIMED)
START = (0,) * 6
KNOWN_WORDS = {w.encode(): c for c, words in CLASSES.items() for w in words.split()}
THREAT_HEADS = frozenset(w.encode()[:4] for w in CLASSES["threat"].split())


@dataclass
class ToxicityModel:
    lexicon: dict[bytes, float]  # whole words, and beginnings marked by a final *
    slope: float = 1.0
    intercept: float = -4.0
    threat: float = 4.0  # weight of an aimed threat
    heads: frozenset[bytes] = field(default_factory=frozenset)

    def __post_init__(self) -> None:
        self.heads = frozenset(w.rstrip(b"*")[:4] for w in self.lexicon) | (THREAT_HEADS if self.threat else frozenset())

    def insult_weight(self, word: bytes) -> float:
        """Weight of the longest lexicon entry that fits a word; 0 without one."""
        if word in self.lexicon:
            return self.lexicon[word]
        return next((w for n in reversed(PREFIXES) if (w := self.lexicon.get(word[:n] + b"*"))), 0.0)

    def clauses(self, text: bytes) -> list[tuple[bytes, float]]:
        """The clauses that match the grammar, lower-cased, with their weights."""
        if self.heads.isdisjoint({w[:4] for w in text.translate(_SPLIT).split()}):
            return []
        found, state, weight, words = [], START, 0.0, []
        for word in [*_WORD.findall(text.translate(_LOWER)), b"."]:
            if word in b".!?;:\n":
                if weight > 0:
                    found.append((b" ".join(words), weight))
                state, weight, words = START, 0.0, []
                continue
            insult = self.insult_weight(word)
            symbol = "insult" if insult else KNOWN_WORDS.get(word, "other")
            state, factor = GRAMMAR[state, symbol]
            weight += (insult or (self.threat if symbol in ("threat", "target", "object") else 0.0)) * factor
            words.append(word)
        return found

    def score(self, clauses: list[tuple[bytes, float]]) -> float:
        """Probability that a text with these matched clauses is toxic."""
        x = self.slope * math.log1p(sum(w for _, w in clauses)) + self.intercept
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _terms(text: str) -> set[bytes]:
    words = set(text.encode("utf-8", "replace").translate(_SPLIT).split())
    return words | {w[:n] + b"*" for w in words for n in PREFIXES if len(w) >= n}


def _one_of_each(texts: Iterable[str]) -> list[str]:
    """One text of each group of copies: texts with the same least word pair by hash."""
    groups = {}
    for text in sorted(set(texts)):
        words = text.encode("utf-8", "replace").split()
        groups.setdefault(min((zlib.crc32(b" ".join(p)) for p in zip(words, words[1:])), default=text), text)
    return list(groups.values())


def learn_lexicon(toxic: Iterable[str], clean: Iterable[str]) -> dict[bytes, float]:
    """Words and word beginnings that speak for a toxic document, with their log odds.

    Copies of a text count once. An entry that a shorter one already covers as surely is left
    out.
    """
    toxic, clean = _one_of_each(toxic), _one_of_each(clean)
    t = Counter(term for text in toxic for term in _terms(text))
    t = {term: n for term, n in t.items() if n >= 3}
    c = Counter(term for text in clean for term in _terms(text) if term in t)
    share = len(toxic) / max(1, len(toxic) + len(clean))
    lexicon: dict[bytes, float] = {}
    for term in sorted(t, key=lambda x: (len(x), x)):
        a, b = t[term], c[term]
        odds = math.log((a + 0.5) / (len(toxic) + 1)) - math.log((b + 0.5) / (len(clean) + 1))
        evidence = 2 * (a * math.log(a / ((a + b) * share)) + (b * math.log(b / ((a + b) * (1 - share))) if b else 0))
        if odds < LEAST_ODDS or evidence < LEAST_EVIDENCE:
            continue
        if any(lexicon.get(term[:n] + b"*", -1) > odds - 1 for n in PREFIXES):
            continue
        lexicon[term] = odds
    return lexicon


def threat_weight(lexicon: dict[bytes, float], toxic: Iterable[str], clean: Iterable[str]) -> float:
    """Log odds of a toxic document given an aimed threat; 0 where threats speak for clean ones.

    Copies of a text count once. Without threats in the texts it is a usual insult's weight.
    """
    usual = float(np.median([*lexicon.values()])) if lexicon else LEAST_ODDS
    prior = THREAT_PRIOR_DOCS / (1 + math.exp(-usual))
    threats = ToxicityModel({}, threat=1.0)
    toxic, clean = _one_of_each(toxic), _one_of_each(clean)
    a, b = (sum(bool(threats.clauses(t.encode("utf-8", "replace"))) for t in texts) for texts in (toxic, clean))
    return max(0.0, math.log((a + prior) / (b * len(toxic) / max(1, len(clean)) + THREAT_PRIOR_DOCS - prior)))


def train_toxicity_model(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Fit lexicon and score curve on (text, 0 or 1). An empty sample gives low scores only."""
    toxic, clean = [x for x, y in sample if y == 1], [x for x, y in sample if y != 1]
    lexicon = learn_lexicon(toxic, clean)
    if not toxic or not clean:
        return ToxicityModel(lexicon, threat=0.0)
    model = ToxicityModel(lexicon, threat=threat_weight(lexicon, toxic, clean))
    x = np.array([math.log1p(sum(w for _, w in model.clauses(t.encode("utf-8", "replace")))) for t, _ in sample])
    y = np.array([float(label == 1) for _, label in sample])
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps with a little shrinkage, which keeps separable samples finite
        p = 1 / (1 + np.exp(-(a * x + b)))
        v = p * (1 - p)
        gradient = np.array([((p - y) * x).sum() + 0.5 * a, (p - y).sum() + 0.05 * b])
        hessian = np.array([[(v * x * x).sum() + 0.5, (v * x).sum()], [(v * x).sum(), v.sum() + 0.05]])
        step = np.linalg.solve(hessian, gradient)
        a, b = a - step[0], b - step[1]
    return ToxicityModel(lexicon, float(a), float(b), model.threat)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """`docs` with a struct column `name`: score and the number of matched clauses.

    Every row stays; a NULL text scores like an empty one.
    """

    @F.pandas_udf("score double, n_clauses long")
    def score(texts: pd.Series) -> pd.DataFrame:
        matched = [model.clauses(t or b"") for t in texts]
        return pd.DataFrame({"score": [model.score(m) for m in matched], "n_clauses": [len(m) for m in matched]})

    return docs.withColumn(name, score(F.col(text).cast("binary")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the test fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~in_test_fold(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    model = train_toxicity_model(labelled_sample(docs.join(labels, "doc_id"), "toxic", DOCS_PER_LABEL))
    found = score_toxicity(docs, model)
    return found.select(
        "doc_id",
        in_test_fold(F.col("doc_id")).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.n_clauses",
    )
