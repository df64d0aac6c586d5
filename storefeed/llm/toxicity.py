"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the machine learns a short vector per term; the dot
product of two vectors adds to the score when both terms occur. So an insult
can count for more beside a mention of a group than on its own, which a sum of
weights can't express.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.samples import labelled_ids

BUCKETS = 1 << 20
STEM = 6  # letters of a word that stand for its inflected forms
WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Distinct hashed terms of a whole text: its words, and the stems of longer ones."""
    words = set(WORD.findall(text.lower())) if text else set()
    words |= {w[:STEM] + "*" for w in words if len(w) > STEM}
    hashed = [zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words]
    return np.unique(np.array(hashed, np.int64) % BUCKETS)


@dataclass
class FactorizationMachine:
    column: dict[int, int] = field(default_factory=dict)  # of the terms that are kept
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    factors: np.ndarray = field(default_factory=lambda: np.zeros((0, 4)))
    bias: float = -4.0

    def logit(self, at: np.ndarray) -> float:
        v = self.factors[at]
        total = v.sum(axis=0)
        return float(self.bias + self.weights[at].sum() + 0.5 * (total @ total - (v * v).sum()))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty one scores as one without known terms."""
        at = [k for t in terms(text).tolist() if (k := self.column.get(t)) is not None]
        return float(1 / (1 + np.exp(-np.clip(self.logit(np.array(at, int)), -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, odds: float = 1.0, least: int = 3, factors: int = 4,
        alone: int = 10, together: int = 15, rate: float = 2.0, l1: float = 0.25, l2: float = 0.1,
        ridge: float = 0.15) -> FactorizationMachine:
    """Train on all terms that occur in at least ``least`` rows.

    The weights are learnt by follow-the-regularised-leader. Their L1 part is
    measured in standard deviations of what a term without meaning would
    gather, so it leaves rare and common terms alike at zero. After ``alone``
    epochs the factors join in and learn what the weights can't express; their
    ridge keeps down pairs that tell nothing. ``odds`` is how much likelier the
    label is among the rows than in the corpus; the bias makes up for it.
    """
    if not len(rows) or labels.min() == labels.max():
        return FactorizationMachine()
    seen = np.zeros(BUCKETS, np.int64)
    for r in rows:
        seen[r] += 1
    kept = np.flatnonzero(seen >= least)
    column = np.full(BUCKETS, -1)
    column[kept] = np.arange(len(kept))
    rows = [c[c >= 0] for c in (column[r] for r in rows)]
    share, order = labels.mean(), np.random.default_rng(0)
    threshold = l1 * np.sqrt(seen[kept] * share * (1 - share)) / len(rows)  # for each row that was learnt from
    z, n = np.zeros(len(kept)), np.zeros(len(kept))
    v, v2 = order.normal(0, 0.05, (len(kept), factors)), np.ones(len(kept))
    bias, bias2, steps = float(np.log(share / (1 - share))), 1.0, 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - threshold[at] * steps, 0) / ((1 + np.sqrt(n[at])) / rate + l2)

    for epoch in range(alone + together):
        for k in order.permutation(len(rows)):
            steps += 1
            at = rows[k]
            w = weights(at)
            logit = bias + w.sum()
            if epoch >= alone:
                own = v[at]
                total = own.sum(axis=0)
                logit += 0.5 * (total @ total - (own * own).sum())
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[k]
            bias2 += error * error
            bias -= 0.2 * error / np.sqrt(bias2)
            before = n[at]
            n[at] = before + error * error
            z[at] += error - (np.sqrt(n[at]) - np.sqrt(before)) / rate * w
            if epoch >= alone:
                g = error * (total - own) + ridge * own
                v2[at] += (g * g).sum(axis=1)
                v[at] = own - 0.1 * g / np.sqrt(v2[at])[:, None]
    return FactorizationMachine({int(t): k for k, t in enumerate(kept)}, weights(slice(None)), v, bias - float(np.log(odds)))


def train(labelled: DataFrame, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          per_label: int = 5000) -> FactorizationMachine:
    """Fit on the texts of at most ``per_label`` rows each of label 0 and 1.

    ``labelled`` has (id, label). Without rows of both labels nothing is learnt
    and every text scores low.
    """
    labelled = labelled.where("label in (0, 1)")
    counts = dict(labelled.groupBy("label").count().collect())
    ids = labelled_ids(labelled, per_label, "toxicity")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def featurise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"].astype(str), "label": frame["label"].astype(int),
                                "terms": [terms(t).astype(np.int32).tobytes() for t in frame["text"]]})

    sample = texts.join(F.broadcast(ids), "id").mapInPandas(featurise, "id string, label int, terms binary").collect()
    sample.sort()
    labels = np.array([r["label"] for r in sample], int)
    rows = [np.frombuffer(r["terms"], np.int32) for r in sample]
    present = [max(1, int((labels == k).sum())) for k in (0, 1)]
    odds = (present[1] / present[0]) / (max(1, counts.get(1, 0)) / max(1, counts.get(0, 0)))
    return fit(rows, labels, odds)


def toxicity(documents: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, the probability of the whole text being toxic."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return documents.withColumn("toxicity", score(F.col(text_col).cast("string")))
