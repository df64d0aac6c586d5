"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF weighted counts of hashed character n-grams. A multinomial
logistic regression is trained with follow-the-regularised-leader, whose L1 part
leaves most weights at zero and whose L2 part keeps the rest small. On documents
held back from training, a temperature is fitted that makes the probabilities
honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.samples import labelled_ids

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
CHARACTERS_AT_ONCE = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed character n-grams of a whole text, in lower case."""
    counts = np.zeros(BUCKETS, np.int64)
    text = text.lower()
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        # Pieces overlap so that no n-gram is lost; only the orders that fit are counted twice-free.
        piece = text[max(0, start - ORDERS[-1] + 1):start + CHARACTERS_AT_ONCE]
        fresh = min(start, ORDERS[-1] - 1)
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        for n in ORDERS:
            if len(codes) < n:
                continue
            first = max(0, fresh - n + 1)
            gram = codes[first:len(codes) - n + 1].copy()
            for k in range(1, n):
                gram *= np.uint32(0x01000193)
                gram ^= codes[first + k:len(codes) - n + 1 + k]
            gram *= np.uint32(0x9E3779B1)
            gram += np.uint32(n)
            counts += np.bincount(gram >> np.uint32(17), minlength=BUCKETS)
    return counts


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray         # per bucket
    weights: np.ndarray     # bucket x language
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(buckets, values) of a text; the values have length 1."""
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        return at, values / max(np.sqrt(values @ values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); a text without letters is undetermined, with 0."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        at, values = self.features(text)
        p = softmax((values @ self.weights[at] + self.bias) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(min(p[best], 1.0))


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """(documents, documents per bucket) over all rows of ``text``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                seen += ngram_counts(text) > 0
            rows += len(frame)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": np.append(at, -1), "n": np.append(seen[at], rows)})

    found = np.zeros(BUCKETS + 1, np.int64)  # the last is the number of documents
    for bucket, n in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return int(found[-1]), found[:-1]


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, alpha: float = 2.0,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.05, epochs: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """(weights, bias) of a multinomial logistic regression with elastic-net penalties."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, x = np.append(rows[k][0], BUCKETS), np.append(rows[k][1], 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[labels[k]] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    def loss(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()

    return min(np.geomspace(0.05, 20, 200), key=loss) if len(labels) else 1.0


def train(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit on rows of (id, text, label).

    Document frequencies come from all of them; weights and temperature from at
    most ``per_language`` whole documents of each language. Rows without a
    label or letter don't count; without any rows every text is undetermined.
    """
    labelled = labelled.where("label is not null and text rlike '\\\\p{L}'")
    ids = labelled_ids(labelled, per_language, "language")
    total, seen = document_frequencies(labelled.select("text"))
    model = LanguageModel([], np.log((1 + total) / (1 + seen)) + 1, np.zeros((BUCKETS, 0)), np.zeros(0))

    def featurise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [model.features(t) for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"].astype(str), "label": frame["label"],
                                "at": [a.astype(np.int16).tobytes() for a, _ in made],
                                "x": [x.astype(np.float32).tobytes() for _, x in made]})

    chosen = labelled.select("id", "text", "label").join(F.broadcast(ids), ["id", "label"])
    sample = chosen.mapInPandas(featurise, "id string, label string, at binary, x binary").collect()
    sample.sort()
    model.languages = sorted({r["label"] for r in sample})
    rows = [(np.frombuffer(r["at"], np.int16).astype(np.int64), np.frombuffer(r["x"], np.float32).astype(float))
            for r in sample]
    labels = np.array([model.languages.index(r["label"]) for r in sample], int)
    if not rows:
        return model
    held = np.arange(len(rows)) % 5 == 4
    fitted = [r for r, h in zip(rows, held) if not h]
    model.weights, model.bias = fit_ftrl(fitted, labels[~held], len(model.languages))
    logits = np.array([x @ model.weights[at] + model.bias for (at, x), h in zip(rows, held) if h])
    model.temperature = float(fit_temperature(logits.reshape(-1, len(model.languages)), labels[held]))
    return model


def identify(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (0 to 1), from the whole text alone."""
    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "lang_score"])

    found = documents.withColumn("_language", predict(F.col(text_col).cast("string")))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"),
                              "lang_score": F.col("_language.lang_score")}).drop("_language")
