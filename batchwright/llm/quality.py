"""Text quality by supervised subword embeddings.

Every hashed word and character n-gram has a learned vector. A document is the mean
of the vectors in its whole text, and a softmax layer turns that mean into class
probabilities. Both are trained together by stochastic gradient descent in numpy on
a bounded sample of labelled documents. Because mean and layer are linear, scoring
needs one learned number per class and bucket: tasks look those up and average
them, so the cost is one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.linear_text import features, text_sample

SIZES = (3, 4)
BITS = 17


class SubwordClassifier:
    """Averaged subword vectors and a softmax layer for classes 0 to ``classes`` - 1."""

    def __init__(self, classes: int = 2, dimensions: int = 12, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.1, (1 << BITS, dimensions)).astype(np.float32)
        self.layer = draw.normal(0, 0.5, (dimensions, classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)

    def fit(self, texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.3) -> SubwordClassifier:
        """One pass per epoch in random order; a step is scaled by the document's length, so short and long ones weigh alike."""
        docs = [np.unique(features(t, SIZES, BITS, words=True), return_counts=True) for t in texts]
        docs = [(b.astype(np.int32), (c / max(1, c.sum())).astype(np.float32)) for b, c in docs]
        known = np.bincount(labels, minlength=len(self.bias)) + 1.0
        self.bias = np.log(known / known.sum()).astype(np.float32)
        order = np.random.default_rng(1)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in order.permutation(len(docs)):
                buckets, share = docs[i]
                mean = share @ self.vectors[buckets]
                error = _softmax(mean @ self.layer + self.bias)
                error[labels[i]] -= 1
                back = self.layer @ error
                self.layer -= step * 0.1 * np.outer(mean, error)
                self.bias -= step * 0.1 * error
                if len(buckets):
                    self.vectors[buckets] -= step * np.outer(share / (share @ share), back)
        return self

    def bucket_scores(self) -> np.ndarray:
        """What each bucket adds to the classes' logits when it is the whole text."""
        return self.vectors @ self.layer


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> SubwordClassifier | None:
    """Learn from the texts of at most ``most`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1), chosen by hash.

    Null labels and ids are left out. None if no labelled document is left.
    """
    chosen = labels.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = text_sample(docs, chosen)
    return SubwordClassifier().fit(sample["text"].tolist(), sample["label"].astype(int).tolist()) if len(sample) else None


def score_quality(docs: DataFrame, model: SubwordClassifier | None) -> DataFrame:
    """(doc_id, score): the probability of class 1 for the whole text of every row of ``docs``.

    Null, empty and featureless texts score by the learned share of class 1. Repeated rows
    are scored each; other columns are ignored; without a model every score is 0.5.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    gain = model.bucket_scores()
    gain, bias = (gain[:, 1] - gain[:, 0]).astype(np.float32), float(model.bias[1] - model.bias[0])

    def logit(text: str | None) -> float:
        found = features(text, SIZES, BITS, words=True)
        return bias + (float(gain[found].mean(dtype=np.float64)) if len(found) else 0.0)

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            logits = np.array([logit(t) for t in part["text"]], float)
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": 1 / (1 + np.exp(-np.clip(logits, -500, 500)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double")
