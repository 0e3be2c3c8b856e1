"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit one linear classifier over
hashed character n-grams learns whether a text's language has it. A text goes to
the language whose codeword costs least, where a wrong bit costs more the surer its
classifier is. Errors of a few classifiers are thus outvoted, and texts whose two
best codewords cost nearly the same are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.linear_text import features, text_sample
from batchwright.llm.storage import stored

SIZES = (1, 2, 3)
BITS = 15
UNKNOWN = "und"


def codewords(count: int, seed: int = 3) -> np.ndarray:
    """A row of -1 and 1 for each of ``count`` classes, with rows far apart and no useless or repeated column.

    Up to six classes get every possible split into two groups; more get 15 random even
    splits for each doubling of the classes.
    """
    if count <= 6:
        splits = np.arange(1, max(1, 1 << max(0, count - 1)))
        return 2 * (splits[None, :] >> np.arange(count)[:, None] & 1) - 1
    draw = np.random.default_rng(seed)
    even = np.where(np.arange(count) % 2, 1, -1)
    return np.stack([draw.permutation(even) for _ in range(15 * int(np.ceil(np.log2(count))))], axis=1)


@dataclass
class CodeClassifier:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, text: str) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, ambiguous)"""
        found = features(text.lower(), SIZES, BITS, words=False)
        counts = np.bincount(found)
        buckets = np.flatnonzero(counts)
        share = (counts[buckets] / max(1, len(found))).astype(np.float32)
        margins = share @ self.weights[buckets] + self.bias
        costs = np.logaddexp(0, -self.code * margins).sum(axis=1)
        order = np.argsort(costs, kind="stable")
        score = 1 / np.exp(costs[order[0]] - costs).sum()
        return self.languages[order[0]], float(score), bool(len(order) > 1 and score < 0.8)


def fit_languages(docs: DataFrame, most: int = 600, epochs: int = 4, rate: float = 0.5) -> CodeClassifier | None:
    """Learn from at most ``most`` documents per value of ``lang``, chosen by hash; rows without text or ``lang`` have no part."""
    by = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
              .select("doc_id", F.col("lang").alias("label")).withColumn("place", F.row_number().over(by))
              .where(F.col("place") <= most).drop("place"))
    sample = text_sample(docs, stored(chosen, "language-sample"))  # small files, so the texts need not be shuffled
    if not len(sample):
        return None
    languages = sorted(sample["label"].unique())
    code = codewords(len(languages))
    goals = code[sample["label"].map({x: i for i, x in enumerate(languages)}).to_numpy()]
    texts = [np.unique(features(t.lower(), SIZES, BITS, words=False), return_counts=True) for t in sample["text"]]
    weights, bias = np.zeros((1 << BITS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    order = np.random.default_rng(1)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in order.permutation(len(texts)):
            buckets, counts = texts[i]
            share = (counts / counts.sum()).astype(np.float32)
            margins = share @ weights[buckets] + bias
            pull = goals[i] / (1 + np.exp(np.clip(goals[i] * margins, -50, 50)))
            weights[buckets] += 4 * step * np.outer(share / (share @ share), pull)
            bias += 0.1 * step * pull
    return CodeClassifier(languages, code, weights, bias)


def identify_languages(docs: DataFrame, model: CodeClassifier | None) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for the whole text of every row of ``docs``.

    Null texts, texts without a letter, and all texts without a model are ``und`` with score
    0. Repeated rows are judged each; other columns are ignored.
    """

    def judge(text: str | None) -> tuple[str, float, bool]:
        return model.decode(text) if model and text and any(map(str.isalpha, text)) else (UNKNOWN, 0.0, False)

    def identify(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = pd.DataFrame([judge(t) for t in part["text"]], columns=["lang_pred", "score", "ambiguous"])
            found.insert(0, "doc_id", part["doc_id"].to_numpy())
            yield found

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        identify, "doc_id long, lang_pred string, score double, ambiguous boolean")
