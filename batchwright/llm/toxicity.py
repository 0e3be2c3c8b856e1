"""Toxicity by gradient-boosted trees over a few dense features.

The features are densities of abusive words (a short list plus word beginnings that
labelled documents single out, which also covers languages without a list), how near
they stand to second-person words, and the shares of capitals, punctuation and
disguised spellings. Spark's gradient-boosted trees learn from a bounded sample, and
isotonic regression on documents that the trees did not see turns their output into
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.linear_text import text_sample
from batchwright.llm.text_arrays import Hashed, blocks, code_points, mix

# Common insults in English, German, French and Spanish, and words that address the reader.
INSULTS = ("asshole bastard bitch coward creep disgusting dumb fool idiot imbecile jerk loser moron pathetic scum "
           "stupid trash ugly vermin worthless "
           "abschaum arschloch blödmann dummkopf idiotisch mistkerl trottel versager widerlich "
           "abruti connard crétin débile dégoûtant imbécile minable ordure salaud "
           "asqueroso basura cretino estúpido imbécil inútil miserable payaso patético").split()
SECOND_PERSON = ("you your yours yourself yourselves youre du dich dir dein deine euch euer "
                 "tu toi vous votre ton tes tú ti usted ustedes vosotros").split()
# Signs and digits that stand in for letters in disguised words.
DISGUISES = str.maketrans("01345@$7", "oieasast")
SWAPPED = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])")
INSERTED = re.compile(r"(?<=[^\W\d_])[*._\-]+(?=[^\W\d_])")
NO_LETTER = re.compile(r"[\W\d_]+")
STEMS = (4, 5, 6)
TOXIC = 0.3  # the score from which a document counts as toxic
FEATURES = ("words", "abuse", "abuse_share", "address_share", "nearness", "capitals", "punctuation", "shouts", "disguised")


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(np.array([Hashed(w).words()[0] for w in words], np.uint64))


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def readable(text: str) -> tuple[str, int]:
    """``text`` in lower case with disguised words spelt out ("id1.ot" as "idiot"), and how many disguises it had."""
    text, joined = INSERTED.subn("", text.lower())
    text, swapped = SWAPPED.subn(lambda m: m[0].translate(DISGUISES), text)
    return text, joined + swapped


def word_beginnings(text: str) -> np.ndarray:
    """A row for each word of a readable text: hashes of its first letters, by ``STEMS``, and of the word; 0 if it is shorter."""
    h = Hashed(NO_LETTER.sub(" ", text))
    found = np.zeros((len(h.starts), len(STEMS) + 1), np.uint64)
    for i, n in enumerate(STEMS):
        long = h.ends - h.starts >= n
        found[long, i] = h.stretches(h.starts[long], h.starts[long] + n)
    found[:, -1] = h.words()
    return found


def beginnings_in_place(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word beginnings of a whole text, and a hash of each one's first place: itself and its neighbours."""
    found = np.concatenate([word_beginnings(readable(b)[0]) for b in blocks(text or "")])
    words = np.concatenate([[np.uint64(0)], found[:, -1], [np.uint64(0)]])
    beside = words[:-2] * np.uint64(3) + words[2:] * np.uint64(5)
    own, first = np.unique(found, return_index=True)
    return own, mix(own + beside[first // found.shape[1]]) if len(own) else own


def learn_lexicon(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Hashes of the listed insults and of all word beginnings that tell toxic documents from others.

    ``texts`` come from :func:`beginnings_in_place`. A beginning is taken if it is in toxic
    documents at least four times as often as their share says, by more than chance explains
    among so many candidates. It counts once for each pair of neighbouring words; else all
    words of a much-copied document or passage would pass. Beginnings are counted in eight
    parts by their hash, so that the memory for it stays small.
    """
    prior, counted = min(max(float(labels.mean()), 1e-6), 1 - 1e-6), []
    for part in range(8):
        chosen = [own >> np.uint64(61) == part for own, _ in texts]
        stems, places = (np.concatenate([t[i][c] for t, c in zip(texts, chosen)]) for i in (0, 1))
        toxic = np.repeat(labels > 0, [np.count_nonzero(c) for c in chosen])
        first = np.unique(places, return_index=True)[1]
        stems, where = np.unique(stems[first], return_inverse=True)
        counted.append((stems, np.bincount(where, toxic[first], len(stems)), np.bincount(where, minlength=len(stems))))
    stems, toxic, total = map(np.concatenate, zip(*counted))
    share = np.clip(toxic / total, 1e-9, 1 - 1e-9)
    surprise = total * (share * np.log(share / prior) + (1 - share) * np.log((1 - share) / (1 - prior)))
    learned = stems[(share > min(4 * prior, (1 + prior) / 2)) & (surprise > np.log(len(stems)) + 2) & (stems != 0)]
    return np.unique(np.concatenate([learned, _hashes(INSULTS)]))


def dense_features(text: str | None, lexicon: np.ndarray) -> list[float]:
    """The numbers named in ``FEATURES`` for a whole text; all 0 for a text without any character."""
    words = abuse = address = capitals = letters = marks = shouts = disguised = chars = 0
    nearest = np.inf
    for block in blocks(text or ""):
        points = code_points(block)
        upper = ((points >= 65) & (points <= 90)) | ((points >= 0xC0) & (points <= 0xDE))
        lower = ((points >= 97) & (points <= 122)) | (points >= 0xDF)
        capitals, letters = capitals + int(upper.sum()), letters + int(upper.sum() + lower.sum())
        marks += int(((points > 32) & (points < 127) & ~upper & ~lower).sum())
        shouts += int((points == 33).sum())
        chars += len(points)
        plain, hidden = readable(block)
        found = word_beginnings(plain)
        bad = np.flatnonzero(_among(found, lexicon).any(axis=1))
        you = np.flatnonzero(_among(found[:, -1], ADDRESS))
        words, abuse, address, disguised = words + len(found), abuse + len(bad), address + len(you), disguised + hidden
        if len(bad) and len(you):
            after = np.searchsorted(you, bad)
            nearest = min(nearest, np.abs(you[np.minimum(after, len(you) - 1)] - bad).min(),
                          np.abs(you[np.maximum(after - 1, 0)] - bad).min())
    per = 1 / max(1, words)
    return [float(np.log1p(words)), float(abuse), abuse * per, address * per, float(1 / (1 + nearest)),
            capitals / max(1, letters), marks / max(1, chars), shouts / max(1, chars), disguised * per]


ADDRESS = _hashes(SECOND_PERSON)


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    share: float
    trees: GBTClassificationModel | None = None
    scale: IsotonicRegressionModel | None = None


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 4000, rounds: int = 12, longest: int = 100_000) -> ToxicityModel:
    """Learn from the texts of at most ``most`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1), chosen by hash.

    Null labels are left out, and so are texts of over ``longest`` bytes, which bounds the driver's
    memory. The trees learn how far to trust the lexicon and the scale how far to trust the
    trees, so both see each document through a lexicon made from other ones, and the scale sees
    none that the trees saw. The lexicon that scores is made from all. If a part lacks one of the
    classes there are no trees, and the listed insults alone decide.
    """
    chosen = labels.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = text_sample(docs.where(F.octet_length("text") <= longest), chosen)
    y, texts = sample["label"].to_numpy(float), sample["text"].tolist()
    fold, part = np.arange(len(y)) % 4, np.arange(len(y)) // 4 % 2
    share = float(y.mean()) if len(y) else 0.0
    if any(len(np.unique(y[part == p])) < 2 for p in range(2)):
        return ToxicityModel(_hashes(INSULTS), share)
    found, seen = list(map(beginnings_in_place, texts)), [[]] * len(y)
    for k in range(4):
        lexicon = learn_lexicon([f for f, other in zip(found, fold != k) if other], y[fold != k])
        for i in np.flatnonzero(fold == k):
            seen[i] = dense_features(texts[i], lexicon)
    lexicon = learn_lexicon(found, y)
    del found, texts, sample
    known = docs.sparkSession.createDataFrame(pd.DataFrame({"features": seen, "label": y, "part": part}))
    known = known.withColumn("features", array_to_vector("features")).coalesce(1).cache()
    trees = GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.3, seed=1).fit(known.where("part = 0"))
    raw = trees.transform(known.where("part = 1")).select("label", vector_to_array("probability")[1].alias("raw"))
    scale = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)
    known.unpersist()
    return ToxicityModel(lexicon, share, trees, scale)


def _scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc, score): every row of ``docs`` as a struct, whatever its columns are, and its toxicity."""
    lexicon = model.lexicon

    @F.pandas_udf("array<double>")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([dense_features(t, lexicon) for t in texts], dtype=object)

    measured = docs.select(F.struct("*").alias("doc"), measure("text").alias("features"))
    if model.trees is None:
        return measured.select("doc", F.when(F.col("features")[1] > 0, 0.9).otherwise(F.lit(model.share)).alias("score"))
    judged = model.trees.transform(measured.withColumn("features", array_to_vector("features")))
    return (model.scale.transform(judged.select("doc", vector_to_array("probability")[1].alias("raw")))
            .select("doc", F.col("prediction").alias("score")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): the probability that the whole text of each row of ``docs`` is toxic.

    Null and empty texts have features of 0 and score as such. Repeated rows are scored
    each; other columns are ignored. Without trees, a text with a listed insult scores 0.9
    and any other the learned share of toxic documents.
    """
    return _scored(docs.select("doc_id", "text"), model).select("doc.doc_id", "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = TOXIC) -> DataFrame:
    """``docs`` without the rows that :func:`score_toxicity` scores at ``least`` or more; columns as they are."""
    return _scored(docs, model).where(F.col("score") < least).select("doc.*")
