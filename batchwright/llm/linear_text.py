"""Hashed text features of documents, and the bounded labelled samples that classifiers learn from."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.text_arrays import Hashed, blocks


def features(text: str | None, sizes: tuple[int, ...], bits: int, words: bool) -> np.ndarray:
    """Bucket numbers (of 2**bits) of every character n-gram of the given sizes in a whole text.

    With ``words`` also those of every word, and the last bucket for each word that repeats the one before it.
    """
    shift, found = np.uint64(64 - bits), []
    for block in blocks(text or ""):
        hashed = Hashed(block)
        found += [hashed.ngrams(n) >> shift for n in sizes]
        if words:
            each = hashed.words()
            found.append(each * np.uint64(3) >> shift)
            found.append(np.full(np.count_nonzero(each[1:] == each[:-1]), (1 << bits) - 1, np.uint64))
    return np.concatenate(found).astype(np.int64)


def text_sample(docs: DataFrame, chosen: DataFrame) -> pd.DataFrame:
    """Texts of the ``chosen`` documents (``doc_id``, ``label``), which must be a bounded number, on the driver."""
    return (docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label")
            .toPandas().sort_values("doc_id", kind="stable"))


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the decimal text of ``doc_id`` modulo ``divisor``: a fixed split that does not depend on order."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor
