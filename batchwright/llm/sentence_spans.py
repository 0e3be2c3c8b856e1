"""Remove passages that repeat across documents, found as sliding spans of sentences.

Long sentences are first cut into shorter units, at words that the neighbouring words
alone decide, so that a passage is cut alike wherever it stands. From every unit a span
runs over the next ones, and to every unit over those before it, until it has several
units and enough words. Equal spans are brought together by their hash. The first one in
the order of the table stays, and the units of all others are removed. Because spans
slide by one unit in both directions, a longer passage is covered from its first whole
unit to its last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.storage import stored

END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"\S+")
LONG = 12  # words; longer sentences are cut
WINDOW = 10  # words, of which one begins a new unit


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence: up to the white space after a full stop, question or exclamation mark, or a line's end."""
    cuts = [(0, 0), *[m.span() for m in END.finditer(text)], (len(text), len(text))]
    return [(a, b) for (_, a), (b, _) in zip(cuts, cuts[1:]) if a < b]


@lru_cache(1 << 16)
def _hash(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass"))


def _unit_starts(words: list[str]) -> list[int]:
    """Which words of a sentence begin a unit: in a long one the smallest by hash of every ``WINDOW`` neighbours, after clause marks first."""
    if len(words) <= LONG:
        return [0]
    keys = [_hash(w) + ((before[-1] not in ",;:") << 32) for before, w in zip(words, words[1:])]
    starts, least = [0], -1
    for i in range(len(keys) - WINDOW + 1):
        if least < i:
            least = min(range(i, i + WINDOW), key=keys.__getitem__)
        elif keys[i + WINDOW - 1] < keys[least]:
            least = i + WINDOW - 1
        else:
            continue
        starts.append(least + 1)
    return starts


def units(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence, or of each part of a long one."""
    found = []
    for a, b in sentences(text):
        starts = _unit_starts(text[a:b].lower().split())
        places = [m.span() for m in WORD.finditer(text, a, b)] if len(starts) > 1 else []
        cuts = [(places[i - 1][1], places[i][0]) for i in starts[1:]]
        found += zip([a, *[start for _, start in cuts]], [*[end for end, _ in cuts], b])
    return found


def spans(text: str, least_units: int, least_words: int) -> Iterator[tuple[int, int, int]]:
    """(hash, first, last) of the shortest spans from each unit on and up to each unit that have both enough units and enough words.

    A text that is too short for any is one span.
    """
    parts = []
    for a, b in sentences(text):
        own = text[a:b].lower().split()
        starts = _unit_starts(own)
        parts += [own[i:j] for i, j in zip(starts, [*starts[1:], len(own)])]
    words = [w for part in parts for w in part]
    ends = [0, *accumulate(map(len, parts))]
    found, first = {}, 0
    for last in range(least_units, len(parts) + 1):
        # The latest start for this end; starts that it passes have their shortest span here.
        while first <= last - least_units and ends[last] >= ends[first] + least_words:
            found[first, last] = None
            first += 1
        if first:
            found[first - 1, last] = None
    for first, last in found or ([(0, len(parts))] if words else []):
        span = blake2b(" ".join(words[ends[first]:ends[last]]).encode("utf-8", "surrogatepass"), digest_size=8)
        yield int.from_bytes(span.digest(), "little", signed=True), first, last - 1


def remove_repeated_spans(docs: DataFrame, least_units: int = 2, least_words: int = 12) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the sentences, or parts of long ones, of repeated spans, but for each span's first occurrence.

    A span has at least so many of these units and words; its first occurrence is that of the smallest ``doc_id``,
    then the earliest in the text. The columns stay as they are, and ``removed`` (an array of the texts taken
    out) follows, in place of an earlier column of that name. Null texts stay null, a copy of a whole document becomes empty, rows without ``doc_id`` stay
    as they are, rows that share one are treated alike, and an empty table stays empty.
    """

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc, text in zip(part["doc_id"], part["text"]):
                ends: dict[int, int] = {}
                # A span that overlaps its own first occurrence belongs to it.
                rows += [(doc, span, first, last, first > ends.setdefault(span, last)) for span, first, last in spans(text, least_units, least_words)]
            found = pd.DataFrame(rows, columns=["doc_id", "span", "first", "last", "again"]).astype(
                {"doc_id": "int64", "span": "int64", "first": "int32", "last": "int32", "again": "bool"})
            # Of documents that come together only the first can hold a span's first occurrence. What is known
            # to be a later one is spread by document, so that a span of many documents meets in few rows.
            found["again"] |= found["doc_id"] != found.groupby("span")["doc_id"].transform("min")
            found["span"] = found["span"].where(~found["again"], found["doc_id"])
            yield found

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    found = texts.mapInPandas(find, "doc_id long, span long, first int, last int, again boolean")
    kept = F.min(F.when(~F.col("again"), F.col("doc_id"))).over(Window.partitionBy("span"))
    later = found.withColumn("kept", kept).where("again or doc_id != kept")
    covered = stored(later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("covered")), "covered-units")

    @F.pandas_udf("struct<text:string,removed:array<string>>")
    def cut(texts: pd.Series, covers: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, cover in zip(texts, covers):
            if cover is None:
                kept.append(text)
                removed.append([])
                continue
            gone = {i for c in cover for i in range(c["first"], c["last"] + 1)}
            places = units(text or "")
            removed.append([text[a:b] for i, (a, b) in enumerate(places) if i in gone])
            # A unit goes with the white space after it.
            starts = [a for a, _ in places] + [len(text or "")]
            edges = [0, *[x for i in range(len(places)) if i in gone for x in starts[i:i + 2]], len(text or "")]
            kept.append(text and "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.DataFrame({"text": kept, "removed": removed})

    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(covered, rows["doc.doc_id"] == covered["doc_id"], "left")
    result = joined.select("doc", F.when(F.col("covered").isNotNull(), cut(F.col("doc.text"), F.col("covered"))).alias("cut"))
    text = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col("doc.text"))
    return result.select(*[text.alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "removed"],
                         F.coalesce("cut.removed", F.array().cast("array<string>")).alias("removed"))
