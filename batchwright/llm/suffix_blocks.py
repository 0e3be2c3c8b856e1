"""Remove strings that an earlier document already holds, by sorting suffixes in blocks.

A suffix is known by its first ``length`` bytes. Sorting the suffixes of a whole corpus
at once takes many times its size, so they are sorted one bucket at a time, and a
difference cover keeps out those that tie with no other:

1. the cover takes 6 of every 31 places of a text, so that any two equal strings of
   ``length`` bytes hold equal shorter strings at places that are in the cover of both;
2. these sample strings are ranked over the whole corpus, and ranks held once are dropped;
3. only suffixes that reach a sample with a tied rank are sorted, bucket by bucket, and
   each learns whether an earlier block of documents holds the same bytes.

Documents are dealt into blocks by ranges of ``doc_id``, so the order of blocks is the
order of documents and no id travels with a suffix. Suffixes are ordered by a 64-bit hash
of their bytes, which brings equal ones together as the order of letters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.storage import stored

PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])  # every distance modulo 31 is a difference of two of these
BLOCK_BYTES = 8 << 20
SAMPLES, PLACES, COPIES = 0, 1, 2
REPLY = "block long, kind int, part long, keys binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def string_hashes(data: bytes, places: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes (8 at least) that begin at each place."""
    if not len(places):
        return np.empty(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    h = np.full(len(places), length, np.uint64)
    for offset in [*range(0, length - 7, 8), length - 8]:
        h = (h ^ words[places + offset]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Texts:
    """The texts of a block end to end, with the places where strings of some length may begin."""

    def __init__(self, texts: list[bytes]):
        self.data = b"".join(texts)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def cover(self, length: int) -> np.ndarray:
        """Places of the cover, counted from each text's start, that have ``length`` bytes before the text's end."""
        longest = int(self.sizes.max(initial=0))
        table = (np.arange(longest // PERIOD + 1)[:, None] * PERIOD + COVER).ravel()
        counts = np.searchsorted(table, self.sizes - length, "right")
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(self.starts, counts) + table[within]

    def covered(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which bytes lie in any stretch from ``begins`` to ``ends``."""
        n = len(self.data) + 1
        return np.cumsum(np.bincount(begins, minlength=n) - np.bincount(ends, minlength=n))[:-1] > 0

    def before(self, samples: np.ndarray, length: int) -> np.ndarray:
        """Places whose string of ``length`` bytes reaches one of the ``samples`` within a period."""
        first = self.starts[np.searchsorted(self.starts, samples, "right") - 1]
        near = self.covered(np.maximum(samples - PERIOD + 1, first), samples + 1)
        long = self.sizes >= length
        return np.flatnonzero(near & self.covered(self.starts[long], (self.starts + self.sizes)[long] - length + 1))


def _parts(keys: np.ndarray, n: int) -> np.ndarray:
    """Bucket of each 64-bit key, of ``n``, rising with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _cuts(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket with its stretch of the sorted ``parts``."""
    edges = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True]) if len(parts) else np.zeros(1, int)
    for a, b in zip(edges, edges[1:]):
        yield int(parts[a]), slice(a, b)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them: their low bytes as they are, their mostly small high bytes compressed."""
    planes = np.diff(keys, prepend=keys.dtype.type(0)).view(np.uint8).reshape(len(keys), -1).T
    low = len(planes) * 5 // 8
    return planes[:low].tobytes() + pa.compress(planes[low:].tobytes(), "zstd", asbytes=True) + len(keys).to_bytes(4, "little")


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(packed[-4:], "little"), np.dtype(kind).itemsize
    low = size * 5 // 8 * n
    planes = packed[:low] + pa.decompress(packed[low:-4], size * n - low, "zstd", asbytes=True)
    return np.cumsum(np.frombuffer(planes, np.uint8).reshape(size, n).T.copy().view(kind).ravel(), dtype=kind)


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and the ``block`` of each document, by ranges of ids; blocks below 0 hold rows without an id."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = size // BLOCK_BYTES + 1
    rows = docs.select("doc_id", "text", F.col("doc_id").cast("double").alias("place"))
    bounds = rows.agg(F.percentile_approx("place", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or [0.0]
    splits = [-float("inf"), *sorted(set(bounds)), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep").transform(rows)
    without = -1 - F.pmod(F.xxhash64("text"), F.lit(n))
    return ranged.select("doc_id", "text", F.when(F.col("doc_id").isNull(), without)
                         .otherwise(F.col("range").cast("long")).alias("block")), n  # as many buckets as blocks: smaller ones would pack less tightly


def _tied_samples(blocks: DataFrame, buckets: int, length: int) -> DataFrame:
    """Replies to each block with the sample strings that stand in more than one place of the corpus."""

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                texts = Texts([_encoded(t) for t in rows["text"]])
                keys = np.sort(string_hashes(texts.data, texts.cover(length), length))
                keys = keys[np.r_[True, True, keys[2:] != keys[:-2]][:len(keys)]]  # twice tells as much as more often
                found = [(block, part, _packed(np.sort(keys[cut].astype(np.uint32)))) for part, cut in _cuts(_parts(keys, buckets))]
                yield pd.DataFrame(found, columns=["block", "part", "keys"])

    def tied(rows: pd.DataFrame) -> pd.DataFrame:
        each = [_unpacked(k, np.uint32) for k in rows["keys"]]
        _, which, counts = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
        shared = np.split(counts[which] > 1, np.cumsum([len(k) for k in each])[:-1])
        replies = [np.unique(k[s]) for k, s in zip(each, shared)]
        return pd.DataFrame({"block": rows["block"], "kind": SAMPLES, "part": rows["part"],
                             "keys": [r.tobytes() for r in replies]})[[len(r) > 0 for r in replies]]

    ranked = blocks.select("block", "text").mapInPandas(rank, "block long, part long, keys binary")
    return ranked.groupBy("part").applyInPandas(tied, REPLY)


def _copies(blocks: DataFrame, length: int) -> DataFrame:
    """Replies to each block with the digests of whole texts that an earlier document has, and that document's id."""
    texts = blocks.where(F.octet_length("text") >= length).select("doc_id", "block", F.md5(F.col("text").cast("binary")).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("part"), F.count("*").alias("n")).where("n > 1 AND part IS NOT NULL")
    return (texts.join(first, "digest").where("doc_id IS NULL OR doc_id > part").select("block", "part", "digest").distinct()
            .select("block", F.lit(COPIES).alias("kind"), "part", F.unhex("digest").alias("keys")))


def _earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket of sorted suffixes: which ones of each block an earlier block holds too."""
    rows = rows.sort_values("block", key=lambda b: b.where(b >= 0, np.iinfo(np.int64).max), kind="stable")
    each = [_unpacked(k, np.uint64) for k in rows["keys"]]
    sizes, keys = [len(k) for k in each], np.concatenate(each)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    leads = np.repeat(order[first], np.diff(np.r_[first, len(keys)]))
    held = np.zeros(len(keys), bool)
    held[order] = (order != leads) & np.repeat(rows["block"].to_numpy() >= 0, sizes)[leads]
    masks = np.split(held, np.cumsum(sizes)[:-1])
    return pd.DataFrame({"block": rows["block"], "kind": PLACES, "part": rows["part"],
                         "keys": [np.packbits(m).tobytes() for m in masks]})[[m.any() for m in masks]]


class _Block:
    """One block's documents in their order, and those of their suffixes that may tie with another."""

    def __init__(self, rows: pd.DataFrame, replies: pd.DataFrame, length: int, buckets: int):
        self.rows = rows.sort_values("doc_id", kind="stable")
        texts = [_encoded(t) for t in self.rows["text"]]
        known = replies[replies["kind"] == COPIES]
        first = dict(zip(known["keys"], known["part"]))
        copy = [bool(first) and first.get(md5(t).digest(), i) != i for t, i in zip(texts, self.rows["doc_id"].fillna(-1))]
        self.texts = Texts([b"" if c else t for c, t in zip(copy, texts)])
        self.copied = [len(t) if c else 0 for c, t in zip(copy, texts)]  # bytes of texts that an earlier document has whole
        sample = length - PERIOD + 1
        samples = self.texts.cover(sample)
        keys = string_hashes(self.texts.data, samples, sample)
        codes = _parts(keys, buckets).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)
        tied = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(p << 32)
                for kind, p, k in zip(replies["kind"], replies["part"], replies["keys"]) if kind == SAMPLES]
        samples = samples[np.isin(codes, np.concatenate(tied))] if tied else samples[:0]
        self.places = self.texts.before(samples, length)
        self.keys = string_hashes(self.texts.data, self.places, length)


def remove_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """The bytes of every text that are in no string of ``length`` bytes which a document of smaller ``doc_id`` has too.

    Texts count as UTF-8 bytes and null as empty. Strings never run across documents, may
    overlap, and are judged on the texts as given. Returns per row of ``docs``: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the other bytes joined;
    a cut may fall within a character). Rows of one ``doc_id`` take nothing from each other. A
    row without an id loses what any document with one has, and takes from none. Other
    columns are left out. ``length`` must be 39 or more.
    """
    if length < PERIOD + 8:
        raise ValueError(f"length must be at least {PERIOD + 8}")
    blocks, buckets = _blocks(docs)
    replies = stored(_tied_samples(blocks, buckets, length - PERIOD + 1).unionByName(_copies(blocks, length)), "tied-samples")

    def suffixes(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(_Block(rows, known, length, buckets).keys)
        found = [(rows["block"].iloc[0], part, _packed(keys[cut])) for part, cut in _cuts(_parts(keys, buckets))] if len(keys) else []
        return pd.DataFrame(found, columns=["block", "part", "keys"])

    def cut(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows, known, length, buckets)
        texts, ids = block.texts, block.rows["doc_id"]
        keys, first, which = np.unique(block.keys, return_index=True, return_inverse=True)
        held, masks = np.zeros(len(keys), bool), known[known["kind"] == PLACES].set_index("part")["keys"]
        for part, span in _cuts(_parts(keys, buckets)) if len(masks) else []:
            if part in masks.index:
                held[span] = np.unpackbits(np.frombuffer(masks[part], np.uint8), count=span.stop - span.start)
        owner = np.searchsorted(texts.starts, block.places, "right") - 1
        rank = np.cumsum(np.r_[False, (ids.to_numpy()[1:] != ids.to_numpy()[:-1]) & ids.notna().to_numpy()[1:]])
        hit = block.places[held[which] | (rank[owner] > rank[owner[first]][which])]
        gone = texts.covered(hit, hit + length)
        data, out = np.frombuffer(texts.data, np.uint8), []
        for i, a, n, copied in zip(ids, texts.starts, texts.sizes, block.copied):
            mask = gone[a:a + n]
            spans = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + mask[:1].sum())
            out.append((i, n + copied, int(mask.sum()) + copied, spans + (copied > 0), data[a:a + n][~mask].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    grouped = blocks.groupBy("block")
    sorted_suffixes = grouped.cogroup(replies.groupBy("block")).applyInPandas(suffixes, "block long, part long, keys binary")
    places = sorted_suffixes.groupBy("part").applyInPandas(_earlier, REPLY)
    return grouped.cogroup(replies.unionByName(places).groupBy("block")).applyInPandas(cut, RESULT)
