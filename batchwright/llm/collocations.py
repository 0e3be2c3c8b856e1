"""Find phrases whose words belong together, with counts kept in weighted acyclic automata.

The automaton of a shard reads phrases word by word; the weight of a state is how often
the words on its path follow each other, and the weight of the root is the number of all
words. It is built from the shard's phrases, sorted by hashes of their words, and travels as
a list of states in that order, each with its depth and last word. States are dealt out by
the first two words of their path, equal ones are united and their weights added up. Phrases
are then composed with the same automata once more, to look up the counts of their parts.

Rare phrases are most of a text. A first pass over hashes of single words and word pairs
finds those that are frequent in the corpus, and only phrases made of frequent pairs enter
an automaton.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.storage import stored
from batchwright.llm.text_arrays import mix

BLOCK_BYTES = 8 << 20
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
KIND = np.zeros(256, np.int8)  # of a byte: 0 within words, 1 between words, 2 between pieces
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts, in order, with a hash of each one and of each pair."""

    def __init__(self, texts: pd.Series, langs: pd.Series):
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = b"\n".join(encoded).translate(LOWER)
        raw = np.frombuffer(self.data, np.uint8)
        kinds = KIND[raw]
        word = np.r_[False, kinds == 0, False]
        edges = np.flatnonzero(word[1:] != word[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.n = len(self.starts)
        sizes = self.ends - self.starts
        first = np.cumsum(sizes) - sizes
        powers = np.full(int(sizes.max(initial=1)), _STEP)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        letters = (raw[word[1:-1]].astype(np.uint64) + np.uint64(1)) * powers[np.arange(sizes.sum()) - np.repeat(first, sizes)]
        hashes = np.add.reduceat(letters, first) if self.n else np.empty(0, np.uint64)
        self.names, which = np.unique(langs.to_numpy(str), return_inverse=True)
        begins = np.cumsum([0, *[len(t) + 1 for t in encoded[:-1]]])
        self.lang = which[np.searchsorted(begins, self.starts, "right") - 1]
        tags = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in self.names], np.uint64)
        self.single = mix(hashes ^ tags[self.lang])
        piece = np.cumsum(kinds == 2)[self.starts]
        self.linked = np.r_[(piece[1:] == piece[:-1]), False][:self.n]
        self.pair = self.longer(self.single, 1)

    def longer(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Hash of the ``n`` + 1 words from each place, by the hashes of ``n`` words."""
        return mix(hashes * _STEP + np.r_[self.single[n:], np.zeros(min(n, self.n), np.uint64)])


def _packed(values: np.ndarray) -> bytes:
    """Numbers as their first bytes, then their second ones and so on, which compresses better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _range_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _hash_counts(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """How often each word and pair stands in one block, in ``parts`` ranges of hashes."""
    words = Words(rows["text"], rows["lang"])
    keys, counts = np.unique(np.concatenate([words.single, words.pair[words.linked]]), return_counts=True)
    part = _range_of(keys, parts)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(keys) else []
    return pd.DataFrame({"block": rows["block"].iloc[0], "part": part[cuts] if len(keys) else [],
                         "keys": [_packed(k) for k in np.split(keys, cuts[1:])] if len(keys) else [],
                         "counts": [_packed(c) for c in np.split(counts.astype(np.uint32), cuts[1:])] if len(keys) else []})


def _frequent(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Of one range of hashes: which ones of each block stand ``least`` times or more in the corpus."""
    keys = [_unpacked(k, np.uint64) for k in rows["keys"]]
    values, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpacked(c, np.uint32) for c in rows["counts"]])
    often = (np.bincount(which, counts) >= least)[which]
    kept = [_packed(k[o]) for k, o in zip(keys, np.split(often, np.cumsum([len(k) for k in keys])[:-1]))]
    return pd.DataFrame({"block": rows["block"], "keys": kept})


def _automata(rows: pd.DataFrame, known: pd.DataFrame, longest: int, parts: int) -> pd.DataFrame:
    """The automata of one block, one for each language and range of first two words."""
    words = Words(rows["text"], rows["lang"])
    frequent = np.concatenate([np.empty(0, np.uint64), *[_unpacked(k, np.uint64) for k in known["keys"]]])
    live, follows = np.isin(words.single, frequent), words.linked & np.isin(words.pair, frequent)
    found, hashes = [], words.single
    for n in range(1, longest + 1):
        at = np.flatnonzero(live)
        _, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
        at = at[first]
        later = [words.single[at + k] if k < n else np.zeros(len(at), np.uint64) for k in range(2, longest)]
        found.append((at, np.full(len(at), n), counts, (words.single if n == 1 else words.pair)[at], *later))
        live = (live if n > 1 else np.ones(words.n, bool)) & np.r_[follows[n - 1:], np.zeros(min(n - 1, words.n), bool)]
        hashes = words.longer(hashes, n)
    at, depth, weight, begin, *later = map(np.concatenate, zip(*found))
    lang = words.lang[at]
    order = np.lexsort((*later[::-1], begin, lang))  # a phrase comes right before those that it begins
    at, depth, weight, lang, part = at[order], depth[order], weight[order], lang[order], _range_of(begin[order], parts)
    last = at + depth - 1
    labels = [words.data[a:b] for a, b in zip(words.starts[last].tolist(), words.ends[last].tolist())]
    for i, k in zip(np.flatnonzero(depth == 2).tolist(), at[depth == 2].tolist()):
        labels[i] = words.data[words.starts[k]:words.ends[k]] + b" " + labels[i]
    cuts = np.flatnonzero(np.r_[True, (lang[1:] != lang[:-1]) | (part[1:] != part[:-1])]).tolist() if len(at) else []
    automata = [(words.names[lang[a]], part[a], depth[a:b].astype(np.uint8).tobytes(), b"\n".join(labels[a:b]),
                 _packed(weight[a:b].astype(np.uint32))) for a, b in zip(cuts, [*cuts[1:], len(at)])]
    roots = np.bincount(words.lang, minlength=len(words.names)).astype(np.uint32)
    automata += [(name, 0, b"\0", b"", _packed(roots[i:i + 1])) for i, name in enumerate(words.names)]
    return pd.DataFrame(automata, columns=["lang", "part", "depths", "words", "weights"])


def _union(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """One range's automata united: the phrases whose added weights reach ``least``, and the root."""
    total: dict[str, int] = {}
    for depths, words, weights in zip(rows["depths"], rows["words"], rows["weights"]):
        path = [""] * 8
        for depth, word, weight in zip(depths, words.decode("utf-8", "surrogatepass").split("\n"), _unpacked(weights, np.uint32).tolist()):
            path[depth] = phrase = word if depth < 3 else f"{path[depth - 1]} {word}"
            total[phrase] = total.get(phrase, 0) + weight
    kept = [(phrase, count) for phrase, count in total.items() if count >= least or not phrase]
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "phrase": [p for p, _ in kept], "f": [c for _, c in kept]})


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in a language: ``lang``, ``phrase``, ``f``.

    The phrase without words has the number of all words of the language.
    """
    if not 2 <= longest <= 7:
        raise ValueError("longest must be from 2 to 7")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = size // BLOCK_BYTES + 1
    blocks = docs.select(F.pmod(F.xxhash64("text", "doc_id"), F.lit(n)).alias("block"),
                         F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    grouped = blocks.groupBy("block")
    counted = grouped.applyInPandas(lambda rows: _hash_counts(rows, 4 * n), "block long, part long, keys binary, counts binary")
    frequent = counted.groupBy("part").applyInPandas(lambda rows: _frequent(rows, least), "block long, keys binary")
    automata = grouped.cogroup(frequent.groupBy("block")).applyInPandas(
        lambda rows, known: _automata(rows, known, longest, 4 * n),
        "lang string, part long, depths binary, words binary, weights binary")
    return automata.groupBy("lang", "part").applyInPandas(lambda rows: _union(rows, least), "lang string, phrase string, f long")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, share: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose words occur together most often for how often their parts occur.

    A to Z are lower-cased. Texts are cut into pieces at ``.,;:!?`` and line ends, and
    pieces into words at spaces and tabs; null texts are empty and a null ``lang`` counts as
    ``und``. Phrases have 2 to ``longest`` words and occur ``least`` times or more, overlaps
    included. Cut in two parts that occur l and r times, a phrase that occurs a times scores
    floor(2000000 a / (l + r)); its lowest cut counts, the first among equals. A phrase goes
    if a longer one that holds it occurs at least ``share`` percent as often. Repeated rows
    count each time; an empty table gives no rows. Returns ``lang``, ``rank`` (from 1),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    counts = stored(phrase_counts(docs, least, longest), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase LIKE '% %'").select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.size(words).alias("k"))

    def joined(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    def of_part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut"))
    cuts = (cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"),
                        joined(F.col("cut") + 1, F.col("k") - F.col("cut")).alias("right"))
            .join(of_part("left", "l"), ["lang", "left"]).join(of_part("right", "r"), ["lang", "right"]))
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))

    sizes = F.explode(F.sequence(F.lit(2), F.col("k") - 1)).alias("size")
    parts = phrases.where("k > 2").select("*", sizes).select("*", F.explode(F.sequence(F.lit(1), F.col("k") - F.col("size") + 1)).alias("at"))
    within = (parts.select("lang", joined(F.col("at"), F.col("size")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    exact = "DECIMAL(19, 0)"
    held = F.coalesce(F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * share, F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.join(within, ["lang", "phrase"], "left").where(~held)
            .select("lang", "phrase", "a", "low.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(counts.where("phrase = ''").select("lang", F.col("f").alias("n")), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
