"""Near-duplicate documents by a chosen-path similarity join.

Documents are linked if the Jaccard similarity of their word shingle sets reaches a
threshold. Candidates come from several independent trees. A tree's root branches all
documents by one minwise value. A node that is still large branches again by further
minwise values, chosen by a hash of the node, so that documents which share only a
common passage soon part; a child that keeps most of its parent holds documents which
are alike, and is not branched further. In every end node all documents are compared
with the node's first one, in large nodes also with the one that has most links so far,
and then with all those that are not connected with them yet. A
group of thousands of copies thus costs about one comparison each, and no link is lost
to a limit on a node's size. All links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.storage import stored
from batchwright.llm.text_arrays import mix
from batchwright.operators.graph import connected_components

VALUES = 64   # minwise values of a document
TREES = 12    # each branches its root by another one of them
BRANCHES = 2  # minwise values by which a large node branches
SMALL = 8     # documents that a node may hold without branching
FINE = 1024   # minwise values of which one bit each is kept, for the documents of groups that stay apart
DEPTH = 12    # branchings after which a node is an end node, whatever its size
PART = 512    # documents of a node that one task compares with the node's others

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_DRAW = np.random.default_rng(20)
_PLACE = _DRAW.integers(1 << 63, size=4096, dtype=np.uint64) | np.uint64(1)
_ORDER = _DRAW.integers(1 << 63, size=FINE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = [f"code{i}" for i in range(VALUES // 16)]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word (a run of anything but ASCII white space), with A-Z in lower case."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    terms = (raw[starts[0]:].astype(np.uint64) + np.uint64(1)) * _PLACE[place & 4095]
    late = np.flatnonzero(place > 4095)  # within one very long word
    terms[late] *= _PLACE[place[late] >> 12 & 4095]
    terms[space[starts[0]:]] = 0
    return mix(np.add.reduceat(terms, starts - starts[0]))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``size`` words; of the whole text if it has fewer words."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        total += words[i:len(words) - run + 1 + i] * _PLACE[i]
    return np.unique(mix(total))


def minwise(hashes: np.ndarray, orders: int = VALUES) -> np.ndarray:
    """For each of so many orders the smallest hash of a set, as 32 bits."""
    least, order = np.full(orders, np.iinfo(np.uint64).max, np.uint64), _ORDER[:orders, None]
    step = (1 << 17) // orders
    for i in range(0, len(hashes), step):
        np.minimum(least, (hashes[None, i:i + step] * order).min(axis=1), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, a hash of the set in two parts, its minwise values, and four bits of each in ``code`` columns."""

    def of(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text in part["text"]:
                found = shingles(text, size)
                values = minwise(found)
                nibbles = (values & np.uint32(15)).astype(np.uint64).reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
                both = np.array([found.sum(dtype=np.uint64), mix(found ^ _PLACE[0]).sum(dtype=np.uint64)], np.uint64)
                rows.append((len(found), *both.view(np.int64).tolist(), values.view(np.int32),
                             *nibbles.sum(axis=1, dtype=np.uint64).view(np.int64).tolist()))
            made = pd.DataFrame(rows, columns=["n", "key1", "key2", "minwise", *_CODES])
            made.insert(0, "doc_id", part["doc_id"].to_numpy())
            yield made

    codes = ", ".join(f"{c} long" for c in _CODES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        of, f"doc_id long, n long, key1 long, key2 long, minwise array<int>, {codes}")


def _equal_values(a: str, b: str) -> Column:
    """How many of the four-bit minwise values of two documents are equal, from the structs ``a`` and ``b``."""

    def equal(code: str) -> Column:
        x = F.col(f"{a}.{code}").bitwiseXOR(F.col(f"{b}.{code}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        return 16 - F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111)))

    return reduce(lambda x, y: x + y, map(equal, _CODES))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only where sizes rule a link out, or where minwise values do with an error of about one in 100,000."""
    p = percent / 100 + (1 - percent / 100) / 16
    least = int(VALUES * p - 4.3 * (VALUES * p * (1 - p)) ** 0.5)
    sizes = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent
    return sizes & (_equal_values(a, b) >= least)


def _fine_codes(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(_id, bits): one bit of each of ``FINE`` minwise values of the documents in ``ids``."""

    def of(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            bits = [np.packbits((minwise(shingles(t, size), FINE) & 1).astype(bool)).view(np.int64) for t in part["text"]]
            yield pd.DataFrame({"_id": part["doc_id"], "bits": bits})

    return (docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id")
            .mapInPandas(of, "_id long, bits array<long>").dropDuplicates(["_id"]))


def _still_may_link(a: str, b: str, percent: int) -> Column:
    """As :func:`_may_link` from the columns of :func:`_fine_codes`, and four times as exact."""
    p = (1 + percent / 100) / 2
    unequal = reduce(lambda x, y: x + y, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(FINE // 64)])
    return unequal <= int(FINE * (1 - p) + 4.3 * (FINE * p * (1 - p)) ** 0.5)


def _end_nodes(sets: DataFrame) -> DataFrame:
    """(node, size, doc, first): the end nodes of all trees that hold two documents or more; ``first`` is a node's smallest document.

    ``doc`` and ``first`` are structs of id, size and codes.
    """
    rows = sets.select(F.struct(F.col("doc_id").alias("id"), "n", *_CODES).alias("doc"),
                       F.posexplode(F.slice("minwise", 1, TREES)).alias("tree", "value"))
    rows = rows.select("doc", F.xxhash64("tree", "value").alias("node"), F.lit(None).cast("long").alias("above"))
    done = []
    for depth in range(DEPTH + 1):
        nodes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("doc").alias("first"), F.max("above").alias("above"))
        nodes = nodes.where("size > 1").withColumn(
            "ended", (F.col("size") <= SMALL) | (F.col("size") > 0.6 * F.coalesce("above", F.col("size") * 2)) | F.lit(depth == DEPTH))
        level = stored(rows.drop("above").join(nodes.drop("above"), "node"), "similarity-nodes")
        done.append(level.where("ended").select("node", "size", "doc", "first"))
        large = level.where("not ended").select("node", "size", F.col("doc.id").alias("doc_id"), "doc")
        if large.isEmpty():
            break
        place = [TREES + F.pmod(F.xxhash64("node", F.lit(i)), F.lit(VALUES - TREES)).cast("int") for i in range(BRANCHES)]
        rows = (large.join(sets.select("doc_id", "minwise"), "doc_id")
                .withColumn("place", F.explode(F.array_distinct(F.array(*place))))
                .select("doc", F.xxhash64("node", "place", F.col("minwise")[F.col("place")]).alias("node"), F.col("size").alias("above")))
    return reduce(DataFrame.unionByName, done)


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of ids whose full shingle sets reach the threshold."""
    pairs = stored(pairs.distinct(), "similarity-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "similarity-ids")

    def full(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "shingles": [shingles(t, size).tobytes() for t in part["text"]]})

    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id")
    sets = stored(chosen.mapInPandas(full, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "similarity-sets")

    def confirm(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keep = []
            for x, y in zip(part["x"], part["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield part.loc[keep, ["a", "b"]]

    joined = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
              .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a"))
    return stored(joined.select("a", "b", "x", "y").mapInPandas(confirm, "a long, b long"), "similarity-links")


def _components(links: DataFrame) -> DataFrame:
    """(doc_id, component) of all linked documents."""
    rows = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("group"))
    return connected_components(rows).select(F.col("node").alias("doc_id"), "component")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``kept`` marks the documents that have their own.
    At the threshold a link is found with a probability of over 0.999, and surer above it.

    Texts of fewer words are one shingle. Null texts and texts without words have no shingle and
    no link. Rows that share a ``doc_id`` are taken as one document; those without one are
    kept, with a null component. Other columns are ignored, and an empty table gives no rows.
    """
    all_sets = stored(sketch(docs, size), "similarity-sketches")
    keys = ["n", "key1", "key2"]
    sets = stored(all_sets.where("n > 0 and doc_id is not null").groupBy(*keys).agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("minwise", *_CODES)]), "similarity-classes")
    nodes = _end_nodes(sets)
    first = nodes.where(F.col("doc.id") != F.col("first.id")).where(_may_link("first", "doc", percent))
    links = _confirmed(first.select(F.col("first.id").alias("a"), F.col("doc.id").alias("b")), docs, size, percent)

    # Copies are often closer to their common original than to each other, so large nodes also compare with the most linked document.
    degrees = links.select(F.explode(F.array("a", "b")).alias("_id")).groupBy("_id").agg(F.count("*").alias("links"))
    hubs = (nodes.where(F.col("size") > SMALL).join(degrees, F.col("doc.id") == F.col("_id")).groupBy("node")
            .agg(F.max_by("doc", F.struct("links", "_id")).alias("hub")))
    second = nodes.join(hubs, "node").where((F.col("hub.id") != F.col("first.id")) & (F.col("doc.id") != F.col("hub.id")))
    second = second.where(_may_link("hub", "doc", percent))
    links = links.unionByName(_confirmed(second.select(F.col("hub.id").alias("a"), F.col("doc.id").alias("b")), docs, size, percent))
    known = _components(links)

    # What the comparison with each node's first document has left apart.
    placed = nodes.join(known.withColumnRenamed("doc_id", "_id"), F.col("doc.id") == F.col("_id"), "left").select(
        "node", "doc", F.col("first.id").alias("first"), F.coalesce("component", "doc.id").alias("component"))
    parts = placed.groupBy("node", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("node").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                     F.count("*").alias("parts"), F.sum("size").alias("size")).where("parts > 1 and size > 2")
    split = F.ceil(F.col("size") / PART).alias("parts")
    placed = stored(placed.join(main.select("node", "main", split), "node").where("doc.id != first"), "similarity-rest")
    ids = stored(placed.select(F.col("doc.id").alias("doc_id")).distinct(), "similarity-ids")
    shared = placed.groupBy(F.col("doc.id").alias("_id")).agg(F.collect_set("node").alias("nodes"))
    placed = placed.join(_fine_codes(docs, ids, size).join(shared, "_id"), F.col("doc.id") == F.col("_id"))
    placed = stored(placed.select("node", "doc", "bits", "nodes", "component", "main", "parts"), "similarity-codes")
    # A large node is split over tasks. The rows are few and small but their comparisons many, so the number of tasks is set here.
    columns = ("doc", "bits", "nodes", "component")
    rest = placed.where("component != main").select("node", F.pmod(F.xxhash64("doc.id"), "parts").alias("part"),
                                                    *[F.col(c).alias(f"{c}_x") for c in columns])
    rest = rest.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node", "part")
    others = placed.select("node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                           *[F.col(c).alias(f"{c}_y") for c in columns], "main")
    apart = rest.join(others, ["node", "part"]).where(
        (F.col("component_x") != F.col("component_y"))
        & ((F.col("doc_x.id") < F.col("doc_y.id")) | (F.col("component_y") == F.col("main")))
        & _may_link("doc_x", "doc_y", percent) & _still_may_link("bits_x", "bits_y", percent)
        & (F.array_min(F.array_intersect("nodes_x", "nodes_y")) == F.col("node")))  # two documents often meet in several nodes
    apart = apart.select(F.least("doc_x.id", "doc_y.id").alias("a"), F.greatest("doc_x.id", "doc_y.id").alias("b"))
    more = _confirmed(apart, docs, size, percent)
    classes = sets.select("doc_id", *keys).join(known, "doc_id", "left").select(
        "doc_id", *keys, F.coalesce("component", "doc_id").alias("component"))
    if not more.isEmpty():
        # Only the components that these links join are labelled anew.
        of = classes.select("doc_id", "component")
        joins = (more.join(of.toDF("a", "component_a"), "a").join(of.toDF("b", "component_b"), "b")
                 .select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
        merged = _components(joins).toDF("component", "smallest")
        classes = classes.join(merged, "component", "left").withColumn("component", F.coalesce("smallest", "component"))
    classes = classes.select(*keys, "component")
    return all_sets.join(classes, keys, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, for each group of near duplicates; columns as they are.

    Of rows that share a ``doc_id`` one stays; all rows without one stay.
    """
    ids = near_duplicate_groups(docs, size, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    changed = stored(ids.where("not kept or rows > 1"), "repeated-documents")
    again = docs.join(changed.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(changed.select("doc_id"), "doc_id", "left_anti").unionByName(again)
