"""Order MinHash fingerprints of documents, which follow edit distance.

A text is read as its overlapping pairs of words, each numbered by how often it has
occurred before, so that repetition counts. A hash deals every numbered pair to one of
the fingerprint's slots. A slot takes its two smallest hashes, puts them back in text
order and hashes them together: two texts agree in a slot if they share its word pairs
and have them in the same order. All steps are Spark SQL functions on arrays of 64-bit
numbers within a row. Scripts that write no spaces between words need a word splitter
before this.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.storage import stored

PLACE_BITS = 24  # of a number, for the place in the text; the others hold a hash
SLOT_BITS = 6
BUCKET = 4096


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _packed(hashed: Column, place: Column) -> Column:
    """One number that sorts by the upper bits of a hash, then by place."""
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def _run_starts(values: Column, part: Callable[[Column], Column]) -> Column:
    """Where in the sorted array ``values`` the ``part`` of an element differs from the one before."""
    places = F.filter(F.sequence(F.lit(0), F.size(values) - 1),
                      lambda i: (i == 0) | (part(F.get(values, i)) != part(F.get(values, i - 1))))
    return F.when(F.size(values) > 0, places).otherwise(F.array().cast("array<int>"))


def _occurrences(values: Column) -> Column:
    """For each element of a sorted array how many before it have the same hash."""
    starts = _run_starts(values, lambda v: F.shiftright(v, PLACE_BITS))
    return _with(starts, lambda s: F.flatten(F.zip_with(
        s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.sequence(F.lit(0), F.coalesce(b, F.size(values)) - a - 1))))


def _slot(values: Column, i: Column) -> Column:
    """The mark of the slot that begins at element ``i``: slot number and hash of its smallest two pairs in text order."""
    slot = lambda v: F.shiftright(v, 64 - SLOT_BITS)
    place = lambda v: v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    hashed = lambda v: F.shiftright(v, PLACE_BITS)
    a, b = F.get(values, i), F.get(values, i + 1)
    both = F.when(b.isNull() | (slot(a) != slot(b)), F.xxhash64(hashed(a))).when(
        place(a) < place(b), F.xxhash64(hashed(a), hashed(b))).otherwise(F.xxhash64(hashed(b), hashed(a)))
    return F.concat(F.lpad(F.hex(slot(a) + (1 << SLOT_BITS - 1)), 2, "0"), F.substring(F.lpad(F.hex(both), 16, "0"), 1, 6))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: one mark for every slot in use, separated by spaces; empty for a text without words."""
    words = F.transform(F.filter(F.split(text, " "), lambda w: w != ""), lambda w: F.xxhash64(w))
    pairs = _with(words, lambda w: F.sort_array(F.transform(
        F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))), lambda a, b: F.xxhash64(a, b)), _packed)))
    numbered = _with(pairs, lambda p: F.sort_array(F.zip_with(p, _occurrences(p), lambda v, n: _packed(
        F.xxhash64(F.shiftright(v, PLACE_BITS), n), v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))))
    return _with(numbered, lambda v: F.array_join(F.transform(
        _run_starts(v, lambda x: F.shiftright(x, 64 - SLOT_BITS)), lambda i: _slot(v, i)), " "))


def likeness(a: Column, b: Column) -> Column:
    """The share of slots, of the fingerprint that uses more, in which two fingerprints agree: 1 for equal ones, 0 to 1."""
    x, y = F.split(a, " "), F.split(b, " ")
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.size(y)))


def with_next(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text) with ``mark``, its fingerprint, and both of the next higher ``doc_id``; after the last comes the first.

    Ids are put in order within ranges of 4096. Only the first document of each range is
    looked up by the range before it.
    """
    ranged = texts.withColumn("range", F.floor(F.col("doc_id") / BUCKET))
    starts = stored(ranged.groupBy("range").agg(F.min(F.struct("doc_id", F.xxhash64("text").alias("key"))).alias("first")), "id-ranges")
    # One row for 4096 ids, so this order without a partition stays small.
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = starts.select(F.col("range").alias("_range"), F.coalesce(
        F.lead("first").over(Window.orderBy("range")), F.first("first").over(everything)).alias("first"))
    heads = texts.join(starts.select("first"), F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.xxhash64("text") == F.col("first.key")))
    heads = heads.dropDuplicates(["first"]).select(F.col("first").alias("_first"), F.col("text").alias("head"))
    heads = stored(order.join(heads, (F.col("first.key") == F.col("_first.key")) & F.col("first.doc_id").eqNullSafe(F.col("_first.doc_id")))
                   .select("_range", "head", fingerprint(F.col("head")).alias("head_mark")), "range-heads")

    by = Window.partitionBy("range").orderBy("doc_id", F.xxhash64("text"))
    inside = ranged.withColumn("mark", fingerprint(F.col("text"))).select(
        "*", F.lead("text").over(by).alias("next_text"), F.lead("mark").over(by).alias("next_mark"))
    return inside.join(heads, F.col("range").eqNullSafe(F.col("_range"))).select(
        "doc_id", "text", "mark", F.coalesce("next_text", "head").alias("next_text"), F.coalesce("next_mark", "head_mark").alias("next_mark"))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document of ``docs`` (``doc_id``, ``text``) and of an edited text of it, and their likeness.

    The edited text has the last half of the code points replaced by as many from the start
    of the next document. Returns ``doc_id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (the next document's own).
    Null texts are taken as empty, and equal texts have equal fingerprints. Rows that repeat an id
    or have none are each a document; those without come before the others. Other
    columns are ignored, a single document follows itself, and an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(texts)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = marked.select("doc_id", n.alias("n_chars"), "mark", "next_mark", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited_text"))
    both = edited.withColumn("edited_mark", fingerprint(F.col("edited_text")))
    return both.select("doc_id", F.col("n_chars").cast("long"), "edited_text", F.col("mark").alias("fingerprint"),
                       F.col("edited_mark").alias("edited_fingerprint"), likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
                       likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))
