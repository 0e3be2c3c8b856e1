"""Drop lines whose template recurs across documents, such as licences, menus and generated notices.

Templates come from a tree of fixed depth: a line's path is its number of tokens and its
leading tokens, where tokens with a digit count as variable. The node at the end of a
path generalises its lines: a place where no token holds a majority is a variable field.
A line follows its node's template if it has most of its fixed tokens. The lines that do
not are divided by the rarest token of each that still recurs, which is mostly a word of its
own template and not one of the node's other lines, and every part finds its own template in the same way. Lines of templates
that many documents have are dropped. Documents that are copies or near copies of each other
count as one here, as their lines recur with the whole text, which is a matter for document
deduplication.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.storage import stored
from batchwright.operators.graph import connected_components

VARIABLE = "<*>"
SKETCH = 64  # hashes kept of a text
KEYS = 16  # of them, for finding texts to compare
MARKS = 1 << 19  # words of 64 bits that mark ids; over so many documents that all bits are set, no text is set aside


def _masked(line: Column) -> Column:
    """A line without spaces around it, and with its tokens that have a digit made variable."""
    plain = F.trim(line)
    return F.when(plain.rlike("[0-9]"), F.regexp_replace(plain, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", VARIABLE)).otherwise(plain)


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """(doc_id, place, line, node, form) of all lines with text; ``node`` is the hash of a line's path, ``form`` of its tokens."""
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "raw")).where(F.trim("raw") != "")
    rows = rows.select("doc_id", "place", _masked(F.col("raw")).alias("line"))
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    return rows.withColumns({"node": F.xxhash64(tokens, F.substring_index("line", " ", depth)), "form": F.xxhash64("line")})


def recurring_forms(docs: DataFrame, places: DataFrame, least: int, depth: int = 3, similarity: float = 0.7) -> DataFrame:
    """(form, template): every form of line of ``docs`` whose template is in ``least`` documents or more.

    ``places`` are the stored hashes of the documents' lines, by the same ``depth``.
    """
    forms = stored(places.groupBy("node", "form", "doc_id").agg(F.lit(1).alias("one")).groupBy("node", "form")
                   .agg(F.count("*").alias("docs")), "line-forms")
    # Few nodes are in so many documents, and only their lines need to be looked at token by token.
    nodes = stored(forms.groupBy("node").agg(F.sum("docs").alias("all")).where(F.col("all") >= least), "line-nodes")
    texts = _lines(docs, depth).select("line", "node", "form").join(nodes, "node", "left_semi").groupBy("node", "form").agg(F.first("line").alias("line"))
    known = stored(texts.join(forms, ["node", "form"]), "line-texts")
    done = []
    while True:
        tokens = known.select("node", "docs", F.posexplode(F.split("line", " ")).alias("at", "token"))
        counts = tokens.groupBy("node", "at", "token").agg(F.sum("docs").alias("docs"))
        fields = counts.groupBy("node", "at").agg(F.max_by("token", F.struct("docs", "token")).alias("token"),
                                                  F.max("docs").alias("most"), F.sum("docs").alias("all"))
        fields = fields.withColumn("token", F.when(F.col("most") * 2 > F.col("all"), F.col("token")).otherwise(VARIABLE))
        templates = fields.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("at", "token"))).alias("fields"))
        templates = templates.select("node", F.transform("fields", lambda f: f["token"]).alias("template"))
        fixed = F.size(F.filter("template", lambda t: t != VARIABLE))
        equal = F.size(F.filter(F.zip_with("template", F.split("line", " "), lambda t, w: (t == w) & (t != VARIABLE)), lambda same: same))
        judged = stored(known.join(templates, "node").select(
            "node", "form", "docs", "line", "template",
            ((fixed * 2 > F.size("template")) & (equal >= fixed * similarity)).alias("follows")), "line-templates")
        shared = judged.where("follows").groupBy("node").agg(F.sum("docs").alias("following"))
        done.append(judged.join(shared, "node", "left").where(
            (F.col("docs") >= least) | (F.col("follows") & (F.col("following") >= least))).select(
            "form", F.when(F.col("follows"), F.array_join("template", " ")).otherwise(F.col("line")).alias("template")))
        known = _divided(judged.where("not follows").select("node", "form", "docs", "line"), least)
        if known.isEmpty():
            return reduce(DataFrame.unionByName, done)


def _divided(lines: DataFrame, least: int) -> DataFrame:
    """``lines`` (node, form, docs, line) with a new node for each part of a node that shares a token; parts in fewer than ``least`` documents go."""
    tokens = lines.select("node", "form", "docs", F.posexplode(F.split("line", " ")).alias("at", "token"))
    counts = tokens.groupBy("node", "at", "token").agg(F.sum("docs").alias("having"))
    every = lines.groupBy("node").agg(F.sum("docs").alias("every"))
    # A part in fewer documents cannot hold a template that recurs, and a token of all lines divides nothing.
    parting = counts.where(F.col("having") >= least).join(every, "node").where("having < every")
    chosen = tokens.drop("docs").join(parting, ["node", "at", "token"]).groupBy("node", "form").agg(
        F.min(F.struct("having", "at", F.xxhash64("token").alias("token"))).alias("part"))
    parts = lines.join(chosen, ["node", "form"]).select(F.xxhash64("node", "part").alias("node"), "form", "docs", "line")
    large = parts.groupBy("node").agg(F.sum("docs").alias("every")).where(F.col("every") >= least)
    return stored(parts.join(large, "node", "left_semi"), "line-parts")


def _sketch(text: Column) -> Column:
    """The smallest hashes of a text's five-word sequences, in order."""
    words = F.filter(F.split(F.translate(text, "\n\t", "  "), " "), lambda w: w != "")
    hashes = F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, 5))))[0]
    return F.slice(F.array_distinct(F.slice(F.sort_array(hashes), 1, 4 * SKETCH)), 1, SKETCH)


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``_marked``, false only for documents that are not in ``ids``.

    Each id sets one of a fixed number of bits, so what is broadcast does not grow with the table.
    """
    word = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("_word")
    bit = F.shiftrightunsigned(F.xxhash64("doc_id"), 58).cast("int")
    words = ids.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    rows = docs.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return rows.withColumn("_marked", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def distinct_texts(docs: DataFrame, chosen: DataFrame, alike: float = 0.7) -> DataFrame:
    """(doc_id, original): a number for each of the ``chosen`` ids that copies and near copies of a text share.

    Texts are near copies if about the share ``alike`` of all their five-word sequences is in both, or if others link them.
    """
    marked = _marked(docs, chosen).where("_marked").select("doc_id", _sketch(F.col("text")).alias("sketch")).join(chosen, "doc_id", "left_semi")
    marked = stored(marked.withColumn("copy", F.xxhash64("sketch")), "text-sketches")
    texts = stored(marked.groupBy("copy").agg(F.first("sketch").alias("sketch")), "distinct-sketches")
    keys = texts.select("copy", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    first = keys.groupBy("key").agg(F.min("copy").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = keys.join(first, "key").where("copy != first").select("copy", "first").distinct()
    pairs = pairs.join(texts, "copy").join(texts.toDF("first", "other"), "first")
    least = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    both = F.size(F.array_intersect(least, F.array_intersect("sketch", "other")))
    links = stored(pairs.where(both >= F.size(least) * alike).select("copy", "first"), "copy-links")
    groups = connected_components(links.select(F.explode(F.array("copy", "first")).alias("node"), F.col("first").alias("group")))
    return (marked.select("doc_id", "copy").join(groups.withColumnRenamed("node", "copy"), "copy", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("component", "copy")).alias("original")))


def drop_recurring_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines whose template is in ``least`` distinct texts or more.

    Documents keep their other columns and lines, in order; one that has only such lines becomes empty. Null and empty texts and rows
    without ``doc_id`` stay as they are; rows that share an id count as one document, and lose the lines
    that recur at the same places. An empty table stays empty.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null")
    lines = stored(_lines(known, 3).drop("line"), "line-hashes")
    forms = stored(recurring_forms(known, lines, least).select("form", F.xxhash64("template").alias("template")).distinct(), "recurring-forms")
    found = stored(lines.join(forms, "form").select("doc_id", "place", "template"), "recurring-lines")
    shared = found.groupBy("doc_id", "template").agg(F.lit(1).alias("one"))
    chosen = stored(found.select("doc_id").distinct(), "recurring-documents")
    texts = shared.join(distinct_texts(known, chosen), "doc_id")
    kept = texts.groupBy("template", "original").agg(F.lit(1).alias("one")).groupBy("template").agg(F.count("*").alias("texts")).where(F.col("texts") >= least)
    places = stored(found.join(stored(kept, "recurring-templates"), "template", "left_semi").groupBy("doc_id").agg(
        F.collect_set("place").alias("places")), "recurring-places")
    rows = _marked(docs.select("doc_id", F.struct("*").alias("doc")), places).drop("doc_id")
    joined = rows.where("_marked").join(places, rows["doc.doc_id"] == places["doc_id"], "left")
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("places", i)), "\n")
    text = F.when(F.col("places").isNotNull(), left).otherwise(F.col("doc.text"))
    changed = joined.select(*[text.alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
    return changed.unionByName(rows.where("not _marked").select("doc.*"))
