"""Mix the sources of a corpus to target weights by Poisson replication.

Every document is repeated a random number of times. The number is Poisson
distributed with the mean that brings its source to its target share, and is found
by inverting the distribution at a hash of the document, so that a rerun or a
repeated task draws the same numbers. The copies are then dealt out and sorted by
another hash, which shuffles the whole corpus with one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.storage import stored

UNIT = 2.0 ** -64


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values only."""
    return F.xxhash64(*columns).cast("double") * F.lit(UNIT) + F.lit(0.5)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5,
                 size: float = 1.0) -> DataFrame:
    """(source, mean): the mean number of copies of each source's documents.

    ``weights`` gives target shares by source; sources that it does not name get none.
    Without it, sources share by their count to the power ``evenness`` (1: as they are,
    0: evenly). The expected output is ``size`` times the input.
    """
    weight = F.pow(F.col("n").cast("double"), F.lit(float(evenness)))
    if weights is not None:
        named = F.lit(None)
        for source, share in weights.items():
            named = F.when(F.col("source") == source, float(share)).otherwise(named)
        weight = F.coalesce(named, F.lit(0.0))
    counts = stored(docs.groupBy("source").agg(F.count("*").alias("n")), "source-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum(weight).alias("w")).first()
    mean = F.lit(float(size) * (total["n"] or 0) / total["w"]) * weight / F.col("n") if total["w"] else F.lit(0.0)
    return counts.select("source", mean.alias("mean"))


def poisson_count(key: Column, mean: Column) -> Column:
    """A Poisson number of ``mean`` drawn by ``key``, by inverting the distribution.

    The number is how many of the cumulated probabilities lie at or below the key's hash.
    A mean over 500, whose first terms would underflow, is the sum of equal parts, each
    drawn by a hash of its own; a sum of Poisson numbers is Poisson distributed too.
    """
    parts = F.greatest(F.ceil(mean / 500), F.lit(1)).cast("int")
    share = mean / parts
    last = F.ceil(share + 12 * F.sqrt(share) + 12).cast("int")

    def draw(part: Column) -> Column:
        u = unit_hash(key, part)
        none = F.exp(-share)
        start = F.struct(none.alias("term"), none.alias("below"), F.lit(0).alias("count"))

        def step(s: Column, k: Column) -> Column:
            term = s["term"] * share / k
            return F.struct(term.alias("term"), (s["below"] + term).alias("below"),
                            (s["count"] + F.when(s["below"] <= u, 1).otherwise(0)).alias("count"))

        return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["count"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + draw(part))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5, size: float = 1.0,
                seed: int = 17) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source``) resampled to the target weights of :func:`source_rates` and shuffled.

    The columns stay as they are, whatever their names; a document that is drawn several
    times has as many equal rows, one that is drawn no time has none. Null sources count
    as one source of their own, which ``weights`` cannot name. Rows that share a ``doc_id``
    share their number of copies. An empty table stays empty.
    """
    rates = source_rates(docs.select("source"), weights, evenness, size)
    rows = docs.select(F.struct("*").alias("doc"))
    # The stored rates are sent to every task if their files are small; else Spark joins by shuffle and splits large sources.
    drawn = rows.join(rates, rows["doc.source"].eqNullSafe(rates["source"])).select(
        "doc", poisson_count(F.xxhash64("doc.doc_id", F.lit(seed)), F.col("mean")).alias("copies"))
    copies = (drawn.where(F.col("copies") > 0)
              .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .withColumn("place", F.xxhash64("doc.doc_id", "copy", F.lit(seed + 1))))
    return copies.repartition("place").sortWithinPartitions("place").select("doc.*")
