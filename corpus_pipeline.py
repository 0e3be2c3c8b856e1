"""Prepare a corpus for training: from raw documents to packed token windows.

Each stage takes the session, the documents that its predecessor kept and the folder of
tables, and returns the documents that go on; the last returns the packed pieces.
``run`` stores every stage's result in the cluster's shared folder and goes on from there,
so a lost executor never costs more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.llm import line_templates, mixing, near_duplicates, packing, toxicity
from batchwright.llm.jobs import tokenizer_file
from batchwright.llm.storage import stored
from batchwright.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, does not reject."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without licences, notices and other lines that recur across them; ``n_chars`` follows where there is one."""
    lines = line_templates.drop_recurring_lines(docs)
    if "n_chars" not in docs.columns:
        return lines
    return lines.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources share by the square root of their size, in random order."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token windows of 4096 ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
