"""The corpus operators applied to a folder of Parquet tables.

Every job takes a session and a folder that holds ``documents.parquet`` and, where
named, ``labels.parquet`` or ``embeddings.parquet``, and works on the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.llm import (
    collocations, language, line_templates, mixing, near_duplicates, order_minhash, packing, quality, sentence_spans, suffix_blocks,
    toxicity, vector_search,
)
from batchwright.llm.linear_text import id_remainder
from batchwright.sources.tables import read_table


def tokenizer_file() -> str:
    """The vocabulary that documents are packed with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document went when packed into windows of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = quality.fit_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents resampled so that sources share by the square root of their size, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five other embeddings of largest inner product for every fiftieth embedding."""
    return vector_search.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that an earlier document or place has, and the passages taken out."""
    return sentence_spans.remove_repeated_spans(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version of it, with their likeness."""
    found = order_minhash.edit_fingerprints(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def documents_without_earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes because an earlier one has the same 50 bytes, with a digest of the rest."""
    found = suffix_blocks.remove_earlier_strings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two to four words in each language that belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
