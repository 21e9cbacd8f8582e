"""The operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document,
page or piece; tables are Parquet folders ``documents``, ``labels`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (bestfit_packing, bloom_lookup, jaccard_join, language_chain, latent_neighbours,
                           minimax_sharding, piece_lattice, quality_rules as rules_of, suffix_dedup, warc_archive)
from skyledger.llm.line_index import LineIndex
from skyledger.llm.tables import read_table, stored
from skyledger.session import new_run_dir


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the document id as text, modulo ``divisor``; it splits documents into folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start elsewhere."""
    found = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = latent_neighbours.learn(documents, read_table(spark, data_dir, "labels"), id_remainder(3) != 1)
    scored = documents.select("doc_id", (id_remainder(3) == 1).alias("held_out"),
                              latent_neighbours.scorer(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary, and whether they decode to its text."""
    return piece_lattice.encode(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the table."""
    documents = read_table(spark, data_dir, "documents")
    model = language_chain.learn(documents, id_remainder(5) != 0)
    return documents.select("doc_id", (id_remainder(5) == 0).alias("held_out"),
                            language_chain.identifier(spark, model)("text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that each one is linked with by similar word shingles."""
    return jaccard_join.link_documents(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version of it, and how alike they are."""
    return bloom_lookup.fingerprints(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    return bestfit_packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of near-equal bytes, equal texts together."""
    found = minimax_sharding.shard_documents(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    statistics = stored(rules_of.text_statistics(read_table(spark, data_dir, "documents")), "text_statistics")
    rules = rules_of.rules_from_labels(statistics, read_table(spark, data_dir, "labels"))
    return rules_of.judged(statistics, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    path = new_run_dir(spark, "page_archives")
    pages = read_table(spark, data_dir, "pages")
    if pages.isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, "
                                         "record_type string, refers_to long")
    warc_archive.write_archives(pages, path)
    number = lambda c: F.try_to_number(F.element_at(F.split(c, ":"), -1), F.lit("S9999999999999999999")).cast("long")
    return warc_archive.read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds too."""
    documents = read_table(spark, data_dir, "documents")
    index = LineIndex(spark, new_run_dir(spark, "line_index"))
    index.add(documents)
    return index.without_repeats(documents).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
