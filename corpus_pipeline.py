"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on, with the same columns; the last returns where each piece of
each document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bestfit_packing, jaccard_join, language_chain, latent_neighbours, suffix_dedup
from skyledger.llm.queries import tokenizer_path
from skyledger.llm.tables import read_table, stored

#: A text in several languages is kept while one of them has this share of its letters.
LEAST_LANGUAGE_SHARE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly of good quality."""
    model = latent_neighbours.learn(docs, read_table(spark, data_dir, "labels"))
    return docs.where(latent_neighbours.scorer(spark, model)("text") >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are mostly in one of the corpus's languages."""
    found = language_chain.identifier(spark, language_chain.learn(docs))("text")
    marked = docs.withColumn("_found", found)
    clear = (F.col("_found.lang_pred") != language_chain.UNDETERMINED) & (F.col("_found.score") >= LEAST_LANGUAGE_SHARE)
    return marked.where(clear).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group linked by similar word shingles."""
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = jaccard_join.link_documents(keyed, id_col="_key")
    kept = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long passages that occur elsewhere; those with nothing left go."""
    found = suffix_dedup.remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(suffix_dedup.whole_characters("kept"))
    cut = found.select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token pieces of the documents and their places in training sequences."""
    return bestfit_packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
