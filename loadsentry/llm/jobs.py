"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole Parquet tables below
``data_dir`` (``documents``, ``benchmark``, ``pages``) and returns one row per
document or page, or per piece of a document.
"""

from __future__ import annotations

import os
from pathlib import Path
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.llm import (
    decontaminate, impacts, language, lexical, licenses, packing, pseudonyms, quality, scoring, simhash, wrappers,
)
from loadsentry.session import ensure_checkpoint_dir


# The session's key for pseudonyms; plans and event logs hide what follows the mark.
SECRET_SETTING, SECRET_MARK = "spark.loadsentry.pseudonym.key", "pseudonym-key:"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, and the measures behind each verdict."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    ensure_checkpoint_dir(spark)
    measured = quality.text_measures(docs).drop("text").checkpoint()
    return quality.judge(measured).select("doc_id", *quality.MEASURES, "base_failed", "kept")


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 1024 tokens."""
    ensure_checkpoint_dir(spark)
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), vocabulary()).checkpoint()
    return packing.pack(pieces)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is copied from the benchmark, and from how many of its items."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate.benchmark_overlap(docs, table(spark, data_dir, "benchmark")).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in few bits."""
    ensure_checkpoint_dir(spark)
    return simhash.simhash_groups(table(spark, data_dir, "documents"))


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = language.train_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences the documents name, and where."""
    return licenses.license_scan(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def pseudonym_key(spark: SparkSession) -> str:
    """The configured key, or a new one that nobody knows: then equal values are linked within this run alone."""
    return SECRET_MARK + (spark.conf.get(SECRET_SETTING, None) or token_hex(32))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with card, phone and other personal numbers, dates, mail addresses and access keys replaced."""
    return pseudonyms.pseudonymize(table(spark, data_dir, "documents"), pseudonym_key(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    ensure_checkpoint_dir(spark)
    return wrappers.extract_main_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under models of six sevenths of the corpus."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    return scoring.text_scores(docs.withColumn("held_out", held_out), ~F.col("held_out"), vocabulary())


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return lexical.search_documents(docs, table(spark, data_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    found = impacts.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
