"""From raw documents to training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns they came with; the last one returns where each piece
of a document lies in the training sequences. :func:`run` writes the result of
every stage to the folder of ``spark.checkpoint.dir`` and reads it again, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsentry.llm import decontaminate, jobs, packing, pseudonyms, quality, simhash
from loadsentry.session import ensure_checkpoint_dir, new_work_dir


def apply_apart(operator: Callable[[DataFrame], DataFrame], docs: DataFrame, results: Collection[str]) -> tuple[DataFrame, list[Column]]:
    """``operator(docs)``, and the columns of ``docs`` in it, also those that are named like one of its ``results``."""
    own = {c: f"_own_{c}" for c in docs.columns if c in results}
    return operator(docs.withColumnsRenamed(own)), [F.col(own.get(c, c)).alias(c) for c in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    judged, columns = apply_apart(quality.quality_rules, docs, [*quality.MEASURES, "base_failed", "kept"])
    return judged.where("kept").select(columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest ``doc_id``.

    Exactly one row of each group stays, also where ids repeat or are null; a
    row with an id goes before those without.
    """
    ensure_checkpoint_dir(spark)
    # Row numbers are only the same in both uses below if they are written.
    path = f"{new_work_dir(spark, 'numbered')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    ranked = rows.select(F.struct(F.isnull("doc_id").alias("without"), "doc_id", "_row").alias("_rank"), "text")
    copies = simhash.simhash_groups(ranked, shingle_words=4, max_bits=4, key="_rank").where("_rank > component_id")
    return rows.join(copies.select("_rank._row"), "_row", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    ensure_checkpoint_dir(spark)
    benchmark = jobs.table(spark, data_dir, "benchmark")
    found, columns = apply_apart(lambda d: decontaminate.benchmark_overlap(d, benchmark), docs,
                                 ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])
    return found.where(~F.col("contaminated")).select(columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; ``n_chars`` follows the text."""
    key = jobs.pseudonym_key(spark)
    changed, columns = apply_apart(lambda d: pseudonyms.pseudonymize(d, key), docs, ["n_replaced"])
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document, or piece of one, its place in sequences of 1024 tokens."""
    ensure_checkpoint_dir(spark)
    return packing.pack(packing.token_pieces(docs, jobs.vocabulary()).checkpoint())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, on the ``documents`` table below ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
