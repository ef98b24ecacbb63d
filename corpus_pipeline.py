"""Cleans a corpus and packs it for training, stage by stage.

Documents in no known language go, then those that break the quality rules,
then all but one of each group of near copies.  Secrets in what is left are
masked, and the texts are packed into token windows.  Every stage's result
is written to the shared work folder, so a later failure loses one stage.

Null, empty and blank texts have no language and go in the first stage.  Of
rows that repeat a doc_id and its text one stays.  Without documents, or
without any labelled language to learn from, nothing is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import read_documents
from tessera.llm.language_id import fit_language_models, keep_identified
from tessera.llm.near_duplicates import keep_one_of_each
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import keep_passing
from tessera.llm.secret_scan import mask_secrets
from tessera.session import work_dir

#: Texts whose shingle sets overlap by this much are near copies.
NEAR_COPY_PERCENT = 80


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_identified(docs, fit_language_models(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_passing(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs, NEAR_COPY_PERCENT)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scan", masked_secrets),
    ("packing", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_documents(spark, sf_dir), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
