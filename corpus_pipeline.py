"""From raw documents to token ids for training: five stages, each written and read again.

Every stage takes (spark, documents, folder of tables) and returns the documents it
keeps, with the same columns; the last returns their token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from routeprivacy.llm.byte_pairs import encode_documents
from routeprivacy.llm.decontaminate import drop_contaminated
from routeprivacy.llm.grades import keep_sound
from routeprivacy.llm.near_copies import keep_one_each
from routeprivacy.llm.secrets import mask_secrets
from routeprivacy.sources.tables import read_table, work_folder


def sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_sound(docs, read_table(spark, sf_dir, "labels"))


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as byte-pair token ids."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", sound_texts),
    ("n-gram Jaccard join", single_copies),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret scans", without_secrets),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a Parquet table of its own."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_folder(spark, 'corpus')}-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
