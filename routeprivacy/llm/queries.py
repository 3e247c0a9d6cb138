"""Ready-made runs of the corpus operators over a folder of Parquet tables, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeprivacy.llm.byte_pairs import round_trip
from routeprivacy.llm.decontaminate import contamination
from routeprivacy.llm.grades import grade_texts, rated_texts, ratings_of, train_grades
from routeprivacy.llm.licenses import scan_licenses
from routeprivacy.llm.near_copies import Similarity, near_copies
from routeprivacy.llm.packing import packed_sequences, piece_checksums
from routeprivacy.llm.quality_rules import judge_quality
from routeprivacy.llm.secrets import secret_spans
from routeprivacy.llm.token_files import token_checksums
from routeprivacy.llm.url_filter import filter_urls
from routeprivacy.llm.url_labels import hand_labelled
from routeprivacy.sources.tables import read_table


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: four-word shingles, at least 85 % of them in common."""
    return near_copies(read_table(spark, folder, "documents"), Similarity(words=4, percent=85))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials stand in every document."""
    return secret_spans(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices every document carries."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, from a model trained on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = train_grades(rated_texts(documents, ratings_of(read_table(spark, folder, "labels"))))
    return grade_texts(documents, model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the weighted vote of the quality rules."""
    return judge_quality(read_table(spark, folder, "documents")).drop("posterior")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's address is allowed; the model learns from addresses labelled by hand."""
    return filter_urls(read_table(spark, folder, "pages"), hand_labelled(spark))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written for it."""
    return token_checksums(read_table(spark, folder, "documents"))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip(read_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in the training sequences packed from them."""
    return piece_checksums(packed_sequences(read_table(spark, folder, "documents")))
