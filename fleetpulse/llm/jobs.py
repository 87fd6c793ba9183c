"""Corpus preparation jobs over a folder of tables, ready to run: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.exact import exact_duplicates
from fleetpulse.llm.language import predict_languages
from fleetpulse.llm.mixing import taken_words
from fleetpulse.llm.packing import pack_sequences
from fleetpulse.llm.passages import shared_passages
from fleetpulse.llm.quality import judge_quality
from fleetpulse.llm.search import search_documents
from fleetpulse.llm.simhash import near_duplicates
from fleetpulse.llm.toxicity import grade_toxicity
from fleetpulse.llm.urls import judge_urls
from fleetpulse.llm.vectors import near_duplicate_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> bytes:
    """The byte-level BPE vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(_table(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_table(spark, root, "documents"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return taken_words(_table(spark, root, "documents"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return near_duplicates(_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed token sequences."""
    pieces = pack_sequences(_table(spark, root, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(_table(spark, root, "pages"))


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near copies among all embeddings."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return shared_passages(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every document, learned from the labelled ones."""
    labels = _table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    return grade_toxicity(_table(spark, root, "documents"), labels)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document, and whether it is kept."""
    return judge_quality(_table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
