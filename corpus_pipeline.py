"""Documents to packed training sequences, in five stages with a stored table after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.exact import without_copies
from fleetpulse.llm.jobs import vocabulary
from fleetpulse.llm.language import fit_language_model, has_letter, identify_language
from fleetpulse.llm.mixing import mixed_documents
from fleetpulse.llm.packing import pack_sequences
from fleetpulse.llm.simhash import without_near_duplicates
from fleetpulse.llm.store import stored, unused_name


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time: whole documents are long, and workers keep what a batch took."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text has no letter; a missing ``lang`` becomes the predicted one.

    Without labelled documents to learn from, a missing ``lang`` stays missing.
    """
    small_batches(spark)
    model = fit_language_model(docs)
    if model is None:
        return docs.filter(has_letter(F.col("text")))
    found = unused_name(docs, "found")
    judged = docs.withColumn(found, identify_language(docs, model))
    return (judged.filter(F.col(found)["score"] > 0)
            .withColumn("lang", F.coalesce("lang", F.col(found)["lang_pred"])).select(*docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    small_batches(spark)
    return without_copies(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    small_batches(spark)
    return pack_sequences(docs, vocabulary())


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_fingerprints),
    ("source mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``documents`` in the folder ``root``; each reads what the one before has stored."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
