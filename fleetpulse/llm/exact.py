"""Exact duplicates: equal texts, found by combining copies in three steps."""

from __future__ import annotations

import hashlib

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

from fleetpulse.llm.store import unused_name

SALTS = 16


def _normal(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()  # bytes.lower() maps A-Z only


@pandas_udf(StringType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of the text with A-Z lower-cased, as lowercase hex; null counts as empty."""
    return texts.map(lambda t: hashlib.sha256(_normal(t)).hexdigest())


@pandas_udf(BinaryType())
def text_body(texts: pd.Series) -> pd.Series:
    """The whole normalised text, compressed: equal exactly where the texts are equal."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda t: squeeze(_normal(t)))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``text_sha256, body_key, keep_id, group_size``.

    Each task first combines its own copies, then groups are merged per digest and
    salt (the number of the task, modulo ``SALTS``), then the winners of all salts are
    combined. The whole text is part of the key every time, so a shared digest alone
    never joins two texts, and a text that fills a third of the table reaches a task
    as one row per upstream task, not as its copies.
    """
    rows = docs.select(
        "doc_id", text_digest("text").alias("text_sha256"), text_body("text").alias("body"),
        (F.spark_partition_id() % SALTS).alias("salt"))
    merged = (rows.groupBy("text_sha256", "body", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return (merged.groupBy("text_sha256", "body")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .withColumn("body_key", F.xxhash64("body")).drop("body"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text``), which document of its group of copies stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal when
    identical after lower-casing A-Z; a null text counts as empty, and empty texts are
    copies of each other. The largest ``doc_id`` stays. Rows that repeat both ``doc_id``
    and text are one document and share its decision; a null ``doc_id`` stays only where
    the whole group has none. Other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select("doc_id", text_digest("text").alias("text_sha256"),
                       F.xxhash64(text_body("text")).alias("body_key"))
    return (rows.join(copy_groups(docs), ["text_sha256", "body_key"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of equal texts.

    The row with the largest ``doc_id`` stays; of rows that repeat this ``doc_id`` with
    an equal text, one stays.
    """
    digest, body, place = (unused_name(docs, n) for n in ("text_digest", "body_key", "place"))
    groups = copy_groups(docs).select(F.col("text_sha256").alias(digest), F.col("body_key").alias(body),
                                      F.col("keep_id").alias(place))
    rows = docs.withColumns({digest: text_digest("text"), body: F.xxhash64(text_body("text"))})
    same = ((rows[digest] == groups[digest]) & (rows[body] == groups[body])
            & rows["doc_id"].eqNullSafe(groups[place]))
    first = Window.partitionBy(digest, body, "doc_id").orderBy(F.lit(0))
    return (rows.join(groups, same, "left_semi").withColumn(place, F.row_number().over(first))
            .filter(F.col(place) == 1).select(*[F.col(f"`{c}`") for c in docs.columns]))
