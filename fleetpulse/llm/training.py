"""Bounded training samples for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_sample(labels: DataFrame, docs: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` documents with a label, in equal parts from each label where it has enough.

    ``labels`` has ``doc_id`` and ``label``; ids are picked by a hash, and only the chosen
    documents' texts are kept. Returns ``doc_id, text, label``. A label's rows are first thinned by the hash to
    about twice ``rows``, where they are read, so few rows move however common a label is. Rows with a null
    id or label are left out; an id with several labels counts once.
    """
    named = labels.select("doc_id", "label").filter("label is not null and doc_id is not null")
    # with more labels than rows, only the first ones get a turn, so no others are needed
    sizes = F.broadcast(named.groupBy("label").agg(F.count("*").alias("labelled")).orderBy("label").limit(rows))
    thinned = (named.join(sizes, "label")
               .withColumn("order", F.xxhash64("doc_id", F.lit("sample")))
               .filter(F.pmod("order", "labelled") < 2 * rows))
    turn = F.row_number().over(Window.partitionBy("label").orderBy("order", "doc_id"))
    chosen = (thinned.withColumn("turn", turn).filter(F.col("turn") <= rows)
              .orderBy("turn", "label").limit(rows).groupBy("doc_id").agg(F.min("label").alias("label")))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` ids
