"""Ingest host sampler output: keep sample lines and append them to daily partitions.

The sampler appends a line per sample to files in a folder, mixed with header
lines. Spark's file source only picks up complete files, so a file must be
closed before it is dropped into the watched folder. Sample lines are those
that hold a clock time (``HH:MM:SS``); the day partition comes from the date at
the start of the line when there is one, else from the file's modification day.
Progress lives in the checkpoint, so a restarted ingest adds no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLOCK = r"\b[0-2][0-9]:[0-5][0-9]:[0-5][0-9]\b"
LEADING_DATE = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"


def sample_lines(lines: DataFrame) -> DataFrame:
    """Keep lines holding a clock time and attach their source file and day."""
    day_in_line = F.to_date(F.nullif(F.regexp_extract("value", LEADING_DATE, 1), F.lit("")))
    return (lines.filter(F.col("value").rlike(CLOCK))
                 .select(F.col("value").alias("line"),
                         F.col("_metadata.file_path").alias("source"),
                         F.coalesce(day_in_line,
                                    F.to_date(F.col("_metadata.file_modification_time")))
                         .alias("day")))


def start_ingest(spark: SparkSession, src: str, dst: str, checkpoint: str,
                 available_now: bool = True):
    """Append the sample lines of files arriving in ``src`` to ``dst``, partitioned by day."""
    lines = spark.readStream.option("recursiveFileLookup", "true").text(src)
    writer = (sample_lines(lines).writeStream.format("parquet")
              .option("path", dst).option("checkpointLocation", checkpoint)
              .partitionBy("day").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
