"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetpulse.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read compressed, column-pruned files that outlive lost
    executors instead of repeating the work. The folder belongs to this session
    and goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = shared_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet, for a helper column beside the caller's own."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
