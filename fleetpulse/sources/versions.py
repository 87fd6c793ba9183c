"""Partitioned tables that change together: readers see the state before a change or after it.

A state is a list of partitions with the folder that holds each. A change writes new folders beside
the old ones and then publishes the new list by renaming one small file. Until then nobody
reads what was written, so a job that stops halfway leaves everything as it was, and can
simply run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.tables import SCHEMAS, path_exists

SNAPS_PER_PART = 168
PARTITION = "table_name string, version string, dbid bigint, part bigint, rows bigint"


@dataclass(frozen=True)
class VersionedTables:
    """History tables under ``root``, stored by ``dbid`` and week of snapshot ids."""

    spark: SparkSession
    root: str

    def _files(self):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path, path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def latest(self) -> tuple[int, str | None]:
        """Number of the current state and the folder of its partition list; 0 and None before the first."""
        path, fs = self._files()
        if not path_exists(self.spark, f"{self.root}/current"):
            return 0, None
        name = max(f.getPath().getName() for f in fs.listStatus(path(f"{self.root}/current")))  # numbers have equal lengths
        return int(name.split("-")[0]), f"{self.root}/states/{name}"

    def partitions(self) -> DataFrame:
        """The current partitions of all tables, each with the ``version`` whose folder holds it."""
        _, state = self.latest()
        if state is None:
            return self.spark.createDataFrame([], PARTITION)
        return self.spark.read.schema(PARTITION).parquet(state)

    def stored(self, table: str, partitions: DataFrame) -> DataFrame:
        """The rows of ``partitions`` of ``table``, with all columns of both; other partitions are not read."""
        schema = f"{self.spark.createDataFrame([], SCHEMAS[table])._jdf.schema().toDDL()}, version string, part bigint"
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        return rows.join(partitions.filter(F.col("table_name") == table), ["version", "dbid", "part"])

    def read(self, table: str) -> DataFrame:
        """The current rows of ``table``."""
        return self.stored(table, self.partitions()).select(*SCHEMAS[table].fieldNames())

    def write(self, table: str, rows: DataFrame, version: str) -> DataFrame:
        """Store ``rows`` in folders of a new ``version`` and list its partitions. Readers don't see them yet."""
        part = F.floor(F.col("snap_id") / SNAPS_PER_PART)
        (rows.withColumn("part", part).repartition("dbid", "part").write.partitionBy("dbid", "part")
         .parquet(f"{self.root}/{table}/version={version}"))
        written = self.spark.read.schema("snap_id bigint, dbid bigint, part bigint").parquet(f"{self.root}/{table}/version={version}")
        return (written.groupBy("dbid", "part").agg(F.count("*").alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(version).alias("version"), "dbid", "part", "rows"))

    def publish(self, partitions: DataFrame, after: int) -> None:
        """Make ``partitions`` the current state, at once for all tables, unless another change came ``after`` the same one."""
        name = f"{after + 1:012d}-{uuid.uuid4().hex}"
        partitions.write.parquet(f"{self.root}/states/{name}")
        path, fs = self._files()
        if self.latest()[0] != after:
            raise RuntimeError("another change was published meanwhile; run this one again")
        marker = path(f"{self.root}/new-{name}")
        fs.create(marker, False).close()
        fs.mkdirs(path(f"{self.root}/current"))
        if not fs.rename(marker, path(f"{self.root}/current/{name}")):
            raise RuntimeError("the new state could not be published")


def new_version() -> str:
    return f"v{uuid.uuid4().hex}"
