"""The stored backup, storage and log tables in the shapes that the operations reports take."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timefn import epoch_seconds_floor
from fleetpulse.plans.labels import latest_incarnation
from fleetpulse.plans.logs import listener_time
from fleetpulse.sources.tables import read_table


@dataclass(frozen=True)
class Catalog:
    """Reads the tables below ``root``; copies of a row count once."""

    spark: SparkSession
    root: str

    def _table(self, name: str, key: list[str]) -> DataFrame:
        return read_table(self.spark, self.root, name).dropDuplicates(key)

    def databases(self) -> DataFrame:
        """(dbid, db_name) of every database."""
        return (read_table(self.spark, self.root, "db_instances").groupBy("dbid")
                .agg(F.max_by("db_name", "startup_time").alias("db_name")))

    def backup_sets(self) -> DataFrame:
        sets = self._table("backup_files", ["file_id"]).filter(F.col("file_type") != "R")
        return sets.join(self.databases(), "dbid").select(
            "db_name", "session_id", F.col("file_type").alias("backup_type"),
            "incremental_level", F.col("input_bytes").alias("original_input_bytes"), "output_bytes", "start_time",
            F.col("end_time").alias("completion_time"), F.col("file_name").alias("path"))

    def backup_listing(self) -> DataFrame:
        """Finished backup pieces with their kind: archivelog, level0 or level1."""
        full = (F.col("backup_type") == "D") & (F.coalesce("incremental_level", F.lit(0)) == 0)
        kind = F.when(F.col("backup_type") == "L", "archivelog").when(full, "level0").otherwise("level1")
        return (self.backup_sets().filter(F.col("completion_time").isNotNull())
                .select("db_name", "path", kind.alias("kind"), F.col("completion_time").alias("backup_time")))

    def archived_logs(self) -> DataFrame:
        logs = self._table("backup_files", ["file_id"]).filter(F.col("file_type") == "R")
        return logs.join(self.databases(), "dbid").select("db_name", "thread", "sequence", "applied", "resetlogs_time")

    def log_resets(self) -> DataFrame:
        """The current log reset of each database."""
        return self.archived_logs().groupBy("db_name").agg(F.max("resetlogs_time").alias("resetlogs_time"))

    def _files_now(self) -> DataFrame:
        """Data files on the last day on which their database was sampled."""
        usage = self._table("data_file_usage", ["dbid", "file_id", "sampled_on"])
        last = usage.groupBy("dbid").agg(F.max("sampled_on").alias("sampled_on"))
        return usage.join(last, ["dbid", "sampled_on"]).join(self.databases(), "dbid")

    def data_files(self) -> DataFrame:
        """Data files, told with the host of the database's first instance."""
        hosts = (latest_incarnation(read_table(self.spark, self.root, "db_instances")).groupBy("dbid")
                 .agg(F.min_by("host_name", "instance_number").alias("host_name")))
        return (self._files_now().join(hosts, "dbid")
                .select("db_name", "host_name", "tablespace_name", "bytes"))

    def free_space(self) -> DataFrame:
        return (self._files_now().filter(F.col("free_bytes").isNotNull())
                .select("db_name", "tablespace_name", F.col("free_bytes").alias("bytes")))

    def segments(self) -> DataFrame:
        occupied = F.col("bytes") - F.coalesce("free_bytes", F.lit(0))
        return self._files_now().select("db_name", "tablespace_name", occupied.alias("bytes"))

    def file_system_samples(self) -> DataFrame:
        """Samples with the ``source`` they belong to and their order ``seq`` in minutes."""
        return (self._table("nfs_samples", ["host_name", "mount_point", "sampled_at", "type"])
                .withColumn("source", F.concat_ws(":", "host_name", "mount_point"))
                .withColumn("seq", F.floor(epoch_seconds_floor("sampled_at") / F.lit(60)).cast("long")))

    def script_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "collected_lines").filter(F.col("kind") == "script")

    def listener_lines(self) -> DataFrame:
        """Listener log lines with the time they tell, else the time of their collection."""
        lines = read_table(self.spark, self.root, "collected_lines").filter(F.col("kind") == "listener")
        told = listener_time(F.substring("line", 1, 20))
        return lines.select(F.col("source").alias("host"), F.coalesce(told, "collected_at").alias("day"), "line")
