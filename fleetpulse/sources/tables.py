"""Declared schemas of the warehouse tables and the readers that apply them.

Every table is read with its declared ``StructType`` so no job depends on
schema inference, and column pruning and filter pushdown reach the Parquet scan.
A table is stored either as ``<root>/<name>.parquet`` (one file or a folder of
part files) or as a folder ``<root>/<name>`` (for example partitioned by dbid).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "snapshots": _schema(
        ("dbid", T.LongType()), ("instance_number", T.IntegerType()), ("snap_id", T.LongType()),
        ("startup_time", TS), ("begin_interval_time", TS), ("end_interval_time", TS),
        ("flush_elapsed_us", T.LongType()), ("snap_level", T.IntegerType()),
        ("error_count", T.IntegerType()), ("status", T.IntegerType())),
    "db_instances": _schema(
        ("dbid", T.LongType()), ("instance_number", T.IntegerType()), ("startup_time", TS),
        ("instance_name", T.StringType()), ("host_name", T.StringType()),
        ("db_name", T.StringType()), ("version", T.StringType()),
        ("platform_name", T.StringType())),
    "stat_values": _schema(
        ("dbid", T.LongType()), ("instance_number", T.IntegerType()), ("snap_id", T.LongType()),
        ("stat_class", T.StringType()), ("stat_id", T.LongType()),
        ("stat_name", T.StringType()), ("value", T.LongType())),
    "system_events": _schema(
        ("dbid", T.LongType()), ("instance_number", T.IntegerType()), ("snap_id", T.LongType()),
        ("event_id", T.LongType()), ("event_name", T.StringType()),
        ("wait_class", T.StringType()), ("total_waits", T.LongType()),
        ("time_waited_micro", T.LongType())),
    "iostat_detail": _schema(
        ("dbid", T.LongType()), ("instance_number", T.IntegerType()), ("snap_id", T.LongType()),
        ("function_id", T.IntegerType()), ("function_name", T.StringType()),
        ("filetype_id", T.IntegerType()), ("filetype_name", T.StringType()),
        *[(name, T.LongType()) for name in (
            "small_read_megabytes", "small_write_megabytes", "large_read_megabytes",
            "large_write_megabytes", "small_read_reqs", "small_write_reqs",
            "large_read_reqs", "large_write_reqs")]),
    "sqlstats": _schema(
        ("dbid", T.LongType()), ("instance_number", T.IntegerType()), ("snap_id", T.LongType()),
        ("sql_id", T.StringType()), ("plan_hash_value", T.LongType()),
        ("optimizer_cost", T.LongType()), ("sql_profile", T.StringType()),
        ("module", T.StringType()), ("parsing_schema_name", T.StringType()),
        *[(name, T.LongType()) for name in (
            "executions_delta", "disk_reads_delta", "sorts_delta", "rows_processed_delta",
            "buffer_gets_delta", "cpu_time_delta", "elapsed_time_delta",
            "physical_read_bytes_delta", "fetches_delta", "cell_uncompressed_bytes_delta")]),
    "workload_reports": _schema(("path", T.StringType()), ("html", T.StringType())),
    "stays": _schema(
        ("source_stay_id", T.LongType()), ("stay_id", T.LongType()), ("source", T.StringType()),
        ("from_date", T.DateType()), ("to_date", T.DateType()), ("stay_type", T.IntegerType())),
    "stay_services": _schema(
        ("source_stay_id", T.LongType()), ("kind", T.StringType()),
        ("service_id", T.LongType()), ("tariff_id", T.LongType()),
        ("from_date", T.DateType()), ("to_date", T.DateType()),
        ("tariff_amount", MONEY), ("entered_price", MONEY), ("discount", MONEY),
        ("discount_pct", MONEY), ("inserted", TS), ("updated", TS),
        ("inserted_by", T.StringType()), ("updated_by", T.StringType())),
    "stay_overrides": _schema(
        ("source_stay_id", T.LongType()), ("site_id", T.LongType()),
        ("service_code", T.StringType()), ("tariff_code", T.StringType()),
        ("from_date", T.DateType()), ("to_date", T.DateType()),
        ("tariff_amount", MONEY), ("entered_price", MONEY)),
    "services": _schema(
        ("service_id", T.LongType()), ("site_id", T.LongType()),
        ("service_code", T.StringType()), ("label", T.StringType())),
    "tariffs": _schema(
        ("tariff_id", T.LongType()), ("site_id", T.LongType()), ("service_code", T.StringType()),
        ("from_date", T.DateType()), ("to_date", T.DateType())),
    "backup_files": _schema(
        ("file_id", T.LongType()), ("session_id", T.LongType()), ("dbid", T.LongType()),
        ("thread", T.IntegerType()), ("file_type", T.StringType()),
        ("incremental_level", T.IntegerType()), ("start_time", TS), ("end_time", TS),
        ("status", T.StringType()), ("input_bytes", T.LongType()), ("output_bytes", T.LongType()),
        ("file_name", T.StringType()), ("sequence", T.LongType()), ("resetlogs_time", TS),
        ("applied", T.StringType())),
    "data_file_usage": _schema(
        ("dbid", T.LongType()), ("tablespace_name", T.StringType()), ("file_id", T.IntegerType()),
        ("sampled_on", T.DateType()), ("bytes", T.LongType()), ("free_bytes", T.LongType()),
        ("max_bytes", T.LongType())),
    "nfs_samples": _schema(
        ("host_name", T.StringType()), ("mount_point", T.StringType()), ("sampled_at", TS),
        ("type", T.StringType()),
        *[(name, T.DoubleType()) for name in ("op_s", "kb_s", "kb_op", "avg_rtt_ms", "avg_exe_ms")]),
    "collected_lines": _schema(
        ("run_id", T.LongType()), ("kind", T.StringType()), ("source", T.StringType()),
        ("collected_at", TS), ("line_no", T.IntegerType()), ("line", T.StringType())),
}

# Natural keys: rows equal on these columns are copies of one another.
KEYS: dict[str, list[str]] = {
    "snapshots": ["dbid", "instance_number", "snap_id"],
    "db_instances": ["dbid", "instance_number", "startup_time"],
    "stat_values": ["dbid", "instance_number", "snap_id", "stat_id"],
    "system_events": ["dbid", "instance_number", "snap_id", "event_id"],
    "iostat_detail": ["dbid", "instance_number", "snap_id", "function_id", "filetype_id"],
    "sqlstats": ["dbid", "instance_number", "snap_id", "sql_id", "plan_hash_value"],
}

SERIES = ["dbid", "instance_number"]
SNAP_KEY = ["dbid", "instance_number", "snap_id"]
INCARNATION = ["dbid", "instance_number", "startup_time"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any filesystem Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


def read_labelled(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` gathered from many extracts, stored as ``<root>/<name>/origin=<label>``;
    each row carries its ``origin``."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("origin", T.StringType())])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}")


@dataclass(frozen=True)
class History:
    """The workload-history tables of a fleet, as lazy DataFrames."""

    snapshots: DataFrame
    instances: DataFrame
    stat_values: DataFrame
    system_events: DataFrame
    iostat: DataFrame
    sqlstats: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "History":
        return cls(
            snapshots=read_table(spark, root, "snapshots"),
            instances=read_table(spark, root, "db_instances"),
            stat_values=read_table(spark, root, "stat_values"),
            system_events=read_table(spark, root, "system_events"),
            iostat=read_table(spark, root, "iostat_detail"),
            sqlstats=read_table(spark, root, "sqlstats"),
        )


@dataclass(frozen=True)
class Billing:
    """The stay-billing staging tables."""

    stays: DataFrame
    services_lines: DataFrame
    overrides: DataFrame
    services: DataFrame
    tariffs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Billing":
        return cls(
            stays=read_table(spark, root, "stays"),
            services_lines=read_table(spark, root, "stay_services"),
            overrides=read_table(spark, root, "stay_overrides"),
            services=read_table(spark, root, "services"),
            tariffs=read_table(spark, root, "tariffs"),
        )
