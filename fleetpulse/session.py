"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (auto-broadcast only below a measured threshold), splits skewed join
# partitions, and coalesces small shuffle partitions. Timestamps carry no zone,
# so the session zone is pinned to UTC to keep date functions stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # let a join reuse a partitioning on a subset of its keys, so the counter jobs'
    # one exchange by (dbid, instance_number, bucket) serves join, pivot and windows
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    Jobs that must write intermediate tables (a merged repository, a rewritten
    history) put them under ``spark.checkpoint.dir``, or, where that is unset,
    under the session's table warehouse (``spark.sql.warehouse.dir``); never in
    a machine-local folder: a cluster without shared storage for them is refused.
    """
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        if base.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{base} is a folder of one machine: set spark.checkpoint.dir to shared storage")
    return f"{base.rstrip('/')}/fleetpulse/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Cut the lineage of ``df`` that several branches of a plan reuse.

    With a checkpoint folder configured this is a reliable (eager) checkpoint,
    which survives lost executors; otherwise the rows are written as a table in
    the shared folder and read back. Never a local checkpoint.
    """
    spark = df.sparkSession
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = shared_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
