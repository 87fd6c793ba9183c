"""Keep the per-snapshot vCPU table current while snapshot and counter files arrive.

Both inputs are file streams, read in file order. One streaming query handles
them together so a micro-batch sees a consistent step of both:

1. The batch's rows are landed under ``<store>/<table>/batch=<id>``, partitioned by
   ``(dbid, instance_number, part)``, a part being ``SNAPS_PER_PART`` snapshot ids. A batch that is
   replayed after a failure overwrites its own folder, so landing is idempotent and the
   checkpoint decides exactly which files a batch covers.
2. Each touched instance is computed again from its earliest touched part on, and these parts
   replace the old ones in the result table. The first row of a part needs the counters of the kept
   snapshot before it. ``<store>/held`` notes which parts hold a kept row of each counter, so only the
   last such part is read as well, not the whole lookback.

A late snapshot therefore corrects its own row and the row after it, and a stop
followed by a restart neither loses nor repeats rows. New snapshots cost about a part of
reading each, whatever the length of the history; a batch takes up to a thousand files, so a
backlog is not computed file by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.timefn import days_before
from fleetpulse.operators.counters import counter_rows, kept_snapshots
from fleetpulse.plans import cpu
from fleetpulse.session import materialize
from fleetpulse.sources.tables import SCHEMAS, SERIES, SNAP_KEY, History, path_exists

INPUTS = ("snapshots", "stat_values")
SNAPS_PER_PART = 168
PART = [*SERIES, "part"]
RESULT = ("host_name string, instance_name string, snap_id bigint, end_interval_time timestamp_ntz, vcpu double, "
          "dbid bigint, instance_number int, part bigint")
TOUCHED = "dbid bigint, instance_number int, part bigint, batch bigint"
HELD = "counter string, dbid bigint, instance_number int, part bigint"


def as_glob(path: str) -> str:
    """``path`` as a glob matching only itself: a file stream source accepts a glob for a
    single file or a folder alike, while a plain file path is refused."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _tagged_stream(spark: SparkSession, table: str, path: str,
                   max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(as_glob(path))
    payload = {t: (F.struct(*[F.col(c) for c in SCHEMAS[t].fieldNames()]) if t == table
                   else F.lit(None).cast(SCHEMAS[t])) for t in INPUTS}
    return df.select(F.lit(table).alias("_table"), *[payload[t].alias(t) for t in INPUTS])


def _part() -> Column:
    return F.floor(F.col("snap_id") / SNAPS_PER_PART)


def _landed(spark: SparkSession, store: str, table: str) -> DataFrame:
    # dbid, instance_number and part are partition columns of the landed folders, so the
    # semi-join with the needed parts prunes files (dynamic partition pruning)
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("part", T.LongType()), T.StructField("batch", T.LongType())])
    return (spark.read.schema(schema).option("basePath", f"{store}/{table}")
            .parquet(f"{store}/{table}/batch=*").select(*SCHEMAS[table].fieldNames(), "part"))


def _parts_to_read(spark: SparkSession, store: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The parts to compute again after a batch, and the last part before them that holds each counter."""
    touched = spark.read.schema(TOUCHED).parquet(f"{store}/touched")
    since = touched.filter(F.col("batch") == batch_id).groupBy(*SERIES).agg(F.min("part").alias("since"))
    again = touched.join(since, SERIES).filter("part >= since").select(*PART).distinct()
    if not path_exists(spark, f"{store}/held"):
        return again, again.limit(0)
    held = spark.read.schema(HELD).parquet(f"{store}/held").filter("counter is not null")
    before = held.join(since, SERIES).filter("part < since").groupBy(*SERIES, "counter").agg(F.max("part").alias("part"))
    return again, before.select(*PART).distinct()


def _replace_parts(rows: DataFrame, path: str) -> None:
    (rows.repartition(*SERIES).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PART).parquet(path))


def _process(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, result: str,
             instances: DataFrame, params: dict) -> None:
    batch = batch.persist()
    for table in INPUTS:
        rows = batch.filter(F.col("_table") == table).select(f"{table}.*").withColumn("part", _part())
        (rows.repartition(*SERIES).write.mode("overwrite").partitionBy(*PART)
             .parquet(f"{store}/{table}/batch={batch_id}"))
    # Written to the store: what a batch touches stays off the driver, and the join with it
    # lets Spark skip the landed folders of everything else.
    keys = [F.coalesce(*[F.col(f"{t}.{c}") for t in INPUTS]).alias(c) for c in SNAP_KEY]
    (batch.select(*keys).select(*SERIES, _part().alias("part")).distinct().write.mode("overwrite")
          .parquet(f"{store}/touched/batch={batch_id}"))
    batch.unpersist()
    again, before = (materialize(parts, "parts") for parts in _parts_to_read(spark, store, batch_id))

    needed = again.union(before)
    snaps, stats = (_landed(spark, store, t).join(needed, PART, "left_semi").drop("part") for t in INPUTS)
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in ("system_events", "iostat_detail", "sqlstats")}
    h = History(snapshots=snaps, instances=instances, stat_values=stats, system_events=empty["system_events"],
                iostat=empty["iostat_detail"], sqlstats=empty["sqlstats"])
    # A part left without rows gets one that holds only its key, which replaces its old rows.
    _replace_parts(again.join(cpu.vcpu_usage(h, **params).withColumn("part", _part()), PART, "left"), result)
    kept = kept_snapshots(snaps, days_before(params["as_of"], params["days"]), params["clean"]).select(*SNAP_KEY)
    held = (counter_rows(stats, [cpu.DB_CPU, cpu.BG_CPU]).join(kept, SNAP_KEY, "left_semi")
            .select(*SERIES, _part().alias("part"), F.col("stat_name").alias("counter")).distinct())
    _replace_parts(again.join(held, PART, "left"), f"{store}/held")


def start_vcpu_incremental(spark: SparkSession, snapshots_path: str, stat_values_path: str,
                           instances: DataFrame, store: str, result: str, checkpoint: str,
                           as_of: str = "2026-03-31 00:00:00", days: float = 90,
                           uplift: float = 1.1, clean: bool = True,
                           max_files_per_trigger: int | None = 1000, available_now: bool = True):
    """Start the incremental vCPU query; returns the ``StreamingQuery``."""
    params = dict(as_of=as_of, days=days, uplift=uplift, clean=clean)
    stream = (_tagged_stream(spark, "snapshots", snapshots_path, max_files_per_trigger)
              .unionByName(_tagged_stream(spark, "stat_values", stat_values_path,
                                          max_files_per_trigger)))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, i: _process(spark, df, i, store, result, instances, params)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_result(spark: SparkSession, result: str) -> DataFrame:
    """The current vCPU result table, in the vcpu_usage column order."""
    cols = ["dbid", "instance_number", "host_name", "instance_name", "snap_id",
            "end_interval_time", "vcpu"]
    return (spark.read.schema(RESULT).parquet(result).filter(F.col("snap_id").isNotNull())
            .select(*cols))
