"""Keep the report extract current while report files arrive.

Every batch notes the path and the digest of each report, and parses only reports whose digest no
earlier batch has parsed. From these two logs it then rewrites the parts of the result that the
batch touches: ``reports``, one row per distinct report, and ``copies``, the other paths that hold the
same report. Both are partitioned by the first digit of the digest. A batch that is replayed after a stop
overwrites its own notes, so nothing is lost or counted twice, and the order of arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.plans.reports import SUMMARY_COLUMNS, html_reports, report_summary
from fleetpulse.sources.tables import SCHEMAS, path_exists
from fleetpulse.streaming.vcpu_incremental import as_glob

PATHS = "digest string, path string, part string, batch bigint"


def _summary_schema(spark: SparkSession) -> str:
    return report_summary(spark.createDataFrame([], SCHEMAS["workload_reports"]))._jdf.schema().toDDL()


def _process(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> None:
    reports = html_reports(batch).withColumn("digest", F.sha2("html", 256))
    part = F.substring("digest", 1, 1).alias("part")
    (reports.select("digest", "path", part).distinct().write.mode("overwrite").partitionBy("part")
     .parquet(f"{folder}/paths/batch={batch_id}"))
    parsed = f"digest string, {_summary_schema(spark)}, part string, batch bigint"
    if path_exists(spark, f"{folder}/parsed"):
        known = spark.read.schema(parsed).parquet(f"{folder}/parsed").filter(F.col("batch") != batch_id)
        reports = reports.join(known.select("digest"), "digest", "left_anti")
    new = reports.groupBy("digest").agg(F.min_by("html", "path").alias("html"))
    # the digest travels as the path: it ends like a report's name, so that the parser takes it
    fields = report_summary(new.select(F.concat("digest", F.lit(".html")).alias("path"), "html"))
    (fields.withColumn("digest", F.substring("path", 1, 64)).withColumn("part", F.substring("path", 1, 1))
     .write.mode("overwrite").partitionBy("part").parquet(f"{folder}/parsed/batch={batch_id}"))

    paths = spark.read.schema(PATHS).parquet(f"{folder}/paths")
    touched = paths.filter(F.col("batch") == batch_id).select("part").distinct()
    paths = paths.join(touched, "part", "left_semi").select("part", "digest", "path").distinct()
    held = paths.groupBy("digest").agg(F.min("path").alias("path"), (F.count("*") - 1).alias("copies"))
    rows = spark.read.schema(parsed).parquet(f"{folder}/parsed").join(touched, "part", "left_semi").drop("path", "batch")
    copies = paths.join(held.select("digest", F.col("path").alias("copy_of")), "digest").filter("path <> copy_of")
    # a part without copies keeps a row without a path, which replaces its old rows
    copies = touched.join(copies, "part", "left")
    for name, table in (("reports", rows.join(held, "digest")), ("copies", copies)):
        (table.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(f"{folder}/{name}"))


def start_report_intake(spark: SparkSession, reports_path: str, folder: str, max_files_per_trigger: int | None = 1000,
                        available_now: bool = True):
    """Start taking in report rows (``path, html``) that arrive as Parquet files; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(SCHEMAS["workload_reports"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(as_glob(reports_path)).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(lambda df, i: _process(spark, df, i, folder)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_intake(spark: SparkSession, folder: str) -> DataFrame:
    """The current extract: the fields of ``report_summary`` per distinct report, and its number of ``copies``."""
    schema = f"digest string, {_summary_schema(spark)}, copies bigint, part string"
    return (spark.read.schema(schema).parquet(f"{folder}/reports")
            .select("path", "copies", *SUMMARY_COLUMNS[1:], "missing_sections"))


def read_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Paths that hold the same report as a lesser path: ``path, copy_of``."""
    return (spark.read.schema("digest string, path string, copy_of string, part string").parquet(f"{folder}/copies")
            .filter("path is not null").select("path", "copy_of"))
