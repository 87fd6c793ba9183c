"""Memory, inventory and capacity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import round_ratio
from fleetpulse.plans.cpu import BG_CPU, DB_CPU
from fleetpulse.plans.io import READ_BYTES, WRITE_BYTES
from fleetpulse.plans.labels import incarnations, latest_incarnation
from fleetpulse.sources.tables import INCARNATION, SERIES, SNAP_KEY, History

MIB = 1_048_576
PGA_PEAK = "maximum PGA allocated"
SGA_SIZES = ["sga_max_size", "sga_target"]
PGA_SIZES = ["pga_aggregate_limit", "pga_aggregate_target"]
MEMORY_PARAMETERS = ["sga_max_size", "sga_target", "pga_aggregate_target",
                     "pga_aggregate_limit", "memory_target", "memory_max_target"]


def peak_pga(h: History) -> DataFrame:
    """Largest 'maximum PGA allocated' ever seen per instance, in MiB."""
    snaps = h.snapshots.select(*SNAP_KEY).dropDuplicates(SNAP_KEY)
    pga = (h.stat_values.filter((F.col("stat_class") == "pgastat")
                                & (F.col("stat_name") == PGA_PEAK)
                                & F.col("value").isNotNull())
           .select(*SNAP_KEY, "value")
           .join(snaps, SNAP_KEY, "left_semi")
           .groupBy(*SERIES).agg(F.max("value").alias("_max")))
    names = latest_incarnation(h.instances).select(*SERIES, "instance_name")
    return (pga.join(names, SERIES, "left")
               .select(*SERIES, "instance_name",
                       round_ratio(F.col("_max"), F.lit(MIB), 2).alias("max_pga_mib")))


def last_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per (dbid, instance_number), its highest snap_id and that snapshot's startup_time."""
    last = F.max(F.struct("snap_id", "startup_time")).alias("_l")
    return (snapshots.groupBy(*SERIES).agg(last)
                     .select(*SERIES, F.col("_l.snap_id").alias("snap_id"),
                             F.col("_l.startup_time").alias("startup_time")))


def _parameters_at_last(h: History, names: list[str]) -> DataFrame:
    params = (h.stat_values.filter((F.col("stat_class") == "parameter")
                                   & F.col("stat_name").isin(names))
              .select(*SNAP_KEY, "stat_name", "value")
              .dropDuplicates(SNAP_KEY + ["stat_name"]))
    return params.join(last_snapshots(h.snapshots), SNAP_KEY)


def memory_settings(h: History) -> DataFrame:
    """At each instance's last snapshot, the larger SGA and the larger PGA setting."""
    p = _parameters_at_last(h, SGA_SIZES + PGA_SIZES).filter(F.col("value").isNotNull())
    agg = (p.groupBy(*SERIES, "startup_time")
            .agg(F.max(F.when(F.col("stat_name").isin(SGA_SIZES), F.col("value")))
                 .alias("max_sga_bytes"),
                 F.max(F.when(F.col("stat_name").isin(PGA_SIZES), F.col("value")))
                 .alias("max_pga_bytes"))
            .filter(F.col("max_sga_bytes").isNotNull() & F.col("max_pga_bytes").isNotNull()))
    labels = incarnations(h.instances).select(*INCARNATION, "host_name", "instance_name")
    return (agg.join(labels, INCARNATION)
               .select(*SERIES, "host_name", "instance_name", "max_sga_bytes", "max_pga_bytes"))


def memory_parameters(h: History) -> DataFrame:
    """Current SGA, PGA and total-memory settings per instance, in whole MiB."""
    p = _parameters_at_last(h, MEMORY_PARAMETERS)
    labels = incarnations(h.instances).select(*INCARNATION, "db_name")
    return (p.join(labels, INCARNATION)
             .select(*SERIES, "db_name", F.col("stat_name").alias("parameter_name"),
                     round_ratio(F.col("value"), F.lit(MIB), 0).cast("long").alias("value_mib")))


def version_inventory(h: History) -> DataFrame:
    """Per instance: database, host and release at its latest startup, sorted by host."""
    return (latest_incarnation(h.instances)
            .select(*SERIES, "db_name", "host_name", "instance_name", "version", "startup_time")
            .orderBy("host_name", "instance_name", *SERIES))


def capacity_counters(stat_values: DataFrame) -> DataFrame:
    """The few statistics that the capacity report is made of; stored, they spare its parts a scan of all facts each."""
    return stat_values.filter(F.col("stat_name").isin(
        DB_CPU, BG_CPU, READ_BYTES, WRITE_BYTES, PGA_PEAK, *SGA_SIZES, *PGA_SIZES))


def fleet_capacity_report(vcpu: DataFrame, throughput: DataFrame, pga: DataFrame,
                          settings: DataFrame) -> DataFrame:
    """Per instance: peak vCPU, peak I/O throughput, peak PGA and memory settings.

    The four inputs are stacked and reduced with one aggregate instead of three
    full outer joins; each input is already small (one row per snapshot or per
    instance) and the aggregate combines map-side.
    """
    def part(df, **cols):
        names = ["peak_vcpu", "peak_io_bytes_per_sec", "max_pga_mib", "max_sga_bytes",
                 "max_pga_bytes"]
        types = {"peak_vcpu": "double", "peak_io_bytes_per_sec": "double",
                 "max_pga_mib": "double", "max_sga_bytes": "long", "max_pga_bytes": "long"}
        return df.select(*SERIES, *[(cols[n] if n in cols else F.lit(None))
                                    .cast(types[n]).alias(n) for n in names])

    stacked = (part(vcpu, peak_vcpu=F.col("vcpu"))
               .unionByName(part(throughput, peak_io_bytes_per_sec=F.col("total_bytes_per_sec")))
               .unionByName(part(pga, max_pga_mib=F.col("max_pga_mib")))
               .unionByName(part(settings, max_sga_bytes=F.col("max_sga_bytes"),
                                 max_pga_bytes=F.col("max_pga_bytes"))))
    return stacked.groupBy(*SERIES).agg(
        F.max("peak_vcpu").alias("peak_vcpu"),
        F.max("peak_io_bytes_per_sec").alias("peak_io_bytes_per_sec"),
        F.max("max_pga_mib").alias("max_pga_mib"),
        F.max("max_sga_bytes").alias("max_sga_bytes"),
        F.max("max_pga_bytes").alias("max_pga_bytes"))
