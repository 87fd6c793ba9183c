"""Restart-aware differencing of cumulative counters.

Cumulative counters only grow within one incarnation of an instance and start
again near zero after a restart, so every difference is taken inside
``(dbid, instance_number, startup_time[, counter])`` ordered by ``snap_id``.
The window partition is one incarnation, whose size is bounded by the
snapshot retention, so no task ever holds an unbounded group.

Two shapes are supported:

* long rows, one counter per row (``long_deltas``), with a plain ``lag``;
* wide rows, several counters per snapshot (``pivot_present`` then
  ``wide_deltas``). A counter row that is absent from one snapshot must not
  break the chain: its next delta is taken against the previous snapshot that
  *has* the row. Each counter is therefore wrapped in a struct that is NULL
  only when the row is absent (a NULL value inside a present row stays a
  NULL value), and the previous present struct is found with
  ``last(..., ignorenulls=True)`` over the rows before the current one.

Hot incarnations are split: rows are grouped into buckets of
``SNAPS_PER_BUCKET`` consecutive snapshot ids, each bucket is its own window
partition, and the first rows of a bucket take their predecessor from a
per-bucket carry (the last present value of the earlier buckets, computed from
one summary row per bucket). The result is exact and no task ever holds more
than one bucket of one incarnation, however large the incarnation grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.sources.tables import INCARNATION, SERIES, SNAP_KEY


def kept_snapshots(snapshots: DataFrame, since: Column | None = None,
                   clean: bool = False, require_status: bool = False) -> DataFrame:
    """Snapshots that pass the lookback and quality filters, one row per snapshot key.

    ``since``: keep ``begin_interval_time > since`` (strict, as in a lookback).
    ``clean``: keep ``error_count < 1``; ``require_status`` also keeps ``status = 0``.
    """
    df = snapshots
    if since is not None:
        df = df.filter(F.col("begin_interval_time") > since)
    if clean:
        df = df.filter(F.col("error_count") < 1)
    if require_status:
        df = df.filter(F.col("status") == 0)
    return (df.select(*SNAP_KEY, "startup_time", "begin_interval_time", "end_interval_time")
              .dropDuplicates(SNAP_KEY))


SNAPS_PER_BUCKET = 2048
BUCKET = "_bucket"


def with_bucket(df: DataFrame, order: str = "snap_id") -> DataFrame:
    """Add the bucket of consecutive snapshot ids that splits a long incarnation."""
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(SNAPS_PER_BUCKET)).cast("long"))


def previous_present(df: DataFrame, keys: Sequence[str], struct_cols: Sequence[str],
                     order: str = "snap_id") -> DataFrame:
    """Add ``p_<c>``: the last non-NULL value of struct column ``c`` before each row,
    within ``keys`` ordered by ``order``, computed bucket by bucket with a carry."""
    df = with_bucket(df, order)
    keys = list(keys)
    fields = {c: df.schema[c].dataType.fieldNames() for c in struct_cols}
    summary = []
    for c in struct_cols:
        # scalar aggregates only (one per struct field), so Spark plans a hash aggregate
        last_at = F.when(F.col(c).isNotNull(), F.col(order))
        summary += [F.max_by(F.col(c)[f], last_at).alias(f"_l{j}_{c}")
                    for j, f in enumerate(fields[c])]
        summary.append(F.max(F.when(F.col(c).isNotNull(), F.lit(1))).alias(f"_lh_{c}"))
    per_bucket = df.groupBy(*keys, BUCKET).agg(*summary)
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)

    def last_struct(c):
        rebuilt = F.struct(*[F.col(f"_l{j}_{c}").alias(f) for j, f in enumerate(fields[c])])
        return F.when(F.col(f"_lh_{c}") == 1, rebuilt)
    carry = per_bucket.select(
        *keys, BUCKET,
        *[F.last(last_struct(c), ignorenulls=True).over(wb).alias(f"_carry_{c}")
          for c in struct_cols])
    out = df.join(carry, [*keys, BUCKET], "left")
    w = (Window.partitionBy(*keys, BUCKET).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    for c in struct_cols:
        out = out.withColumn(f"p_{c}", F.coalesce(F.last(F.col(c), ignorenulls=True).over(w),
                                                  F.col(f"_carry_{c}")))
    return out.drop(*[f"_carry_{c}" for c in struct_cols])


def previous_row(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
                 order: str = "snap_id") -> DataFrame:
    """Add ``prev_<f>`` for each field: its value on the previous row within ``keys``."""
    out = df.withColumn("_row", F.struct(*[F.col(f) for f in fields]))
    out = previous_present(out, keys, ["_row"], order)
    for f in fields:
        out = out.withColumn(f"prev_{f}", F.col("p__row")[f])
    return out.drop("_row", "p__row")


def long_deltas(df: DataFrame, value_cols: Sequence[str], extra_keys: Sequence[str] = (),
                order: str = "snap_id", prefix: str = "delta_",
                keep_previous: bool = False) -> DataFrame:
    """value minus the previous row's value within one incarnation (and ``extra_keys``).

    The first row of a partition gets NULL, as does any row where either value is NULL.
    Negative differences are kept.
    """
    # One struct holds every value of the row and is never NULL, so the previous
    # present struct is simply the previous row.
    wrapped = df.withColumn("_vals", F.struct(*[F.col(c).alias(f"v{i}")
                                                for i, c in enumerate(value_cols)]))
    out = previous_present(wrapped, [*INCARNATION, *extra_keys], ["_vals"], order)
    for i, c in enumerate(value_cols):
        prev = F.col("p__vals")[f"v{i}"]
        if keep_previous:
            out = out.withColumn(f"prev_{c}", prev)
        out = out.withColumn(f"{prefix}{c}", F.col(c) - prev)
    return out.drop("_vals", "p__vals")


def pivot_present(facts: DataFrame, names: Iterable[str], name_col: str = "stat_name",
                  value_col: str = "value", keys: Sequence[str] = SNAP_KEY,
                  carry: Sequence[str] = ("startup_time", "begin_interval_time",
                                          "end_interval_time")) -> DataFrame:
    """One row per snapshot with a struct column ``c<i>`` per counter name.

    The struct is NULL when the snapshot has no row for that counter. Copies of
    a counter row collapse here, so no separate de-duplication pass is needed.
    Only scalar aggregates are used, so Spark plans a hash aggregate.
    """
    names = list(names)
    aggs = []
    for i, name in enumerate(names):
        is_name = F.col(name_col) == F.lit(name)
        aggs.append(F.max(F.when(is_name, F.col(value_col))).alias(f"_v{i}"))
        aggs.append(F.max(F.when(is_name, F.lit(1))).alias(f"_h{i}"))
    extra = [BUCKET] if BUCKET in facts.columns else []
    out = facts.groupBy(*keys, *carry, *extra).agg(*aggs)
    for i in range(len(names)):
        out = out.withColumn(f"c{i}", F.when(F.col(f"_h{i}") == 1,
                                             F.struct(F.col(f"_v{i}").alias("v"))))
        out = out.drop(f"_v{i}", f"_h{i}")
    return out


def wide_deltas(df: DataFrame, n_counters: int, extra_keys: Sequence[str] = (),
                order: str = "snap_id", keep_previous: bool = False) -> DataFrame:
    """Add ``d<i>`` = current minus previous present value of counter ``c<i>``.

    ``d<i>`` is NULL when the counter is absent from the row, when no earlier row
    of the incarnation has it, or when either value is NULL.
    """
    cols = [f"c{i}" for i in range(n_counters)]
    out = previous_present(df, [*INCARNATION, *extra_keys], cols, order)
    for i in range(n_counters):
        out = out.withColumn(f"d{i}", F.col(f"c{i}.v") - F.col(f"p_c{i}.v"))
        if keep_previous:
            out = out.withColumn(f"pv{i}", F.col(f"p_c{i}.v"))
        out = out.drop(f"p_c{i}")
    return out


COPARTITION_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


ROWS_PER_TASK = 100_000


def partitions_for(*tables: DataFrame) -> int | None:
    """Partitions in which a task gets about ``ROWS_PER_TASK`` rows of ``tables``, or None if few tasks are enough.

    Adaptive execution merges small partitions by their compressed size, so a task could get millions of
    narrow rows, and its sorts and aggregates grow with them; a number that is set is kept.
    """
    rows = sum(t.count() for t in tables)
    least = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows // ROWS_PER_TASK)) if rows > 10 * ROWS_PER_TASK else None


def join_kept(facts: DataFrame, snapshots: DataFrame, partitions: int | None = None) -> DataFrame:
    """Join fact rows to kept snapshots, laid out for the per-bucket pivot and window.

    When the session lets a join reuse a partitioning on a subset of its keys,
    both sides are hash-partitioned by (dbid, instance_number, bucket) and joined
    on the snapshot key plus the bucket (implied by snap_id): that one exchange of
    the fact rows then serves the join, the pivot and the windows, and a long
    series is still spread over its buckets. Otherwise the join is planned as
    usual; the per-snapshot pivot (or aggregate) then runs on the join's
    partitioning, and the window's exchange moves only the reduced rows.
    ``partitions`` sets the number of partitions of the join (see ``partitions_for``).
    """
    spark = facts.sparkSession
    count = [partitions] if partitions else []
    if spark.conf.get(COPARTITION_CONF, "true").lower() == "false":
        f = with_bucket(facts).repartition(*count, *SERIES, BUCKET)
        s = with_bucket(snapshots).repartition(*count, *SERIES, BUCKET)
        return f.join(s, [*SNAP_KEY, BUCKET])
    if partitions:
        facts, snapshots = (df.repartition(partitions, *SNAP_KEY) for df in (facts, snapshots))
    return with_bucket(facts.join(snapshots, SNAP_KEY))


def counter_rows(stat_values: DataFrame, names: Sequence[str],
                 stat_class: str | None = None) -> DataFrame:
    """The stat_values rows of the named statistics (pushed down to the scan)."""
    df = stat_values.filter(F.col("stat_name").isin(list(names)))
    if stat_class is not None:
        df = df.filter(F.col("stat_class") == F.lit(stat_class))
    return df.select(*SNAP_KEY, "stat_name", "value")


def snapshot_counter_deltas(stat_values: DataFrame, snapshots: DataFrame,
                            names: Sequence[str], stat_class: str | None = None,
                            keep_previous: bool = False) -> DataFrame:
    """Per kept snapshot, the delta of each named counter (``d0``, ``d1``, ...).

    ``snapshots`` must already be reduced to kept snapshots (one row per key),
    so that deltas are taken against the previous *kept* snapshot.
    """
    facts = join_kept(counter_rows(stat_values, names, stat_class), snapshots)
    wide = pivot_present(facts, names)
    return wide_deltas(wide, len(names), keep_previous=keep_previous)
