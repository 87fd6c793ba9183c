"""Type-2 price history of stays, built from the billing staging tables.

1. ``priced_periods``: accommodation service lines priced over their period
   clipped to the stay, with manual overrides, tariffs and discounts applied.
2. ``elementary_intervals``: per stay, segments between consecutive boundary dates.
3. ``assign_attributes``: each segment takes its exactly-matching periods, else
   the per-column maximum of the eligible periods covering it.
4. ``flatten_history``: distinct non-overlapping rows with a current flag and
   load stamps, written as a table.

All stays whose warehouse id is unknown share the id -2, which makes it a hot
key; every step keyed by stay id is either an aggregate with map-side
combining, a window over distinct boundary dates (bounded by the calendar), or
the logarithmic block decomposition of :mod:`fleetpulse.operators.intervals`.
The services and tariffs reference tables have a fixed size and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.intervals import covering_max, elementary_segments
from fleetpulse.session import materialize
from fleetpulse.sources.tables import Billing

LOW_DATE = "2000-01-01"
HIGH_DATE = "2999-12-31"
UNKNOWN_ID = -2
ACCOMMODATION = "HOTE"
WAREHOUSE_SOURCE = "HM"
PERIOD_COLUMNS = ["stay_id", "tariff_id", "service_id", "from_date", "to_date",
                  "tariff_amount", "price", "inserted", "updated", "inserted_by", "updated_by"]
ATTRIBUTES = ["tariff_id", "service_id", "tariff_amount", "price", "inserted", "updated",
              "inserted_by", "updated_by"]


def _d(value: str) -> Column:
    return F.lit(value).cast("date")


def strict_greatest(*cols: Column) -> Column:
    """Row-wise maximum that is NULL when any input is NULL."""
    any_null = cols[0].isNull()
    for c in cols[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.greatest(*cols))


def strict_least(*cols: Column) -> Column:
    """Row-wise minimum that is NULL when any input is NULL."""
    any_null = cols[0].isNull()
    for c in cols[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.least(*cols))


def priced_periods(b: Billing, kind: str = ACCOMMODATION) -> DataFrame:
    """Price each service line of one kind over its period clipped to its stay."""
    p = b.services_lines.filter(F.col("kind") == kind).alias("p")
    s = b.stays.alias("s")
    m = b.overrides.alias("m")
    lp = p.join(s, F.col("p.source_stay_id") == F.col("s.source_stay_id"), "left")
    lp = lp.filter(F.col("s.stay_type").isNull() | (F.col("s.stay_type") != 0))
    lo, hi = _d(LOW_DATE), _d(HIGH_DATE)
    want_from = strict_greatest(F.coalesce(F.col("p.from_date"), lo), F.col("s.from_date"))
    want_to = strict_least(F.coalesce(F.col("p.to_date"), hi),
                           F.coalesce(F.col("s.to_date"), hi))
    lp = lp.withColumn("_want_from", want_from).withColumn("_want_to", want_to)
    cond = ((F.col("m.source_stay_id") == F.col("p.source_stay_id"))
            & (F.coalesce(F.col("m.from_date"), lo) == F.col("_want_from"))
            & (F.coalesce(F.col("m.to_date"), hi) == F.col("_want_to")))
    lpm = lp.join(m, cond, "left")
    svc = F.broadcast(b.services.select(F.col("service_id").alias("_svc_id"),
                                        F.col("site_id").alias("_svc_site"),
                                        F.col("service_code").alias("_svc_code")))
    lpm = lpm.join(svc, (F.col("_svc_site") == F.col("m.site_id"))
                   & (F.col("_svc_code") == F.col("m.service_code")), "left")
    trf = F.broadcast(b.tariffs.select(F.col("tariff_id").alias("_trf_id"),
                                       F.col("site_id").alias("_trf_site"),
                                       F.col("service_code").alias("_trf_code"),
                                       F.col("from_date").alias("_trf_from"),
                                       F.col("to_date").alias("_trf_to")))
    lpm = lpm.join(trf, (F.col("_trf_site") == F.col("m.site_id"))
                   & (F.col("_trf_code") == F.col("m.tariff_code"))
                   & (F.col("_trf_from") <= F.col("m.from_date"))
                   & (F.col("m.from_date") < F.coalesce(F.col("_trf_to"), hi)), "left")
    unknown = F.lit(UNKNOWN_ID).cast("long")
    stay_id = F.coalesce(F.when(F.col("s.source") == WAREHOUSE_SOURCE, F.col("s.stay_id")), unknown)
    amount = F.coalesce(F.col("m.tariff_amount"), F.col("p.tariff_amount"))
    price = F.coalesce(F.col("m.entered_price"), F.col("p.entered_price"),
                       F.col("p.tariff_amount") - F.col("p.discount"),
                       F.col("p.tariff_amount") - F.col("p.discount_pct"))
    out = lpm.select(
        stay_id.alias("stay_id"),
        F.coalesce(F.col("_trf_id"), F.col("p.tariff_id"), unknown).alias("tariff_id"),
        F.coalesce(F.col("_svc_id"), F.col("p.service_id"), unknown).alias("service_id"),
        F.greatest(F.coalesce(F.col("m.from_date"), F.col("p.from_date"), lo),
                   F.coalesce(F.col("s.from_date"), lo)).alias("from_date"),
        F.least(F.coalesce(F.col("m.to_date"), F.col("p.to_date"), hi),
                F.coalesce(F.col("s.to_date"), hi)).alias("to_date"),
        amount.cast("decimal(18,2)").alias("tariff_amount"),
        price.cast("decimal(18,2)").alias("price"),
        F.col("p.inserted").alias("inserted"), F.col("p.updated").alias("updated"),
        F.col("p.inserted_by").alias("inserted_by"), F.col("p.updated_by").alias("updated_by"))
    return out.distinct()


def valid_periods(periods: DataFrame) -> DataFrame:
    """Periods that are not empty and whose service and tariff are known."""
    return periods.filter((F.col("from_date") != F.col("to_date"))
                          & (F.col("service_id") != UNKNOWN_ID)
                          & (F.col("tariff_id") != UNKNOWN_ID))


def elementary_intervals(periods: DataFrame) -> DataFrame:
    """Per stay, segments between consecutive distinct boundary dates of its valid periods."""
    return elementary_segments(valid_periods(periods), "stay_id")


def assign_attributes(periods: DataFrame) -> DataFrame:
    """Each segment with its exactly-matching periods, else the per-column maximum of the
    covering periods whose (stay, service, tariff) never matches a segment exactly.

    The valid periods feed four branches (segments, exact matches, barred triples,
    boundary index), so they are materialised once instead of re-running the
    pricing joins in each branch.
    """
    valid = materialize(valid_periods(periods), "valid_periods")
    segments = elementary_segments(valid, "stay_id").repartition("stay_id", "seg_from")
    exact = (valid.join(segments.withColumnRenamed("seg_from", "from_date")
                                .withColumnRenamed("seg_to", "to_date"),
                        ["stay_id", "from_date", "to_date"]))
    barred = exact.select("stay_id", "service_id", "tariff_id").distinct()
    eligible = valid.join(barred, ["stay_id", "service_id", "tariff_id"], "left_anti")
    matched = exact.select("stay_id", F.col("from_date").alias("seg_from"),
                           F.col("to_date").alias("seg_to")).distinct()
    open_segments = segments.join(matched, ["stay_id", "seg_from", "seg_to"], "left_anti")
    covered = covering_max(open_segments, eligible, "stay_id", ATTRIBUTES, boundaries=valid)
    covered = covered.select(
        "stay_id", "tariff_id", "service_id", F.col("seg_from").alias("from_date"),
        F.col("seg_to").alias("to_date"), "tariff_amount", "price", "inserted", "updated",
        "inserted_by", "updated_by")
    return exact.select(*PERIOD_COLUMNS).unionByName(covered)


def flatten_history(assigned: DataFrame, as_of: str = "2026-03-31 00:00:00") -> DataFrame:
    """Distinct type-2 rows with a current flag and load stamps.

    The latest start per stay comes from an aggregate (combined map-side) joined back
    on stay id and start, so a stay with very many segments is spread over many tasks.
    """
    stamp = F.lit(as_of).cast("timestamp_ntz")
    latest = (assigned.groupBy("stay_id").agg(F.max("from_date").alias("from_date"))
              .withColumn("_last", F.lit(1)).repartition("stay_id", "from_date"))
    return (assigned.join(latest, ["stay_id", "from_date"], "left")
            .select("stay_id", "tariff_id", "service_id", "from_date", "to_date",
                    "tariff_amount",
                    F.when(F.col("price") != 0, F.col("price")).alias("price"),
                    F.coalesce("_last", F.lit(0))
                    .cast("int").alias("is_current"),
                    stamp.alias("loaded_at"), stamp.alias("updated_at"),
                    "inserted_by", "updated_by")
            .distinct())


def write_history(history: DataFrame, path: str) -> None:
    """Replace the stored history with this load."""
    history.write.mode("overwrite").parquet(path)


def billing_coverage_findings(b: Billing, as_of: str = "2026-03-31") -> DataFrame:
    """Per stay, the runs of days that no accommodation line bills, or that several do.

    Lines become steps up and down on a date, added up per stay and date before any
    window, so a stay with very many lines costs no more than its days.
    """
    key = "source_stay_id"
    stays = (b.stays.filter(F.col("from_date").isNotNull() & (F.coalesce("stay_type", F.lit(1)) != 0))
             .select(key, F.col("from_date").alias("begin"), F.least(F.coalesce("to_date", _d(as_of)), _d(as_of)).alias("end"))
             .filter(F.col("begin") < F.col("end")))
    lines = (b.services_lines.filter(F.col("kind") == ACCOMMODATION).distinct()
             .select(key, F.coalesce("from_date", _d(LOW_DATE)).alias("f"), F.coalesce("to_date", _d(HIGH_DATE)).alias("t"))
             .filter(F.col("f") < F.col("t")).join(stays, key)
             .select(key, F.greatest("f", "begin").alias("f"), F.least("t", "end").alias("t"))
             .filter(F.col("f") < F.col("t")))
    steps = (stays.select(key, F.struct(F.col("begin").alias("day"), F.lit(0).alias("step")).alias("s"))
             .unionByName(lines.select(key, F.explode(F.array(
                 F.struct(F.col("f").alias("day"), F.lit(1).alias("step")),
                 F.struct(F.col("t").alias("day"), F.lit(-1).alias("step")))).alias("s")))
             .groupBy(key, F.col("s.day").alias("day")).agg(F.sum("s.step").alias("step")))
    w = Window.partitionBy(key).orderBy("day")
    found = F.when(F.col("n") == 0, "unbilled").when(F.col("n") > 1, "multiple").otherwise("billed")
    changes = (steps.withColumn("n", F.sum("step").over(w)).withColumn("finding", found)
               .withColumn("before", F.lag("finding").over(w))
               .filter(F.col("before").isNull() | (F.col("before") != F.col("finding"))))
    return (changes.withColumn("next", F.lead("day").over(w)).join(stays, key)
            .select(key, "finding", F.col("day").alias("period_from"), F.coalesce("next", "end").alias("period_to"))
            .filter((F.col("finding") != "billed") & (F.col("period_from") < F.col("period_to")))
            .withColumn("days", F.date_diff("period_to", "period_from")))


LINE_ISSUES = ["no_stay", "missing_date", "reversed", "empty", "unknown_service",
               "unknown_tariff", "ok"]


def classify_lines(b: Billing) -> DataFrame:
    """Every stored service line with its first issue (or 'ok')."""
    stays = b.stays.select("source_stay_id").distinct().withColumn("_stay", F.lit(True))
    svc = F.broadcast(b.services.select("service_id").distinct().withColumn("_svc", F.lit(True)))
    trf = F.broadcast(b.tariffs.select("tariff_id").distinct().withColumn("_trf", F.lit(True)))
    j = (b.services_lines.join(stays, "source_stay_id", "left")
         .join(svc, "service_id", "left").join(trf, "tariff_id", "left"))
    issue = (F.when(F.col("_stay").isNull(), "no_stay")
             .when(F.col("from_date").isNull() | F.col("to_date").isNull(), "missing_date")
             .when(F.col("from_date") > F.col("to_date"), "reversed")
             .when(F.col("from_date") == F.col("to_date"), "empty")
             .when(F.col("_svc").isNull(), "unknown_service")
             .when(F.col("_trf").isNull(), "unknown_tariff")
             .otherwise("ok"))
    return j.withColumn("issue", issue).drop("_stay", "_svc", "_trf")


def billing_line_validation(b: Billing) -> DataFrame:
    """Lines per (kind, issue) before flattening."""
    return classify_lines(b).groupBy("kind", "issue").agg(F.count("*").alias("lines"))


def write_line_quarantine(b: Billing, path: str) -> None:
    """Write lines with an issue other than 'ok', with the issue, to ``path``."""
    classify_lines(b).filter(F.col("issue") != "ok").write.mode("overwrite").parquet(path)
