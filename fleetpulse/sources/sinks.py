"""Sinks: delimited extracts, marker-tagged lines and keyed result tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = False) -> None:
    """Overwrite ``path`` with a delimited extract of ``df`` (NULL written as empty text)."""
    (df.write.mode("overwrite")
       .option("sep", sep).option("header", str(header).lower())
       .option("nullValue", "").option("emptyValue", "")
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
       .csv(path))


def plain_decimal(x: Column, places: int = 2) -> Column:
    """A number as plain decimal text: leading zero, no exponent, no trailing zeros
    after the point and no point for whole numbers (0.6, 12, -1.25)."""
    text = x.cast(T.DecimalType(38, places)).cast("string")
    if places == 0:
        return text
    return F.regexp_replace(text, r"\.?0+$", "")


def tagged_line(tag: str, fields: list[Column], sep: str = ",") -> Column:
    """``tag`` then each field joined by ``sep``; a NULL field becomes empty text."""
    parts = [F.lit(tag)] + [F.coalesce(f.cast("string"), F.lit("")) for f in fields]
    return F.concat_ws(sep, *parts)


def write_lines(lines: DataFrame, path: str, header: str | None = None) -> None:
    """Overwrite ``path`` with one text line per row of the single string column."""
    col = lines.columns[0]
    out = lines.select(F.col(col).alias("value"))
    if header is not None:
        spark = lines.sparkSession
        head = spark.createDataFrame([(header,)], "value string")
        out = head.unionByName(out)
    out.write.mode("overwrite").text(path)


@dataclass
class KeyedLayout:
    """Storage rules of a declared result table."""

    key: list[str]
    not_null: list[str]
    max_length: dict[str, int] = field(default_factory=dict)


def violations(df: DataFrame, layout: KeyedLayout) -> DataFrame:
    """``df`` with a ``broken_rule`` column (NULL when the row breaks no rule).

    A key that appears more than once marks every row carrying it. Key counts come
    from an aggregate (combined map-side) joined back, so a key repeated across a
    large share of the rows is never gathered into one task; NULL-safe key
    equality keeps rows with NULL key parts.
    """
    rules = []
    for c, n in layout.max_length.items():
        rules.append(F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}")))
    for c in layout.not_null:
        rules.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    counts = (df.groupBy(*layout.key).agg(F.count(F.lit(1)).alias("_key_rows"))
                .select(*[F.col(k).alias(f"_k_{k}") for k in layout.key], "_key_rows"))
    cond = None
    for k in layout.key:
        eq = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = eq if cond is None else cond & eq
    joined = df.join(counts, cond, "left")
    rules.append(F.when(F.col("_key_rows") > 1, F.lit("duplicate_key")))
    return (joined.withColumn("broken_rule", F.coalesce(*rules))
                  .drop("_key_rows", *[f"_k_{k}" for k in layout.key]))


def write_keyed(df: DataFrame, layout: KeyedLayout, result_path: str,
                violations_path: str) -> DataFrame:
    """Write rows that break no rule to ``result_path`` and the others, with the broken
    rule, to ``violations_path``. Returns the accepted rows (lazily, from the result)."""
    checked = violations(df, layout).persist()
    checked.filter(F.col("broken_rule").isNotNull()).write.mode("overwrite").parquet(violations_path)
    checked.filter(F.col("broken_rule").isNull()).drop("broken_rule") \
        .write.mode("overwrite").parquet(result_path)
    checked.unpersist()
    return df.sparkSession.read.parquet(result_path)
