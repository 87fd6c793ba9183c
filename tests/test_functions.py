"""Exact rounding and text rendering."""

from pyspark.sql import functions as F

from fleetpulse.functions.numeric import as_fraction, round_ratio
from fleetpulse.sources.sinks import plain_decimal, tagged_line


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(605, 1000), (-605, 1000), (1, 3), (2, 3), (5, 0), (None, 3),
                                (1005, 1000), (-1, 3600000000)], "n long, d long")
    got = [r.x for r in df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("x")).collect()]
    assert got == [0.61, -0.61, 0.33, 0.67, None, None, 1.01, 0.0]


def test_as_fraction():
    assert as_fraction(1.1) == (11, 10)
    assert as_fraction(1) == (1, 1)


def test_plain_decimal_and_tagged_line(spark):
    df = spark.createDataFrame([(0.6, "h"), (12.0, None), (-1.25, "x"), (0.0, "y")],
                               "v double, s string")
    lines = [r.l for r in df.select(tagged_line("krn", [F.col("s"), plain_decimal(F.col("v"))])
                                    .alias("l")).collect()]
    assert lines == ["krn,h,0.6", "krn,,12", "krn,x,-1.25", "krn,y,0"]
