"""Digests of the text lines collected from all servers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
CLIENT = ["service", "program", "client_host", "client_user"]


def fleet_error_digest(lines: DataFrame, marker: str = "ORA-") -> DataFrame:
    """Each distinct error line of script output once, with its first occurrence and its spread.

    Lines are combined per source first, so an error that all servers repeat all day
    reaches the last step as one row per source.
    """
    hits = lines.filter((F.col("kind") == "script") & F.col("line").contains(marker))
    place = F.struct("collected_at", "run_id", "line_no", "source")
    per_source = hits.groupBy("line", "source").agg(F.min(place).alias("first"), F.max("collected_at").alias("last_at"),
                                                    F.count("*").alias("n"))
    return (per_source.groupBy("line")
            .agg(F.min("first").alias("first"), F.max("last_at").alias("last_at"), F.count("*").alias("sources"),
                 F.sum("n").alias("occurrences"))
            .select("line", F.col("first.source").alias("first_source"), F.col("first.collected_at").alias("first_at"),
                    F.col("first.run_id").alias("first_run_id"), F.col("first.line_no").alias("first_line_no"),
                    "last_at", "sources", "occurrences"))


def listener_time(text: Column) -> Column:
    """'dd-MON-yyyy HH:mm:ss' with an English month in any case; NULL for anything else."""
    month = F.lpad(F.array_position(F.array(*map(F.lit, MONTHS)), F.upper(F.substring(text, 4, 3))).cast("string"), 2, "0")
    iso = F.concat(F.substring(text, 8, 4), F.lit("-"), month, F.lit("-"), F.substring(text, 1, 2), F.substring(text, 12, 9))
    return F.when(text.rlike(r"^\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d:\d\d$"), iso.try_cast("timestamp_ntz"))


def client_inventory(lines: DataFrame) -> DataFrame:
    """Who connects to which service: connections, refusals and times per program, host and user."""
    part = F.split("line", r" \* ")
    entries = (lines.filter(F.col("kind") == "listener").select("source", part.alias("p"))
               .filter((F.size("p") == 6) & (F.col("p")[3] == "establish") & F.col("p")[5].rlike(r"^-?\d+$")))

    def client(label: str) -> Column:
        return F.nullif(F.regexp_extract(F.col("p")[1], rf"\({label}=([^)]*)\)", 1), F.lit(""))
    accepted = F.col("p")[5].rlike("^-?0+$")
    calls = entries.select("source", F.lower(F.col("p")[4]).alias("service"), client("PROGRAM").alias("program"),
                           client("HOST").alias("client_host"), client("USER").alias("client_user"),
                           accepted.alias("accepted"), listener_time(F.col("p")[0]).alias("at")).filter("at is not null")
    per_source = calls.groupBy(*CLIENT, "source").agg(
        F.count_if("accepted").alias("connections"), F.count_if(~F.col("accepted")).alias("refused"),
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
    return per_source.groupBy(*CLIENT).agg(
        F.sum("connections").alias("connections"), F.sum("refused").alias("refused"), F.count("*").alias("listeners"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


ANY_WORD = "<*>"
ERROR_CODE = "^[A-Z]{2,}-[0-9]+:?$"


def message_patterns(lines: DataFrame, most_words: int = 10) -> DataFrame:
    """Lines that differ only in names and numbers, as one pattern with count, spread and first occurrence.

    Words with a digit become ``<*>``, error codes excepted. Of lines with the same kind, number
    of words and first word, a position with more than ``most_words`` different words becomes ``<*>``
    as well. Equal lines of a source are combined first, so what is sent around grows with the number of
    different lines. The order of lines doesn't matter; lines without a word are left out.
    """
    bare = F.btrim("line", F.lit(" \t"))
    masked = F.transform(F.split(bare, "[ \t]+"), lambda w: F.when(
        w.rlike("[0-9]") & ~w.rlike(ERROR_CODE), ANY_WORD).otherwise(w))
    place = F.struct("collected_at", "run_id", "line_no", "source")
    texts = (lines.filter(bare != "").select("kind", F.array_join(masked, " ").alias("text"), "source", "collected_at", "run_id", "line_no")
             .groupBy("kind", "text", "source").agg(F.count("*").alias("n"), F.min(place).alias("first"),
                                                    F.max("collected_at").alias("last_at"))
             .withColumn("words", F.split("text", " ")))
    group = ["kind", "length", "head"]
    texts = texts.withColumns({"length": F.size("words"), "head": F.col("words")[0]})
    varied = (texts.select(*group, F.posexplode("words").alias("at", "word")).distinct()
              .groupBy(*group, "at").agg(F.count("*").alias("different")).filter(F.col("different") > most_words)
              .groupBy(*group).agg(F.collect_list("at").alias("varied")))
    pattern = F.array_join(F.transform("words", lambda w, i: F.when(F.array_contains("varied", i), ANY_WORD).otherwise(w)), " ")
    return (texts.join(varied, group, "left").withColumn("pattern", F.when(F.col("varied").isNull(), F.col("text")).otherwise(pattern))
            .groupBy("kind", "pattern", "source").agg(F.sum("n").alias("n"), F.min("first").alias("first"),
                                                      F.max("last_at").alias("last_at"))
            .groupBy("kind", "pattern").agg(F.sum("n").alias("lines"), F.count("*").alias("sources"),
                                            F.min("first").alias("first"), F.max("last_at").alias("last_at"))
            .select("kind", "pattern", "lines", "sources", F.col("first.collected_at").alias("first_at"),
                    F.col("first.source").alias("first_source"), F.col("first.run_id").alias("first_run_id"),
                    F.col("first.line_no").alias("first_line_no"), "last_at"))
