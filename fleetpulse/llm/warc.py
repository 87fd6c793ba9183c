"""Web archives of page records, and an audit that locates damage through hash trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.cells import whole_groups
from fleetpulse.llm.store import stored

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
LEAF_BITS = 16
FAN_BITS = 4


def warc_record(page_id: Column, url: Column, html: Column, date: Column) -> Column:
    """A page as a WARC resource record, without the two line ends that close it.

    ``date`` is the time at which the page was captured, in UTC. A page without URL is its own target.
    """
    body = F.coalesce(html, F.lit(""))
    name = F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))
    lines = [F.lit(VERSION + "WARC-Type: resource\r\nWARC-Record-ID: <"), name,
             F.lit(">\r\nWARC-Date: "), F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
             F.lit("\r\nWARC-Target-URI: "), F.coalesce(F.regexp_replace(url, "[\r\n]", " "), name),
             F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit(END), body]
    return F.concat(*lines)


def archive_records(pages: DataFrame, date: Column) -> DataFrame:
    """Records of all ``pages`` (``page_id, url, html``), captured at ``date``, with their places in archive files.

    Each task's rows form one archive, in order. Returns ``archive, offset, length,
    page_id, record`` as a stored table: offsets count bytes from the start of the
    archive, and ``length`` includes the record's end. A null page or URL is left blank; a null
    ``html`` is an empty body.
    """
    rows = stored(pages.select(
        F.spark_partition_id().alias("archive"), F.monotonically_increasing_id().alias("row"), "page_id",
        warc_record(F.col("page_id"), F.col("url"), F.col("html"), date).alias("record")), "archive_rows")
    before = Window.partitionBy("archive").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    places = (rows.select("archive", "row", (F.octet_length("record") + len(END)).cast("long").alias("length"))
              .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")))
    return rows.join(places, ["archive", "row"]).select("archive", "offset", "length", "page_id", "record")


def write_archives(pages: DataFrame, folder: str, date: Column) -> None:
    """Write ``pages``, captured at ``date``, as WARC files, one per task, to a new ``folder`` on any file system."""
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"), date)
    pages.select(record).write.option("lineSep", END).text(folder)


def record_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell which pieces of an archive form a record together.

    Pieces come in order, with their size and the size that the record they open would have by its header. A
    record ends where its header says, if a piece ends there too; otherwise it is damaged and ends with its
    first piece.
    """
    for table, starts in whole_groups(batches, ["archive"]):
        archive, row, size, declared = (table.column(n).to_numpy() for n in ("archive", "row", "size", "declared"))
        for low, high in zip(starts[:-1], starts[1:]):
            offset = np.append(0, np.cumsum(size[low:high] + len(END)))
            ends = offset[1:] - len(END)
            ends[-1] -= len(END)  # nothing follows the last record's end, so it is still part of the piece
            target = offset[:-1] + declared[low:high]
            last = np.minimum(np.searchsorted(ends, target), high - low - 1)
            whole = (ends[last] == target) & (last >= np.arange(high - low))
            last = np.where(whole, last, np.arange(high - low))
            first, at = np.zeros(high - low, np.int64), 0
            while at < high - low:
                first[at:last[at] + 1] = at
                at = int(last[at]) + 1
            yield pa.record_batch({
                "archive": pa.array(archive[low:high]), "row": pa.array(row[low:high]), "offset": pa.array(offset[first]),
                "length": pa.array(ends[last[first]] + len(END) - offset[first]), "whole": pa.array(whole[first]),
                "alone": pa.array(last[first] == first)})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read WARC files back as ``archive, offset, length, page_id, url, html, whole, record``.

    ``archive`` is the first number in the file's name, so a copied folder has the same ones. Records are
    told apart by the length in their header: a page may quote other records. ``whole`` is false where
    a record doesn't end where its header says; it then reaches to the next record's first line.
    A task sees the sizes of one archive's records at once, never their contents.
    """
    value = F.col("value")
    bare = F.when(value.startswith(VERSION), F.substring(value.cast("binary"), len(VERSION) + 1, 2**31 - 1).cast("string")).otherwise(value)
    head = F.substring_index("value", END, 1)

    def field(pattern: str) -> Column:
        found = F.regexp_extract(head, f"(?m)^{pattern}\r?$", 1)
        return F.when(found != "", found)

    before = len(VERSION) + F.octet_length(head) + len(END)
    pieces = stored(
        spark.read.option("lineSep", END + VERSION).text(folder)
        .select(F.regexp_extract("_metadata.file_name", "[0-9]+", 0).cast("long").alias("archive"),
                F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), bare.alias("value"))
        .withColumn("size", F.octet_length("value").cast("long") + len(VERSION))
        .withColumn("declared", F.coalesce(before + field("Content-Length: ([0-9]{1,18})").cast("long"), F.lit(-1)).cast("long")), "pieces")
    spans = (pieces.select("archive", "block", "row", "size", "declared")
             .repartition("archive").sortWithinPartitions("archive", "block", "row")
             .mapInArrow(record_spans, "archive long, row long, offset long, length long, whole boolean, alone boolean"))
    placed = pieces.join(stored(spans, "spans"), ["archive", "row"])
    place = ["archive", "offset", "length", "whole"]
    parts = F.array_sort(F.collect_list(F.struct("block", "row", "value")))
    quoting = (placed.filter("not alone").groupBy(*place)
               .agg(F.array_join(F.transform(parts, lambda p: p["value"]), END + VERSION).alias("value")))
    records = placed.filter("alone").select(*place, "value").unionByName(quoting)
    text = F.concat(F.lit(VERSION), value).cast("binary")
    size = F.when(F.col("whole"), F.col("length") - len(END)).otherwise(F.octet_length(text)).cast("int")
    url = field("WARC-Target-URI: (.*?)")
    return records.select(
        "archive", "offset", "length", field("WARC-Record-ID: <urn:page:(.*?)>").try_cast("long").alias("page_id"),
        F.when(~url.startswith("urn:page:"), url).alias("url"),
        F.substring(text, before + 1, size - before).cast("string").alias("html"), "whole",
        F.substring(text, F.lit(1), size).cast("string").alias("record"))


class HashTree:
    """Digests of archive records, of ordered offset ranges over them, and of archives over those.

    Level 0 has a digest per record. Level 1 hashes, in order, the records that begin in the
    same 64 KiB of an archive; each further level hashes 16 neighbouring ranges. When one range covers
    every archive, levels go on over 16 neighbouring archives, up to one root. No node has
    more children than fit its range, whatever the size of the collection. ``heights`` counts the levels
    over ranges and those over archives.
    """

    def __init__(self, levels: list[DataFrame], heights: tuple[int, int]):
        self.levels, self.heights = levels, heights
        first = [(F.col("archive"), F.shiftright("offset", LEAF_BITS))]
        self.parents = (first + [(F.col("archive"), F.shiftright("offset", FAN_BITS))] * (heights[0] - 1)
                        + [(F.shiftright("archive", FAN_BITS), F.lit(0).cast("long"))] * heights[1])

    @classmethod
    def over(cls, records: DataFrame) -> HashTree:
        """Hash ``records`` (``archive, offset, length, page_id, record``). A null record hashes to null."""
        leaves = stored(records.select(
            F.col("archive").cast("long").alias("archive"), "offset", "length", "page_id",
            F.sha2(F.col("record").cast("binary"), 256).alias("digest")), "tree")
        size = leaves.agg(F.max("offset").alias("longest"), F.max("archive").alias("last")).first()
        ranges = -(-max((size.longest or 0).bit_length() - LEAF_BITS, 0) // FAN_BITS)
        return cls([leaves], (1 + ranges, -(-(size.last or 0).bit_length() // FAN_BITS))).grown()

    def grown(self) -> HashTree:
        """Add the levels that are missing up to the root: each hashes the digests of nodes with one parent, in order."""
        for archive, offset in self.parents[len(self.levels) - 1:]:
            children = F.array_sort(F.collect_list(F.struct("archive", "offset", "digest")))
            up = (self.levels[-1].groupBy(archive.alias("up_archive"), offset.alias("up_offset"))
                  .agg(children.alias("children"))
                  .select(F.col("up_archive").alias("archive"), F.col("up_offset").alias("offset"),
                          F.sha2(F.to_json("children"), 256).alias("digest")))
            self.levels.append(stored(up, "tree"))
        return self

    def raised(self, heights: tuple[int, int]) -> HashTree:
        """The same leaves under as many levels as ``heights`` says; equal levels are kept."""
        if heights == self.heights:
            return self
        same = len(self.levels) if heights[0] == self.heights[0] else self.heights[0] + 1
        return HashTree(self.levels[:same], heights).grown()

    def save(self, folder: str) -> None:
        """Store the tree in a new ``folder``, beside its archives for instance: a folder per level."""
        for number, level in enumerate(self.levels):
            level.write.parquet(f"{folder}/ranges={self.heights[0]}/level={number}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> HashTree:
        """Read a tree that ``save`` has stored."""
        found = spark.read.parquet(folder).select("ranges", "level").distinct().collect()
        if not found:
            raise ValueError(f"{folder} holds no tree")
        ranges, last = found[0].ranges, max(r.level for r in found)
        levels = [spark.read.parquet(f"{folder}/ranges={ranges}/level={n}") for n in range(last + 1)]
        return cls(levels, (ranges, last - ranges))


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Nodes whose digests differ, or that only one side has."""
    a, b = (side.select("archive", "offset", F.col("digest").alias(name)) for side, name in ((ours, "expected"), (theirs, "found")))
    return a.join(b, ["archive", "offset"], "full").filter(~F.col("expected").eqNullSafe(F.col("found")))


def audit_trees(ours: HashTree, theirs: HashTree) -> DataFrame:
    """Locate the records in which a replica differs, from the hash trees of both sides.

    They are compared from the root down, and a level's digests are compared only below ranges
    that differ, so an intact replica costs one comparison. Returns ``page_id, archive, offset, length,
    state, expected, found``: ``changed``, ``missing`` from the replica or ``extra`` there, with both
    digests. Records are the same if archive and offset are, so where bytes are lost within an archive, all
    that follows there is reported.
    """
    heights = tuple(map(max, ours.heights, theirs.heights))
    trees = [t.raised(heights) for t in (ours, theirs)]
    differing = _differing(*(t.levels[-1] for t in trees))
    for level in range(len(trees[0].parents) - 1, -1, -1):
        if differing.isEmpty():
            break
        archive, offset = trees[0].parents[level]
        suspect = differing.select(F.col("archive").alias("up_archive"), F.col("offset").alias("up_offset"))
        below = [t.levels[level].withColumns({"up_archive": archive, "up_offset": offset})
                 .join(suspect, ["up_archive", "up_offset"], "left_semi").drop("up_archive", "up_offset") for t in trees]
        differing = _differing(*below)
        if level:
            differing = stored(differing, "differing")
    places = trees[0].levels[0].select("archive", "offset", "length", "page_id")
    others = trees[1].levels[0].select("archive", "offset", F.col("page_id").alias("other_id"))
    state = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return (differing.join(places, ["archive", "offset"], "left").join(others, ["archive", "offset"], "left")
            .select(F.coalesce("page_id", "other_id").alias("page_id"), "archive", "offset", "length",
                    state.alias("state"), "expected", "found"))


def audit_replica(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which ``replica`` differs from ``records``, both as ``read_archives`` returns them."""
    return audit_trees(HashTree.over(records), HashTree.over(replica))
