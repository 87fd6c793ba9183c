"""Merkle manifest of a table: one digest for all rows, and a short proof for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.store import stored

FAN = 3
LEVELS = 6  # levels climbed per shuffle, in blocks of FAN ** LEVELS neighbouring nodes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated texts, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: per field ``-`` for null, else its length in bytes, ``:`` and the value as text."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up, as in ``path``."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the position from 0 within ``tree`` by ``order``, and ``size``, the number of its rows.

    The rows are dealt by ranges of tree and order, so a tree of any size is spread over
    many tasks; one small row per range then tells how many come before it.
    """
    ranged = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("serial", F.monotonically_increasing_id()))
    ranged = stored(ranged.withColumn("part", F.shiftright("serial", 33)), "manifest_rows")
    by_part = Window.partitionBy("tree").orderBy("part")
    parts = (ranged.groupBy("tree", "part").agg(F.min("serial").alias("first"), F.count("*").alias("n"))
             .withColumn("earlier", F.sum("n").over(by_part) - F.col("n"))
             .withColumn("size", F.sum("n").over(Window.partitionBy("tree"))))
    return (ranged.join(parts, ["tree", "part"]).withColumn("place", F.col("serial") - F.col("first") + F.col("earlier"))
            .drop("serial", "part", "first", "n", "earlier"))


def climbed(nodes: DataFrame) -> DataFrame:
    """Hash ``nodes`` (``tree, place, size, node``) up by ``LEVELS`` levels within their blocks.

    Adds ``block``, ``path`` (the siblings met on the way, nearest level first) and ``top``:
    the node reached, on the first row of each block. At every level the first row below a
    node stands for it, and its siblings lie a fixed number of rows before and after.
    """
    place, blocks = F.col("place"), Window.partitionBy("tree", "block").orderBy("place")
    rows = nodes.withColumn("block", F.floor(place / FAN ** LEVELS)).withColumn("top", F.col("node"))
    for level in range(LEVELS):
        step = FAN ** level
        index = F.floor(place / step)
        slot, count = index % FAN, F.ceil(F.col("size") / step)
        run = F.least(F.lit(FAN), count - index + slot)  # nodes that share this one's parent

        def siblings(offsets: range) -> Column:
            found = [F.when((slot + k >= 0) & (slot + k < run), F.lag("top", -k * step).over(blocks) if k < 0 else
                            F.lead("top", k * step).over(blocks)) for k in offsets]
            return F.concat(*[F.coalesce(s, F.lit("")) for s in found])

        around = F.struct(siblings(range(1 - FAN, 0)).alias("before"), siblings(range(1, FAN)).alias("after"))
        rows = rows.withColumn("around", F.when((place % step == 0) & (count > 1), around))
        parent = F.when(count > 1, digest(F.col("top"), F.col("around.after"))).otherwise(F.col("top"))
        rows = (rows.withColumn("top", F.when(place % (step * FAN) == 0, parent))
                .withColumnRenamed("around", f"level{level}"))
    levels = [f"level{n}" for n in range(LEVELS)]
    so_far = blocks.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array(*[F.last(name, ignorenulls=True).over(so_far) for name in levels])
    return rows.withColumn("path", F.filter(path, lambda level: level.isNotNull())).drop(*levels)


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash up to the top of every tree: the rows of each stage, and one row per tree with its top as ``node``."""
    stages = []
    while True:
        stages.append(climbed(nodes))
        nodes = stored(stages[-1].filter(F.col("place") % FAN ** LEVELS == 0).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / FAN ** LEVELS).alias("size"),
            F.col("top").alias("node")), "manifest_nodes")
        if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
            return stages, nodes


def descend(stages: list[DataFrame], known: DataFrame) -> DataFrame:
    """Hand ``known`` (``tree, place, above`` and more) down to the rows of the first stage, and complete their ``path``."""
    def below(upper: DataFrame, rows: DataFrame) -> DataFrame:
        joined = rows.drop("top").join(upper.withColumnRenamed("place", "block"), ["tree", "block"])
        return joined.withColumn("above", F.concat("path", "above")).drop("path", "block")

    def slim(rows: DataFrame) -> DataFrame:
        return rows.drop("size", "node")

    upper = reduce(below, [slim(rows) for rows in reversed(stages[1:])], known)
    return below(upper, stages[0]).withColumnRenamed("above", "path")


def manifest(leaves: DataFrame, tree: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add to each row of ``leaves`` its ``path``, and the ``subroot`` and ``root`` that it leads to.

    The rows of each ``tree`` value, by ``order``, are hashed in runs of three until one digest is
    left, its subroot; the subroots, null first and then by bytes, are hashed likewise to
    the root. ``path`` holds the siblings of each level as ``before`` and ``after``, so that
    ``folded(leaf, path)`` gives the root. Rows that repeat an ``order`` value stand in order of their
    leaves, and null ones come first. An empty table gives no rows. Other columns stay; those
    named like an added one are replaced.
    """
    key = F.when(F.col(tree).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree)))
    rows = leaves.select(key.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    stages, subroots = climb(numbered(rows, ["key", "node"]))
    sources = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    source_stages, top = climb(sources)
    nothing = F.array().cast(SIBLINGS)
    root = top.select("tree", "place", F.col("node").alias("root"), nothing.alias("above"))
    known = descend(source_stages, root).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root",
        F.col("path").alias("above"))
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c.lower() not in ("path", "subroot", "root")]
    return descend(stages, known).select(*kept, "path", "subroot", "root")


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, level by level and from left to right."""
    return digest(F.array_join(F.flatten(F.transform(path, lambda level: F.array(level["before"], level["after"]))), ""))


def audit(leaves: DataFrame, found: str = "found") -> DataFrame:
    """Hold other leaf digests, in the column ``found``, against the manifest of ``leaves`` (``doc_id, source, leaf``).

    Returns ``doc_id, leaf, subroot, root, path, folded_root, verified``, one row per row:
    the root that follows from ``found`` and the stored siblings, and whether it is the
    manifest's. A null ``found``, a row that the replica lacks, is not verified.
    """
    return (manifest(leaves).withColumn("folded_root", folded(F.col(found), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", "path", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
