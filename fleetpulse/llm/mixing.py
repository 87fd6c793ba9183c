"""Mixing sources to target weights with a low-discrepancy schedule of token blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.store import stored, unused_name

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1 << 20
SOURCE_SLOTS = 1024
CELLS = 4096


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has one row per source (``source, source_size``). Sources in code point
    order, null last, get ``weights`` in turn, over and over. ``share`` times all words
    is split by weight; no source gives more than ``most`` times its words, and what it
    can't give is split among the others by weight until none is above. Adds ``place``
    (the source's number in that order) and ``target``.

    A source is full where ``level * weight`` passes its limit, and one ``level`` fits
    all others. Sorted by limit per weight, the full sources come first, so running sums
    give the level that belongs to each cut, and the right cut is the first that holds.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weighted = (sizes.withColumn("place", F.row_number().over(order) - 1)
                .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (F.col("place") % len(weights) + 1).cast("int")))
                .withColumn("limit", F.col("source_size") * F.lit(float(most)))
                .withColumn("room", F.col("limit") / F.col("weight")))
    levels = (weighted
              .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("rest", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("others", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("rest") / F.col("others")))
    holds = F.when(F.col("level") <= F.col("room"), F.col("level"))
    level = F.first(holds, ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding,
                                                                      Window.unboundedFollowing))
    return (levels.withColumn("fit", level)
            .withColumn("target", F.least("limit", F.coalesce(F.col("fit") * F.col("weight"), "limit")))
            .select("source", "place", "source_size", "target"))


def slot_schedule(targets: DataFrame) -> DataFrame:
    """Which block of which source comes at each place of the mix.

    Slot ``t`` has the point ``frac(t * golden ratio)``; these points fill the unit
    interval evenly from the first on, so mapping them through the cumulative slots
    gives each source its share in every stretch of the mix. Slots are ranked per
    source; rank ``r`` is block ``r mod blocks`` of pass ``r div blocks`` over the
    source's shuffled words. The points and the sources' intervals meet in cells of the unit
    interval, an equality join. A source with smaller blocks has as many more slots.

    Returns ``slot, place, block_no, pass``.
    """
    everything = Window.partitionBy()
    running = Window.orderBy("place")
    ends = (targets.filter("target > 0").withColumn("slots", F.col("target") / F.col("block"))
            .withColumn("total", F.sum("slots").over(everything))
            .withColumn("high", F.sum("slots").over(running) / F.col("total"))
            .withColumn("low", F.coalesce(F.lag("high").over(running), F.lit(0.0)))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block"))))
    intervals = ends.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    count = targets.agg(F.ceil(F.sum(F.col("target") / F.col("block"))).alias("slots")).first().slots or 0
    points = (targets.sparkSession.range(count).withColumnRenamed("id", "slot")
              .withColumn("point", F.col("slot") * F.lit(GOLDEN) % 1)
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    rank = F.row_number().over(Window.partitionBy("place").orderBy("slot")) - 1
    return (points.join(intervals, "cell").filter("point >= low and (point < high or high > 0.999999999)")
            .withColumn("rank", rank)
            .select("slot", "place", (F.col("rank") % F.col("blocks")).alias("block_no"),
                    F.floor(F.col("rank") / F.col("blocks")).alias("pass")))


def shuffled_positions(sizes: DataFrame) -> DataFrame:
    """Give each document its range ``[start, start + size)`` in its source's shuffled words.

    Documents of a source are ordered by a hash. The order is cut by the hash's top bits,
    and running sums are taken per cut and then within it, so a source that holds a third
    of all documents is spread over many tasks.
    """
    keyed = sizes.withColumn("shuffle", F.xxhash64("doc_id", "text_key")).withColumn(
        "cut", F.shiftright("shuffle", 52))
    cuts = keyed.groupBy("place", "cut").agg(F.sum("size").alias("words"))
    along = Window.partitionBy("place").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cuts.select("place", "cut", F.coalesce(F.sum("words").over(along), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("place", "cut").orderBy("shuffle", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (keyed.join(offsets, ["place", "cut"])
            .withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .drop("cut", "offset", "shuffle"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` (``doc_id, text, source``) to target weights.

    Returns two tables. ``documents`` has one row per row of ``docs``: ``doc_id,
    text_key, source, size, source_size, target, block, place, start``. ``pieces`` is the mix:
    ``slot`` (its order), ``place`` and ``start`` (which name the document), ``words``
    taken from the document there, ``first`` (whether they begin it), ``pass``. Blocks
    hold 1/``slots`` of the mix each and 16 words at least, so the schedule stays small
    whatever the size of the corpus. Small sources have smaller blocks, ``SOURCE_SLOTS`` to
    their target or single words, so they come as near to it as large ones. No block is begun once its source has been
    taken ``most`` times. Null and empty texts have size 0 and no piece;
    a null source is a source of its own; an empty table gives empty tables. Equal input
    gives an equal mix.
    """
    sizes = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"),
                               word_count(F.col("text")).alias("size")), "sizes")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(by_source, weights, share, most), "targets")
    total = targets.agg(F.sum("target").alias("words")).first().words or 0
    block = F.least(F.lit(max(16, round(total / slots))), F.floor(F.col("target") / SOURCE_SLOTS))
    targets = targets.withColumn("block", F.greatest(block, F.lit(1)).cast("long"))
    known = sizes.join(F.broadcast(targets) if targets.count() <= 10_000 else targets,
                       sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    documents = stored(shuffled_positions(known), "positions")
    block = F.col("block")
    passes = (slot_schedule(targets).join(targets.select("place", "source_size", "block"), "place")
              .filter(F.col("pass") * F.col("source_size") + F.col("block_no") * block
                      < F.col("source_size") * most).drop("source_size", "block"))
    spread = (documents.filter("size > 0")
              .select("place", "start", "size", "block", F.explode(F.sequence(
                  F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
              )).alias("block_no")))
    low = F.greatest("start", F.col("block_no") * block)
    high = F.least(F.col("start") + F.col("size"), (F.col("block_no") + 1) * block)
    pieces = (spread.join(passes, ["place", "block_no"])
              .select("slot", "place", "start", (high - low).alias("words"),
                      (F.col("block_no") * block <= F.col("start")).alias("first"), "pass"))
    return documents, pieces


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """``mix`` summed up per document: ``taken`` words, beside sizes and its source's target."""
    documents, pieces = mix(docs, **options)
    taken = pieces.groupBy("place", "start").agg(F.sum("words").alias("taken"))
    return (documents.join(taken, ["place", "start"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
                    .alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` as the mix takes them: a whole document for each time that its first word is taken.

    Documents of sources above their share may be absent, others come once or repeatedly.
    """
    documents, pieces = mix(docs, **options)
    times = pieces.filter("first").groupBy("place", "start").agg(F.count("*").alias("times"))
    row, key, copies = (unused_name(docs, n) for n in ("mixed_id", "mixed_key", "times"))
    drawn = (documents.filter("size > 0").join(times, ["place", "start"])
             .select(F.col("doc_id").alias(row), F.col("text_key").alias(key), F.col("times").alias(copies))
             .groupBy(row, key).agg(F.max(copies).alias(copies)))
    return (docs.join(drawn, docs["doc_id"].eqNullSafe(drawn[row]) & (F.xxhash64(docs["text"]) == drawn[key]))
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
