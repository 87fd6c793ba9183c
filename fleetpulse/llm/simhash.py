"""Near duplicates by SimHash, searched through an index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetpulse.llm.cells import merge_groups, pair_cells, whole_groups
from fleetpulse.llm.graph import connected_components
from fleetpulse.llm.store import stored

FAN = 8
CELL_ROWS = 4096


def text_fingerprint(text: str | None, words: int) -> int:
    """SimHash of a whole text over its ``words``-word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit is set
    where more than half of the shingles' XXH64 hashes (seed 42) have it. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(line, 42)
    size = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    shingles = map(line.__getitem__, map(slice, starts[:len(starts) - words + 1].tolist(),
                                         ends[words - 1:].tolist()))
    count = len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 65536):  # a bounded bit matrix, however long the text
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """``text_fingerprint`` as a bigint column (the same 64 bits, signed)."""
    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        codes = np.fromiter((text_fingerprint(t, words) for t in texts), np.uint64, len(texts))
        return pd.Series(codes.view(np.int64))
    return fingerprints(text)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the binary-reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def shared_masks(codes: int, max_bits: int) -> list[int]:
    """Bit masks such that any two codes within ``max_bits`` agree on all bits of one mask.

    With the 64 bits cut into ``max_bits + k`` blocks, two such codes agree on at least
    ``k`` blocks. ``k`` grows with the number of codes, so that the groups of codes with
    a shared pattern stay near a thousand on average.
    """
    for k in range(1, 9):
        blocks = max_bits + k
        if codes / 2 ** (64 * k / blocks) <= 1024 or k == 8:
            break
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, k)]


class GrayIndex:
    """Hierarchy over groups of codes, each group sorted by Gray rank.

    A node covers ``FAN`` neighbours of its group and holds the bits on which all codes
    below agree: where they are one, and where they are zero. Bits that two nodes hold
    with opposite values count towards the distance of every pair below them, so
    whole groups drop out as soon as this sum exceeds the limit.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        ones, zeros = codes, ~codes
        self.levels = [(ones, zeros, None, None)]
        while len(group) and np.bincount(group).max() > FAN:
            first = np.searchsorted(group, group)
            begin = np.flatnonzero((np.arange(len(group)) - first) % FAN == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, begin), np.bitwise_and.reduceat(zeros, begin)
            self.levels.append((ones, zeros, begin, np.append(begin[1:], len(group))))
            group = group[begin]
        self.top = group

    def pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all pairs of codes of one group that differ in ``max_bits`` bits or fewer."""
        for gap in range(min(FAN, len(self.top))):
            left = np.flatnonzero(self.top[: len(self.top) - gap] == self.top[gap:])
            yield from self._below(len(self.levels) - 1, left, left + gap, max_bits)

    def _below(self, level, left, right, max_bits):
        ones, zeros, begin, end = self.levels[level]
        for at in range(0, len(left), 16384):
            a, b = left[at:at + 16384], right[at:at + 16384]
            apart = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
            near = apart <= max_bits
            a, b = a[near], b[near]
            if level == 0:
                real = a < b
                if real.any():
                    yield a[real], b[real]
            elif len(a):
                step = np.arange(FAN)
                i = np.broadcast_to((begin[a][:, None] + step)[:, :, None], (len(a), FAN, FAN))
                j = np.broadcast_to((begin[b][:, None] + step)[:, None, :], (len(a), FAN, FAN))
                inside = (i < end[a][:, None, None]) & (j < end[b][:, None, None]) & (i <= j)
                yield from self._below(level - 1, i[inside], j[inside], max_bits)


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct 64-bit ``code`` values within ``max_bits`` of each other.

    Returns ``a, b``: for each cell, enough links to connect what is connected there, at
    most one per code, never all pairs of a group.
    """
    masks = shared_masks(codes.count(), max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    patterns = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(n).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("pattern"))
        for n, m in enumerate(signed)])).alias("shared")).select("code", "shared.*")
    cells = pair_cells(patterns.withColumn("rank", gray_rank(F.col("code"))), ["mask", "pattern"],
                       F.col("code"), CELL_ROWS, ["rank"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["mask", "pattern", "low", "high"]):
            code, part, low, high = (table.column(n).to_numpy() for n in ("code", "part", "low", "high"))
            labels = np.arange(len(code))
            for a, b in GrayIndex(code.view(np.uint64), starts).pairs(max_bits):
                meant = (low[a] == high[a]) | (part[a] != part[b])
                merge_groups(labels, a[meant], b[meant])
            linked = np.flatnonzero(labels != np.arange(len(code)))
            yield pa.record_batch({"a": pa.array(code[linked]), "b": pa.array(code[labels[linked]])})

    return cells.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose SimHash fingerprints chain within ``max_bits`` differing bits.

    Returns one row per row of ``docs`` (``doc_id, text``): ``doc_id, text_key``
    (xxhash64 of the text), ``code`` (the fingerprint as bigint), ``component_id`` (the
    smallest ``doc_id`` of the group) and ``kept``: whether the row is the one to keep,
    the smallest by ``doc_id``, then ``text_key``. Null and empty texts have fingerprint 0
    and link like any other; identical rows share their decision; other columns are
    ignored; an empty table gives no rows. Copies of a fingerprint are merged before the
    search.
    """
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                              fingerprint(F.col("text"), words).alias("code")), "fingerprints")
    keeper = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("keeper")
    codes = rows.groupBy("code").agg(keeper)
    components = connected_components(fingerprint_links(codes.select("code"), max_bits))
    grouped = codes.join(components, codes["code"] == components["node"], "left").select(
        "code", F.coalesce("component", "code").alias("component"), "keeper")
    best = grouped.groupBy("component").agg(F.min("keeper").alias("keeper"))
    decided = grouped.select("code", "component").join(best, "component").select("code", "keeper")
    return rows.join(decided, "code").select(
        "doc_id", "text_key", "code", F.col("keeper.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("keeper.doc_id"))
         & (F.col("text_key") == F.col("keeper.text_key"))).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns, with one document left of each group of ``near_duplicates``."""
    kept = near_duplicates(docs, words, max_bits).filter("kept").select(
        F.col("doc_id").alias("keep_id"), F.col("text_key").alias("keep_key"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["keep_id"])
                     & (F.xxhash64(docs["text"]) == kept["keep_key"]), "left_semi")
