"""Near duplicates among embeddings, found through random rotations and binary codes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.cells import merge_groups, pair_cells, whole_groups
from fleetpulse.llm.graph import connected_components
from fleetpulse.llm.store import stored

CELL_ROWS = 2048
BUCKET_ROWS = 16
MISSED = 0.002
PLANES = 4
# Standard deviations of the estimate that a pair may lie below the threshold and still be recomputed.
CONFIDENCE = 4.0


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def table_layout(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits per key and number of keys, for ``vectors`` vectors and a pair at exactly ``cosine``.

    A random plane separates such a pair with probability angle/pi. Keys get as many bits
    as keep ``BUCKET_ROWS`` unrelated vectors in a bucket, and there are so many keys that
    the pair shares none with probability ``MISSED``.
    """
    together = 1 - math.acos(cosine) / math.pi
    bits = min(60, max(1, round(math.log2(max(2, vectors / BUCKET_ROWS)))))
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together ** bits))


@lru_cache(maxsize=8)
def rotations(dims: int, columns: int) -> np.ndarray:
    """Columns of random orthogonal matrices side by side; the first ``dims`` are one rotation."""
    rng = np.random.default_rng(dims)
    blocks = [np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(-(-columns // dims) or 1)]
    return np.concatenate(blocks, axis=1)


def bucket_keys(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """For each vector, ``tables`` keys of ``bits`` signs after rotation."""
    signs = units @ rotations(units.shape[1], bits * tables)[:, :bits * tables] > 0
    return signs.reshape(len(units), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def binary_codes(units: np.ndarray) -> np.ndarray:
    """What is stored of each vector for estimates: one row of bytes, about a sixth of a float vector.

    After a random rotation these are its signs, its coordinates in ``PLANES`` bits each, one bit
    plane after the other, and as numbers: the inner product of signs and vector (the correction
    factor), and the step and the start of the coordinates' scale.
    """
    dims = units.shape[1]
    turned = units @ rotations(dims, dims)[:, :dims]
    factor = np.abs(turned).sum(axis=1) / math.sqrt(dims)
    start = turned.min(axis=1)
    step = np.maximum((turned.max(axis=1) - start) / (2 ** PLANES - 1), 1e-12)
    steps = np.round((turned - start[:, None]) / step[:, None]).astype(np.uint8)
    planes = [turned > 0, *((steps >> n) & 1 for n in range(PLANES))]
    numbers = np.stack([factor, step, start], axis=1).astype("<f4").view(np.uint8)
    return np.concatenate([*(_whole_words(np.packbits(p, axis=1)) for p in planes), numbers], axis=1)


def _whole_words(packed: np.ndarray) -> np.ndarray:
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))


def open_pairs(codes: np.ndarray, dims: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``i < j`` that their ``binary_codes`` can't rule out to have a cosine similarity of at least ``cosine``.

    The signs of one vector times the coordinates of the other, counted bit plane by bit plane, over the
    correction factor, estimate the cosine without bias. For pairs as close as ``cosine`` the estimate's
    standard deviation is known; a pair stays open within ``CONFIDENCE`` of them.
    """
    factor, step, start = np.ascontiguousarray(codes[:, -12:]).view("<f4").astype(np.float64).T
    words = np.ascontiguousarray(codes[:, :-12]).view(np.uint64).reshape(len(codes), PLANES + 1, -1)
    signs, planes = words[:, 0], words[:, 1:]
    scale = 2.0 ** np.arange(PLANES)
    every = np.bitwise_count(planes).sum(axis=2) @ scale
    balance = 2.0 * np.bitwise_count(signs).sum(axis=1) - dims
    spread = (1 - np.minimum(factor, 1) ** 2) / max(1, dims - 1) * (1 - cosine ** 2)
    found = []
    for at in range(0, len(codes), 256):
        some = signs[at:at + 256]
        both = sum(scale[n] * sum(np.bitwise_count(some[:, None, w] & planes[None, :, n, w]).astype(np.float64)
                                  for w in range(words.shape[2])) for n in range(PLANES))
        product = (step * (2 * both - every) + start * balance[at:at + 256, None]) / math.sqrt(dims)
        error = CONFIDENCE * np.sqrt(spread[at:at + 256, None] + step ** 2 / 12) + 1e-6
        i, j = np.nonzero(product + error >= cosine * factor[at:at + 256, None])
        found.append((i[i + at < j] + at, j[i + at < j]))
    return tuple(map(np.concatenate, zip(*found)))


def near_pairs(units: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``i < j`` with cosine similarity of at least ``cosine``: open ones are recomputed in double precision."""
    i, j = open_pairs(binary_codes(units), units.shape[1], cosine)
    exact = np.concatenate([np.einsum("nd,nd->n", units[i[at:at + 65536]], units[j[at:at + 65536]])
                            for at in range(0, len(i), 65536)] or [np.zeros(0)])
    close = exact >= cosine
    return i[close], j[close]


def vector_links(rows: DataFrame, cosine: float) -> DataFrame:
    """Search distinct vectors (``node, vector, copies``) for links.

    Only the vectors' codes travel under all keys; the cells then fetch the vectors of those rows that
    have an open pair there.

    Returns rows ``node, links, parent``: link counts of a node (copies counted) in one cell, and a
    smaller node that it is connected to there, if any. A pair is counted only under the
    first key that both vectors share, so sums over cells are exact for all pairs found.
    """
    bits, tables = table_layout(rows.count(), cosine)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in sorted(set(batch.column(1).value_lengths().to_pylist())):
                of_size = batch.filter(pa.array(batch.column(1).value_lengths().to_numpy() == dims))
                for at in range(0, of_size.num_rows, 1024):
                    part = of_size.slice(at, 1024)
                    keys = bucket_keys(_units(part.column(1), dims), bits, tables)
                    codes = pa.array([c.tobytes() for c in binary_codes(_units(part.column(1), dims))], pa.binary())
                    again = pa.array(np.repeat(np.arange(part.num_rows), tables))
                    yield pa.record_batch({
                        "dims": pa.array(np.full(len(again), dims, np.int32)),
                        "number": pa.array(np.tile(np.arange(tables, dtype=np.int32), part.num_rows)),
                        "pattern": pa.array(keys.ravel()), "node": part.column(0).take(again), "code": codes.take(again)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, cell):
            codes, part, low, high, dims = (table.column(n) for n in ("code", "part", "low", "high", "dims"))
            part, crossed = part.to_numpy(), low.to_numpy() != high.to_numpy()
            held = np.zeros(len(part), bool)
            for begin, end in zip(starts, starts[1:]):
                if end - begin > 1:
                    some = np.frombuffer(b"".join(codes.slice(begin, end - begin).to_pylist()), np.uint8)
                    i, j = open_pairs(some.reshape(end - begin, -1), dims[int(begin)].as_py(), cosine)
                    if crossed[begin]:
                        across = part[begin + i] != part[begin + j]
                        i, j = i[across], j[across]
                    held[begin + i] = held[begin + j] = True
            yield from table.select([*cell, "part", "node"]).filter(pa.array(held)).to_batches()

    cell = ["dims", "number", "pattern", "low", "high"]
    keyed = rows.select("node", "vector").mapInArrow(spread, "dims int, number int, pattern long, node long, code binary")
    cells = (pair_cells(keyed, cell[:3], F.col("node"), CELL_ROWS, ["node"])
             .mapInArrow(compare, "dims int, number int, pattern long, low int, high int, part int, node long")
             .join(rows.select("node", "vector", "copies"), "node")
             .repartition(*cell).sortWithinPartitions(*cell, "node"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, cell):
            node, copies, part, dims, number, low, high = (
                table.column(n).to_numpy() for n in ("node", "copies", "part", "dims", "number", "low", "high"))
            found = []
            vectors = table.column("vector").combine_chunks()
            for begin, end in zip(starts, starts[1:]):
                if end - begin < 2:
                    continue
                units = _units(vectors.slice(begin, end - begin), dims[begin])
                i, j = near_pairs(units, cosine)
                if low[begin] != high[begin]:
                    across = part[begin + i] != part[begin + j]
                    i, j = i[across], j[across]
                if not len(i):
                    continue
                labels = np.arange(end - begin)
                merge_groups(labels, i, j)
                some = np.unique(np.concatenate([i, j]))
                keys = np.zeros((end - begin, number[begin] + 1), np.int64)
                keys[some] = bucket_keys(units[some], bits, tables)[:, :number[begin] + 1]
                links = np.zeros(end - begin, np.int64)
                for at in range(0, len(i), 65536):
                    a, b = i[at:at + 65536], j[at:at + 65536]
                    new = ~(keys[a, :-1] == keys[b, :-1]).any(axis=1)
                    np.add.at(links, a[new], copies[begin + b[new]])
                    np.add.at(links, b[new], copies[begin + a[new]])
                found.append((node[begin + some], links[some], node[begin + labels[some]]))
            if found:
                yield pa.record_batch(dict(zip(("node", "links", "parent"), map(np.concatenate, zip(*found)))))

    return cells.mapInArrow(search, "node long, links long, parent long")


def _units(vectors: pa.Array, dims: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # no overflow in the norm
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between vectors with cosine similarity of at least ``cosine``, and their groups.

    ``embeddings`` has ``vec_id`` (bigint) and ``embedding`` (array of numbers). Returns
    one row per row: ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable) and ``kept``. Equal vectors are merged first, so a
    vector that fills a third of the table is searched once. A vector that is null, zero, or holds a
    null or non-finite component links with nothing, and so do vectors of different lengths
    and rows with a null id. An empty table gives no rows; other columns are ignored.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"),
                             (usable(F.col("embedding")) & F.col("vec_id").isNotNull()).alias("fit"))
    distinct = stored(rows.filter("fit").groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    links = stored(vector_links(distinct, cosine), "vector_links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("parent").alias("b")))
    decided = (distinct.join(counts, "node", "left").join(components, "node", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "node").alias("component")))
    linked = rows.filter("fit").join(decided, "vector").select("vec_id", "links", "component")
    alone = rows.filter("not fit").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))
