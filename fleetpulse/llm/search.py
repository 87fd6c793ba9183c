"""Ranked lexical search: signatures bound every document's score, and only possible winners are scored."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetpulse.llm.store import stored

SLICES = 2048
PROBES = 2
LEVELS = (1, 2, 4)  # a document signs each term once for each of these counts that the term reaches
BLOCK_ROWS = 256
QUERY_ROWS = 1000  # queries are read and searched in blocks of so many rows and bytes
QUERY_BYTES = 1 << 24
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
RESULT = "item_id {}, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def slices_of(found: Iterable[bytes], level: int) -> np.ndarray:
    """The ``PROBES`` slices of each term at one of ``LEVELS``: one row per term."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found, repeat(level)), np.uint64)
    return np.stack([(hashes >> np.uint64(20 * n)) % np.uint64(SLICES) for n in range(PROBES)], axis=1).astype(np.int64)


def signature(counts: Counter) -> bytes:
    """A Bloom filter of a document's terms and how often they occur, ``SLICES`` bits long."""
    bits = np.zeros(SLICES, bool)
    for level in LEVELS:
        bits[slices_of([t for t, n in counts.items() if n >= level], level)] = True
    return np.packbits(bits).tobytes()


def sign_documents(docs: DataFrame) -> DataFrame:
    """The search index: ``doc_id, text, length`` (in terms) and ``signature`` for each row of ``docs``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(terms(text.as_py())) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["text"], pa.array([c.total() for c in found], pa.int64()),
                                   pa.array(map(signature, found), pa.binary())], ["doc_id", "text", "length", "signature"])
    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, text string, length long, signature binary")


def holders(index: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the ``wanted`` terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(wanted.intersection(terms(text.as_py())))
        yield pa.record_batch([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["term", "n"])
    rows = index.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r.term): r.n for r in rows.collect()}  # at most one row per wanted term


@dataclass(frozen=True)
class Queries:
    """A block of queries over one vocabulary, with what their scores need from the corpus."""

    ids: list
    vocabulary: dict[bytes, int]
    weights: np.ndarray  # one row per query, one column per term: the term's weight times its count there
    documents: int
    length: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Eight times each document's length factor, in exact integers."""
        return np.array([8 * (25 + 75 * int(n) * self.documents // self.length) for n in lengths], np.int64)

    def bounds(self, signatures: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """No document scores more than this: one row per query, one column per document.

        The signatures are turned into slices, one bitmap over the documents per bit. The
        slices of a term, combined by AND, mark every document that may hold it so often.
        """
        slices = np.packbits(np.unpackbits(signatures, axis=1).T, axis=1)
        norm, bound, below = self.norms(lengths), 0.0, 0
        for level, end in zip(LEVELS, [*LEVELS[1:], None]):
            rows = reduce(np.bitwise_and, [slices[p] for p in slices_of(self.vocabulary, level).T])
            held = np.unpackbits(rows, axis=1, count=len(lengths)).astype(np.float64)
            most = saturated(np.maximum(lengths, LEVELS[-1]) if end is None else end - 1, norm)
            bound, below = bound + (self.weights @ held) * (most - below), most
        return bound

    def scores(self, texts: list[str], lengths: np.ndarray) -> np.ndarray:
        """Exact scores: one row per query, one column per document.

        Sums of products stay below 2**53, where doubles are exact, for queries of up to 300,000 terms.
        """
        known = self.vocabulary
        counts = np.stack([np.bincount([known[t] for t in terms(text) if t in known], minlength=len(known))
                           for text in texts], axis=1)
        return self.weights @ saturated(counts, self.norms(lengths)).astype(np.float64)


def saturated(counts, norm: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds per unit of its weight, in exact integers."""
    return 1_000_000_000 * counts // (1000 * counts + norm)


def prepared(index: DataFrame, block: list[Row], documents: int, length: int) -> Queries:
    """Weigh the terms of a block of queries by how many documents hold them."""
    counts = [Counter(terms(r.text)) for r in block]
    held = holders(index, frozenset().union(*counts))
    vocabulary = {t: i for i, t in enumerate(sorted(held))}
    weights = np.zeros((len(block), len(vocabulary)))
    for row, found in zip(weights, counts):
        for term in found.keys() & held.keys():
            row[vocabulary[term]] = found[term] * floor(1000 * log((2 * documents + 2) / (2 * held[term] + 1)))
    return Queries([r.item_id for r in block], vocabulary, weights, documents, length)


def best_of_each_task(index: DataFrame, queries: Queries, best: int, id_type: str) -> DataFrame:
    """Each task's ``best`` documents per query: ``item_id, doc_id, score``.

    Documents whose bound lies below the ``best``-th score found so far can't be among the winners
    and are never tokenised; all others are scored exactly.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[] for _ in queries.ids]  # (-score, no id, id), best first
        least = np.ones(len(queries.ids))
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                lengths = part["length"].to_numpy()
                signatures = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint8).reshape(len(part), -1)
                open_ = np.flatnonzero((queries.bounds(signatures, lengths) >= least[:, None]).any(axis=0))
                if not len(open_):
                    continue
                ids = part["doc_id"].take(pa.array(open_)).to_pylist()
                scores = queries.scores(part["text"].take(pa.array(open_)).to_pylist(), lengths[open_])
                reached = scores >= least[:, None]
                for q in np.flatnonzero(reached.any(axis=1)):
                    new = [(-int(scores[q, d]), ids[d] is None, ids[d] or 0) for d in np.flatnonzero(reached[q])]
                    found[q] = sorted(found[q] + new)[:best]
                    if len(found[q]) == best:
                        least[q] = -found[q][-1][0]
        rows = [(item, None if no_id else doc, -score) for item, top in zip(queries.ids, found) for score, no_id, doc in top]
        yield pa.record_batch([pa.array([r[n] for r in rows], kind) for n, kind in
                               enumerate((pa.int64() if id_type == "bigint" else None, pa.int64(), pa.int64()))],
                              ["item_id", "doc_id", "score"])
    return index.mapInArrow(search, RESULT.format(id_type))


def blocks_of(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries that have a text, in blocks that the driver can hold."""
    block, size = [], 0
    for row in queries.select("item_id", "text").filter("text is not null").distinct().toLocalIterator():
        if block and (len(block) == QUERY_ROWS or size + len(row.text) > QUERY_BYTES):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text)
    if block:
        yield block


def search_documents(docs: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents of ``docs`` (``doc_id, text``) for each row of ``queries`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``: from rank 1, higher scores first, equal ones by
    ``doc_id`` with null last. A score is the sum over the query's terms, repeats included, of the
    term's weight times its saturated count in the document; see ``Queries``. Documents and queries
    without terms, or without one in common, give no rows. Repeated documents are ranked each by
    itself, repeated queries count once, and other columns are ignored.
    """
    index = stored(sign_documents(docs), "search_index")
    size = index.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("length")).first()
    id_type = queries.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], RESULT.format(id_type))
    for block in blocks_of(queries) if size.documents else ():
        found = found.unionByName(best_of_each_task(index, prepared(index, block, *size), best, id_type))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))
