"""Packing documents into token sequences along a space-filling curve."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetpulse.llm.store import stored

END_ID = 1
AXES = 3
AXIS_BITS = 10
# Split pattern of byte-level BPE vocabularies with 50k entries.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beside a space, at either end, or beyond ASCII: such texts aren't cut at spaces.
UNEVEN = ("[\\s\\x0b\\x1c-\\x1f] |[ ][\\s\\x0b\\x1c-\\x1f]|^[\\s\\x0b\\x1c-\\x1f]|[\\s\\x0b\\x1c-\\x1f]$|[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
          "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


class WordEncoder:
    """Token ids of whole texts, each distinct word of a batch encoded once.

    Reads a byte-level BPE vocabulary in the ``tokenizers`` JSON format and gives the ids
    that library gives when it adds no special tokens of its own. A single space between two
    other characters always begins a new split, so texts are cut there, the distinct words are
    encoded, and the ids are put together again. The vocabulary's added tokens get their own
    ids wherever they occur; texts that hold one are encoded whole.
    """

    def __init__(self, vocabulary: bytes):
        import tiktoken

        model = json.loads(vocabulary)
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, word)): i
                 for word, i in model["model"]["vocab"].items() if i not in self.added.values()}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        self.encode = self.encoding.encode_ordinary
        self.newline = self.encode("\n")[0]

    def words(self, words: list[str], lead: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each behind ``lead``, end to end, and how many each has."""
        plain = [w for w in words if "\n" not in w]
        ids = np.array(self.encode("".join(f"{lead}{w}\n" for w in plain)), np.uint32)
        ends = np.flatnonzero(ids == self.newline)
        if len(plain) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        one_line = iter(np.split(ids, ends + 1))
        each = [np.array(self.encode(lead + w), np.uint32) if "\n" in w else next(one_line)[:-1] for w in words]
        return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text begins in them (and the end)."""
        texts = pc.fill_null(texts, "")
        whole = pc.or_(pc.match_substring_regex(texts, UNEVEN), pc.equal(texts, ""))
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        whole = whole.to_numpy(False)
        cut = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        firsts = np.zeros(len(cut.flatten()), bool)
        begin = np.append(np.cumsum([0, *pc.list_value_length(cut).to_numpy()[:-1]]), 0)[:len(cut)].astype(np.int64)
        firsts[begin] = True
        parts, codes, offset = [], np.zeros(len(firsts), np.int64), 0
        for chosen, lead in ((~firsts, " "), (firsts, "")):
            coded = cut.flatten().filter(pa.array(chosen)).dictionary_encode()
            codes[chosen] = coded.indices.to_numpy() + offset
            offset += len(coded.dictionary)
            parts.append(self.words(coded.dictionary.to_pylist(), lead))
        rest = [np.array(self.encoding.encode(t, allowed_special="all"), np.uint32) for t in texts.filter(pa.array(whole)).to_pylist()]
        ids = np.concatenate([p[0] for p in parts] + rest)
        length = np.concatenate([p[1] for p in parts] + [np.fromiter(map(len, rest), np.int64, len(rest))]).astype(np.int64)
        at = np.cumsum(length) - length
        # the words of every text in its order; a text taken whole is one word
        words_of = np.ones(len(texts), np.int64)
        words_of[~whole] = pc.list_value_length(cut).to_numpy()
        order = np.empty(words_of.sum(), np.int64)
        is_whole = np.repeat(whole, words_of)
        order[~is_whole] = codes
        order[is_whole] = offset + np.arange(len(rest))
        return _ranges(ids, at[order], length[order]), np.concatenate(
            [[0], np.cumsum(np.add.reduceat(length[order], np.cumsum(words_of) - words_of))]).astype(np.int64) \
            if len(texts) else np.zeros(1, np.int64)


def _ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of all ranges, end to end."""
    places = np.repeat((starts - (np.cumsum(lengths) - lengths)).astype(np.int32), lengths)
    places += np.arange(len(places), dtype=np.int32)
    return values[places]


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> WordEncoder:
    return WordEncoder(vocabulary)


@lru_cache(maxsize=2)
def _directions(ids: int) -> np.ndarray:
    """A fixed random direction for each token id, the same in every process."""
    return np.random.default_rng(9).standard_normal((ids, AXES), np.float32)


def tokenized(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token ids and a projected vector for each row of ``docs`` (``doc_id, text``).

    ``ids`` holds the text's ids and then ``END_ID``, as little-endian 16-bit numbers (all
    vocabularies here have fewer than 65,536). The document's vector is its ids' counts,
    each id hashed to a fixed random direction: ``x0, x1, x2`` are their mean.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, directions = _encoder(shared.value), _directions(65536)
        for batch in batches:
            at = 0
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            while at < batch.num_rows:  # slices of about 4 MB
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + (4 << 20))))
                part = batch.slice(at, to - at)
                ids, begin = encoder.texts(part.column(1))
                ids = np.insert(ids, begin[1:], END_ID)
                begin = begin + np.arange(len(begin))
                mean = np.add.reduceat(directions[ids], begin[:-1]) / np.diff(begin)[:, None]
                packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer((2 * begin).astype(np.int32)), pa.py_buffer(ids.astype("<u2"))])
                yield pa.record_batch({"doc_id": part.column(0), "ids": packed,
                                       **{f"x{n}": pa.array(mean[:, n].astype(np.float64)) for n in range(AXES)}})
                at = to

    kinds = ", ".join(f"x{n} double" for n in range(AXES))
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                            f"ids binary, {kinds}")


def hilbert_key(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (one row of ``bits``-bit numbers each).

    Skilling's transform (2004): undo the excess rotations from the top bit down, take the
    Gray code, and interleave the bits.
    """
    x = axes.T.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        high, below = 1 << level, (1 << level) - 1
        for n in range(dims):
            flip = (x[n] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[n]) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0] ^ swap)
            x[n] ^= swap
    for n in range(1, dims):
        x[n] ^= x[n - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for n in range(dims):
            key = key << 1 | (x[n] >> level & 1)
    return key


def pack_sequences(docs: DataFrame, vocabulary: bytes, length: int = 2048) -> DataFrame:
    """Pack all documents into token sequences of ``length``, similar ones side by side.

    Documents are sorted by the Hilbert key of their projected vectors and laid end to
    end, cut wherever a sequence is full, so every sequence is filled by neighbours on the
    curve and nothing is padded. What is left at the end of a partition becomes
    sequences whose lengths are powers of two. One row per piece: ``doc_id, start`` (its
    document's ids before it), ``length, ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, sequence_id, offset`` (within the sequence).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty; an empty text is the end id alone; repeated rows are packed each. Equal keys may fall
    into several partitions, as ``doc_id`` is part of the sort. An empty table gives no rows.
    """
    tokens = stored(tokenized(docs, vocabulary), "token_ids")
    axes = [f"x{n}" for n in range(AXES)]
    stats = tokens.agg(*[f(a).alias(f"{f.__name__}_{a}") for a in axes for f in (F.mean, F.stddev_pop)]).first()
    centre = np.array([stats[f"mean_{a}"] or 0.0 for a in axes])
    spread = np.array([stats[f"stddev_pop_{a}"] or 1.0 for a in axes])

    @pandas_udf("long")
    def curve(x0: pd.Series, x1: pd.Series, x2: pd.Series) -> pd.Series:
        scaled = (np.column_stack([x0, x1, x2]) - centre) / spread  # three deviations to each side
        grid = np.clip((scaled + 3) / 6 * (1 << AXIS_BITS), 0, (1 << AXIS_BITS) - 1).astype(np.int64)
        return pd.Series(hilbert_key(grid, AXIS_BITS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        done: list[tuple] = []
        open_pieces: list[tuple] = []
        filled = 0

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                done.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        for batch in batches:
            for doc, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = np.frombuffer(raw.as_buffer(), "<u2"), 0
                while start < len(ids):
                    piece = ids[start:start + length - filled]
                    open_pieces.append((doc, start, piece, len(ids)))
                    start += len(piece)
                    filled += len(piece)
                    if filled == length:
                        close(open_pieces)
                        open_pieces, filled = [], 0
                if len(done) >= 4096:
                    yield _pieces(done, batch.schema.field(0).type)
                    done = []
            # what stays open must not hold the batch's memory
            open_pieces = [(d, s, p.copy(), n) for d, s, p, n in open_pieces]
            if done:
                yield _pieces(done, batch.schema.field(0).type)
                done = []
        kind = batch.schema.field(0).type if open_pieces else None
        while filled:
            size, used, now = 1 << filled.bit_length() - 1, 0, []
            while used < size:
                doc, start, ids, total = open_pieces.pop(0)
                now.append((doc, start, ids[:size - used], total))
                if len(ids) > size - used:
                    open_pieces.insert(0, (doc, start + size - used, ids[size - used:], total))
                used += len(now[-1][2])
            close(now)
            filled -= size
        if done:
            yield _pieces(done, kind)

    doc_type = tokens.schema["doc_id"].dataType.simpleString()
    return (tokens.withColumn("curve", curve(*axes)).select("doc_id", "ids", "curve")
            .repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
            .select("doc_id", "ids")
            .mapInArrow(pack, f"doc_id {doc_type}, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long"))


def _pieces(rows: list[tuple], doc_type: pa.DataType) -> pa.RecordBatch:
    kinds = (doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
