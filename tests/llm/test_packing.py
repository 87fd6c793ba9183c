import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.jobs import vocabulary
from fleetpulse.llm.packing import WordEncoder, hilbert_key, pack_sequences

TEXTS = ["", " ", "a", " a", "a b", "a  b", "a \n b", "x\ty z ", "don't  stop\n\nnow", "é è ç", "tab\t", "\n\tx y",
         "12 345 ... !? the The", "a\x1cb c \x0b d", "line one\nline two and\nthree", "<|endoftext|> <| a", "<|endoftext|>",
         "one <|endoftext|>two  <|endoftext|><|endoftext|>\n three <|endoftext"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers_library(tokenizer, documents):
    import pyarrow as pa
    texts = TEXTS + [r.text for r in documents.limit(150).collect()]
    ids, begin = WordEncoder(vocabulary()).texts(pa.array(texts))
    for text, a, b in zip(texts, begin, begin[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:50])


@pytest.mark.parametrize("table", ["documents", "odd_rows"])
def test_pieces_give_back_every_document(request, table, tokenizer):
    docs = request.getfixturevalue(table)
    pieces = pack_sequences(docs, vocabulary()).collect()
    ids = {}
    sequences = {}
    for p in pieces:
        found = np.frombuffer(p.ids, "<u4").tolist()
        assert len(found) == p.length > 0
        ids.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, found))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2048 or end & (end - 1) == 0 and end < 2048
    expected = {}
    for r in docs.collect():
        whole = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        expected.setdefault((r.doc_id, len(whole)), []).append(whole)
    assert ids.keys() == expected.keys()
    for key, wholes in expected.items():
        parts = sorted(ids[key], key=lambda p: p[0])
        if len(wholes) == 1:
            assert sum((p for _, p in parts), []) == wholes[0]
        assert sum(len(p) for _, p in parts) == sum(map(len, wholes))


def test_an_empty_table_packs_to_nothing(make_docs):
    assert pack_sequences(make_docs([]), vocabulary()).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    key = hilbert_key(grid, 3)
    assert sorted(key) == list(range(512))
    path = grid[np.argsort(key)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
