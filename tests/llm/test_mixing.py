import re
from collections import defaultdict

import pytest

from fleetpulse.llm.mixing import mix, mixed_documents, taken_words


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    full, rest = set(), share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        left = rest - sum(most * sizes[s] for s in full)
        level = left / max(sum(weight[s] for s in open_), 1e-9)
        over = {s for s in open_ if level * weight[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


@pytest.mark.parametrize("table", ["documents", "odd_documents"])
def test_each_source_comes_near_its_target(request, table):
    docs = request.getfixturevalue(table)
    size, source = {}, {}
    for r in docs.collect():
        size[r.doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        source[r.doc_id] = r.source
    totals = defaultdict(int)
    for i, s in source.items():
        totals[s] += size[i]
    targets = plain_targets(totals)
    rows = taken_words(docs).collect()
    assert len(rows) == len(size)
    taken = defaultdict(int)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], totals[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    for s, target in targets.items():
        assert taken[s] == pytest.approx(target, rel=0.01, abs=64)
    assert sorted(map(tuple, taken_words(docs).collect())) == sorted(map(tuple, rows))


def test_pieces_cover_whole_blocks_in_an_even_order(documents):
    table, pieces = mix(documents)
    targets = {r.place: r.target for r in table.select("place", "target").distinct().collect()}
    total = sum(targets.values())
    rows = sorted((r.slot, r.place, r.words) for r in pieces.collect())
    for part in (0.1, 0.5):  # any stretch of the mix has every source's share
        head = rows[:int(len(rows) * part)]
        words = defaultdict(int)
        for _, place, n in head:
            words[place] += n
        for place, target in targets.items():
            assert words[place] / sum(words.values()) == pytest.approx(target / total, abs=0.01)


def test_whole_documents_and_odd_rows(make_docs, odd_rows):
    extra = odd_rows.selectExpr("*", "1 as times", "2 as slot")
    mixed = mixed_documents(extra)
    assert mixed.columns == extra.columns
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in odd_rows.collect()}
    rows = taken_words(odd_rows).collect()
    assert len(rows) == odd_rows.count() and all(r.taken <= 2 * r.size for r in rows)
    assert taken_words(make_docs([])).count() == mixed_documents(make_docs([])).count() == 0


def test_a_small_source_meets_its_target_beside_a_large_one(make_docs):
    large = [(n, "word " * 1000, None, "large") for n in range(300)]
    small = [(1000 + n, "word " * 100, None, "small") for n in range(30)]
    tiny = [(2000, "word " * 10, None, "tiny")]
    taken, target = defaultdict(int), {}
    for r in taken_words(make_docs(large + small + tiny), slots=64).collect():
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert target[3000] == 6000 and taken[3000] == pytest.approx(6000, rel=0.01)
    assert target[10] == 20 and taken[10] == pytest.approx(20, abs=3)
