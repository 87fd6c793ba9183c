import re
from collections import Counter
from math import floor, log

import pytest

from fleetpulse.llm import search
from fleetpulse.llm.search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, best=10):
    """All documents scored directly for every query."""
    counts = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    held = Counter(t for _, c in counts for t in c)
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    result = []
    for item in queries:
        weights = {t: k * floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) for t, k in Counter(terms(item.text)).items()}
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n // max(total, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            if score:
                scored.append((-score, doc_id is None, doc_id))
        result += [(item.item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scored)[:best], 1)]
    return sorted(result)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_equal_scoring_everything(spark, data_dir, folder):
    docs, queries = (spark.read.parquet(f"{data_dir}/{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = search_documents(docs, queries)
    assert sorted(map(tuple, found.collect())) == plain(docs.collect(), queries.collect())


def test_odd_rows_ties_and_blocks_of_queries(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(search, "QUERY_ROWS", 2)
    rows = [(1, "the RIVER river"), (2, "word"), (3, "été one"), (4, None), (5, "?!"), (6, "no id"), (2, "word"), (7, "absent")]
    queries = spark.createDataFrame([(*r, "x") for r in rows], "item_id long, text string, score string")
    expected = plain(odd_rows.collect(), [r for r in queries.distinct().collect()], best=2)
    assert sorted(map(tuple, search_documents(odd_rows, queries, best=2).collect())) == expected


def test_most_documents_are_never_scored(spark, make_docs):
    rows = [(i, f"common words {i} " * (1 + i % 3)) for i in range(3000)] + [(5000 + i, "rare terms here") for i in range(10)]
    index = search.sign_documents(make_docs(rows[::-1])).toPandas()
    queries = search.Queries([1], {b"rare": 0, b"common": 1}, search.np.array([[5000.0, 1.0]]), 3010, 12000)
    signatures = search.np.stack([search.np.frombuffer(s, search.np.uint8) for s in index.signature])
    bounds, scores = queries.bounds(signatures, index.length.to_numpy()), queries.scores(list(index.text), index.length.to_numpy())
    assert (bounds >= scores).all()
    assert (bounds[0] >= search.np.sort(scores[0])[-10]).sum() < 100


def test_empty_tables(spark, make_docs, odd_rows):
    queries = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search_documents(make_docs([]), queries).count() == search_documents(odd_rows, queries.limit(0)).count() == 0
