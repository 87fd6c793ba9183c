import re
from collections import Counter

import pytest

from fleetpulse.llm.quality import judge_quality
from tests.llm.conftest import ODD_ROWS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The base figures of one text, counted directly."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            repeated, len(words) < 50 or 100 * repeated > 50 * len(words))


@pytest.mark.parametrize("table", ["documents", "odd_documents", "odd_rows"])
def test_base_figures_equal_a_plain_count(request, table):
    docs = request.getfixturevalue(table)
    expected = [(r.doc_id, *plain(r.text)) for r in docs.select("doc_id", "text").collect()]
    rows = judge_quality(docs).collect()
    assert sorted((r[:7] for r in rows), key=str) == sorted(expected, key=str)
    assert not any(r.kept for r in rows if r.base_failed)


def test_labelled_documents_are_told_apart(spark, data_dir, documents):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = judge_quality(documents).join(labels, "doc_id").filter("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_texts_without_a_language_are_held_against_the_nearest(make_docs, documents):
    known = documents.filter("lang is not null").limit(300).collect()
    texts = [(r.doc_id, r.text, r.lang, None) for r in known]
    again = [(-r.doc_id, r.text, None, None) for r in known] + [(-10**6 - r.doc_id, r.text, "xx", None) for r in known[:1]]
    found = {r.doc_id: r for r in judge_quality(make_docs(texts + again)).collect()}
    assert all(found[-r.doc_id].word_distance is None or found[-r.doc_id].word_distance <= found[r.doc_id].word_distance + 1e-9
               for r in known)


def test_tables_without_languages_or_rows(make_docs):
    rows = judge_quality(make_docs([(i, t) for i, t in ODD_ROWS] + [(99, "a b c d e " * 3 + " ".join(map(str, range(60))))]))
    assert {r.doc_id for r in rows.collect() if r.kept} == {99}
    assert judge_quality(make_docs([])).count() == 0
