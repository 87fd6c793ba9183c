import hashlib

import pytest

from fleetpulse.llm.exact import exact_duplicates, without_copies


def normal(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("table", ["documents", "odd_documents", "odd_rows"])
def test_groups_equal_a_plain_grouping(request, table):
    docs = request.getfixturevalue(table)
    groups = {}
    for r in docs.select("doc_id", "text").collect():
        groups.setdefault(normal(r.text), []).append(r.doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == sorted(expected, key=str)


def test_one_row_of_each_text_is_left(odd_rows):
    extra = odd_rows.selectExpr("*", "1 as text_digest", "2 as place")
    left = without_copies(extra)
    assert left.columns == extra.columns
    rows = left.collect()
    texts = {normal(r.text) for r in odd_rows.collect()}
    assert len(rows) == len(texts) == len({normal(r.text) for r in rows})
    assert {r.doc_id for r in rows if normal(r.text) == b"the river"} == {6}


def test_an_empty_table(make_docs):
    assert exact_duplicates(make_docs([])).count() == without_copies(make_docs([])).count() == 0
