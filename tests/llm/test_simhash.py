import numpy as np
import pytest
import xxhash

from fleetpulse.llm.simhash import (fingerprint_links, gray_rank, near_duplicates, shared_masks, text_fingerprint,
                                    without_near_duplicates)


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, max_bits):
    """Smallest position that each position reaches, by comparing all pairs."""
    codes = np.array(codes, np.uint64)
    label = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes) <= max_bits
    while True:
        new = np.where(near, label, len(codes)).min(axis=1)
        if (new == label).all():
            return label
        label = new


@pytest.mark.parametrize("table", ["documents", "odd_rows"])
def test_groups_equal_all_pairs(request, table):
    docs = request.getfixturevalue(table)
    rows = sorted({(r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect()})
    codes = [plain_fingerprint(t, 4) if len(t) < 50_000 else text_fingerprint(t, 4) for _, _, t in rows]
    label = plain_components(codes, 4)
    expected = {(None if n else i, c): (None if rows[k][0] else rows[k][1])
                for (n, i, t), c, k in zip(rows, codes, label)}
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.code % 2**64): r.component_id for r in got} == expected


def test_links_connect_exactly_what_is_near(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 200, np.uint64)
    codes = set(map(int, centres))
    for c in np.repeat(centres, 60):  # crowded groups around each centre, some chained
        codes.add(int(c) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 7)))))
    codes = sorted(codes)
    links = fingerprint_links(spark.createDataFrame([(c if c < 2**63 else c - 2**64,) for c in codes], "code long"), 4)
    label = plain_components(codes, 4)
    at = {c: n for n, c in enumerate(codes)}
    found = np.arange(len(codes))
    pairs = [(at[r.a % 2**64], at[r.b % 2**64]) for r in links.collect()]
    assert all(label[a] == label[b] for a, b in pairs)
    from fleetpulse.llm.cells import merge_groups
    merge_groups(found, *(np.array(x) for x in zip(*pairs)))
    assert (found == label).all()


def test_near_codes_share_a_mask():
    rng = np.random.default_rng(4)
    for count in (10, 10**7, 10**10):
        masks = shared_masks(count, 4)
        for _ in range(300):
            change = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(change & m == 0 for m in masks)


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    from pyspark.sql import functions as F
    rows = spark.range(256).select("id", gray_rank(F.col("id")).alias("rank")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(256))
    assert all((a.id ^ b.id).bit_count() == 1 for a, b in zip(rows, rows[1:]))


def test_one_document_of_each_group_is_left(make_docs, documents):
    groups = {r.component_id for r in near_duplicates(documents).collect()}
    left = without_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.select("doc_id").collect()) == sorted(groups)
    assert near_duplicates(make_docs([])).count() == 0
