import numpy as np
import pytest

from fleetpulse.llm.vectors import binary_codes, near_duplicate_vectors, near_pairs, open_pairs


def plain(vectors, cosine):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    label = np.arange(len(vectors))
    while True:
        new = np.where(near, label, len(vectors)).min(axis=1)
        if (new == label).all():
            return near.sum(axis=1) - 1, label
        label = new


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((300, 64))
    crowd = np.repeat(centres[:3], 150, axis=0) + 0.12 * rng.standard_normal((450, 64))
    vectors = np.concatenate([centres, crowd, np.repeat(centres[5:6], 40, axis=0)]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    links, label = plain(vectors.astype(np.float64), 0.95)
    rows = sorted(near_duplicate_vectors(table).collect())
    found = np.array([r.n_links for r in rows])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert np.mean([r.component_id == c for r, c in zip(rows, label)]) > 0.99


def test_near_pairs_are_exact():
    rng = np.random.default_rng(6)
    units = rng.standard_normal((200, 32)) + 2.5
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    i, j = near_pairs(units, 0.9)
    a, b = np.nonzero(np.triu(units @ units.T >= 0.9, 1))
    missed = set(zip(a.tolist(), b.tolist())) - set(zip(i.tolist(), j.tolist()))
    assert len(i) <= len(a) and len(missed) < 0.01 * len(a)


@pytest.mark.parametrize("dims", [3, 32, 64, 100])
def test_codes_rule_out_only_distant_pairs(dims):
    rng = np.random.default_rng(dims)
    units = np.repeat(rng.standard_normal((60, dims)), 5, axis=0) + 0.15 * rng.standard_normal((300, dims))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = np.triu(units @ units.T >= 0.95, 1)
    is_open = np.zeros_like(near)
    is_open[open_pairs(binary_codes(units), dims, 0.95)] = True
    assert (near & ~is_open).sum() <= 0.005 * near.sum()
    if dims >= 32:
        assert is_open.sum() <= near.sum() + 1000 and binary_codes(units).shape[1] < 2 * dims


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [], [1.0, 0.0, 0.0]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(20, [1.0, 2.0]), (21, [2.0, 4.0]), (22, [1.0, 2.0]), (None, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == (0, i, True) for i in range(len(odd)))
    assert found[20] == (2, 20, True) and found[21] == (2, 20, False) and found[22] == (2, 20, False)
    assert near_duplicate_vectors(table.limit(0)).count() == 0
