from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.manifest import FIELDS, audit, folded, leaf_digest, manifest, proof_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The top of a list of nodes, and for each the siblings on its way up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for member in groups[i]:
                    proofs[member] += [nodes[k] for k in run if k != i]
        groups = [[m for i in run for m in groups[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def plain(rows):
    """Leaf, subroot, root and proof digest of every row, built directly."""
    trees = {}
    for r in rows:
        trees.setdefault(r.source, []).append((r.doc_id, h(*[field(r[f]) for f in FIELDS])))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    order = {s: sorted(trees[s], key=lambda x: (x[0] is not None, x)) for s in names}
    tops = {s: climb([leaf for _, leaf in order[s]]) for s in names}
    root, above = climb([tops[s][0] for s in names])
    return sorted((*row, tops[s][0], root, h(*tops[s][1][i], *above[n]))
                  for n, s in enumerate(names) for i, row in enumerate(order[s]))


def leaves(docs, found="leaf"):
    return docs.withColumn("leaf", leaf_digest(*map(F.col, FIELDS))).withColumn("found", F.col(found))


@pytest.mark.parametrize("table", ["documents", "odd_documents"])
def test_proofs_equal_a_plain_tree(request, table):
    docs = request.getfixturevalue(table).limit(3000)
    docs = docs.sparkSession.createDataFrame(docs.collect(), docs.schema)
    found = audit(leaves(docs)).withColumn("proof", proof_digest(F.col("path")))
    assert found.filter("not verified").count() == 0
    assert sorted(map(tuple, found.select("doc_id", "leaf", "subroot", "root", "proof").collect())) == plain(docs.collect())


@pytest.mark.parametrize("sizes", [[2, 1], [4], [1, 728, 2200]])
def test_trees_of_any_size(make_docs, sizes):
    rows = [(100_000 * s + i, f"t{i}", None, f"s{s}" if s else None) for s, n in enumerate(sizes) for i in range(n)]
    docs = make_docs(rows)
    found = audit(leaves(docs)).withColumn("proof", proof_digest(F.col("path")))
    assert sorted(map(tuple, found.select("doc_id", "leaf", "subroot", "root", "proof").collect())) == plain(docs.collect())


def test_many_sources(make_docs):
    docs = make_docs([(i, "x", "en", f"host{i % 900}") for i in range(1000)])
    found = manifest(leaves(docs)).withColumn("proof", proof_digest(F.col("path")))
    assert sorted(map(tuple, found.select("doc_id", "leaf", "subroot", "root", "proof").collect())) == plain(docs.collect())


def test_changed_and_missing_rows_are_found(odd_rows):
    changed = F.when(F.col("doc_id") == 4, "made up for the test").when(F.col("doc_id") != 5, F.col("leaf"))
    rows = audit(leaves(odd_rows).withColumn("found", changed)).collect()
    assert len(rows) == odd_rows.count()
    assert {r.doc_id for r in rows if not r.verified} == {4, 5, None}


def test_repeats_and_an_empty_table(make_docs, odd_rows):
    rows = manifest(leaves(odd_rows).selectExpr("*", "1 as part", "2 as tree", "3 as root")).withColumn("again", folded(F.col("leaf"), F.col("path")))
    assert rows.filter("again = root").count() == odd_rows.count() and "part" in rows.columns
    assert manifest(leaves(make_docs([]))).count() == 0
