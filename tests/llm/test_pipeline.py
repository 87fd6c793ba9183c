from collections import defaultdict

from corpus_pipeline import known_language, run
from fleetpulse.llm.language import held_out
from pyspark.sql import functions as F

# Texts made up for the test.
TEXTS = [(n, f"plain words number {n}") for n in range(20)] + [(20, None), (21, ""), (22, "12 34 !?")]


def test_unlabelled_documents_are_kept(spark, make_docs):
    rows = known_language(spark, make_docs(TEXTS), "").collect()
    assert {(r.doc_id, r.lang) for r in rows} == {(n, None) for n in range(20)}


def test_labels_outside_the_training_part_lose_nothing(spark, make_docs):
    docs = make_docs(TEXTS).withColumn("lang", F.when(held_out(F.col("doc_id")), "en"))
    assert docs.filter("lang is not null").count() > 0
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == set(range(20))


def test_missing_languages_are_predicted(spark, make_docs):
    docs = make_docs(TEXTS).withColumn("lang", F.when(~held_out(F.col("doc_id")), "en"))
    assert {(r.doc_id, r.lang) for r in known_language(spark, docs, "").filter("doc_id < 20").collect()} == {
        (n, "en") for n in range(20)}


def test_odd_documents_pass_all_stages(make_docs, spark, tmp_path):
    words = "river stone window paper garden silver morning letter bridge summer winter table".split()

    def prose(n, length=80):  # made up, different for each n
        return " ".join(words[(n * 7919 + k * k * (n + 3) + k) % 12] + str((n * 31 + k * 17) % 97) for k in range(length))

    single = {n: prose(n) for n in range(1, 31)}
    rows = [(n, t, "en", f"site{n % 3}") for n, t in single.items()]
    rows += [(40, None), (41, ""), (42, "12 34 !?"), (43, prose(50, 30_000), None, None)]
    rows += [(n, "Copied " + prose(60), "en", "site0") for n in range(50, 60)] + [(60, "COPIED " + prose(60), "en", "site1")]
    rows += [(70, prose(70), "en", "site1")] * 2 + [(None, prose(80), "en", "site2")]
    docs = make_docs(rows).withColumns({"kept": F.lit("x"), "score": F.lit(1.5), "size": F.lit(None).cast("string")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = run(spark, str(tmp_path)).collect()
    found = {r.doc_id for r in packed}
    assert not found & {40, 41, 42}
    assert found & set(range(50, 61)) in ({60}, set())
    assert found <= set(single) | {43, 60, 70, None}
    assert len(found) > 20
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 2048


def test_an_empty_table_gives_no_sequences(make_docs, spark, tmp_path):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
