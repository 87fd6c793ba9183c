from pyspark.sql import functions as F

from fleetpulse.llm.toxicity import grade_toxicity


def test_unseen_labels_are_predicted(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = (grade_toxicity(docs.join(labels.filter(held_out).select("doc_id"), "doc_id", "left_semi").unionByName(
        docs.join(labels.filter(~held_out).select("doc_id"), "doc_id", "left_semi")), labels.filter(~held_out))
        .join(labels.filter(held_out), "doc_id").collect())
    toxic, clean = ([r for r in found if r.label == v] for v in (1, 0))
    assert sum(r.toxic for r in toxic) > 0.75 * len(toxic)  # some labels are noise
    assert sum(r.toxic for r in clean) < 0.02 * len(clean)
    assert all(0 <= r.severity <= 2 for r in found)


def test_nothing_to_learn_from(spark, odd_rows):
    none = spark.createDataFrame([], "doc_id long, label int")
    rows = grade_toxicity(odd_rows, none).collect()
    assert len(rows) == odd_rows.count() and {(r.severity, r.grade, r.toxic) for r in rows} == {(0.0, 0, False)}
