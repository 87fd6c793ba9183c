from fleetpulse.llm.training import balanced_sample


def test_labels_get_equal_parts_without_dealing_all_rows(spark, make_docs):
    docs = make_docs([(i, f"text {i}") for i in range(30_000)])
    labels = docs.selectExpr("doc_id", "if(doc_id % 100 = 0, doc_id div 10000, 9) as label").repartition(40)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sample = balanced_sample(labels, docs, 100)
        found = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
        plan = sample._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {0: 25, 1: 25, 2: 25, 9: 25}
    assert "SortMergeJoin" not in plan


def test_more_labels_than_rows(make_docs):
    docs = make_docs([(i, "x") for i in range(50)])
    assert sorted(r.label for r in balanced_sample(docs.selectExpr("doc_id", "doc_id as label"), docs, 7).collect()) == list(range(7))
