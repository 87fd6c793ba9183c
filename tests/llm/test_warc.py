import hashlib
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.warc import HashTree, archive_records, audit_replica, audit_trees, read_archives, write_archives

# Pages made up for the tests, with blanks inside bodies that look like record ends.
PAGES = [(1, "http://a/", "<p>one</p>"), (2, None, "two\r\n\r\n"), (3, "http://c/", None), (None, "http://d/", "é" * 50_000),
         (5, "http://e/", ""), (5, "http://e/", ""),
         (6, "http://f/", "quoted\r\n\r\nWARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n and on")]


def captured():
    return F.lit("2024-05-06 07:08:09").cast("timestamp")


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)


def test_archives_round_trip(spark, pages, tmp_path):
    write_archives(pages, f"{tmp_path}/warc", captured())
    rows = read_archives(spark, f"{tmp_path}/warc").collect()
    assert all(r.whole for r in rows)
    assert sorted(((r.page_id, r.url, r.html) for r in rows), key=str) == sorted(
        ((i, u, h or "") for i, u, h in PAGES), key=str)
    files = {int(f.name.split("-")[1]): f.read_bytes() for f in Path(tmp_path, "warc").glob("part-*")}
    for r in rows:
        part = files[r.archive][r.offset:r.offset + r.length]
        assert part == r.record.encode() + b"\r\n\r\n" and b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in part
    assert sum(r.length for r in rows) == sum(map(len, files.values()))


def test_damage_is_located(spark, pages):
    many = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://x/").alias("url"),
                                    F.repeat(F.lit("text "), 40).alias("html")).repartition(20)
    records = archive_records(many, captured())
    assert audit_replica(records, records).count() == 0
    replica = records.filter("page_id <> 77").withColumn(  # damaged on purpose
        "record", F.when(F.col("page_id").isin(5, 2999), F.concat("record", F.lit("!"))).otherwise(F.col("record")))
    assert {(r.page_id, r.state) for r in audit_replica(records, replica).collect()} == {
        (5, "changed"), (2999, "changed"), (77, "missing")}
    assert {(r.page_id, r.state) for r in audit_replica(replica, records).collect()} == {
        (5, "changed"), (2999, "changed"), (77, "extra")}
    assert archive_records(pages, captured()).count() == len(PAGES)
    empty = archive_records(pages.limit(0), captured())
    assert audit_replica(empty, empty).count() == 0


def test_a_replica_on_disk_is_audited_from_its_stored_tree(spark, tmp_path):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.concat(F.lit("http://x/"), "id").alias("url"),
                                    F.repeat(F.lit("text "), 200).alias("html")).repartition(4)
    write_archives(pages, f"{tmp_path}/ours", captured())
    ours = read_archives(spark, f"{tmp_path}/ours")
    HashTree.over(ours).save(f"{tmp_path}/tree")
    tree = HashTree.load(spark, f"{tmp_path}/tree")
    shutil.copytree(f"{tmp_path}/ours", f"{tmp_path}/theirs", ignore=shutil.ignore_patterns(".*"))
    assert audit_trees(tree, HashTree.over(read_archives(spark, f"{tmp_path}/theirs"))).count() == 0
    # Damage made up for the test: a changed byte, a damaged length, a lost end and a lost file.
    rows = {(r.archive, r.offset): r for r in ours.collect()}
    files = sorted(Path(tmp_path, "theirs").glob("part-*"))
    first = sorted(o for a, o in rows if a == 0)
    data = bytearray(files[0].read_bytes())
    data[first[3] + 500] = 0xFF
    at = data.index(b"Content-Length: ", first[7]) + len("Content-Length: ")
    data[at:at + 1] = b"9"
    files[0].write_bytes(data)
    data = files[1].read_bytes()
    second = sorted(o for a, o in rows if a == 1)
    files[1].write_bytes(data[:second[-2] + 400])
    files[3].unlink()
    expected = {(0, first[3]): "changed", (0, first[7]): "changed", (1, second[-2]): "changed", (1, second[-1]): "missing"}
    expected |= {k: "missing" for k in rows if k[0] == 3}
    found = audit_trees(tree, HashTree.over(read_archives(spark, f"{tmp_path}/theirs"))).collect()
    assert {(r.archive, r.offset): r.state for r in found} == expected
    assert all(r.page_id == rows[r.archive, r.offset].page_id for r in found)
    assert all(r.expected == hashlib.sha256(rows[r.archive, r.offset].record.encode()).hexdigest() for r in found)
