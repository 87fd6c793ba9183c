"""Streaming report intake: restarts, copies that arrive late, and reports that are parsed once."""

import pyarrow as pa
import pyarrow.parquet as pq

from fleetpulse.plans.reports import report_summary
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming.report_intake import read_copies, read_intake, start_report_intake


def test_copies_and_restarts(spark, sf001, tmp_path):
    pages = [(r.path, r.html) for r in read_table(spark, sf001, "workload_reports").collect()]
    first, second = [p for p in pages if p[0].endswith(".html")][:2]
    pages += [("a/first.html", first[1]), ("z/first.html", first[1]), ("a/ignored.txt", second[1]), ("b/empty.html", "")]
    source, folder = tmp_path / "incoming", str(tmp_path / "intake")
    source.mkdir()
    parsed = []
    for n, part in enumerate([pages[:5], pages[5:], [first, second]]):  # the last files bring nothing new
        table = pa.table({"path": [p for p, _ in part], "html": [h for _, h in part]})
        pq.write_table(table, source / f"{n}.parquet")
        start_report_intake(spark, str(source), folder, max_files_per_trigger=1).awaitTermination()
        parsed.append(spark.read.parquet(f"{folder}/parsed").count())
    groups = {}
    for path, html in pages:
        if path.endswith(".html"):
            groups.setdefault(html, set()).add(path)
    assert parsed[-1] == parsed[-2] == len(groups)
    got = read_intake(spark, folder).collect()
    assert {r.path: r.copies for r in got} == {min(p): len(p) - 1 for p in groups.values()} and len(got) == len(groups)
    assert {tuple(r) for r in read_copies(spark, folder).collect()} == {(p, min(g)) for g in groups.values() for p in g if p != min(g)}
    summary = report_summary(spark.createDataFrame([(min(p), h) for h, p in groups.items()], "path string, html string"))
    assert {tuple(r) for r in summary.collect()} == {(r.path, *r[2:]) for r in got}
