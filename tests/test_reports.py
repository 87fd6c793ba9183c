"""Report extraction on a made-up report with every section and several odd ones."""

from fleetpulse.plans import reports


def _table(summary, header, rows, th=True):
    cell = "th" if th else "td"
    lines = [f'<table border="0" summary="{summary}">',
             "<tr>" + "".join(f"<{cell}>{h}</{cell}>" for h in header) + "</tr>"]
    lines += ["<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows]
    return "\n".join(lines + ["</table>"])


def _report(title=True, memory=True, activity_heading="Instance activity statistics",
            offload=False):
    head = ("<html><head><title>Report for DB: SALES, Inst: sales1, Snaps: 10-11</title>"
            "</head><body>" if title else "<html><head><title></title></head><body>")
    parts = [head,
             _table("This table displays database instance information",
                    ["DB Name", "DB Id", "Instance", "Inst num", "Startup Time"],
                    [["SALES", "1", "sales1", "1", "04-Dec-25 08:37:52"]]),
             _table("This table displays host information",
                    ["Host Name", "Platform", "CPUs", "Cores", "Sockets"],
                    [["db host 1", "Linux x86 64-bit", "8", "4", "1"]]),
             _table("This table displays snapshot information",
                    ["", "Snap Id", "Snap Time", "Sessions", "Cursors/Session"],
                    [["Begin Snap:", "10", "04-Dec-25 09:00:00", "10", "1.0"],
                     ["End Snap:", "11", "04-Dec-25 10:00:03", "12", "1.1"],
                     ["Elapsed:", "", "60.05 (mins)", "", ""],
                     ["DB Time:", "", "1,234.50 (mins)", "", ""]])]
    if memory:
        parts.append(_table("This table displays memory statistics", ["", "Begin", "End"],
                            [["Host Mem (MB):", "32,768.0", "32,768.0"],
                             ["SGA use (MB):", "4,096.0", "4,100.0"],
                             ["PGA use (MB):", "900.5", "850.0"]]))
    stats = [["physical read total bytes optimized", "5", "0.10", "0.20"],
             ["physical read total bytes", "1,048,576", "291.27", "10.00"],
             ["physical write total bytes", "2,048", "0.57", "1.00"],
             ["bytes sent via SQL*Net to client", "77", "0.02", "0.50"]]
    if offload:
        stats.append(["cell physical IO bytes saved by storage index", "4,096", "1.14", "2.00"])
    parts.append(_table(f"This table displays {activity_heading}",
                        ["Statistic", "Total", "per Second", "per Trans"], stats))
    parts.append(_table("This table displays Tablespace IO Stats", ["Tablespace", "Reads"],
                        [["USERS", "1"]]))
    parts.append(_table("This table displays Instance activity statistics",
                        ["Statistic", "Total", "per Second", "per Trans"],
                        [["physical read total bytes", "1", "0.00", "0.00"]]))
    return "\n".join(parts + ["</body></html>"])


def _reports(spark):
    rows = [("r/full.html", _report(offload=True)),
            ("r/no_title.html", _report(title=False)),
            ("r/no_memory.html", _report(memory=False, activity_heading=
                                         "non-key Instance activity statistics")),
            ("r/skipped.txt", _report()),
            ("r/copy.html", _report(offload=True))]
    return spark.createDataFrame(rows, "path string, html string")


def test_summary_fields(spark):
    got = {r.path: r for r in reports.report_summary(_reports(spark)).collect()}
    assert set(got) == {"r/full.html", "r/no_title.html", "r/no_memory.html", "r/copy.html"}
    full = got["r/full.html"]
    assert full.report_key == "SALES_sales1_10-11"
    assert (full.db_name, full.inst_num, full.startup_time) == ("SALES", 1, "04-Dec-25 08:37:52")
    assert (full.host_name, full.platform, full.cpus, full.cores, full.sockets) == \
        ("dbhost1", "Linuxx8664-bit", 8, 4, 1)
    assert (full.begin_snap, full.end_snap, full.elapsed_min, full.db_time_min) == \
        (10, 11, 60.05, 1234.5)
    assert (full.sga_use_mb, full.pga_use_mb) == (4100.0, 900.5)
    assert full.phys_read_total_bytes == 1048576
    assert (full.phys_write_total_bytes, full.bytes_sent_to_client) == (2048, 77)
    assert (full.storage_index_saved_bytes, full.offload_eligible_bytes) == (4096, None)
    assert full.missing_sections == ""
    assert got["r/no_title.html"].report_key is None
    nm = got["r/no_memory.html"]
    assert nm.missing_sections == "memory" and nm.sga_use_mb is None
    assert nm.phys_read_total_bytes == 1048576
    assert got["r/copy.html"].report_key == full.report_key


def test_cells_and_sections(spark):
    df = _reports(spark).filter("path = 'r/full.html'")
    cells = reports.report_cells(df).orderBy("table_no", "row_no").collect()
    assert cells[0].cells == ["DB Name", "DB Id", "Instance", "Inst num", "Startup Time"]
    assert max(c.table_no for c in cells) == 7
    assert [c.cells for c in cells if c.table_no == 3 and c.row_no == 5] == \
        [["DB Time:", "", "1234.50 (mins)", "", ""]]
    sections = [(r.table_no, r.section) for r in
                reports.classify_sections(df).orderBy("table_no").collect()]
    assert sections == [(1, "database"), (2, "host"), (3, "snapshot"), (4, "memory"),
                        (5, "activity")]
