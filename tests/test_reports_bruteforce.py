"""Report extraction against a plain-Python parser of the same definitions, on the
report tables of two data sets (one with odd rows)."""

import re

import pyarrow.parquet as pq
import pytest

from fleetpulse.plans import reports
from fleetpulse.sources.tables import read_table


def _cells(row):
    out = []
    for c in re.findall(r"<t[hd][^>]*>(.*?)</t[hd]>", row, flags=re.S):
        out.append(re.sub(r"<[^>]*>", "", c).replace(",", "").strip(" "))
    return out


def _tables(html):
    parts = html.split("<table ")[1:]
    return [(i + 1, t, [_cells(r) for r in re.findall(r"<tr[^>]*>(.*?)</tr>", t, flags=re.S)])
            for i, t in enumerate(parts)]


def _label(html, rows):
    head = rows[0] if rows else []
    firsts = [r[0] if r else None for r in rows]
    if "Tablespace IO Stats" in html:
        return "end"
    if all(h in head for h in ("DB Name", "Inst num", "Startup Time")):
        return "database"
    if all(h in head for h in ("Host Name", "Platform", "CPUs", "Cores", "Sockets")):
        return "host"
    if all(h in head for h in ("Snap Id", "Snap Time", "Sessions", "Cursors/Session")):
        return "snapshot"
    if all(h in firsts for h in ("Host Mem (MB):", "SGA use (MB):", "PGA use (MB):")):
        return "memory"
    if ("This table displays Instance activity statistics" in html
            or "This table displays non-key Instance activity statistics" in html):
        return "activity"
    return None


def _to_int(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?\d+", s.strip()) else None


def _to_float(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def parse(html):
    tables = [(n, t, rows, _label(t, rows)) for n, t, rows in _tables(html)]
    ends = [n for n, _, _, lab in tables if lab == "end"]
    acts = [n for n, _, _, lab in tables if lab == "activity"]
    keep = [(n, rows, lab) for n, _, rows, lab in tables if lab and lab != "end"
            and (not ends or n < ends[0]) and (not acts or n <= acts[0])]
    first = {}
    for n, rows, lab in keep:
        first.setdefault(lab, rows)
    out = {}
    line = html.split("\n", 1)[0]
    m = re.search(r"<title>(.*?)</title>", line)
    pieces = m.group(1).split(":") if m else []
    out["report_key"] = ("_".join(p.split(",", 1)[0].strip(" ") for p in pieces[1:4])
                         if m and len(pieces) >= 4 else None)

    def under(rows, name, idx=1):
        if len(rows) <= idx or name not in rows[0]:
            return None
        pos = rows[0].index(name)
        return rows[idx][pos] if pos < len(rows[idx]) else None
    db = first.get("database")
    if db is not None:
        out.update(db_name=under(db, "DB Name"), inst_num=_to_int(under(db, "Inst num")),
                   startup_time=under(db, "Startup Time"))
    host = first.get("host")
    if host is not None:
        vals = {k: (None if under(host, k) is None else under(host, k).replace(" ", ""))
                for k in ("Host Name", "Platform", "CPUs", "Cores", "Sockets")}
        out.update(host_name=vals["Host Name"], platform=vals["Platform"],
                   cpus=_to_int(vals["CPUs"]), cores=_to_int(vals["Cores"]),
                   sockets=_to_int(vals["Sockets"]))
    snap = first.get("snapshot")
    if snap is not None:
        def row(label):
            return next((r for r in snap if r and r[0] == label), None)

        def cell(label, i):
            r = row(label)
            return r[i] if r is not None and len(r) > i else None

        def mins(label):
            c = cell(label, 2)
            return None if c is None else _to_float(c.replace(",", "").replace(" (mins)", ""))
        out.update(begin_snap=_to_int(cell("Begin Snap:", 1)), begin_time=cell("Begin Snap:", 2),
                   end_snap=_to_int(cell("End Snap:", 1)), end_time=cell("End Snap:", 2),
                   elapsed_min=mins("Elapsed:"), db_time_min=mins("DB Time:"))
    mem = first.get("memory")
    if mem is not None:
        def use(prefix):
            r = next((x for x in mem if x and x[0].startswith(prefix)), None)
            if r is None:
                return None
            vals = []
            for name in ("Begin", "End"):
                pos = mem[0].index(name) if name in mem[0] else None
                v = r[pos] if pos is not None and pos < len(r) else None
                vals.append(None if v is None else _to_float(v.replace(",", "")))
            return max(vals) if None not in vals else None
        out.update(sga_use_mb=use("SGA use"), pga_use_mb=use("PGA use"))
    act = first.get("activity")
    if act is not None:
        def total(name):
            for r in act:
                if (len(r) == 4 and r[0] == name and re.fullmatch(r"-?\d+", r[1])
                        and re.fullmatch(r"-?\d*\.\d+", r[2]) and re.fullmatch(r"-?\d*\.\d+", r[3])):
                    return int(r[1])
            return None
        for col, name in {**reports.ACTIVITY_NAMES, **reports.OFFLOAD_NAMES}.items():
            out[col] = total(name)
    out["missing_sections"] = ",".join(s for s in reports.SECTIONS if s not in first)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_summary_matches_plain_parser(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    table = pq.read_table(f"{root}/workload_reports.parquet").to_pylist()
    expected = {r["path"]: parse(r["html"]) for r in table if r["path"].endswith(".html")}
    got = {r.path: r.asDict() for r in
           reports.report_summary(read_table(spark, root, "workload_reports")).collect()}
    assert set(got) == set(expected)
    for path, want in expected.items():
        row = got[path]
        for col in reports.SUMMARY_COLUMNS[1:] + ["missing_sections"]:
            assert row[col] == want.get(col), (path, col, row[col], want.get(col))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_cells_and_sections_match_plain_parser(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    table = [r for r in pq.read_table(f"{root}/workload_reports.parquet").to_pylist()
             if r["path"].endswith(".html")]
    want_cells, want_sections = set(), set()
    for r in table:
        tables = [(n, t, rows, _label(t, rows)) for n, t, rows in _tables(r["html"])]
        for n, _, rows, _ in tables:
            for i, cells in enumerate(rows):
                want_cells.add((r["path"], n, i + 1, tuple(cells)))
        ends = [n for n, _, _, lab in tables if lab == "end"]
        acts = [n for n, _, _, lab in tables if lab == "activity"]
        for n, _, _, lab in tables:
            if lab and lab != "end" and (not ends or n < ends[0]) and (not acts or n <= acts[0]):
                want_sections.add((r["path"], n, lab))
    rep = read_table(spark, root, "workload_reports")
    got_cells = {(c.path, c.table_no, c.row_no, tuple(c.cells)) for c in reports.report_cells(rep).collect()}
    got_sections = {(s.path, s.table_no, s.section) for s in reports.classify_sections(rep).collect()}
    assert got_cells == want_cells
    assert got_sections == want_sections
