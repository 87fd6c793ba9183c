"""Operations reports on small made-up catalogs, including threshold edges."""

from datetime import datetime, timedelta

from fleetpulse.plans import operations as ops


def test_tablespace_alerts_edge_and_no_free_extent(spark):
    df_ = spark.createDataFrame([("DB1", "h1", "USERS", 100), ("DB1", "h1", "FULL", 50),
                                 ("DB1", "h1", "EDGE", 100)],
                                "db_name string, host_name string, tablespace_name string, bytes long")
    free = spark.createDataFrame([("DB1", "USERS", 10), ("DB1", "EDGE", 15)],
                                 "db_name string, tablespace_name string, bytes long")
    got = {r.tablespace_name: r.pct_used for r in ops.tablespace_alerts(df_, free).collect()}
    assert got == {"USERS": 90.0, "FULL": 100.0}  # 85.0 exactly is not above the limit


def test_log_retention_keeps_newest(spark):
    t0 = datetime(2026, 3, 1)
    rows = [("DB1", "database", t0 + timedelta(hours=i), f"/l/db_{i}.log") for i in range(30)]
    rows += [("DB1", "archivelog", t0 + timedelta(hours=i), f"/l/arch_{i}.log") for i in range(30)]
    files = spark.createDataFrame(rows, "db_name string, job_type string, modified timestamp_ntz, path string")
    plan = ops.log_retention_plan(files, keep=20, archive_keep=200).collect()
    kept = sorted(int(r.path.split("_")[1].split(".")[0]) for r in plan
                  if r.job_type == "database" and r.action == "keep")
    assert kept == list(range(10, 30))
    assert all(r.action == "keep" for r in plan if r.job_type == "archivelog")


def test_offline_window_bounds(spark):
    runs = spark.createDataFrame(
        [(True, datetime(2026, 3, 2, 7, 0)), (True, datetime(2026, 3, 2, 7, 1)),
         (True, datetime(2026, 3, 2, 21, 0)), (True, datetime(2026, 3, 2, 21, 1)),
         (False, datetime(2026, 3, 2, 12, 0))], "offline boolean, started timestamp_ntz")
    got = sorted(r.started.strftime("%H:%M") for r in ops.offline_window_violations(runs).collect())
    assert got == ["07:01", "21:00"]


def test_expire_rows_null_never_expires(spark):
    audit = spark.createDataFrame(
        [(1, datetime(2026, 1, 1), None), (2, None, None), (3, datetime(2026, 3, 30), datetime(2026, 1, 1)),
         (4, datetime(2026, 3, 30), datetime(2026, 3, 30))],
        "audit_id long, legacy_time timestamp_ntz, event_time timestamp_ntz")
    kept = sorted(r.audit_id for r in ops.expire_rows(audit, "2026-03-31 00:00:00", 30).collect())
    assert kept == [2, 4]


def test_tagged_lines_repair_leading_zero(spark):
    # made-up terminal output with a prompt and a tagged line that lost its leading zero
    lines = spark.createDataFrame([("SQL> connect db1",), ("krn,h1,1,10,db11,2026-03-30 10:00,.6",),
                                   ("noise krn,h1,1,11,db11,2026-03-30 11:00,-.25",)], "line string")
    got = [(r.snap_id, r.vcpu) for r in ops.read_tagged_lines(lines).orderBy("snap_id").collect()]
    assert got == [(10, 0.6), (11, -0.25)]


def test_registry(spark):
    # made-up registry file content
    lines = spark.createDataFrame([("h1", "# comment"), ("h1", "*:/u01/app/oracle/product/19.0.0/dbhome_1:N"),
                                   ("h1", "db1:/u01/app/oracle/product/19.0.0/dbhome_1:Y"), ("h1", "")],
                                  "host string, line string")
    got = ops.read_registry(lines).collect()
    assert [(r.sid, r.autostart, r.release) for r in got] == [("db1", True, "19.0.0")]


def test_bucketed_row_number_matches_plain(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from fleetpulse.operators.ranking import bucketed_row_number
    df = spark.range(0, 500).select((F.col("id") % 3).alias("k"), (F.col("id") * 7 % 1000).alias("seq"))
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("seq")))
    got = bucketed_row_number(df, ["k"], "seq", F.floor(F.col("seq") / 37).cast("long"))
    assert sorted(map(tuple, got.select("k", "seq", "n").collect())) == \
        sorted(map(tuple, plain.select("k", "seq", "n").collect()))


def test_nfs_pairing(spark):
    # made-up file-system samples: two reads and one write for one source
    s = spark.createDataFrame([("h", 1, "read", 10.0, 2.0), ("h", 2, "read", 20.0, 1.0),
                               ("h", 5, "write", 4.0, 5.0)],
                              "source string, seq long, type string, op_s double, kb_op double")
    r = ops.nfs_total_throughput(s).collect()[0]
    assert (r["min"], r["max"], r.n_missing) == (40.0, 40.0, 0)


def test_running_max_matches_plain(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from fleetpulse.operators.ranking import running_max
    df = spark.range(0, 400).select((F.col("id") % 4).alias("k"), (F.col("id") * 13 % 97).alias("t"),
                                    ((F.col("id") * 7919) % 1000).alias("v"))
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.withColumn("running_max", F.max("v").over(w))
    got = running_max(df, ["k"], "t", "v", F.floor(F.col("t") / 10).cast("long"))
    assert sorted(map(tuple, got.select("k", "t", "v", "running_max").collect())) == \
        sorted(map(tuple, plain.select("k", "t", "v", "running_max").collect()))


def _at(day, hour=0):
    return datetime(2026, 3, day, hour)


def _rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_headroom_leaves_out_whole_occupied_mib(spark):
    files = spark.createDataFrame([("DB1", "USERS", 10 * ops.MIB), ("DB1", "EMPTY", ops.MIB)],
                                  "db_name string, tablespace_name string, bytes long")
    used = spark.createDataFrame([("DB1", "USERS", 3 * ops.MIB + 1)], files.schema)
    assert _rows(ops.tablespace_headroom(files, used), "tablespace_name", "headroom_mib") == [("EMPTY", 1.0), ("USERS", 7.0)]


def test_audit_plan_edges(spark):
    settings = spark.createDataFrame([("A", "DB", "SYSTEM"), ("B", "true", "AUD"), ("C", "DB", "AUD"), ("D", "OS", "AUD"),
                                      ("E", "DB", "AUD")], "db_name string, audit_trail string, audit_tablespace string")
    room = spark.createDataFrame([("A", "SYSTEM", 50.0), ("B", "AUD", 49.9), ("C", "AUD", 51.0)],
                                 "db_name string, tablespace_name string, headroom_mib double")
    assert _rows(ops.audit_purge_plan(settings, room), "db_name", "action") == [
        ("A", "delete_system_rule"), ("B", "truncate"), ("C", "delete_rule"), ("E", "check_space")]


def _backups(spark):
    rows = [("A", 1, "D", 0, _at(1), _at(1, 2)), ("A", 1, "D", 0, _at(1, 1), _at(1, 3)), ("A", 2, "I", 1, _at(2), _at(2, 1)),
            ("A", 3, "D", None, _at(10), _at(10, 1)), ("A", 4, "L", None, _at(11), _at(11, 1)),
            ("A", 5, "D", 0, _at(20), None), ("A", 6, "D", 0, _at(28), _at(28, 1))]
    return spark.createDataFrame([(*r, ops.GIB, ops.GIB // 2) for r in rows],
                                 "db_name string, session_id long, backup_type string, incremental_level int, "
                                 "start_time timestamp_ntz, completion_time timestamp_ntz, original_input_bytes long, "
                                 "output_bytes long")


def test_backup_sessions_leave_out_archived_logs(spark):
    got = _rows(ops.backup_sessions(_backups(spark)), "session_id", "input_gib", "start_time", "completion_time")
    assert got[0] == (1, 2.0, _at(1), _at(1, 3))
    assert [r[0] for r in got] == [1, 2, 3, 5, 6]


def test_obsolete_backups_are_older_than_the_full_one_needed(spark):
    got = ops.obsolete_backups(_backups(spark), "2026-03-20 00:00:00", window_days=7, redundancy=2)
    # the newest full backup before the window ended on the 10th; a failed run is never obsolete
    assert {r.session_id for r in got.filter("obsolete").collect()} == {1, 2}


def test_overdue_backups_edge(spark):
    listing = spark.createDataFrame([("A", "/b/old.bkp", "level1", _at(8, 23)), ("A", "/b/edge.bkp", "level1", _at(9)),
                                     ("A", "/b/full.bkp", "level0", _at(20))],
                                    "db_name string, path string, kind string, backup_time timestamp_ntz")
    got = ops.overdue_backups(listing, "2026-03-31 00:00:00", 7, 15)
    assert _rows(got, "base_name", "n_overdue", "latest_level0") == [("old.bkp", 1, _at(20))]


def test_policy_findings_treat_unknown_as_failed(spark):
    settings = spark.createDataFrame(
        [("A", False, 22, None, 1, "enabled", 19, 20), ("B", True, 99, 21, 2, None, 20, 20)],
        "db_name string, uses_catalog boolean, keep_days int, window_days int, filespaces int, change_tracking string, "
        "archive_pct int, archive_limit int")
    got = ops.backup_policy_findings(settings, 7, 15)
    assert {r.db_name for r in got.filter("passed").collect()} == {"A"}
    assert got.filter("passed").count() == 4 and got.count() == 8


def test_file_plan_takes_the_first_rule_that_is_exceeded(spark):
    files = spark.createDataFrame([("a.txt", _at(23)), ("b.txt", _at(22)), ("c.html", _at(1)), ("d.dat", _at(1))],
                                  "path string, modified timestamp_ntz")
    plan = ops.file_retention_plan(files, [(r"\.txt$", 7, "delete"), (r"\.html$", 20, "compress")], "2026-03-31 00:00:00")
    assert _rows(plan, "path", "age_days", "action") == [("a.txt", 8, "delete"), ("b.txt", 9, "delete"),
                                                         ("c.html", 30, "compress"), ("d.dat", 30, "keep")]
    assert _rows(ops.retention_counts(plan), "phase", "class", "files") == [
        ("after", "compressed", 1), ("after", "deleted", 2), ("after", "plain", 1), ("before", "plain", 4)]


def test_purge_bounds_cover_every_thread_since_the_last_reset(spark):
    logs = spark.createDataFrame([("A", 1, 90, "YES", _at(2)), ("A", 1, 95, "NO", _at(2)), ("A", 1, 500, "YES", _at(1)),
                                  ("A", 2, 70, "yes", _at(2))],
                                 "db_name string, thread int, sequence long, applied string, resetlogs_time timestamp_ntz")
    resets = spark.createDataFrame([("A", _at(2))], "db_name string, resetlogs_time timestamp_ntz")
    assert _rows(ops.archive_purge_bounds(logs, resets, 50), "thread", "purge_up_to_sequence") == [(1, 40), (2, 20)]


def test_standby_reports(spark):
    events = spark.createDataFrame([(_at(2), 5, 1), (_at(1), 9, 2), (_at(1), 9, 1)],
                                   "event_time timestamp_ntz, commit_scn long, current_scn long")
    assert [tuple(r)[1:] for r in ops.standby_events(events).collect()] == [(9, 1), (9, 2), (5, 1)]
    progress = spark.createDataFrame([("A", 1, 2, 3, _at(1), _at(2), None)],
                                     "db_name string, applied_scn long, read_scn long, newest_scn long, "
                                     "applied_time timestamp_ntz, read_time timestamp_ntz, newest_time timestamp_ntz")
    stats = spark.createDataFrame([("B", "lag", "1", "s")], "db_name string, name string, value string, unit string")
    assert _rows(ops.standby_status(progress, stats), "applied_time", "newest_time", "name") == [
        ("2026-03-01 00:00:00", None, None)]


def test_monthly_archive_keeps_lines_in_order(spark, tmp_path):
    # made-up log lines
    lines = spark.createDataFrame([("h1", _at(2), "second"), ("h1", _at(1), "first"), ("h2", _at(1), "other")],
                                  "host string, day timestamp_ntz, line string")
    ops.monthly_log_archive(lines, str(tmp_path / "out"))
    stored = spark.read.text(str(tmp_path / "out/host=h1/month=2026-03"))
    assert [r.value for r in stored.collect()] == ["first", "second"]


def test_error_and_spool_lines(spark):
    # made-up script output with a banner, headings, a rule, a quoted remark and values
    lines = spark.createDataFrame([("h", t) for t in ("----- db1 -----", "NAME  VERSION", "---- ----", "", "  ", "'remark'",
                                                      "db1   19.0", "ora-1 in lower case", "ORA-00001: made up")],
                                  "source string, line string")
    assert _rows(ops.error_lines(lines), "line", "n_errors") == [("ORA-00001: made up", 1)]
    assert _rows(ops.clean_spool(lines, ["NAME", "VERSION"], "db1"), "line") == [("db1   19.0",)]
    assert ops.clean_spool(lines, ["NAME", "VERSION"]).count() == 3


def test_inventory_lines_are_sorted_with_empty_fields(spark):
    rows = spark.createDataFrame([("b", "Y", "12", "app", 1.5, None), ("a", "N", "19", None, None, 2.0)],
                                 "instance string, migrate string, version string, application string, sga_gb double, "
                                 "pga_gb double")
    assert [r.line for r in ops.inventory_lines(rows).collect()] == ["a;N;19;;;;2.0", "b;Y;12;app;;1.5;"]


def test_exact_quantiles_match_percentile(spark):
    from pyspark.sql import functions as F

    from fleetpulse.operators.ranking import exact_quantiles
    value = F.when(F.col("id") % 11 == 0, None).when(F.col("id") % 5 == 0, 2.5).otherwise((F.col("id") * 7919 % 1009 - 300) / 7)
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("k"), value.alias("v")).union(
        spark.sql("select 7L, 4.0D union all select 8L, cast(null as double)"))
    want = {r.k: r.p for r in df.groupBy("k").agg(F.expr("percentile(v, array(0, 0.25, 0.5, 0.9, 1))").alias("p")).collect()}
    got = {r.k: list(r)[1:] for r in exact_quantiles(df, ["k"], "v", [0, 0.25, 0.5, 0.9, 1]).collect()}
    assert want.pop(8) is None and set(got) == set(want)
    assert all(abs(a - b) < 1e-9 for k in want for a, b in zip(got[k], want[k]))


def test_nfs_summary_counts_missing_values(spark):
    s = spark.createDataFrame([("read", 1.0, 10.0), ("read", 3.0, 20.0), ("read", None, 30.0), ("write", None, 1.0)],
                              "type string, avg_exe_ms double, kb_s double")
    assert _rows(ops.nfs_summary(s), "measure", "type", "median", "n_missing") == [
        ("avg_exe_ms", "read", 2.0, 1), ("avg_exe_ms", "write", None, 1), ("kb_s", "read", 20.0, 0)]
