"""Quality checks on small made-up rows and on the given tables."""

import os
import re

from paysift.operators import quality, raw
from paysift.operators.profiling import profile_raw_file
from paysift.plans import profiling
from tests.conftest import write_lines_table


def lines_of(spark, workdir, files):
    return spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "t.parquet"), files))


def test_key_uniqueness_counts_repeats_and_overall(spark, workdir):
    files = {
        "a.txt": ["1,x", "2,x", "2,x", "id,x"],
        "b.txt": ["2,x\r", "3,x", ",x"],
    }
    got = {r.source_file: (r.rows, r.distinct_ids, r.unique) for r in quality.key_uniqueness(raw.parse_raw_lines(lines_of(spark, workdir, files))).collect()}
    assert got == {"a.txt": (4, 3, False), "b.txt": (3, 3, True), None: (7, 5, False)}


def test_duplicate_ids_versions_ignore_one_trailing_cr(spark, workdir):
    files = {"a.txt": ["7,a", "7,a\r", "8,b", "7,a\r\r"], "b.txt": ["7,a"]}
    got = {r.tranaction_id: (r.rows, r.files, r.versions) for r in quality.duplicate_transaction_ids(lines_of(spark, workdir, files)).collect()}
    assert got == {"7": (4, 2, 2)}


def test_rates_without_matches(spark, workdir):
    files = {"a.txt": ["1,2021-03-01 00:00:00,5,7,10.00,0,0,0,0"]}
    rows = quality.blank_terminal_rate(raw.parse_raw_lines(lines_of(spark, workdir, files))).collect()
    assert {(r.source_file, r.matches, r.percent, r.one_in) for r in rows} == {("a.txt", 0, 0.0, None), (None, 0, 0.0, None)}


def test_percent_rounds_half_up(spark, workdir):
    # 1 of 8 rows is 12.5%; 1 of 3 rows is 33.3333%; 2 of 3 rows is 66.6667%.
    files = {"a.txt": ["1,t,1,,1"] + ["1,t,1,5,1"] * 7, "b.txt": ["1,t,1,,1", "1,t,1,5,1", "1,t,1,5,1"], "c.txt": ["1,t,1,,1", "1,t,1,,1", "1,t,1,5,1"]}
    got = {r.source_file: (r.percent, r.one_in) for r in quality.blank_terminal_rate(raw.parse_raw_lines(lines_of(spark, workdir, files))).collect()}
    assert got["a.txt"] == (12.5, 8) and got["b.txt"] == (33.3333, 3) and got["c.txt"] == (66.6667, 1)


def test_late_rows_and_hours(spark, workdir):
    files = {
        "raw/f/2021-03-01.txt": [
            "1,2021-02-28 21:30:00,1,1,1,0,0,0,0",
            "2,2021-03-01 00:00:00,1,1,1,0,0,0,0",
            "3,2021-03-30 23:59:59,1,1,1,0,0,0,0",
            "4,2021-03-31 02:00:00,1,1,1,0,0,0,0",
            "5,2021-03-01 24:00:00,1,1,1,0,0,0,0",
        ],
        "raw/f/notes.txt": ["6,2000-01-01 00:00:00,1,1,1,0,0,0,0"],
    }
    got = {(r.line_no, r.position, r.hours_outside) for r in quality.late_transactions(raw.parse_raw_lines(lines_of(spark, workdir, files))).collect()}
    assert got == {(1, "before", 2), (4, "after", 2)}


def test_late_transactions_reads_each_time_once(spark, workdir):
    late = quality.late_transactions(raw.parse_raw_lines(lines_of(spark, workdir, {"raw/f/2021-03-01.txt": ["1,2021-03-01 00:00:00,1,2,3.5,0,0,0,0"]})))
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9]{2}:[0-5][0-9]") == 1
    assert plan.count(".txt$") == 1


def test_approx_distinct_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = {r.source_file: r.distinct_ids for r in profiling.key_uniqueness(spark, tables).collect()}
    for r in profiling.approx_key_uniqueness(spark, tables).collect():
        assert abs(r.approx_distinct_ids - exact[r.source_file]) <= 0.05 * exact[r.source_file]


def test_summarize_quartiles_within_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    analysis = profiling._analysis(spark, tables)
    for row in profiling.summarize_columns(spark, tables).collect():
        values = sorted(r[0] for r in analysis.select(row.column).collect() if r[0] is not None)
        n = len(values)
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = -(-int(p * 100) * n // 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1, (row.column, p)


def test_repair_leaves_no_mismatch(spark, data_root):
    repaired = profiling.repair_day_index(spark, os.path.join(data_root, "sf0.01"))
    fixed = repaired.selectExpr("source_file", "line_no", "tx_time_seconds", "tx_time_days_fixed AS tx_time_days")
    assert quality.day_mismatches(fixed).count() == 0
    assert repaired.where("changed").count() == profiling.day_mismatches(spark, os.path.join(data_root, "sf0.01")).count()


def test_histogram_counts_add_up(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    analysis = profiling._analysis(spark, tables).where("tx_fraud_scenario IS NOT NULL")
    hist = profiling.class_histograms(spark, tables)
    for column in ("tx_amount", "tx_time_seconds", "tx_time_days"):
        total = hist.where(f"column = '{column}'").groupBy().sum("count").collect()[0][0]
        assert total == analysis.where(f"{column} IS NOT NULL").count()
        assert hist.where(f"column = '{column}' AND (bin < 1 OR bin > 20)").count() == 0


def test_profile_has_every_section(spark, data_root):
    rows = profiling.profile_raw_file(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r.section for r in rows} == {"shape", "statistics", "keys", "markers", "days", "labels"}
    shape = {r.metric: r.value for r in rows if r.section == "shape"}
    assert shape["rows"] == profiling._raw(spark, os.path.join(data_root, "sf0.001")).count()


def test_first_rows_cross_file_boundaries(spark, workdir):
    from paysift.operators.sampling import first_rows

    files = {"b.txt": ["1,x", "2,x", "header"], "a.txt": ["3,x", "no comma", "4,x"], "c.txt": ["5,x"]}
    lines = lines_of(spark, workdir, files)
    for n in range(0, 7):
        got = [(r.source_file, r.line_no) for r in first_rows(lines, n).collect()]
        expected = [("a.txt", 1), ("a.txt", 3), ("b.txt", 1), ("b.txt", 2), ("c.txt", 1)][:n]
        assert sorted(got) == expected


def test_first_rows_read_the_first_files_only(spark, workdir):
    from paysift.operators.sampling import first_files, preview_rows

    files = {f"{i:02}.txt": [f"{i},{j}" for j in range(12)] for i in range(20)}
    stored = os.path.join(workdir, "by-file")
    lines_of(spark, workdir, files).write.partitionBy("source_file").parquet(stored)
    lines = spark.read.schema("line_no bigint, value string, source_file string").parquet(stored)
    assert first_files(lines, 20) == ["00.txt", "01.txt"]
    first = preview_rows(lines)
    assert [(r.source_file, r.line_no) for r in first.collect()] == [(f"{i:02}.txt", j) for i, n in ((0, 12), (1, 8)) for j in range(1, n + 1)]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*source_file#\d+ IN \(00.txt,01.txt\)", plan)


def test_resent_records_across_files(spark, workdir):
    files = {
        "raw/f/2021-03-01.txt": ["1,a", "2,b", "2,b"],
        "raw/f/2021-03-31.txt": ["2,b\r", "3,c", "1,x"],
        "raw/f/2021-04-30.txt": ["2,b"],
    }
    got = {(r.tranaction_id, r.value): (r.first_file, r.files, r.copies) for r in quality.resent_records(lines_of(spark, workdir, files)).collect()}
    assert got == {("2", "2,b"): ("raw/f/2021-03-01.txt", 3, 4)}


def test_terminal_daily_fraud_trailing_days(spark):
    import datetime

    from paysift.operators.reports import terminal_daily_fraud

    day = datetime.datetime(2021, 3, 1, 12, 0, 0)
    rows = [
        (day, 7, 1),
        (day, 7, 0),
        (day + datetime.timedelta(days=3), 7, 2),
        (day + datetime.timedelta(days=7), 7, 0),
        (day + datetime.timedelta(days=10), 7, 3),
        (day, 8, 0),
    ]
    clean = spark.createDataFrame(rows, "tx_datetime timestamp_ntz, terminal_id int, tx_fraud_scenario smallint")
    got = {(r.terminal_id, r.day.isoformat()): (r.transactions, r.fraud_rows, r.fraud_rows_trailing) for r in terminal_daily_fraud(clean).collect()}
    assert got == {
        (7, "2021-03-01"): (2, 1, 1),
        (7, "2021-03-04"): (1, 1, 2),
        (7, "2021-03-08"): (1, 0, 1),
        (7, "2021-03-11"): (1, 1, 1),
        (8, "2021-03-01"): (1, 0, 0),
    }


def test_profile_of_odd_rows(spark, workdir):
    """Made-up lines: a blank terminal beside one written as -1, and scenarios outside 0 to 3."""
    rows = [("", 0, 0), ("-1", 0, 0), ("7", 1, 5), ("7", 1, ""), ("7", 0, -2), ("NA", 0, 0)]
    files = {"a.txt": [f"{i},2022-01-01 00:00:00,{-1 if i == 2 else 9},{t},{10 * i},60,0,{f},{s}" for i, (t, f, s) in enumerate(rows)]}
    found = {r.metric: r.value for r in profile_raw_file(raw.parse_raw_lines(lines_of(spark, workdir, files))).collect()}
    assert found["rows"] == 6 and found["blank_terminals"] == 1
    assert [found[f"scenario_{s}"] for s in ("0", "1", "other", "unknown")] == [3, 0, 2, 1]
    assert found["unknown_customer_scenario_other"] == 1
    bars = sorted(k[:-7] for k in found if k.startswith("tx_amount.bar_") and k.endswith(".centre"))
    assert [(found[f"{b}.centre"], found[f"{b}.rows"]) for b in bars] == [(10.0 * i, 1) for i in range(6)]
    nothing = {r.metric: r.value for r in profile_raw_file(raw.parse_raw_lines(lines_of(spark, f"{workdir}/none", {"a.txt": ["no record"]}))).collect()}
    assert nothing["rows"] == 0 and nothing["tx_amount.mean"] is None
