"""Corpus jobs on a hand-made delivery: statuses, reruns, per-file outputs, copies."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from paysift.__main__ import main
from paysift.operators.cleaning import clean_transactions
from paysift.plans import corpus, transfer
from paysift.sources import storage
from tests.conftest import write_lines_table


def ok_line(i, amount):
    return f"{i},2021-03-01 10:00:00,{100 + i % 7},{200 + i % 5},{amount:.2f},{i},0,0,0"


FILES = {
    "raw/f/2021-03-01.txt": ["# comment header"] + [ok_line(i, i) for i in range(1, 101)],
    "raw/f/2021-03-31.txt": [ok_line(i, 1000 + i) for i in range(101, 161)],
    "raw/f/2021-04-30.txt": ["transaction_id,tx_datetime,customer_id,terminal_id,tx_amount,a,b,c,d"],
}
STAMP = datetime.datetime(2024, 1, 1, 0, 0, 0)


def listing(spark, extra=()):
    rows = [("raw/f", "f", 0, STAMP, True)]
    rows += [(p, p.rsplit("/", 1)[1], 10, STAMP, False) for p in FILES]
    rows += [("raw/f/2021-05-30.txt", "2021-05-30.txt", 0, STAMP, False), ("raw/f/_SUCCESS", "_SUCCESS", 0, STAMP, False)]
    rows += list(extra)
    return spark.createDataFrame(rows, storage.LISTING_SCHEMA)


@pytest.fixture()
def lines(spark, workdir):
    return spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "tx_lines.parquet"), FILES))


def test_clean_corpus_statuses_and_output(spark, workdir, lines):
    manifest = spark.createDataFrame(
        [(p,) for p in list(FILES) + ["raw/f/2021-05-30.txt", "raw/f/2021-06-29.txt", "raw/f/2021-03-01.txt"]], "source_file string"
    )
    out = os.path.join(workdir, "clean")
    status = {r.source_file: (r.status, r.rows_written) for r in corpus.clean_corpus(spark, manifest, listing(spark), lines, out, "run-1").collect()}
    expected_rows = {r.source_file: r.n for r in clean_transactions(lines).groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert status == {
        "raw/f/2021-03-01.txt": ("ok", expected_rows["raw/f/2021-03-01.txt"]),
        "raw/f/2021-03-31.txt": ("ok", expected_rows["raw/f/2021-03-31.txt"]),
        "raw/f/2021-04-30.txt": ("empty", 0),
        "raw/f/2021-05-30.txt": ("empty", 0),
        "raw/f/2021-06-29.txt": ("missing", None),
    }
    written = spark.read.parquet(out)
    assert written.where("run_id = 'run-1'").count() == sum(expected_rows.values())
    corpus.clean_corpus(spark, manifest, listing(spark), lines, out, "run-2")
    assert {r.run_id for r in spark.read.parquet(out).select("run_id").distinct().collect()} == {"run-1", "run-2"}


def test_refresh_is_incremental_and_resumable(spark, workdir, lines):
    run_log = os.path.join(workdir, "run_log")
    spark.createDataFrame([], corpus.RUN_LOG_SCHEMA).write.parquet(run_log)
    out = os.path.join(workdir, "clean")
    first = {r.source_file: r.status for r in corpus.refresh_clean_corpus(spark, listing(spark), lines, run_log, out, run_id="r1").collect()}
    assert first == {
        "raw/f/2021-03-01.txt": "ok",
        "raw/f/2021-03-31.txt": "ok",
        "raw/f/2021-04-30.txt": "empty",
        "raw/f/2021-05-30.txt": "empty",
    }
    assert corpus.refresh_clean_corpus(spark, listing(spark), lines, run_log, out, run_id="r2").count() == 0
    before = spark.read.parquet(out).count()
    assert before == clean_transactions(lines).count()

    # A file replaced after the last run is pending again; only it is rewritten.
    later = datetime.datetime.now() + datetime.timedelta(days=1)
    changed = listing(spark).withColumn(
        "modification_time",
        F.when(F.col("path") == "raw/f/2021-03-31.txt", F.lit(later).cast("timestamp_ntz")).otherwise(F.col("modification_time")),
    )
    again = corpus.refresh_clean_corpus(spark, changed, lines, run_log, out, run_id="r3").collect()
    assert [r.source_file for r in again] == ["raw/f/2021-03-31.txt"]
    assert spark.read.parquet(out).count() == before

    # A stopped run leaves 'running' entries, which never finish a file.
    spark.createDataFrame([("r4", "raw/f/2021-06-29.txt", "running", STAMP, None, None)], corpus.RUN_LOG_SCHEMA).write.mode("append").parquet(run_log)
    extra = listing(spark, [("raw/f/2021-06-29.txt", "2021-06-29.txt", 10, STAMP, False)])
    resumed = corpus.refresh_clean_corpus(spark, extra, lines, run_log, out, run_id="r5").collect()
    assert [(r.source_file, r.status) for r in resumed] == [("raw/f/2021-06-29.txt", "empty")]
    full = corpus.refresh_clean_corpus(spark, listing(spark), lines, run_log, out, full=True, run_id="r6").collect()
    assert len(full) == 4
    assert spark.read.parquet(out).count() == before


def test_write_by_batch_refuses_to_overwrite(spark, workdir, lines):
    target = os.path.join(workdir, "by-batch")
    first = {r.source_file: (r.outcome, r.rows) for r in corpus.write_by_batch(spark, lines, target).collect()}
    expected = {r.source_file: r.n for r in clean_transactions(lines).groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert first == {k: ("written", v) for k, v in expected.items()}
    out = os.path.join(target, "raw/f/2021-03-01.parquet")
    stamp = {name: os.path.getmtime(os.path.join(out, name)) for name in os.listdir(out)}
    second = {r.source_file: (r.outcome, r.rows) for r in corpus.write_by_batch(spark, lines, target).collect()}
    assert second == {k: ("exists", v) for k, v in expected.items()}
    assert {name: os.path.getmtime(os.path.join(out, name)) for name in os.listdir(out)} == stamp
    assert not [p for p in os.listdir(target) if p.startswith("_staging")]


def test_stage_and_publish_round_trip(spark, workdir, lines):
    staged = transfer.stage_raw_corpus(lines, listing(spark), os.path.join(workdir, "staged"))
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, lines.collect()))
    clean = clean_transactions(lines)
    published = transfer.publish_clean_dataset(clean, os.path.join(workdir, "published"))
    assert sorted(map(tuple, published.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)


def test_publishing_again_replaces_all_or_nothing(spark, workdir, lines, monkeypatch):
    destination, clean = os.path.join(workdir, "published"), clean_transactions(lines)
    with pytest.raises(FileNotFoundError):
        transfer.read_published(spark, destination)

    broken = clean.withColumn("customer_id", F.raise_error(F.lit("made-up failure for the test")).cast("int"))
    with pytest.raises(Exception):
        transfer.publish_clean_dataset(broken, destination)
    assert transfer.published_version(spark, destination) is None

    transfer.publish_clean_dataset(clean, destination)
    first = transfer.published_version(spark, destination)
    with monkeypatch.context() as stopped:  # stopped after the copy, before it counts
        stopped.setattr(storage, "create_empty", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            transfer.publish_clean_dataset(clean.limit(3), destination)
    assert transfer.published_version(spark, destination) == first
    assert transfer.read_published(spark, destination).count() == clean.count()

    transfer.publish_clean_dataset(clean.limit(5), destination)
    assert transfer.read_published(spark, destination).count() == 5


def test_one_broken_file_does_not_stop_the_others(spark, workdir, lines):
    # A made-up fault: evaluating any line of this one file raises an error.
    bad = "raw/f/2021-03-31.txt"
    broken = lines.withColumn(
        "value", F.when(F.col("source_file") == bad, F.raise_error(F.lit("made-up read failure"))).otherwise(F.col("value"))
    )
    manifest = spark.createDataFrame([(p,) for p in FILES], "source_file string")
    out = os.path.join(workdir, "clean")
    status = {r.source_file: (r.status, r.rows_written) for r in corpus.clean_corpus(spark, manifest, listing(spark), broken, out, "run-1").collect()}
    good = clean_transactions(lines).where(F.col("source_file") == "raw/f/2021-03-01.txt").count()
    assert status == {
        "raw/f/2021-03-01.txt": ("ok", good),
        bad: ("failed", None),
        "raw/f/2021-04-30.txt": ("empty", 0),
    }
    assert spark.read.parquet(out).count() == good


def test_corpus_without_usable_files_writes_nothing(spark, workdir, lines):
    manifest = spark.createDataFrame([("raw/f/2021-04-30.txt",), ("raw/f/2021-09-01.txt",)], "source_file string")
    out = os.path.join(workdir, "clean")
    status = {r.source_file: (r.status, r.rows_written) for r in corpus.clean_corpus(spark, manifest, listing(spark), lines, out, "run-1").collect()}
    assert status == {"raw/f/2021-04-30.txt": ("empty", 0), "raw/f/2021-09-01.txt": ("missing", None)}


def record(i, amount=50.0):
    return f"{i},2021-03-02 10:00:00,{i},7,{amount},122400,1,0,0"


def refresh(spark, workdir, files, changed, **options):
    """Refresh over made-up files, each changed at the given time."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    entries = [(name, name.rsplit("/", 1)[-1], 100, changed[name], False) for name in files]
    schema = "path string, file_name string, length bigint, modification_time timestamp_ntz, is_dir boolean"
    log = os.path.join(workdir, "log")
    if not os.path.exists(log):
        spark.createDataFrame([], corpus.RUN_LOG_SCHEMA).write.parquet(log)
    out = corpus.refresh_clean_corpus(spark, spark.createDataFrame(entries, schema), lines, log, os.path.join(workdir, "out"), **options)
    return {r.source_file: (r.status, r.rows_written) for r in out.collect()}


def test_refresh_replaces_output_that_became_empty(spark, workdir):
    old, new = datetime.datetime(2021, 5, 1), datetime.datetime(2100, 1, 1)
    a, b, c = "raw/f/a.txt", "raw/f/b+c.txt", "raw/f/d.txt"
    files = {a: [record(i) for i in range(5)], b: [record(i) for i in range(4)], c: [record(i) for i in range(3)]}
    changed = dict.fromkeys(files, old)
    assert refresh(spark, workdir, files, changed, files_per_commit=1) == {a: ("ok", 5), b: ("ok", 4), c: ("ok", 3)}
    assert refresh(spark, workdir, files, changed) == {}
    files[a], files[b] = [record(-999999)], ["id,when,who"]
    status = refresh(spark, workdir, files, {a: new, b: new, c: old})
    assert {k: v[1] for k, v in status.items()} == {a: 0, b: 0}
    left = spark.read.parquet(os.path.join(workdir, "out")).groupBy("source_file").count().collect()
    assert {r[0]: r[1] for r in left} == {c: 3}


def test_outputs_of_odd_file_names(spark, workdir):
    files = {"a+b.txt": 1, "x.txt": 2, "x": 3}
    rows = [(name, i + 1, record(i)) for name, n in files.items() for i in range(n)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    found = corpus.write_by_batch(spark, lines, os.path.join(workdir, "by-file")).collect()
    assert {r.source_file: (r.outcome, r.rows) for r in found} == {name: ("written", n) for name, n in files.items()}


def test_runs_in_one_second_have_different_stamps():
    assert corpus.run_stamp() != corpus.run_stamp()


def test_scheduled_command_continues_from_its_last_run(spark, workdir):
    landing, log, out = (os.path.join(workdir, name) for name in ("landing", "log", "out"))
    os.makedirs(os.path.join(landing, "raw/f"))

    def deliver(name, n):
        with open(os.path.join(landing, name), "w") as file:
            file.write("# made-up header\n" + "".join(record(i) + "\n" for i in range(n)))

    def run(*options):
        assert main(["refresh", landing, "--run-log", log, "--output", out, *options]) == 0
        rows = {r[0]: r[1] for r in spark.read.parquet(out).groupBy("source_file").count().collect()}
        finished = spark.read.parquet(log).where("status in ('ok', 'empty')").count()
        return rows, finished

    deliver("raw/f/a+1.txt", 3)
    deliver("raw/f/b.txt", 2)
    expected = {"raw/f/a+1.txt": 3, "raw/f/b.txt": 2}
    assert run() == (expected, 2)
    assert run() == (expected, 2)
    deliver("raw/f/c.txt", 4)
    expected["raw/f/c.txt"] = 4
    assert run() == (expected, 3)
    assert run("--full") == (expected, 6)


def deliver(landing, name, n):
    """A made-up delivery of n payments."""
    with open(os.path.join(landing, name), "w") as file:
        file.write("# made-up header\n" + "".join(record(i) + "\n" for i in range(n)))


def test_scheduled_run_loses_no_file(spark, workdir, monkeypatch):
    """Odd names, a file that vanishes and one that changes during the run: cleaned, or failed and taken again."""
    landing, log, out = (os.path.join(workdir, name) for name in ("landing", "log", "out"))
    os.makedirs(landing)
    cleaned = {"a.txt": 3, "b[1].txt": 4, "b{1}.txt": 5, "c d*?.txt": 6, "e%20.txt": 7}
    for name, n in {**cleaned, "_b.txt": 40, ".b.txt": 40, "gone.txt": 2, "late.txt": 2}.items():
        deliver(landing, name, n)
    open(os.path.join(landing, "zero.txt"), "w").close()

    read = corpus.read_text_lines

    def disturbed(spark, paths, root):
        """The first read of the group loses one file and meets another in change."""
        lines = read(spark, paths, root)
        if os.path.exists(os.path.join(landing, "gone.txt")):
            os.rename(os.path.join(landing, "gone.txt"), os.path.join(workdir, "gone.txt"))
            deliver(landing, "late.txt", 9)
        return lines

    monkeypatch.setattr(corpus, "read_text_lines", disturbed)

    def run():
        return {r.source_file: (r.status, r.rows_written) for r in corpus.refresh_from_text(spark, landing, log, out).collect()}

    lost = {"_b.txt": ("failed", None), ".b.txt": ("failed", None)}
    finished = {name: ("ok", n) for name, n in cleaned.items()}
    first = run()
    assert first.pop("gone.txt")[0] == "failed" and first.pop("late.txt")[0] == "failed"
    assert first == {**lost, **finished, "zero.txt": ("empty", 0)}
    assert run() == {**lost, "late.txt": ("ok", 9)}
    held = {r[0]: r[1] for r in spark.read.parquet(out).groupBy("source_file").count().collect()}
    assert held == {**cleaned, "late.txt": 9}


def test_refresh_reads_no_other_output(spark, workdir):
    """The output of the file that is not pending is made unreadable; its refresh must not notice."""
    old, new = datetime.datetime(2021, 5, 1), datetime.datetime(2100, 1, 1)
    files = {"a.txt": [record(i) for i in range(5)], "b.txt": [record(i) for i in range(4)]}
    refresh(spark, workdir, files, dict.fromkeys(files, old))
    folder = os.path.join(workdir, "out", "source_file=b.txt")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(os.path.join(folder, name), "wb") as file:
                file.write(b"made-up damage")
    files["a.txt"] = files["a.txt"][:3]
    assert refresh(spark, workdir, files, {"a.txt": new, "b.txt": old}) == {"a.txt": ("ok", 3)}


def test_bad_file_is_found_by_halving(spark):
    """One bad name among 64 costs at most 12 more jobs."""
    names, tried = [f"{i:02}.txt" for i in range(64)], []

    def work(group):
        tried.append(group)
        if group is None or "37.txt" in group:
            raise ValueError("made-up failure")

    assert corpus.in_halves(spark.createDataFrame([(n,) for n in names], "source_file string"), work) == {"37.txt": "made-up failure"}
    done = [name for group in tried if group and "37.txt" not in group for name in group]
    assert sorted(done) == [n for n in names if n != "37.txt"] and len(tried) <= 13
