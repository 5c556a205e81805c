"""File-arrival streams equal the batch jobs, across a stop and restart."""

import os
from collections import Counter

from paysift.operators.cleaning import clean_transactions
from paysift.operators.quality import corpus_quality_report
from paysift.streaming import files
from tests.conftest import write_lines_table


def line(i, amount, customer=10):
    return f"{i},2021-03-01 10:00:00,{customer},{i % 4},{amount:.2f},{i},0,{int(amount > 90)},{int(amount > 90)}"


DELIVERY = {
    f"raw/f/2021-0{m}-01.txt": ["# made-up header"] + [line(100 * m + i, (i * 7 + m) % 100 + 0.5, -999999 if i == 3 else 10) for i in range(40)] + ([""] if m == 2 else [])
    for m in range(1, 7)
}


def land(root):
    for name, body in DELIVERY.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("".join(v + "\n" for v in body))
    open(os.path.join(root, "raw", "f", "_SUCCESS"), "w").close()
    open(os.path.join(root, "raw", "f", "2021-07-01.txt"), "w").close()


def test_clean_stream_with_restart_equals_batch(spark, workdir):
    root = os.path.join(workdir, "landing")
    land(root)
    out, ckpt = os.path.join(workdir, "clean"), os.path.join(workdir, "ckpt")
    files.clean_file_stream(spark, root, out, ckpt, max_files_per_trigger=2, max_batches=1, pattern="raw/*/*.txt")
    files.clean_file_stream(spark, root, out, ckpt, max_files_per_trigger=2, pattern="raw/*/*.txt")
    files.clean_file_stream(spark, root, out, ckpt, pattern="raw/*/*.txt")
    lines = spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "lines.parquet"), DELIVERY))
    got = Counter(tuple(r) for r in files.read_clean_output(spark, out).collect())
    assert got == Counter(tuple(r) for r in clean_transactions(lines).collect())


def test_quality_stream_equals_batch(spark, workdir):
    root = os.path.join(workdir, "landing")
    land(root)
    out, ckpt = os.path.join(workdir, "report"), os.path.join(workdir, "ckpt")
    files.file_quality_stream(spark, root, out, ckpt, max_files_per_trigger=4, max_batches=1, pattern="raw/*/*.txt")
    files.file_quality_stream(spark, root, out, ckpt, pattern="raw/*/*.txt")
    lines = spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "lines.parquet"), DELIVERY))
    expected = corpus_quality_report(lines).select(*files.REPORT_COLUMNS)
    assert sorted(map(tuple, files.read_report_output(spark, out).collect())) == sorted(map(tuple, expected.collect()))


def test_batch_limit_beyond_the_files_stops(spark, workdir):
    root = os.path.join(workdir, "landing")
    land(root)
    out, ckpt = os.path.join(workdir, "clean"), os.path.join(workdir, "ckpt")
    files.clean_file_stream(spark, root, out, ckpt, max_files_per_trigger=100, max_batches=5, pattern="raw/*/*.txt")
    lines = spark.read.parquet(write_lines_table(spark, os.path.join(workdir, "lines.parquet"), DELIVERY))
    assert files.read_clean_output(spark, out).count() == clean_transactions(lines).count()


def test_old_files_that_land_late_are_read(spark, workdir):
    root = os.path.join(workdir, "landing")
    land(root)
    out, ckpt = os.path.join(workdir, "clean"), os.path.join(workdir, "ckpt")
    late = os.path.join(root, "raw", "f", "2020-01-01.txt")
    files.clean_file_stream(spark, root, out, ckpt, pattern="raw/*/*.txt")
    with open(late, "w") as fh:
        fh.write("".join(line(i, 50) + "\n" for i in range(9000, 9005)))
    os.utime(late, (1_500_000_000, 1_500_000_000))
    files.clean_file_stream(spark, root, out, ckpt, pattern="raw/*/*.txt")
    assert files.read_clean_output(spark, out).where("source_file like '%2020-01-01%'").count() == 5
