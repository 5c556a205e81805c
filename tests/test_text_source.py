"""Reading delivered text files: exact lines, carriage returns kept, numbering across splits."""

import os

from paysift.sources.storage import list_storage
from paysift.sources.text import literal_path, read_text_lines


def test_text_lines_round_trip(spark, workdir):
    root = os.path.join(workdir, "landing")
    os.makedirs(os.path.join(root, "raw", "f"))
    body = ["﻿# made-up export header"] + [f"{i},2021-03-01 00:00:00,1,2,{i}.50,{i},0,0,0\r" for i in range(5000)] + [""]
    with open(os.path.join(root, "raw", "f", "2021-03-01.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(body) + "\n")
    with open(os.path.join(root, "raw", "f", "2021-03-31 a+b%.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("a,b\nc\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_text_lines(spark, os.path.join(root, "raw", "f"), root)
        rows = sorted((r.source_file, r.line_no, r.value) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    # Hadoop's line reader drops a byte-order mark at the very start of a file.
    expected = [("raw/f/2021-03-01.txt", i + 1, v.lstrip("\ufeff") if i == 0 else v) for i, v in enumerate(body)]
    expected += [("raw/f/2021-03-31 a+b%.txt", 1, "a,b"), ("raw/f/2021-03-31 a+b%.txt", 2, "c")]
    assert rows == sorted(expected)


def test_patterns_and_literal_names(spark, workdir):
    root = os.path.join(workdir, "landing [1]")
    for name in ("f/a.txt", "g/b.txt", "g/[b]*.txt", "g/c.csv"):
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as fh:
            fh.write(f"{name}\n")
    matched = read_text_lines(spark, os.path.join(literal_path(root), "*", "*.txt"), root, patterns=True)
    assert {tuple(r) for r in matched.collect()} == {(name, 1, name) for name in ("f/a.txt", "g/b.txt", "g/[b]*.txt")}
    assert [tuple(r) for r in read_text_lines(spark, os.path.join(root, "g", "[b]*.txt"), root).collect()] == [("g/[b]*.txt", 1, "g/[b]*.txt")]


def test_listing_keeps_directories_and_empty_files(spark, workdir):
    root = os.path.join(workdir, "landing")
    os.makedirs(os.path.join(root, "raw", "f"))
    open(os.path.join(root, "raw", "f", "empty.txt"), "w").close()
    with open(os.path.join(root, "raw", "f", "data.txt"), "w") as fh:
        fh.write("x,y\n")
    rows = {(r.path, r.is_dir, r.length) for r in list_storage(spark, os.path.join(root, "raw"), root).collect()}
    assert rows == {("raw/f", True, 0), ("raw/f/empty.txt", False, 0), ("raw/f/data.txt", False, 4)}
