"""How columns determine each other, against brute force over made-up rows."""

import random
import time
from collections import Counter, defaultdict

from paysift.operators.dependence import redundant_columns


def test_dependence_matches_brute_force(spark):
    draw = random.Random(4)
    rows = [(i // 3, draw.choice([None, "", "a", " a"]), draw.choice([0.0, -0.0, 1.5, None]), None) for i in range(90)]
    rows = [(i, t, x, e) for i, t, x, e in rows] + [(0, "a", 0.0, None)] * 5
    table = spark.createDataFrame(rows, "id long, text string, amount double, nothing int")
    names = table.columns
    found = {(r.known_column, r.target_column): r for r in redundant_columns(table, names).collect()}
    assert len(found) == 12
    for (known, target), r in found.items():
        both = [(row[names.index(known)], row[names.index(target)]) for row in rows]
        both = [(a, b) for a, b in both if a is not None and b is not None]
        by_known = defaultdict(Counter)
        for a, b in both:
            by_known[a][b] += 1
        determined = sum(max(c.values()) for c in by_known.values())
        assert (r.rows, r.known_values, r.determined) == (len(both), len(by_known), determined)
        if both:
            assert r.determined_share == determined / len(both) >= r.guess_share == max(Counter(b for _, b in both).values()) / len(both)
        else:
            assert r.determined_share is None and r.guess_share is None


def _shuffle_files(spark) -> set[str]:
    held = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {held.apply(i).getName() for i in range(held.size()) if held.apply(i).getName().startswith("shuffle_")}


def test_counting_pairs_leaves_no_shuffle_on_disk(spark):
    table = spark.range(0, 300, 1, 3).selectExpr("id", "id div 2 as half", "id % 7 as day")
    before = _shuffle_files(spark)
    found = {(r.known_column, r.target_column): r.determined for r in redundant_columns(table, table.columns).collect()}
    assert found["id", "day"] == found["half", "id"] * 2 == 300
    for _ in range(50):  # files are removed in the background
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    assert not left
