"""Alerts, drift and trim points against brute force over small tables."""

import datetime
import random
from collections import defaultdict

from pyspark.sql import functions as F

from paysift.operators import alerts, detector, drift
from paysift.operators.cleaning import clean_transactions
from paysift.plans.merging import merge_run_outputs

DAY = 86400


def test_rule_alerts_match_brute_force(spark):
    draw = random.Random(3)
    rows = [
        (i // 2 if i < 40 else i, draw.choice([1, 1, 2, -999999]), draw.choice([7, 7, 8, -1, None]), draw.choice([10.0, 12.5, 90.0]),
         draw.randrange(60) * DAY + draw.choice([0, 0, 5]), draw.choice([0, 0, 1, None]), "b" if i % 2 else "a", i)
        for i in range(300)
    ]
    rows += [(None, 1, 7, 5.0, 0, 0, "a", 400), (900, 1, 7, 5.0, 2**63 - 1, 0, "a", 401)]
    names = "tranaction_id long, customer_id long, terminal_id long, tx_amount double, tx_time_seconds long, tx_fraud_scenario long, source_file string, line_no long"
    payments = alerts.first_payments(spark.createDataFrame(rows, names))
    first = {}
    for r in sorted(rows, key=lambda r: (r[6], r[7])):
        if r[0] is not None:
            first.setdefault(r[0], r)
    found = {r.tranaction_id: r for r in alerts.payment_rule_alerts(payments).collect()}
    assert found.keys() == first.keys()
    for key, (_, customer, terminal, amount, t, scenario, _, _) in first.items():
        spent = [r[3] for r in first.values() if customer >= 0 and r[1] == customer and t - 30 * DAY <= r[4] < t]
        seen = [(r[5] or 0) > 0 for r in first.values() if terminal is not None and terminal >= 0 and r[2] == terminal and t - 7 * DAY <= r[4] < t]
        mean = sum(spent) / len(spent) if spent else None
        r = found[key]
        assert (r.customer_mean is None) == (mean is None) and abs((r.customer_mean or 0) - (mean or 0)) < 1e-9
        assert (r.terminal_payments, r.terminal_frauds) == (len(seen), sum(seen))
        assert r.amount_alert == (mean is not None and amount > 3 * mean)
        assert r.terminal_alert == (sum(seen) > 0 and 2 * sum(seen) >= len(seen))
        assert r.fraud == ((scenario or 0) > 0)


def test_histories_reach_across_stretches(spark):
    """Made-up payments over years on either side of second 0, most at one terminal; they are read once and joined with nothing."""
    draw = random.Random(12)
    rows = [(i, draw.choice([1, 2, -5]), draw.choice([7, 7, 7, 8, None]), 1.0 * i, draw.randrange(-300, 300) * DAY + draw.choice([0, 1]), i % 3 == 0) for i in range(900)]
    names = "tranaction_id long, customer_id long, terminal_id long, tx_amount double, tx_time_seconds long, fraud boolean"
    known = alerts.with_history(spark.createDataFrame(rows, names))
    found = {r.tranaction_id: r for r in known.collect()}
    assert len(found) == known.count() == len(rows)
    for key, customer, terminal, _, t, _ in rows:
        spent = [r[3] for r in rows if customer >= 0 and r[1] == customer and t - 30 * DAY <= r[4] < t]
        seen = [r[5] for r in rows if terminal is not None and r[2] == terminal and t - 7 * DAY <= r[4] < t]
        assert found[key].customer_mean == (sum(spent) / len(spent) if spent else None)
        assert (found[key].terminal_payments, found[key].terminal_frauds) == (len(seen), sum(seen))
    assert "Join" not in known._jdf.queryExecution().executedPlan().toString()


def windows_of(frauds: list[bool]) -> list[tuple[int, int]]:
    covered, joined = [s for s in range(len(frauds) - 7) if sum(frauds[s : s + 8]) >= 4], []
    for s in covered:
        if joined and s <= joined[-1][1]:
            joined[-1][1] = s + 7
        else:
            joined.append([s, s + 7])
    return [(min(i for i in range(a, b + 1) if frauds[i]), max(i for i in range(a, b + 1) if frauds[i])) for a, b in joined]


def test_compromise_windows_match_brute_force(spark):
    draw, start, rows, terminals = random.Random(5), datetime.datetime(2022, 1, 1), [], {}
    for terminal in range(40):
        rate = 0.5
        terminals[terminal] = []
        for i in range(draw.choice([4, 7, 8, 9, 60, 90])):
            rate = draw.choice([0.0, 0.1, 0.6]) if i % 10 == 0 else rate
            terminals[terminal].append(draw.random() < rate)
            rows.append((terminal, start + datetime.timedelta(hours=5 * (i // 2)), len(rows), 1 if terminals[terminal][-1] else draw.choice([0, None])))
    rows.append((None, start, 10**6, 1))
    table = spark.createDataFrame(rows, "terminal_id int, tx_datetime timestamp_ntz, transaction_id int, tx_fraud_scenario short")
    found = defaultdict(list)
    for r in alerts.terminal_compromise_windows(table).orderBy("terminal_id", "window_no").collect():
        found[r.terminal_id].append(r)
    expected = {t: w for t, f in terminals.items() if (w := windows_of(f))}
    assert found.keys() == expected.keys() and len(expected) > 5
    for terminal, windows in expected.items():
        frauds = terminals[terminal]
        outside = [f for i, f in enumerate(frauds) if not any(a <= i <= b for a, b in windows)]
        for number, ((a, b), r) in enumerate(zip(windows, found[terminal], strict=True), 1):
            assert (r.window_no, r.transactions, r.fraud_transactions) == (number, b - a + 1, sum(frauds[a : b + 1]))
            assert (r.window_start, r.window_end) == tuple(start + datetime.timedelta(hours=5 * (i // 2)) for i in (a, b))
            assert r.outside_rate == (sum(outside) / len(outside) if outside else None)


def test_drift_matches_brute_force(spark):
    draw = random.Random(8)
    files = {f"raw/{feed}/{day}.txt": [draw.choice([None, -999999.0, -1.0, 0.5, 3.0, 3.25, 1e6]) for _ in range(30)] for feed in "ab" for day in range(4)}
    files["raw/a/1.txt"] = [None]
    files["raw/b/2.txt"] = files["raw/b/1.txt"] * 2
    table = spark.createDataFrame([(name, v) for name, values in files.items() for v in values], "source_file string, amount double")
    found = {r.source_file: r for r in drift.delivery_drift(drift.value_counts_by_file(table, ["amount"])).collect()}
    assert sorted(found) == ["raw/a/2.txt", "raw/a/3.txt", "raw/b/1.txt", "raw/b/2.txt", "raw/b/3.txt"]
    for name, r in found.items():
        own, other = ([v for v in files[f] if v is not None] for f in (name, r.previous_file))
        gap = max(abs(sum(x <= v for x in own) / len(own) - sum(x <= v for x in other) / len(other)) for v in own + other)
        assert r.n == len(own) and abs(r.drift - gap) < 1e-12
    assert found["raw/a/2.txt"].previous_file == "raw/a/0.txt" and found["raw/b/2.txt"].drift == 0
    ids = spark.createDataFrame([("a", 2**60), ("a", 2**60 + 1), ("b", 2**60 + 1), ("b", 2**60 + 1)], "source_file string, id long")
    assert [r.drift for r in drift.delivery_drift(drift.value_counts_by_file(ids, ["id"])).collect()] == [0.5]


def test_trim_points(spark):
    draw = random.Random(2)
    lines = [
        (f, i, f"{i},2022-01-01 00:00:00,{draw.choice([5, 6, -999999])},{draw.choice(['9', '9', ''])},{draw.choice(['n/a', *range(40)])},60,0,0,{draw.choice(['0', '1', ''])}")
        for f in "ab" for i in range(200)
    ]
    table = spark.createDataFrame([*lines, ("c", 1, "no record")], "source_file string, line_no long, value string")
    rows = drift.trim_point_tradeoff(table).collect()
    kept = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.upper_percent):
        kept[r.tx_fraud_scenario].append(r)
        assert r.kept_share == r.kept / r.rows
    assert set(kept) == {None, 0, 1}
    for group in kept.values():
        assert [r.upper_percent for r in group] == list(range(90, 101))
        assert len({r.rows for r in group}) == 1 and [r.kept for r in group] == sorted(r.kept for r in group)
    assert sum(r.kept for r in rows if r.upper_percent == 95) == clean_transactions(table).count()


def test_merged_outputs(spark, workdir):
    columns = "tx_datetime timestamp_ntz, customer_id int, terminal_id int, tx_amount double, tx_time_seconds int, tx_fraud_scenario short, transaction_id int, source_file string, run_id string"
    stored = [(None, 1, 1, 1.0, 1, 0, n, f, run) for n, (f, run) in enumerate([("a", "r1"), ("a", "r1"), ("a", "r2"), ("b", "r1"), ("c", "r1"), ("c", "r2")])]
    spark.createDataFrame(stored, columns).write.partitionBy("run_id", "source_file").parquet(f"{workdir}/store")
    at = lambda day: datetime.datetime(2022, 1, day)
    log = [("r1", "a", "ok", at(2)), ("r1", "a", "ok", at(2)), ("r2", "a", "ok", at(1)), ("r1", "b", "ok", at(1)), ("r2", "b", "empty", at(2)),
           ("r1", "c", "ok", at(1)), ("r2", "c", "ok", at(1)), ("r3", "c", "running", None)]
    log = spark.createDataFrame(log, "run_id string, source_file string, status string, finished_at timestamp_ntz")
    merged = merge_run_outputs(spark, f"{workdir}/store", log, f"{workdir}/out")
    assert sorted((r.source_file, r.run_id, r.transaction_id) for r in merged.collect()) == [("a", "r1", 0), ("a", "r1", 1), ("c", "r2", 5)]
    old = spark.read.parquet(f"{workdir}/out/superseded").select("source_file", "run_id").collect()
    assert sorted(map(tuple, old)) == [("a", "r2"), ("b", "r1"), ("c", "r1")]
    assert spark.read.parquet(f"{workdir}/store").where(F.col("source_file") == "b").count() == 1


def test_compromise_sources_match_brute_force(spark):
    """Made-up payments; a customer's data is stolen at their first payment of scenario 3."""
    draw = random.Random(6)
    rows = [(i, draw.randrange(-1, 12), draw.choice([None, -1, 1, 1, 1, 2, 3, 4]), draw.randrange(80) * DAY, draw.choice([0] * 12 + [1, 3, None])) for i in range(600)]
    rows += [(600, 50, 1, -(2**63), 0), (601, 50, 1, 2**62, 3)]
    table = spark.createDataFrame(rows, "tranaction_id long, customer_id long, terminal_id long, tx_time_seconds long, tx_fraud_scenario long")
    found = {r.terminal_id: r for r in alerts.compromise_sources(alerts.terminals_before_compromise(table, alerts.compromised_customers(table))).collect()}
    stolen, expected = {}, defaultdict(list)
    for _, customer, _, t, scenario in rows:
        if scenario == 3 and customer >= 0:
            stolen[customer] = min(t, stolen.get(customer, t))
    for _, customer, terminal, t, _ in rows:
        if customer >= 0 and (terminal or -1) >= 0 and t < stolen.get(customer, 2**64):
            expected[terminal].append((customer, customer in stolen and t >= stolen[customer] - 30 * DAY))
    assert found.keys() == expected.keys()
    for terminal, seen in expected.items():
        r, followed = found[terminal], [customer for customer, soon in seen if soon]
        assert (r.payments, r.followed, r.customers) == (len(seen), len(followed), len(set(followed)))
    total = sum(r.payments for r in found.values())
    assert abs(sum(r.lift * r.payments for r in found.values()) / total - 1) < 1e-9


def test_ageing_of_a_detector(spark):
    """Made-up payments whose frauds are large amounts, until they turn small 60 days after the cutoff."""
    draw, rows = random.Random(9), []
    for i in range(3000):
        day, fraud = draw.randrange(150), draw.random() < 0.1
        large = fraud == (day < 120)
        rows.append((i, i % 40, i % 7, draw.uniform(300, 400) if large and fraud else draw.uniform(10, 60), day * DAY, fraud))
    names = "tranaction_id long, customer_id long, terminal_id long, tx_amount double, tx_time_seconds long, fraud boolean"
    signals = detector.with_signals(spark.createDataFrame(rows, names)).cache()
    found = {r.age: r for r in detector.ageing(signals, 60 * DAY).collect()}
    assert sorted(found) == [0, 1, 2]
    for age, r in found.items():
        period = [x for x in rows if 60 + 30 * age <= x[4] // DAY < 90 + 30 * age]
        assert (r.payments, r.frauds) == (len(period), sum(x[5] for x in period))
        assert r.recall == r.caught / r.frauds and r.false_alarm_rate == r.false_alarms / (r.payments - r.frauds) < 0.15
    assert found[0].recall > 0.9 and found[1].recall > 0.9 and found[2].recall < 0.5
    untrained = detector.ageing(signals, 0).collect()
    assert len(untrained) == 5 and all(r.caught is None and r.recall is None and r.frauds > 0 for r in untrained)
