"""Physical plans: built-in expressions only, pruned scans, broadcast bounds, no cross joins."""

import os

from paysift.operators import cleaning as ops
from paysift.operators import raw
from paysift.plans import cleaning, profiling
from paysift.sources.tables import read_lines, table_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_is_jvm_only_with_broadcast_bounds(spark, data_root):
    plan = plan_text(cleaning.clean_transactions(spark, os.path.join(data_root, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_bounds_scan_reads_only_needed_columns(spark, data_root):
    lines = spark.read.parquet(table_path(os.path.join(data_root, "sf0.001"), "tx_lines"))
    plan = plan_text(ops.amount_trim_bounds(raw.parse_raw_lines(lines)))
    assert "ReadSchema: struct<source_file:string,value:string>" in plan


def test_lines_are_spread_only_when_asked(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert "Exchange" not in plan_text(read_lines(spark, tables))
    assert "Exchange" in plan_text(read_lines(spark, tables, spread=True))


def test_per_file_and_overall_share_one_scan(spark, data_root):
    df = profiling.blank_terminal_rate(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("Scan parquet") + final.count("FileScan parquet") <= 1 or "ReusedExchange" in final


def test_histogram_edges_are_one_subquery(spark, data_root):
    df = profiling.class_histograms(spark, os.path.join(data_root, "sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "CrossJoin" not in optimized.replace(" ", "") and "Join Cross" not in optimized


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _reading_jobs():
    import inspect

    from paysift.plans import inventory, reports

    for module in (cleaning, profiling, inventory, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            if fn.__module__ == module.__name__ and list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                yield name, fn


def test_no_python_or_cross_products_in_any_plan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name, fn in _reading_jobs():
        plan = plan_text(fn(spark, tables))
        assert not [node for node in FORBIDDEN if node in plan], name
