"""Physical plans: equi-joins for spatial joins, pruned scans, no Python."""

import os

from queries import query


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _all_plans(df):
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


def test_containment_is_a_broadcast_equi_join(spark, data_dir):
    df = query("points_in_cells")(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastHashJoin" in df._jdf.queryExecution().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_neighbours_are_an_equi_join(spark, data_dir):
    df = query("cell_neighbours")(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().toString()
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_python_in_plans(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("accident_points", "cell_counts_fine", "morans_i", "getis_ord_local", "clustering_by_category"):
        text = query(name)(spark, folder)._jdf.queryExecution().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_scans_read_only_needed_columns(spark, data_dir):
    df = query("cell_counts_fine")(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().toString()
    assert "addresstext" not in text.split("== Physical Plan ==")[-1]
