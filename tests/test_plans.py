"""Physical plans: jobs built from built-in expressions keep all of their work in the JVM.

Only the jobs whose logic is sequential per key (timers, the state machine) or
that set up a resource per task map rows in Python, and then over Arrow batches.
"""

import os

import pytest

from eventide.plans.registry import JOBS

# Jobs that run Python inside tasks by design, over Arrow batches.
PYTHON_JOBS = {"task_setup_map", "periodic_user_counts", "login_state_machine"}
PYTHON_NODES = ("MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF")


def _physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="simple")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(set(JOBS) - PYTHON_JOBS))
def test_native_jobs_have_no_python_nodes(spark, data_root, capsys, name):
    plan = _physical_plan(JOBS[name](spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "Physical Plan" in plan
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("name", sorted(PYTHON_JOBS))
def test_python_jobs_map_arrow_batches(spark, data_root, capsys, name):
    plan = _physical_plan(JOBS[name](spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan
