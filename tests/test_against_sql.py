"""Every job that has reference SQL beside it must return exactly the SQL's rows.

Jobs are found by convention: a function ``name(spark, data_dir)`` in a
module of ``eventlens.plans`` with a constant ``NAME_SQL`` next to it.
They run over the sf0.01 tables and over the small ``odd`` tables (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import eventlens.plans
from sqlcheck import assert_matches_sql


def _jobs_with_sql():
    found = []
    for info in pkgutil.iter_modules(eventlens.plans.__path__):
        mod = importlib.import_module(f"eventlens.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            params = list(inspect.signature(fn).parameters)
            if isinstance(sql, str) and params == ["spark", "data_dir"] and fn.__module__ == mod.__name__:
                found.append(pytest.param(fn, sql, id=name))
    return found


JOBS = _jobs_with_sql()


def test_jobs_found():
    assert len(JOBS) >= 80


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
