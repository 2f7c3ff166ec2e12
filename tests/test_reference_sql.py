"""Every job that has reference SQL returns exactly the rows DuckDB computes from the same tables.

Runs on the smallest scale and on the odd-rows tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import featurelab.plans as plans
from compare import assert_same_rows
from featurelab.oracle import duckdb_connection


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"featurelab.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if getattr(mod, name) and hasattr(mod, fn):
                    out.append((info.name, fn))
    return sorted(out)


CASES = _cases()


@pytest.mark.parametrize("module,job", CASES, ids=[f"{m}.{j}" for m, j in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, module, job, which):
    folder = small_dir if which == "small" else odd_dir
    mod = importlib.import_module(f"featurelab.plans.{module}")
    actual = getattr(mod, job)(spark, folder).collect()
    expected = duckdb_connection(folder).execute(getattr(mod, f"{job.upper()}_SQL")).fetchall()
    assert_same_rows(actual, expected)
