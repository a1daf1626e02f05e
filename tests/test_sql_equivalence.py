"""Every query that has an equivalent SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import diff, duck

MODULES = ["logins", "urls", "shops", "flows", "orders", "users", "records", "storage", "database"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{m}")
        for name in sorted(vars(mod)):
            query = name[:-4].lower()
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, query) \
                    and getattr(mod, query).__module__ == mod.__name__:
                yield pytest.param(mod, query, getattr(mod, name), id=f"{m}.{query}")
    for module in ("jobs", "daily", "history"):
        jobs = importlib.import_module(f"tidemark.streaming.{module}")
        for name in sorted(vars(jobs)):
            if name.startswith("STREAM_") and name.endswith("_SQL"):
                yield pytest.param(jobs, name[:-4].lower(), getattr(jobs, name), id=f"streams.{name[:-4].lower()}")


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("mod,query,sql", list(_cases()))
def test_matches_equivalent_sql(spark, data_root, folder, mod, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is missing")
    problem = diff(getattr(mod, query)(spark, data_dir), duck(data_dir), sql)
    assert problem is None, problem
