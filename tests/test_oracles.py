"""Every job that has a SQL statement beside it returns the same rows as DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import churnkit.plans
import churnkit.streaming
from tests.oracle import assert_matches_sql


def _pairs():
    pairs = []
    modules = [f"churnkit.plans.{i.name}" for i in pkgutil.iter_modules(churnkit.plans.__path__)]
    modules += [f"churnkit.streaming.{i.name}" for i in pkgutil.iter_modules(churnkit.streaming.__path__)]
    for full in modules:
        mod = importlib.import_module(full)
        info_name = full.rsplit(".", 1)[1]
        for name in dir(mod):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = getattr(mod, name[: -len("_SQL")].lower(), None)
            if callable(job):
                pairs.append(pytest.param(job, getattr(mod, name), id=f"{info_name}.{job.__name__}"))
    return pairs


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(spark, job, sql, sf_dir)


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(spark, job, sql, odd_dir)
