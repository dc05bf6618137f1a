"""Each job that has a plain-SQL statement must agree with it on DuckDB."""

import importlib
import pkgutil

import pytest

import migrawatch.plans as plans
from migrawatch.plans import sql_statements

from compare import assert_same


def job(name):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"migrawatch.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_statements.names())
def test_job_matches_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_same(df, sql_statements.load(name), sf001)


@pytest.mark.parametrize("name", sql_statements.names())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    assert_same(df, sql_statements.load(name), odd_dir)
