"""Tests that each job with a reference SQL query returns the same rows, columns and types as that query."""

import importlib
import importlib.util

import pytest

from starcast.jobs import discover_table_jobs
from tests.compare import assert_matches_sql


def iter_reference_queries():
    for name, job in discover_table_jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            sql = getattr(importlib.import_module(module_name), name.upper(), None)
            if sql:
                yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize(("job", "sql"), list(iter_reference_queries()))
def test_job_matches_reference_sql(spark, request, job, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)
