"""Check that each built-in job with a reference SQL query returns the same rows as that query."""

import importlib
import pkgutil

import pytest

from jobloom import jobs
from tests.support import assert_matches_sql, assert_same_rows

_MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(jobs.__path__, "jobloom.jobs.")
]
_JOBS = [
    pytest.param(getattr(module, name), sql, id=name)
    for module in _MODULES
    for attr_name, sql in vars(module).items()
    if attr_name.endswith("_SQL")
    and hasattr(module, name := attr_name.removesuffix("_SQL").lower())
]


@pytest.mark.parametrize(("job", "sql"), _JOBS)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("job", "sql"), _JOBS)
def test_job_runs_on_empty_tables(spark, empty_tables, job, sql):
    assert_matches_sql(job(spark, empty_tables), sql, empty_tables)


@pytest.mark.parametrize(
    "other", [[(1, "a")], [(1, "a")] * 3, [(1, "a"), (1, None)], [(1, "a"), (1, "a ")]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, "a")] * 2, other)
