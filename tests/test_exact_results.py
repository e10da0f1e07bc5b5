"""Test that every job with a reference SQL query returns the same result as that query."""

import importlib
import pkgutil

import pytest

import hangarcast.plans
from tests.compare import assert_results_equal, run_sql


def _jobs_with_reference_sql():
    module_names = {
        module.name for module in pkgutil.iter_modules(hangarcast.plans.__path__)
    }
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        job_module = importlib.import_module(f"hangarcast.plans.{name}")
        for constant, statement in vars(
            importlib.import_module(f"hangarcast.plans.{name}_sql")
        ).items():
            if constant.isupper() and not constant.startswith("_"):
                yield pytest.param(
                    getattr(job_module, constant.lower()),
                    statement,
                    id=constant.lower(),
                )


@pytest.mark.parametrize(("job", "statement"), list(_jobs_with_reference_sql()))
@pytest.mark.parametrize("fleet", ["small_fleet", "awkward", "empty"])
def test_job_matches_reference_sql(spark, request, fleet, job, statement):
    data_dir = request.getfixturevalue(fleet)
    assert_results_equal(job(spark, data_dir), run_sql(data_dir, statement))
