"""Each job with reference SQL returns the same rows as that SQL, on sf0.01 and on the odd tables."""

import pytest

from freightlens import jobs
from freightlens.plans.reference_sql import reference_sql
from tests.compare import diff, duck
from tests.conftest import data_dir

SQL = reference_sql()
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def cons():
    return {folder: duck(data_dir(folder)) for folder in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, cons, name, folder):
    result = getattr(jobs, name)(spark, data_dir(folder))
    problem = diff(result, cons[folder], SQL[name])
    assert problem is None, problem
