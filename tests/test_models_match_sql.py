"""Every model with a DuckDB restatement returns exactly the same rows."""

from __future__ import annotations

import pytest

from storewise import jobs
from storewise.plans import statements
from tests.helpers import assert_same_rows, duck_with_raw


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_with_raw(sf001)


@pytest.mark.parametrize("name", statements.names())
def test_model_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    want = duck.execute(statements.sql_for(name)).fetchall()
    assert len(df.columns) == len(duck.execute(statements.sql_for(name)).description)
    assert_same_rows(got, want, name)
