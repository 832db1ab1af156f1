"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans.sql import UNFIXED_COLUMNS, available, reference_sql
from tests.conftest import duck, rows_of


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = con.execute(reference_sql(name))
    names = [d[0].lower() for d in expected.description]
    assert [c.lower() for c in df.columns] == names
    keep = [i for i, c in enumerate(names) if c not in UNFIXED_COLUMNS.get(name, ())]
    got = [tuple(r[i] for i in keep) for r in df.collect()]
    want = [tuple(r[i] for i in keep) for r in expected.fetchall()]
    assert rows_of(got) == rows_of(want)
