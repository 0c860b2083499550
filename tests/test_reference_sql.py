"""Every query with reference SQL returns exactly the rows its SQL states, on small and on odd tables."""

from __future__ import annotations

import pytest

from switchboard.plans.oracles import reference_sql

from .helpers import assert_same, duck, find_query

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_tables(spark, small_tables, name):
    assert_same(find_query(name)(spark, small_tables), SQL[name], duck(small_tables))


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables(spark, odd_tables, name):
    assert_same(find_query(name)(spark, odd_tables), SQL[name], duck(odd_tables))
