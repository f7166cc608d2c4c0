"""Every query with a DuckDB statement returns exactly the rows DuckDB returns."""

from __future__ import annotations

import os

import pytest

from quarry.plans import clustering, ranking, sql, streams, threads, words

from .conftest import duck
from .helpers import bag

PLAN_MODULES = (ranking, words, threads, clustering, streams)


def plan_function(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


CHECKED = [name for name in sql.available() if plan_function(name) is not None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_duckdb(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = bag(plan_function(name)(spark, root).collect())
    want = bag(duck(root).execute(sql.load(name)).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_most_queries_have_statements():
    assert len(CHECKED) >= 45
