"""Every query that has a SQL statement of its result gives the same rows as
that statement run in DuckDB over the same Parquet tables.

The pairs are found by name: ``FOO_BAR_SQL`` in a plans module states the
result of ``foo_bar`` in the same module.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import rentscope.plans
import support


def _pairs():
    out = []
    for info in pkgutil.iter_modules(rentscope.plans.__path__):
        mod = importlib.import_module(f"rentscope.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and isinstance(getattr(mod, name), str):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_query_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    cols, rows = support.spark_rows(fn(spark, root))
    expected = support.sql_rows(support.duck(root), sql, cols)
    assert support.same(rows, expected), support.diff(rows, expected)
