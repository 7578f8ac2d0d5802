"""Each report that has a reference SQL statement must return the same rows as DuckDB.

A report ``name`` in a ``shopaudit.plans`` module has its statement in the constant
``NAME_SQL`` beside it.  Both run over the sf0.01 tables; rows are compared regardless of
order, floats to a relative 1e-9.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import shopaudit.plans
from compare import assert_same_rows


def _pairs():
    found = []
    for info in pkgutil.iter_modules(shopaudit.plans.__path__):
        if info.name.startswith("_"):
            continue
        module = importlib.import_module(f"shopaudit.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[:-4].lower()
                if callable(getattr(module, name, None)):
                    found.append(pytest.param(module, name, id=name))
    return found


@pytest.mark.parametrize("module,name", _pairs())
def test_matches_reference_sql(spark, duck, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    expected = duck.execute(getattr(module, f"{name.upper()}_SQL")).fetchall()
    got = df.collect()
    assert got or not expected, f"{name} returned no rows"
    assert_same_rows(got, expected)
