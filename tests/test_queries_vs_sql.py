"""Every query that has a restating SQL statement matches it at sf0.01 and on the odd tables."""

import importlib
import pkgutil

import pytest

import authlens.plans
from tests.conftest import sf_dir
from tests.frames import assert_same_rows, duck


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(authlens.plans.__path__):
        m = importlib.import_module(f"authlens.plans.{mod.name}")
        for name in dir(m):
            if name.endswith("_SQL") and name[:-4].isupper():
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(m, name), id=name[:-4].lower()))
    return out


PAIRS = _pairs()

@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", PAIRS)
def test_query_matches_sql(spark, fn, sql, sf):
    d = sf_dir(sf)
    expected = duck(d).sql(sql).df()
    assert_same_rows(fn(spark, d), expected)
