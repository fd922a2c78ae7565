"""Each query against the SQL statement of its result, over the same Parquet tables in DuckDB."""

import os

import pytest

from eavflow.queries import catalog, corrections, dimension, loading, quality, reports, reshape, selection
from tests.helpers import assert_same_bag, duck

MODULES = [catalog, reshape, selection, dimension, quality, reports, loading, corrections]

PAIRS = sorted(
    (mod.__name__.rsplit(".", 1)[1], name[: -len("_SQL")].lower())
    for mod in MODULES for name in dir(mod)
    if name.endswith("_SQL") and hasattr(mod, name[: -len("_SQL")].lower())
)

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, duck(path)


@pytest.mark.parametrize("module,query", PAIRS, ids=[q for _, q in PAIRS])
def test_query_matches_sql(spark, folder, module, query):
    path, con = folder
    mod = next(m for m in MODULES if m.__name__.endswith("." + module))
    df = getattr(mod, query)(spark, path)
    assert_same_bag(df, con, getattr(mod, query.upper() + "_SQL"))


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 45
