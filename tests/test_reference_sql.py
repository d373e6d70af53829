"""Every report query against its DuckDB reference statement.

Runs on the small ``odd`` tables (nulls, repeated rows, repeated keys) and on
sf0.001, comparing column names and the multiset of rows.
"""

import os

import pytest

from compare import compare, duck_connection
from conftest import data_dir
from leadlens.config import DEFAULT_WINDOW
from leadlens.operators import tables_sql as S
from leadlens.plans import jobs
from leadlens.plans import report_sql as R
from leadlens.streaming import feeds

NAMES = sorted(n[:-4].lower() for n in dir(R) if n.endswith("_SQL"))
FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def connections():
    return {f: duck_connection(data_dir(f)) for f in FOLDERS if os.path.isdir(data_dir(f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, data_dir(folder))
    sql = R.render(getattr(R, name.upper() + "_SQL"), DEFAULT_WINDOW)
    assert compare(df, connections[folder], sql) == []


TABLE_NAMES = sorted(n[:-4].lower() for n in dir(S) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", TABLE_NAMES)
def test_whole_table_query_matches_reference_sql(spark, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    job = getattr(feeds, name, None) or getattr(jobs, name)
    df = job(spark, data_dir(folder))
    assert compare(df, connections[folder], getattr(S, name.upper() + "_SQL")) == []
