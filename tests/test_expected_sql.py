"""Every query with expected-result SQL returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from tests.compare import diff, duck, same, spark_rows, sql_rows
from tests.registry import ORACLES


def _dirs(root):
    out = [f"{root}/sf0.001"]
    odd = os.path.join(os.path.dirname(root), "odd")
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(d) for d in _dirs(data_root)}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, connections, name):
    job, sql = ORACLES[name]
    for tables_dir, con in connections.items():
        cols, got = spark_rows(job(spark, tables_dir))
        want = sql_rows(con, sql, cols)
        assert same(got, want), f"{name} on {tables_dir}\n{diff(got, want)}"
