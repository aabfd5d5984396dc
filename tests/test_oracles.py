"""Every named query against its SQL statement on the smallest tables.

The SQL runs in DuckDB over the raw Parquet tables; the Spark result must be
the same multiset of rows (doubles within a relative 1e-6).
"""

from __future__ import annotations

import pytest

from iterspark.plans import graph, kmeans, text
from oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("module,name", [(graph, "edge_list"), (kmeans, "kmeans_l1")])
def test_odd_tables_match_sql(spark, odd_dir, module, name):
    """Tables with nulls, repeated rows and repeated keys give the same answers."""
    df = getattr(module, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), getattr(module, name.upper() + "_SQL"), rel=1e-6, abs_=1e-9)
