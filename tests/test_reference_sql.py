"""Every query that has reference SQL returns the same rows as that SQL, on two data folders.

The odd folder holds NULLs, repeated rows, repeated keys and wrongly cased values.
"""

import pytest

from powercohort.plans import jobs
from powercohort.plans.oracles import reference_sql
from tests.frames import assert_same_rows, duckdb_result, pandas_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    root = str(data_root / folder)
    actual = getattr(jobs, name)(spark, root)
    expected = duckdb_result(root, SQL[name])
    assert list(expected.columns) == actual.columns, f"{name}: columns {actual.columns} vs {list(expected.columns)}"
    assert_same_rows(spark_rows(actual), pandas_rows(expected), rel=1e-7, abs_=1e-9, label=f"{name}@{folder}")
