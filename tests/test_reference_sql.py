"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from strata.oracles import ORACLE_SQL
from strata.plans import jobs

from compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, tables_dirs, which, name):
    d = tables_dirs[which]
    con = duckdb_over(d)
    df = getattr(jobs, name + "_job")(spark, d)
    assert_same_rows(df, con, ORACLE_SQL[name])
