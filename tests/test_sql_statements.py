"""Check that each query with a SQL statement matches DuckDB's result for that statement."""

import pytest

from costloom.catalogue import QUERIES
from costloom.sql_statements import load_statements
from tests.support import assert_same_tables, run_sql

STATEMENTS = load_statements()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_sql_statement(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = QUERIES[name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_same_tables(result, run_sql(STATEMENTS[name], data_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir).toArrow()
    if name in STATEMENTS:
        assert_same_tables(result, run_sql(STATEMENTS[name], empty_dir))
