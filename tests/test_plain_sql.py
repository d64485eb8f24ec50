"""Test that each job with a plain SQL equivalent returns the same rows as that query."""

import pytest

from milieu import jobs, plain_sql
from tests.support import assert_same_rows, run_named_query


@pytest.mark.parametrize("name", sorted(plain_sql.names() & set(jobs.__all__)))
def test_job_matches_sql_query(spark, source_dir, name):
    expected = run_named_query(source_dir, name)
    result = getattr(jobs, name)(spark, source_dir)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
