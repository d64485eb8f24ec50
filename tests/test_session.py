"""Test payload parsing in a SparkSession created outside this package."""

import pytest

from milieu.models import weather

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("20000", "20000")])
def test_parsing_sets_huge_method_limit_unless_configured(spark, chosen, expected):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if chosen:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, chosen)
    weather.type_payloads(
        session.sql("SELECT 1 AS batch_id, 1 AS ingested_at, '[]' AS raw_json")
    )
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == expected
