import pytest

from milieu.runtime import session_settings


@pytest.fixture(autouse=True)
def _small_batches(spark):
    """Limit the Arrow batch size so small corpora span several batches per task, as large ones do."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        yield
