import pytest

from filmweld.sources import workspace


@pytest.fixture
def tiny_batches(spark, like_a_cluster):
    """Force large-scale query plans and shrink Arrow batches so that groups of rows span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every intermediate table that the test writes."""
    plans = []
    original_write_table = workspace.write_table

    def write_table_spy(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(df, path)

    monkeypatch.setattr(workspace, "write_table", write_table_spy)
    return plans
