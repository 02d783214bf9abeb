"""Tests that each job with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from brickwatch.plans.catalog import discover_jobs
from brickwatch.plans.definitions import list_definitions
from tests.support import assert_matches_definition, physical_plan

JOBS_WITH_DEFINITIONS = [name for name in discover_jobs() if name in list_definitions()]

# Physical operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df):
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


def check_job(spark, name, data_dir):
    assert_matches_definition(
        assert_scalable_plan(discover_jobs()[name](spark, data_dir)), name, data_dir
    )


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plans of Parquet writes and checkpoints, as a job's result is often just a scan."""
    write = DataFrameWriter.parquet
    checkpoint = DataFrame.checkpoint

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        patch.setattr(
            DataFrame, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
        )
        yield


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, odd_dir, empty_dir, checked_writes):
    """Run the selected test cases concurrently, since query planning dominates jobs this small."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (dataset, name): pool.submit(
            check_job, spark.newSession(), name, data_dirs[dataset]
        )
        for dataset, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.usefixtures("checked_writes")
def test_write_plan_check_detects_cross_join(spark, tmp_path):
    with pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            str(tmp_path / "out")
        )
