"""Tests that each job with a SQL specification matches it exactly on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from subferry.jobs import JOBS
from subferry.plans import wide
from subferry.specs import has_specification, load_specification
from tests.support import NON_DEFAULT_SESSION_CONF, assert_matches_sql, get_query_plan


def assert_efficient_plan(df) -> None:
    plan = get_query_plan(df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


def check_job(spark, source: str, job: str) -> None:
    result_df = JOBS[job](spark, source)
    assert_matches_sql(result_df, source, load_specification(job))
    assert_efficient_plan(result_df)
    assert "password" not in result_df.columns


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the query plan of every Parquet write too, since most job output is written rather than returned."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_efficient_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


def test_detects_cross_join_inside_job(spark, odd_source, monkeypatch):
    original_with_copies = wide._with_copies
    monkeypatch.setattr(
        wide,
        "_with_copies",
        lambda df: original_with_copies(df.crossJoin(spark.range(2).toDF("planted"))),
    )
    with pytest.raises(AssertionError, match="NestedLoopJoin|CartesianProduct"):
        wide.migrate_wide(spark, odd_source)


@pytest.fixture(scope="module")
def checks(request, spark, sample_source, odd_source):
    """Run the selected checks concurrently, since a single job on tiny tables leaves most cores idle."""
    non_default_session = spark.newSession()
    for name, value in NON_DEFAULT_SESSION_CONF.items():
        non_default_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_source),
        "odd": (non_default_session, odd_source),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    cases = [(params["job"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (job, tables): pool.submit(check_job, *inputs[tables], job)
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", list(filter(has_specification, JOBS)))
def test_job_matches_its_specification(checks, job, tables):
    checks[job, tables].result()
