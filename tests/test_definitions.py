"""Compare each job's output with its reference SQL, where available, on realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flagfall.queries.catalog import get_reference_sql, has_reference_sql, get_jobs
from tests.compare import assert_same_rows, query_arrow_table

# Columns with run-dependent or implementation-defined values. They are only checked for nulls.
IMPLEMENTATION_DEFINED_COLUMNS = {
    "source_file",
    "ingested_at",
    "last_ingested_at",
    "quarantined_at",
    "trip_key",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future. Jobs run concurrently because tiny tables leave most cores idle."""

    def run_job(name: str, folder: str):
        return get_jobs()[name](spark, folder).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (params["name"], request.getfixturevalue(params["folder"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in get_jobs() if has_reference_sql(name)]
)
def test_job_matches_reference_sql(results, folder, name):
    result = results.pop((name, folder)).result()
    excluded_columns = sorted(
        IMPLEMENTATION_DEFINED_COLUMNS.intersection(result.column_names)
    )

    assert result.num_rows > 0
    assert not [column for column in excluded_columns if result[column].null_count]
    assert_same_rows(
        result.drop_columns(excluded_columns),
        query_arrow_table(folder, get_reference_sql(name)),
    )
