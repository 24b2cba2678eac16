"""Test every job against its documented schema and its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from airtally import catalog
from tests.support import collect_rows, run_sql

JOBS = catalog.get_jobs()
JOBS_WITH_SQL = [name for name in JOBS if catalog.sql_definition(name)]
JOBS_REQUIRING_FILES = (
    "audience_batch_job",
    "ingest_event_files",
    "published_channel_report",
)
RESULTS_DOC = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
    encoding="utf-8"
)


def get_documented_columns(name: str) -> list[tuple[str, str]]:
    schema_match = re.search(
        rf"### {name}\n\n(?:.+\n)+\n((?: {{4}}.+\n)+)", RESULTS_DOC
    )
    return re.findall(r"(\w+) (\w+)", schema_match.group(1))


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future of the result rows for each selected test case.

    Jobs this small leave cores idle, so several run concurrently.
    """

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        assert result_df.dtypes == get_documented_columns(name)
        return collect_rows(result_df)

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, outcomes, name, tables):
    expected = run_sql(request.getfixturevalue(tables), catalog.sql_definition(name))
    assert outcomes[name, tables].result() == expected


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(request, outcomes, name, tables):
    if name in JOBS_REQUIRING_FILES:
        assert "none of the 0 event files" in str(outcomes[name, tables].exception())
    else:
        reference_sql = catalog.sql_definition(name)
        expected = (
            run_sql(request.getfixturevalue(tables), reference_sql)
            if reference_sql
            else []
        )
        assert outcomes[name, tables].result() == expected
