"""Compare jobs with their equivalent SQL in DuckDB on realistic, edge-case and empty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from perigee.equivalents import equivalent_sql, has_equivalent_sql
from perigee.jobs import find_jobs
from perigee.sources.extracts import SCHEMAS
from tests.builders import write_extracts
from tests.compare import assert_matches_sql
from tests.odd_rows import EdgeCaseRowGenerator

JOBS = {name: job for name, job in find_jobs().items() if has_equivalent_sql(job)}
# Example jobs only call operators that the other jobs also use, so edge-case rows are sufficient.
CASES = [
    (dataset, name)
    for dataset in ("odd", "realistic", "empty")
    for name, job in JOBS.items()
    if dataset == "odd" or ".examples." not in job.__module__
]


@pytest.fixture(scope="module")
def outcomes(request, spark, small_extracts, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates small jobs."""
    extract_dirs = {
        "realistic": small_extracts,
        "odd": write_extracts(
            tmp_path_factory.mktemp("odd"), **EdgeCaseRowGenerator(seed=1).extracts()
        ),
        "empty": write_extracts(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
        ),
    }

    def run_case(dataset: str, name: str) -> None:
        job = JOBS[name]
        extract_dir = extract_dirs[dataset]
        assert_matches_sql(job(spark, extract_dir), equivalent_sql(job), extract_dir)

    items = [item for item in request.session.items if item.path == request.path]
    selected = [
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_case, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_job_matches_equivalent_sql(outcomes, dataset, name):
    outcomes[dataset, name].result()
