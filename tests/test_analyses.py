"""Test that analyses of a live lake match the corresponding jobs run on its source extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from perigee.analyses import ANALYSES, run_analysis
from perigee.config import Settings
from perigee.equivalents import equivalent_sql, has_equivalent_sql
from perigee.jobs import find_jobs
from perigee.plans.lake import Lake
from perigee.plans.runs import adopt
from perigee.sources.extracts import EXTRACTED_ON
from tests.builders import write_extracts
from tests.compare import assert_matches_sql
from tests.odd_rows import EdgeCaseRowGenerator

JOBS = find_jobs()


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    extracts_dir = write_extracts(
        tmp_path_factory.mktemp("extracts"), **EdgeCaseRowGenerator(seed=7).extracts()
    )
    lake = Lake(
        spark,
        Settings.under(
            str(tmp_path_factory.mktemp("lake")), extracts_dir, EXTRACTED_ON
        ),
    )
    adopt(lake, extracts_dir)

    def assert_matches_job(name: str) -> None:
        job = JOBS[name]
        actual_df = run_analysis(lake, name)
        if has_equivalent_sql(job):
            feed_sql = equivalent_sql(job).replace("FROM incoming", "FROM fed")
            assert_matches_sql(actual_df, feed_sql, extracts_dir)
        else:
            expected_df = job(spark, extracts_dir)
            assert (actual_df.dtypes, actual_df.count()) == (
                expected_df.dtypes,
                expected_df.count(),
            )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(assert_matches_job, name) for name in ANALYSES}


@pytest.mark.parametrize("name", ANALYSES)
def test_lake_analysis_matches_job(outcomes, name):
    outcomes[name].result()
