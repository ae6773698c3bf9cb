"""Tests for every registered job on typical, edge-case and empty tables, with low limits, and with simulated crashes.

Jobs with reference SQL must match that query's rows. Other jobs must complete; their results are tested elsewhere.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sirenlake.jobs import JOBS
from sirenlake.sources import filesystem
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LOW_LIMIT_SETTINGS,
    assert_matches_sql,
    data_dir,
    create_isolated_session,
    write_inputs,
)

CASES = [
    *((scenario, name) for scenario in ("odd", "cramped", "empty") for name in JOBS),
    *(("ordinary", name) for name, job in JOBS.items() if job.sql),
    *(("stopped", name) for name, job in JOBS.items() if job.writes),
]


class PowerCut(Exception):
    """Raised to simulate a job crashing after writing output files but before committing them."""


def inject_commit_failures(publish_text):
    """Wrap ``publish_text`` so that an output's first two commits each fail once in the ``stopped`` scenario."""
    failed_locations = set()

    def publish_or_fail(spark, location, text):
        if (
            "/stopped/" in location
            and int(Path(location).stem) <= 2
            and location not in failed_locations
        ):
            failed_locations.add(location)
            raise PowerCut
        publish_text(spark, location, text)

    return publish_or_fail


def run_until_finished(job, spark, input_dir, output_dir):
    crash_count = 0
    while True:
        try:
            result_df = job.run(spark, input_dir, output_dir)
        except (PowerCut, StreamingQueryException) as error:
            if isinstance(
                error, StreamingQueryException
            ) and PowerCut.__name__ not in str(error):
                raise
            crash_count += 1
        else:
            assert crash_count > 0
            return result_df


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, which run concurrently because a small job uses only one core."""
    base_dir = tmp_path_factory.mktemp("jobs")
    edge_case_dir = write_inputs(base_dir / "odd", **generate_edge_case_tables())
    scenario_dirs = {
        "ordinary": data_dir("sf0.001"),
        "empty": write_inputs(base_dir / "empty"),
    }

    def run_case(scenario, name):
        job = JOBS[name]
        input_dir = scenario_dirs.get(scenario, edge_case_dir)
        session = create_isolated_session(
            spark, LOW_LIMIT_SETTINGS if scenario == "cramped" else {}
        )
        if scenario == "stopped":
            result_df = run_until_finished(
                job, session, input_dir, f"{base_dir}/stopped/{name}"
            )
        else:
            result_df = job.run(session, input_dir)
        if job.sql:
            assert_matches_sql(result_df, input_dir, job.sql)
        else:
            assert result_df.collect() or scenario == "empty"

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        patch.setattr(
            filesystem, "publish_text", inject_commit_failures(filesystem.publish_text)
        )
        yield {
            (case["scenario"], case["name"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_job(checks, scenario, name):
    checks[scenario, name].result()
