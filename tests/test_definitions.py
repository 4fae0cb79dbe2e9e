"""Check that every exact job matches its SQL definition across datasets and partition layouts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapwing.registry import get_all_jobs
from tests.support.compare import assert_same_table, compute_expected_rows
from tests.support.sessions import create_cluster_like_session
from tests.support.sources import write_source

JOBS = get_all_jobs()
# These jobs have no single correct output, so they are tested for accuracy or invariants instead.
INEXACT_MODULES = (
    "lapwing.learning",
    "lapwing.analysis.sketches",
    "lapwing.plans.sample",
)
EXACT_JOBS = [
    name for name, job in JOBS.items() if not job.__module__.startswith(INEXACT_MODULES)
]


@pytest.fixture(
    scope="module", params=["generated", "dirty", "dirty_on_a_cluster", "empty"]
)
def case(request, spark, data_dir, dirty_source, tmp_path_factory):
    """Run the selected jobs in a thread pool and yield the source path and futures by job name."""
    if request.param == "generated":
        source = str(data_dir / "sf0.001")
    elif request.param == "empty":
        source = write_source(tmp_path_factory.mktemp("empty"))
    else:
        source = dirty_source
    session = (
        create_cluster_like_session(spark)
        if request.param == "dirty_on_a_cluster"
        else spark
    )
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["case"] == request.param
    ]

    def run_job(name: str):
        return JOBS[name](session, source).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield source, {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition(case, name, dirty_source):
    source, futures = case
    expected = compute_expected_rows(source, name)
    assert_same_table(futures[name].result(), expected)
    if source == dirty_source:
        assert (
            expected.num_rows > 0
        ), "the dirty data should give every job something to find"
