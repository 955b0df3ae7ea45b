"""Test that each job with a reference SQL statement matches its result on every test dataset."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tablewash.cli import find_jobs
from tablewash.statements import statement, list_statement_names
from tests.support import assert_matches_sql, physical_plan, watching_writes

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & list_statement_names())


@pytest.fixture(scope="module")
def results(request, spark, small_delivery, awkward_delivery, empty_delivery):
    """Yield futures for the selected jobs, run concurrently because jobs on small tables mostly wait on stages."""
    data_dirs = {
        "small": small_delivery,
        "awkward": awkward_delivery,
        "empty": empty_delivery,
    }
    plans = defaultdict(list)

    def record_plan(df):
        plans[spark.sparkContext.getLocalProperty("case")].append(physical_plan(df))

    def run_job(name, delivery):
        """Return the job's result, the physical plans of that result and all its writes, and the input directory."""
        spark.sparkContext.setLocalProperty("case", case := f"{name} {delivery}")
        df = JOBS[name](spark, data_dirs[delivery])
        return (
            df.toArrow(),
            "".join([physical_plan(df), *plans[case]]),
            data_dirs[delivery],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    with watching_writes(record_plan):
        yield {
            (case["name"], case["delivery"]): pool.submit(
                inheritable_thread_target(spark)(run_job), **case
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("delivery", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name, delivery):
    table, plan, data_dir = results[name, delivery].result()

    assert_matches_sql(table, name, data_dir)
    assert table.num_rows > 0 or delivery != "awkward"
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
    assert "Join" in plan or name != "clean_orders"
