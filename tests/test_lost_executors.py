"""Check that results are unchanged after losing shuffle output, as on executor failure."""

import uuid
from collections import Counter

import pytest

from hitmill.visits.cutting import LONG_VISIT_SETTING
from tests.failures import lose_shuffle_output
from tests.test_exact_queries import QUERIES


def collect_with_stage_count(spark, df):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    rows = Counter(df.collect())
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return rows, sum(bool(stage and stage.numCompletedTasks) for stage in stages)


# Together these queries cover range boundary sampling, count-based planning and shuffle reuse.
@pytest.mark.parametrize(
    "name", ["page_transitions", "lapsed_hosts", "host_share_breakdown"]
)
def test_lost_stages_are_recomputed_with_same_result(
    spark, awkward_tables, settings, name
):
    settings(LONG_VISIT_SETTING, 55)
    result_df = QUERIES[name](spark, awkward_tables)
    rows, _ = collect_with_stage_count(spark, result_df)
    # While the shuffle output is available, only the final stage has to run.
    assert rows and collect_with_stage_count(spark, result_df) == (rows, 1)
    lose_shuffle_output(spark)
    recovered_rows, stage_count = collect_with_stage_count(spark, result_df)
    assert recovered_rows == rows and stage_count > 1
