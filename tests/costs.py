"""Measure the cost of Spark jobs from their task metrics."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def measured(spark):
    """Yield a counter that is populated with task metrics when the block exits. ``rows_read``,
    ``shuffled_rows`` and ``shuffled_bytes`` are totals; ``rows_per_task`` is the highest mean
    number of shuffle records read per task in any stage.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    costs = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield costs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        if stage and stage.numCompletedTasks:
            metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage.stageId)
            costs["rows_read"] += metrics.inputRecords()
            costs["shuffled_rows"] += metrics.shuffleWriteRecords()
            costs["shuffled_bytes"] += metrics.shuffleWriteBytes()
            rows_per_task = metrics.shuffleReadRecords() / stage.numCompletedTasks
            costs["rows_per_task"] = max(costs["rows_per_task"], rows_per_task)
