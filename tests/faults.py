"""Simulate executor loss in a local Spark session."""

import threading
import uuid
from contextlib import contextmanager

RETRIED_STAGES = 2


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly invalidate all shuffle output and assert that at least one stage was retried."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    spark_env = sc._jsc.sc().env()
    status_tracker = sc.statusTracker()
    stop_event = threading.Event()
    retried_stage_ids = set()

    def invalidate_shuffle_output() -> None:
        while len(retried_stage_ids) < RETRIED_STAGES and not stop_event.wait(0.02):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for job in map(
                status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group)
            ):
                stages = filter(None, map(status_tracker.getStageInfo, job.stageIds))
                retried_stage_ids.update(
                    stage.stageId for stage in stages if stage.currentAttemptId
                )

    thread = threading.Thread(target=invalidate_shuffle_output)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert retried_stage_ids, "no stage had to be run again"
