"""Test helper for counting the Spark jobs and tasks that a function runs."""

import uuid


def count_tasks_per_job(spark, func):
    """Call ``func`` and return its result along with the final-stage task count of each job it ran, in job order."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in sorted(tracker.getJobIdsForGroup(job_group))
    ]
    return result, [
        tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs if job.stageIds
    ]
