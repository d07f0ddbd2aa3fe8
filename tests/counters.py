"""Collect Spark stage metrics for the jobs triggered by a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with ``read`` and ``shuffled`` row counts on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    row_counts = Counter()
    sc.addJobTag(job_tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )
