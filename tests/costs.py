"""Helpers for measuring the cost of a block of code using Spark stage metrics."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COUNTERS = ("inputRecords", "shuffleWriteRecords", "diskBytesSpilled")


@contextmanager
def counting(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter that is populated on exit with metrics summed over the block's stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stage = status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # Long sessions evict skipped stages first. They did no work, so they can be ignored.
            if "NoSuchElementException" in str(error):
                continue
            raise
        totals.update({name: getattr(stage, name)() for name in _COUNTERS})


@contextmanager
def spilling_beyond(spark: SparkSession, rows: int) -> Iterator[None]:
    """Force every sort in a local session to spill to disk once it buffers `rows` rows."""
    conf = spark.sparkContext._jsc.sc().conf()
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(key, str(rows))
    try:
        yield
    finally:
        conf.remove(key)
