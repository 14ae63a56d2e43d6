"""Fault injection for simulating cluster failures in a local session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def simulate_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Repeatedly unregister all shuffle map output, as the scheduler does when an executor is lost.

    Yields the IDs of stages observed retrying. Each job is disrupted at most once, so none exhausts its retries.
    """
    sc = spark.sparkContext
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    stop_event = threading.Event()
    retried_stage_ids = set()

    def inject_faults() -> None:
        disrupted_job_ids = set()
        while not stop_event.wait(0.1):
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            if disrupted_job_ids.isdisjoint(status_tracker.getActiveJobsIds()):
                map_output_tracker.removeOutputsOnExecutor("driver")
                disrupted_job_ids = set(status_tracker.getActiveJobsIds())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
    future.result()
