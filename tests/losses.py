"""Simulate executor loss in a local Spark session by dropping its shuffle output."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_seconds: float = 0.4
) -> Iterator[set[int]]:
    """Periodically drop all shuffle output, yielding the set of affected job IDs.

    Each job is affected at most once, because Spark aborts a stage that fails repeatedly.
    """
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()
    spark_env = sc._jsc.sc().env()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(every_seconds):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(active_job_ids)

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()
