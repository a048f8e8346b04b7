"""Helpers for creating a Spark session and running independent jobs concurrently in it."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def open_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("duewatch").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent tasks concurrently and return their results in order.

    This keeps executors busy while a job is being planned or waiting on stragglers. Each task
    inherits the caller's job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
