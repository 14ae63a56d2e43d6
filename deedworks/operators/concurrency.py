"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 16


def _wrap_with_local_properties(
    spark: SparkSession, job: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap ``job`` with a copy of the caller's Spark local properties, so concurrent jobs can't overwrite them."""
    return partial(copy_context().run, inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently so straggler tasks don't leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(_wrap_with_local_properties(spark, job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Any]
) -> dict[str, Any]:
    """Run ``job`` concurrently for each of ``names`` and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(job, name) for name in names)))
    )


def run_dag(
    spark: SparkSession,
    steps: Mapping[str, tuple[Sequence[str], Callable[[dict], Any]]],
) -> None:
    """Run each step after its dependencies finish, passing it their results keyed by name.

    ``steps`` must be in topological order.
    """
    futures: dict[str, Future] = {}

    def run_step(dependencies: Sequence[str], job: Callable[[dict], Any]) -> Any:
        return job(
            {dependency: futures[dependency].result() for dependency in dependencies}
        )

    with ThreadPoolExecutor(len(steps)) as pool:
        for name, step in steps.items():
            futures[name] = pool.submit(
                _wrap_with_local_properties(spark, partial(run_step, *step))
            )
    for future in futures.values():
        future.result()
