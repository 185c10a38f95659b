"""Run independent Spark jobs concurrently so that short or low-parallelism jobs don't leave cores idle."""

from collections import deque
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](*tasks: Callable[[], T]) -> list[T]:
    """Run the tasks concurrently and return their results in input order.

    Their Spark jobs inherit the caller's job group, tags and scheduler pool.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def run_pipelined[T](
    items: Iterable[T],
    process: Callable[[T], None],
    finalize: Callable[[T], None],
    max_workers: int,
) -> None:
    """Run ``process`` on up to ``max_workers`` items at once, and ``finalize`` each in order on the caller's thread.

    If an item fails, no later item is finalized, and in-flight work completes before the error propagates.
    """
    spark, in_flight = SparkSession.active(), deque()

    def finalize_oldest() -> None:
        item, future = in_flight.popleft()
        future.result()
        finalize(item)

    with ThreadPoolExecutor(max_workers) as pool:
        for item in items:
            in_flight.append(
                (item, pool.submit(inheritable_thread_target(spark)(process), item))
            )
            if len(in_flight) == max_workers:
                finalize_oldest()
        while in_flight:
            finalize_oldest()
