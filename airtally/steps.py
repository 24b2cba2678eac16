"""Helpers for running job steps concurrently or with retries."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def side_by_side(
    spark: SparkSession, *steps: Callable[[], Result], at_once: int | None = None
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave cores idle."""
    with ThreadPoolExecutor(at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_retries(
    step: Callable[[], Result], max_retries: int, delay_seconds: float
) -> Result:
    """Run an idempotent step, retrying up to ``max_retries`` times on failure."""
    for attempt in range(1, max_retries + 1):
        try:
            return step()
        except Exception:
            log.exception(
                "step failed; retry %d of %d in %g s",
                attempt,
                max_retries,
                delay_seconds,
            )
            time.sleep(delay_seconds)
    return step()
