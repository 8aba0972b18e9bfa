"""Run independent job steps concurrently, so that one failure does not stop the others."""

import logging
import time
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Name = TypeVar("Name", bound=Hashable)
T = TypeVar("T")

MAX_CONCURRENT_STEPS = 8


class StepsFailedError(RuntimeError):
    """Raised when steps fail. Holds their `errors` and the `results` of the successful steps."""

    def __init__(self, errors: dict[str, BaseException], results: dict[str, Any]):
        details = "; ".join(
            f"{name}: {summarize_error(error)}" for name, error in errors.items()
        )
        super().__init__(
            f"{len(errors)} of {len(errors) + len(results)} steps failed: {details}"
        )
        self.errors = errors
        self.results = results


def summarize_error(error: BaseException) -> str:
    """Return the error's type and first message line, without Spark's JVM stack trace."""
    message = str(getattr(error, "java_exception", error))
    return f"{type(error).__name__}: {next(iter(message.splitlines()), '')}"


def run_isolated(
    spark: SparkSession,
    steps: Mapping[Name, Callable[[], T]],
    at_once: int = MAX_CONCURRENT_STEPS,
) -> dict[Name, T]:
    """Run all steps to completion, then return their results or raise `StepsFailedError`."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    results = {
        name: future.result() for name, future in futures.items() if name not in errors
    }
    if errors:
        raise StepsFailedError(errors, results) from next(iter(errors.values()))
    return results


def with_retry(name: str, step: Callable[[], T], delay_seconds: float) -> T:
    """Run an idempotent step, retrying once after `delay_seconds` if it fails."""
    try:
        return step()
    except Exception as error:
        logger.warning(
            "%s failed, retrying in %s s: %s",
            name,
            delay_seconds,
            summarize_error(error),
        )
    time.sleep(delay_seconds)
    return step()
