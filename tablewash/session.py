"""Spark session configuration, run date resolution and concurrent execution of independent steps."""

import contextlib
import datetime
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a hot key is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short stages, so per-stage overhead matters. These settings avoid call site capture for
    # every column expression, a long plan description per stage, a class loader per session, and recompilation
    # of generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_STEPS = 8

# A scheduler can set this environment variable (YYYY-MM-DD) to rerun or backfill an earlier date.
RUN_DATE_ENV_VAR = "TABLEWASH_RUN_DATE"

T = TypeVar("T")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SETTINGS``, overridden by ``settings``.

    If ``master`` is omitted, ``spark-submit`` determines it.
    """
    builder = SparkSession.builder.appName("tablewash").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def today(spark: SparkSession) -> datetime.date:
    """Return the current date in the session's time zone."""
    return spark.sql("SELECT current_date()").first()[0]


def resolve_run_date(
    spark: SparkSession, run_date: datetime.date | None
) -> datetime.date:
    """Return ``run_date``, falling back to the date in ``RUN_DATE_ENV_VAR`` and then to today."""
    env_date = os.environ.get(RUN_DATE_ENV_VAR)
    return run_date or (
        datetime.date.fromisoformat(env_date) if env_date else today(spark)
    )


@contextlib.contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently and return their results in order.

    This keeps one Spark job's straggler tasks from leaving the cluster idle. If a step fails, its exception is
    raised after the others have finished.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
