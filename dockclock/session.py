"""Session defaults, and helpers for running Spark actions from the application."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

# What a failed Spark action raises.
SPARK_ERRORS = (Py4JJavaError, PySparkException)

# None of these changes a result: every job also runs in a session that someone else configured.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split a skewed join even where the next join would have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Join keys are long paths with common beginnings: cheap to hash, dear to sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A fact build has more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the library's defaults; ``conf`` adds to them or overrides them."""
    builder = SparkSession.builder.appName("dockclock").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks over which the session spreads a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Submit independent Spark actions together, so that one's tail leaves no executor idle."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each action gets its own copy of the caller's job properties and scratch scope.
        inheriting = [inheritable_thread_target(spark)(action) for action in actions]
        running = [pool.submit(copy_context().run, action) for action in inheriting]
        return [future.result() for future in running]


def computed_once(compute: Callable[[Any], Any]) -> property:
    """A cached property on which threads wait for each other instead of each computing it."""

    @wraps(compute)
    def get(owner: Any) -> Any:
        mine = Future()
        shared = vars(owner).setdefault(f"_{compute.__name__}", mine)
        if shared is mine:
            try:
                mine.set_result(compute(owner))
            except BaseException as error:
                mine.set_exception(error)
        return shared.result()

    return property(get)


def format_error(error: Exception) -> str:
    """What went wrong, in one line and without the stack trace."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[
        0
    ] or repr(error)


def collect_bounded(frame: DataFrame, limit: int, what: str) -> list[Row]:
    """All rows of a frame that is small by nature; an error, never a cut list, if it is not."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {what}, but found more")
    return rows
