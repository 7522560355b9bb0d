"""Helpers for storing intermediate results and running independent Spark actions concurrently."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchledger.sources import paths
from pitchledger.sources.tables import write_table

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 24


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    It must be configured unless Spark runs in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder shared by the cluster."
            )
        folder = tempfile.mkdtemp(prefix="pitchledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_run_folder(
    spark: SparkSession, prefix: str, override: str | None = None
) -> str:
    """Return ``override`` if given, otherwise a unique path in the shared folder."""
    return (
        override
        or f"{get_shared_folder(spark)}/pitchledger/{prefix}-{uuid.uuid4().hex}"
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides that do not affect other jobs."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a Parquet table and read them back for use in downstream joins.

    A checkpoint inherits its plan's size estimate, which can be far too high or too low. A table
    reports its actual size, which Spark uses to decide whether to broadcast it.
    """
    return write_table(
        rows, resolve_run_folder(rows.sparkSession, "step"), *partition_by
    )


class IterationCheckpointer:
    """Materializes loop state, deleting each iteration's table once the next is written."""

    def __init__(self) -> None:
        self._last: str | None = None

    def write(self, state: DataFrame) -> DataFrame:
        """Write ``state`` to a new table and read it back. It may depend on the previous table."""
        folder = resolve_run_folder(state.sparkSession, "step")
        materialized = write_table(state, folder)
        if self._last is not None:
            paths.remove(state.sparkSession, self._last)
        self._last = folder
        return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Spark recomputes any lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to a thread pool, so small stages share the cluster.

    An action may wait on one submitted before it. Exiting the block waits for all actions and then
    raises the first failure in submission order.
    """
    futures: list[Future] = []

    def submit(action: Callable, *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with side_by_side(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
