"""Spark session setup, shared scratch storage, checkpointing and concurrency utilities."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanlens.errors import MissingInputError
from loanlens.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression is slow on very wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature matrix alone exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_PACKAGE_ARCHIVE = "loanlens-tasks.zip"
_MAX_CONCURRENT_JOBS = 12
_setup_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. Configure resources through ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("loanlens")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not configured_dir and sc.master.split("[")[0] != "local":
                raise MissingInputError(
                    f"set {SHARED_FOLDER_SETTING} to a shared folder"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="loanlens-"))
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_to_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but write compressed Parquet, which supports column pruning."""
    path = new_scratch_folder(frame.sparkSession, prefix)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def overridden(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = _MAX_CONCURRENT_JOBS
) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Steps start in the order given. If one fails, the steps still queued are skipped.
    """
    stop_event = threading.Event()

    def run_step(step: Callable[[], Any]) -> Any:
        try:
            return None if stop_event.is_set() else step()
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            stop_event.set()


@contextmanager
def working_ahead(spark: SparkSession, *steps: Callable[[], Any]) -> Iterator[None]:
    """Run steps in background threads and cancel their unfinished Spark jobs on exit.

    Results and exceptions are discarded, so steps should only warm a :class:`SingleFlightCache`.
    """
    sc = spark.sparkContext
    job_tag = f"ahead-{uuid.uuid4().hex}"

    def run_step(step: Callable[[], Any]) -> None:
        sc.addJobTag(job_tag)
        step()

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        ]
        try:
            yield
        finally:
            while wait(futures, timeout=0.05).not_done:
                sc.cancelJobsWithTag(job_tag)


class SingleFlightCache:
    """Thread-safe cache where the first caller computes a key's value while other callers block.

    Failures are not cached, so the next caller retries.
    """

    def __init__(self):
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = defaultdict(threading.Lock)
        self._guard = threading.Lock()

    def get(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the value for ``key``, calling ``compute`` on a cache miss."""
        with self._guard:
            key_lock = self._locks[key]
        with key_lock:
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, so Python tasks can import it without installation."""
    with _setup_lock:
        if any(
            name.endswith(_PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parent
        if (
            not package_dir.is_dir()
        ):  # Imported from an archive, which Spark already distributes
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        archive_path = f"{new_scratch_folder(spark, 'code')}/{_PACKAGE_ARCHIVE}"
        filesystem.write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
