"""Spark session setup, shared scratch directories and concurrent job execution."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock, get_ident
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from asknown.sources.files import HadoopPath

MAX_CONCURRENT_JOBS = 8

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()
_contexts_with_library: WeakSet[SparkContext] = WeakSet()

# Maps each scratch directory created by this run to the ID of the thread that created it.
_scratch_owners: dict[str, int] = {}


def build_session(
    app_name: str = "asknown",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # A single load overflows the default codegen cache, and a streaming job repeats the load continuously.
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that all executors can access and that is deleted on application exit.

    The path is under `spark.checkpoint.dir`. That setting is optional only in local mode, which
    falls back to the system temp directory.
    """
    shared_dir = _shared_folder(spark)
    if not shared_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = (shared_dir or f"file:{tempfile.gettempdir()}").rstrip("/")
    scratch_dir = f"{root}/asknown-{uuid.uuid4().hex}"
    HadoopPath(spark, scratch_dir).make_temporary_folder()
    _scratch_owners[scratch_dir] = get_ident()
    return f"{scratch_dir}/{purpose}"


def discard_scratch(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Delete the given directories that are in this run's scratch space, and return the ones that were skipped."""
    skipped = []
    for folder in folders:
        if ".." not in folder and any(
            f"{folder}/".startswith(f"{root}/") for root in list(_scratch_owners)
        ):
            HadoopPath(spark, folder).remove()
        else:
            skipped.append(folder)
    return skipped


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch directories this thread created in the block, so streaming jobs don't leak them."""
    existing = set(_scratch_owners)
    try:
        yield
    finally:
        created = [
            path
            for path, owner in list(_scratch_owners.items())
            if owner == get_ident() and path not in existing
        ]
        discard_scratch(spark, created)
        for path in created:
            del _scratch_owners[path]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it even if it is not installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    # A package running from an archive was submitted with the application, so the executors already have it.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = HadoopPath(
            spark, new_scratch_path(spark, f"{package_dir.name}-modules.zip")
        )
        archive_path.create(buffer.getvalue())
        sc.addPyFile(archive_path.absolute())
    _contexts_with_library.add(sc)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply tuning settings without overriding those explicitly set on the session.

    Settings are reference counted, so blocks may overlap across threads. Each is unset when its last block exits.
    """
    with _defaults_lock:
        applied = [
            name
            for name in settings
            if _default_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in applied:
            spark.conf.set(name, settings[name])
            _default_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for name in applied:
                _default_ref_counts[spark, name] -= 1
                if not _default_ref_counts[spark, name]:
                    del _default_ref_counts[spark, name]
                    spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _shared_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
