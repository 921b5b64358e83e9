"""Helpers to create a Spark session, run concurrent jobs and ship the library to executors."""

import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

# The library works in any session. The last two settings only reduce planning time: one disables
# call-site tracking for column expressions, and the other enlarges the codegen cache.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_ship_library_lock = threading.Lock()


def build_session(app_name: str = "matchform") -> SparkSession:
    """Build a session for the CLI. Master, memory and directories come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def run_concurrently(
    jobs: Iterable[Callable[[], object]], spark: SparkSession, max_workers: int
) -> list:
    """Run training jobs concurrently to keep executors busy between each job's iterations."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need no installation."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", "matchform-library.zip"
    )
    with _ship_library_lock:
        if archive_path.exists():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))
