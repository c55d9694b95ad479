"""Spark session setup and shared scratch storage for intermediate tables."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from spokewise.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CODE_ARCHIVE = "spokewise-code.zip"

# Rows can hold long strings, so cap Arrow batches for Python workers by bytes as well as row count.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ARROW_BATCH_SETTINGS,
}

_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("spokewise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings that are not already set, for entry points given an existing session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings within a block, skipping any the session has already set."""
    with _lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the shared checkpoint directory given by ``spark.checkpoint.dir``.

    Only a local session may omit the setting; it then falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="spokewise-")
            files.remove_at_exit(spark, checkpoint_dir)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is removed when the application exits."""
    scratch_dir = f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_folder(spark, scratch_dir)
    files.remove_at_exit(spark, scratch_dir)
    return scratch_dir


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if not package_dir.is_dir() or any(
            name.endswith(CODE_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_dir(spark, 'code')}/{CODE_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
