"""File and directory helpers for any Hadoop-compatible file system."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_file_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's files non-recursively, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    names = (
        entry.getPath().getName()
        for entry in fs.listStatus(hadoop_path)
        if entry.isFile()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Move a file this application has just written to its final path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, src_path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, dst_path)[1]):
        raise OSError(f"could not write {dst_path}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a temporary directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


def next_partition_number(
    spark: SparkSession, directory: str, partition_key: str
) -> int:
    """Return the highest N among ``partition_key=N`` entries plus one, or 1 if there are none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    parts = (entry.getPath().getName().partition("=") for entry in entries)
    return 1 + max(
        (int(number) for key, _, number in parts if key == partition_key), default=0
    )


def new_run_path(parent: str) -> str:
    """Return a unique, timestamped path under ``parent``. Paths sort chronologically."""
    return f"{parent}/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
