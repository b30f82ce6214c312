"""Where jobs keep their outputs and checkpoints.

Every job that writes a topic folder, a quarantine folder or a streaming
checkpoint places it under the cluster's shared checkpoint folder, named by
the ``spark.checkpoint.dir`` setting of the session.  Each run takes a fresh,
uniquely named sub-folder, so a run never overwrites or removes anything it
did not create itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder every executor can reach "
            "(HDFS, object store or a shared mount)"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    place, files = _on_file_system(spark, path)
    if not files.exists(place):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(place) if s.isDirectory())


def _on_file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file of a possibly remote file system, or None if there is none."""
    place, files = _on_file_system(spark, path)
    if not files.exists(place):
        return None
    stream = files.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to a possibly remote file system, over one of the same name."""
    place, files = _on_file_system(spark, path)
    stream = files.create(place, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself made in this run."""
    place, files = _on_file_system(spark, path)
    files.delete(place, True)


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that don't need each other's output at the same time, and return their results.

    Small jobs mostly wait for their few tasks to start, so side by side they take
    little longer than the longest.  All steps have ended when this returns or fails.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
