"""Measure the disk usage of a Spark job."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from threading import Event

from pyspark.sql import SparkSession


def measure_peak_disk_usage(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[object, int]:
    """Run the job and return its result and the peak size in bytes of its shuffle and scratch files."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    monitored_dirs = [
        *block_manager.localDirsString(),
        spark.conf.get("spark.checkpoint.dir"),
    ]

    def list_files() -> set[str]:
        entries = (
            entry for directory in monitored_dirs for entry in os.walk(directory)
        )
        return {f"{parent}/{name}" for parent, _, names in entries for name in names}

    def get_file_size(path: str) -> int:
        with suppress(FileNotFoundError):
            return 0 if path.endswith(".zip") else os.path.getsize(path)
        return 0

    def poll_peak_usage() -> int:
        peak_bytes = 0
        while not stop_event.wait(0.05):
            peak_bytes = max(
                peak_bytes, sum(map(get_file_size, list_files() - existing_files))
            )
        return peak_bytes

    existing_files, stop_event = list_files(), Event()
    with ThreadPoolExecutor(1) as pool:
        peak_future = pool.submit(poll_peak_usage)
        try:
            result = job()
        finally:
            stop_event.set()
    return result, peak_future.result()
