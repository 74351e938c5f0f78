import re
import time
from pathlib import Path

import pytest

from tests.support.compare import values
from tillbook.llm import driver_memory
from tillbook.llm.frames import checkpoint_to_parquet


@pytest.fixture
def make_due(monkeypatch):
    return lambda: monkeypatch.setattr(driver_memory, "_next_release", 0.0)


def get_resident_memory_mb(spark) -> int:
    status = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status").read_text()
    return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) >> 10


def test_checkpoint_releases_freed_driver_memory(spark, make_due):
    checkpoint_to_parquet(spark.range(0, 3, 1, 1))
    allocate = spark._jvm.java.nio.ByteBuffer.allocateDirect
    # Live buffers fragment the native heap, so the allocator retains the 400 MB freed between them.
    live_buffers = [allocate(100 << 10) for _ in range(4096)][::65]
    for _ in range(3):
        time.sleep(1)
        spark._jvm.System.gc()
    rss_before_mb = get_resident_memory_mb(spark)
    make_due()
    df = checkpoint_to_parquet(spark.range(0, 3, 1, 1))
    assert get_resident_memory_mb(spark) < rss_before_mb - 200
    assert values(df) == [0, 1, 2] and len(live_buffers) == 64


def test_backs_off_after_slow_release(spark, make_due, monkeypatch):
    calls = []
    clock = iter([100, 103, 104, 199, 201, 202])
    monkeypatch.setattr(driver_memory, "monotonic", lambda: next(clock))
    monkeypatch.setattr(
        driver_memory, "_run_diagnostic_command", lambda *_: calls.append(1)
    )
    make_due()
    for expected in (1, 1, 1, 2):
        driver_memory.release_driver_memory(spark)
        assert len(calls) == expected


def test_checkpoint_succeeds_when_jvm_lacks_diagnostic_command(
    spark, make_due, monkeypatch
):
    run_command = driver_memory._run_diagnostic_command
    monkeypatch.setattr(
        driver_memory,
        "_run_diagnostic_command",
        lambda *_: run_command(spark, "unknown"),
    )
    make_due()
    assert values(checkpoint_to_parquet(spark.range(3))) == [0, 1, 2]
