"""Write scanned rows to partition directories without a shuffle, and without buffering all of a task's rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

CONCURRENT_WRITER_CONF = {
    # Covers four years of monthly partitions for both outputs. Beyond that, a task sorts the rest and may spill.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    # Each open file buffers one row group, so this bounds its memory regardless of row count.
    "parquet.block.size": str(16 << 20),
}

_conf_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_original_conf: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so each task streams rows to one open file per partition.

    By default a task first sorts all its rows by partition, uncompressed, which takes about eight times their
    file size. DataFrameWriter has no option for this, so it is set on the session. Contexts may overlap,
    including across threads; the original session config is restored when the last one exits.
    """
    with _conf_lock:
        if not _active_writes[spark]:
            _original_conf[spark] = {
                key: spark.conf.get(key, None) for key in CONCURRENT_WRITER_CONF
            }
            _apply_conf(spark, CONCURRENT_WRITER_CONF)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                _apply_conf(spark, _original_conf.pop(spark))


def _apply_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
