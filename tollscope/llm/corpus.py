"""Shared helpers for corpus operators: input columns and utilities for running Python on executors."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tollscope.runtime import new_scratch_path
from tollscope.sources.storage import StoragePath

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: each task holds several copies of a batch, all outside the JVM heap.
BATCH_BYTES = 6 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def utf8_text() -> Column:
    """Return the full text as binary, with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if present. Null texts stay null."""
    updated_df = documents.withColumn("text", F.when(F.col("text").isNotNull(), text))
    if "n_chars" not in documents.columns:
        return updated_df
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return updated_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its ID string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are ignored; conflicts resolve to 1."""
    parsed_df = labels.select(doc_id(), F.col(column).try_cast("int").alias("label"))
    valid_df = parsed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was itself loaded from an archive.

    Also sets a small Arrow batch size limit if the session has not configured one.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_path in (*_PACKAGE_DIR.rglob("*.py"), *_PACKAGE_DIR.rglob("*.txt")):
            archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
    zip_path = StoragePath(spark, f"{new_scratch_path(spark)}.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    context.addPyFile(str(zip_path))
    _shipped_contexts.add(context)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so reused workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession, func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of UTF-8 byte strings as an Arrow UDF over non-null text columns."""
    distribute_package(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def text_udf(*columns: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            [func(*(text.as_py() for text in texts)) for texts in zip(*columns)],
            arrow_type,
        )

    return lambda *texts: text_udf(*(text.cast("binary") for text in texts))
