"""Publish small result tables as single files, and read them back in downstream jobs."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.runtime import map_concurrently, new_scratch_path, create_small_dataframe
from tollscope.schemas import to_ddl
from tollscope.sources.storage import StoragePath
from tollscope.sources.text_tables import CSV_OPTIONS, read_csv

WRITE_OPTIONS = {"csv": CSV_OPTIONS, "json": {"ignoreNullFields": False}}

# Spark reads both unquoted and quoted empty fields as null unless another null marker is set.
UNUSED_NULL_MARKER = "\0"

# Matches the start of a tombstone, which replaces a result that the latest run did not produce.
WITHDRAWN_PATTERN = re.compile(r'withdrawn\b|\{"withdrawn": true')


@dataclass(frozen=True, eq=False)
class ResultFile:
    """Definition of an output file: a CSV table sorted by ``order``, or a single JSON record.

    Columns are resolved by name. Externally produced files may omit ``optional`` columns, which read as null.
    """

    file_name: str
    columns: Mapping[str, str]
    order: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.file_name.rpartition(".")[0]

    @property
    def format(self) -> str:
        return self.file_name.rpartition(".")[2]

    @property
    def withdrawal_note(self) -> str:
        """The tombstone: a header-only CSV or a JSON record of nulls, so consumers still find every column."""
        fields = {"withdrawn": True} | dict.fromkeys(self.columns)
        return ",".join(fields) if self.format == "csv" else json.dumps(fields)


class ResultFolder:
    """A directory of results: aggregates with one row per zone, day or hour, regardless of trip volume.

    Defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = StoragePath(spark, path or new_scratch_path(spark))

    def has(self, result: ResultFile) -> bool:
        path = self.path / result.file_name
        return path.exists() and not WITHDRAWN_PATTERN.match(path.first_line())

    def save(self, result: ResultFile, df: DataFrame) -> DataFrame:
        """Write ``df`` as a single file and read it back. A failed job leaves the previous file intact."""
        output_df = df.select(*result.columns).repartition(1)
        if result.order:
            output_df = output_df.sortWithinPartitions(*result.order)
        staging_dir = StoragePath(self.spark, new_scratch_path(self.spark))
        output_df.write.format(result.format).options(
            **WRITE_OPTIONS[result.format]
        ).save(str(staging_dir))
        (self.path / result.file_name).publish(parts=staging_dir.glob("part-*"))
        return self.load(result)

    def save_all(
        self, tables: Iterable[tuple[ResultFile, DataFrame]]
    ) -> list[DataFrame]:
        return map_concurrently(self.spark, lambda pair: self.save(*pair), tables)

    def withdraw(self, result: ResultFile) -> None:
        """Replace a previous run's result with a tombstone, so that it is treated as missing."""
        if self.has(result):
            (self.path / result.file_name).publish(result.withdrawal_note + "\n")

    def load(self, result: ResultFile) -> DataFrame:
        """Read a stored result, or return an empty DataFrame if it is missing. JSON may be pretty-printed."""
        if not self.has(result):
            return create_small_dataframe(self.spark, [], result.columns)
        path = self.path / result.file_name
        if result.format == "csv":
            return _read_columns_by_name(path, result)
        return self.spark.read.json(
            str(path), to_ddl(result.columns), multiLine=True, mode="FAILFAST"
        )


def _read_columns_by_name(path: StoragePath, result: ResultFile) -> DataFrame:
    [header] = csv.reader([path.first_line()])
    missing_columns = {
        name: data_type
        for name, data_type in result.columns.items()
        if name not in header
    }
    if missing_required := [
        name for name in missing_columns if name not in result.optional
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_required)}")
    file_schema = {name: result.columns.get(name, "string") for name in header}
    df = read_csv(path, file_schema, multiLine=True, nullValue=UNUSED_NULL_MARKER)
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in missing_columns.items()
    }
    return df.withColumns(null_columns).select(*result.columns)
