"""Membership tests against a set of zone ids."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.operators.dimensions import with_dimension

MAX_INLINE_IDS = 5_000


class ZoneSet:
    """A set of zones, backed by a table with a ``location_id`` column.

    A small set is inlined as an ``IN`` list, which avoids a join and is pushed down to the Parquet scan.
    A larger set is joined, without shuffling the trips of high-volume zones.
    """

    def __init__(self, table: DataFrame, max_inline_ids: int = MAX_INLINE_IDS):
        self.table = table.select("location_id").dropna()
        self._max_inline_ids = max_inline_ids

    def mark(self, df: DataFrame, **flags: str) -> DataFrame:
        """Add a non-null membership flag for each ``flag_name="id_column"``. A null id yields false."""
        if self._ids is not None:
            return df.withColumns(
                {flag: F.expr(self._test(column)) for flag, column in flags.items()}
            )
        for flag, column in flags.items():
            members = self.table.distinct().toDF(column).withColumn(flag, F.lit(True))
            df = with_dimension(df.drop(flag), members, [column])
            df = df.withColumn(flag, F.col(flag).isNotNull())
        return df

    @cached_property
    def _ids(self) -> list[int] | None:
        rows = self.table.take(self._max_inline_ids + 1)
        return (
            sorted(int(row.location_id) for row in rows)
            if len(rows) <= self._max_inline_ids
            else None
        )

    def _test(self, column: str) -> str:
        id_list = ", ".join(map(str, self._ids))
        return (
            f"`{column}` IS NOT NULL AND `{column}` IN ({id_list})"
            if id_list
            else "false"
        )
