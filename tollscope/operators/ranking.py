"""Helpers for ranking, top-k selection and filling in missing report rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName
from tollscope.functions.numeric import coalesce_zero
from tollscope.runtime import create_small_dataframe
from tollscope.settings import FLEETS


def with_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group. One task sorts each group, so use this on aggregates, not raw trips."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank. Each task shuffles only its local top ``k``."""
    return with_rank(df, order_by, within, name).filter(F.col(name) <= k)


def totals_with_top_k(
    counts: DataFrame,
    by: Sequence[str],
    member: str,
    score: str,
    k: int,
    entry: Column,
    describe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sum ``counts`` per group and collect each group's top ``k`` members into ``leaders``.

    ``counts`` has one row per group and ``member``; all other columns are summed. Only members with a
    non-null id and a positive ``score`` are ranked, and the lower id wins ties. ``entry`` is the array
    element expression and may reference columns added by ``describe``. Each group's total is kept as an
    extra row in the top-k, so the input is scanned once.
    """
    measures = [name for name in counts.columns if name not in (*by, member)]
    rollup = counts.groupingSets([[*by, member], list(by)], *by, member).agg(
        (F.grouping(member) == 1).alias("is_total"),
        *(F.sum(name).alias(name) for name in measures),
    )
    is_total = F.col("is_total")
    candidates = rollup.filter(
        is_total | (F.col(member).isNotNull() & (F.col(score) > 0))
    )
    top_rows = describe(
        top_k(candidates, k + 1, [is_total.desc(), F.desc(score), member], by)
    )
    ranked_entries = F.sort_array(
        F.collect_list(F.when(~is_total, F.struct("rank", entry.alias("entry"))))
    )
    return top_rows.groupBy(*by).agg(
        *(
            coalesce_zero(F.max(F.when(is_total, F.col(name)))).alias(name)
            for name in measures
        ),
        ranked_entries["entry"].alias("leaders"),
    )


def fill_missing_fleets(fleet_counts: DataFrame) -> DataFrame:
    """Add a row of zero counts for each fleet that has no trips."""
    fleets = create_small_dataframe(
        fleet_counts.sparkSession, zip(FLEETS), {"taxi_type": "string"}
    )
    return fleets.join(fleet_counts, "taxi_type", "left").fillna(0)
