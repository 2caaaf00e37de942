"""Publish imputed values for the missing December, along with the formula used."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.operators.imputation import blend_formula, impute_december
from tollscope.runtime import collect_small
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.results import ResultFile, ResultFolder

log = logging.getLogger(__name__)

DECEMBER_IMPUTATION_RESULT = ResultFile(
    "december_imputation.csv",
    {
        "taxi_type": "string",
        "date": "date",
        "trips": "double",
        "fare_total": "double",
        "surcharge_total": "double",
        "is_imputed": "boolean",
        "formula": "string",
        "missing_sources": "string",
    },
    order=("taxi_type", "date"),
)


def publish_december(
    trips: DataFrame, results: ResultFolder, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write December's daily totals. Imputed rows record their weights and source months in ``formula``."""
    daily_df = impute_december(trips, settings).withColumns(
        {
            "formula": F.when(F.col("is_imputed"), blend_formula(settings)),
            "missing_sources": F.array_join(
                F.col("missing_sources").cast("array<string>"), " "
            ),
        }
    )
    saved_df = results.save(DECEMBER_IMPUTATION_RESULT, daily_df)
    missing_sources_df = (
        saved_df.filter(F.col("missing_sources") != "")
        .select("taxi_type", "missing_sources")
        .distinct()
    )
    for fleet, months in collect_small(missing_sources_df, "fleets"):
        log.warning(
            "Cannot impute December for the %s fleet: no file for %s", fleet, months
        )
    return saved_df
