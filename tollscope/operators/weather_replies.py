"""Parse stored weather API responses into daily rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_false
from tollscope.schemas import WEATHER_SCHEMA, WEATHER_RESPONSE_SCHEMA

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_REJECTED = "rejected"

# API field names of the four measures, in the column order of the weather table.
RESPONSE_MEASURES = (
    "precipitation_sum",
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
)

_DAILY_ARRAY_FIELDS = ", ".join(
    ["time: array<string>", *(f"{name}: array<double>" for name in RESPONSE_MEASURES)]
)
BODY_SCHEMA = f"daily struct<{_DAILY_ARRAY_FIELDS}>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

DAYS_ARRAY_TYPE = f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in WEATHER_SCHEMA.items())}>>"
VALIDATED_RESPONSE_SCHEMA = WEATHER_RESPONSE_SCHEMA | {
    "days": DAYS_ARRAY_TYPE,
    "status": "string",
}


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into ``days`` and assign a ``status``: ``ok``, ``empty`` or ``rejected``.

    A response is accepted or rejected as a whole, because its parallel arrays cannot be aligned if their
    lengths differ. Only rejected responses keep their ``body``, for inspection.
    """
    parsed = responses.withColumn(
        "daily", F.from_json("body", BODY_SCHEMA, STRICT_JSON_OPTIONS)["daily"]
    )
    with_dates = parsed.withColumn("dates", F.transform("daily.time", _parse_iso_date))
    measures = [F.col(f"daily.{name}") for name in RESPONSE_MEASURES]
    lengths_match = reduce(
        and_, (F.array_size(values) == F.array_size("dates") for values in measures)
    )
    is_valid = coalesce_false(
        lengths_match
        & F.forall("dates", lambda day: day.isNotNull())
        & _is_single_json_document("body")
    )
    with_days = with_dates.withColumn(
        "days", F.when(is_valid, F.arrays_zip("dates", *measures).cast(DAYS_ARRAY_TYPE))
    )
    days = F.col("days")
    status = (
        F.when(days.isNull(), STATUS_REJECTED)
        .when(F.array_size(days) == 0, STATUS_EMPTY)
        .otherwise(STATUS_OK)
    )
    validated = with_days.withColumns(
        {"body": F.when(days.isNull(), F.col("body")), "status": status}
    )
    return validated.select(*VALIDATED_RESPONSE_SCHEMA)


def reply_days(validated: DataFrame) -> DataFrame:
    """Explode responses into one row per day, with a 1-based ``position``. A response without days gets position 0."""
    response_columns = ["response_id", "site_id", "fetched_at", "status"]
    days = validated.select(
        *response_columns, F.posexplode_outer("days").alias("index", "day")
    )
    return days.select(
        *response_columns,
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
        "day.*",
    )


def get_latest_readings(days: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Deduplicate the output of ``reply_days``, keeping the most recently fetched row per site and date.

    Ties go to the higher response id, then to the later position. It can be applied incrementally: running
    it on a union of its own results is equivalent to running it on all rows at once.
    """
    latest = F.max(F.struct("fetched_at", "response_id", "position", *measures))
    deduplicated = (
        days.filter(F.col("position") > 0)
        .groupBy("site_id", "date")
        .agg(latest.alias("latest"))
    )
    return deduplicated.select("site_id", "date", "latest.*")


def _parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def _is_single_json_document(text: str) -> Column:
    """Check for exactly one JSON value. ``from_json`` stops after the first and would miss an appended error page."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
