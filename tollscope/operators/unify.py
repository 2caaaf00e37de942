"""Normalize each fleet's records to a unified schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tollscope.schemas import DELIVERY_KEY_SCHEMA, RAW_COLUMN_NAMES, TRIP_SCHEMA


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def normalize_trips(
    raw: DataFrame,
    fleet: str,
    required: Collection[str] = (),
    defaults: Mapping[str, float] | None = None,
    origin: str = "The input",
) -> DataFrame:
    """Select the ten unified columns, ``taxi_type`` and, if present in the input, ``source_month``.

    Column names match case-insensitively and NaN becomes null. A missing column raises an error if it is
    ``required``, and is otherwise filled with its value in ``defaults`` or null. Each column in ``defaults``
    also gets a ``has_<column>`` flag, which distinguishes source values from defaults.
    """
    if fleet not in RAW_COLUMN_NAMES:
        raise ValueError(
            f"Unknown fleet {fleet!r}; expected one of {', '.join(RAW_COLUMN_NAMES)}"
        )
    select_exprs = _build_trip_select_exprs(
        raw, RAW_COLUMN_NAMES[fleet], required, defaults or {}, origin
    )
    month_exprs = [
        f"CAST(`{name}` AS date) AS source_month"
        for name in _find_matching_columns(raw, "source_month")
    ]
    return raw.selectExpr(*select_exprs, f"'{fleet}' AS taxi_type", *month_exprs)


def normalize_deliveries(
    deliveries: DataFrame, required: Collection[str] = ()
) -> DataFrame:
    """Like ``normalize_trips``, for files that already use the unified column names and include their own key."""
    return deliveries.selectExpr(
        *DELIVERY_KEY_SCHEMA,
        *_build_trip_select_exprs(deliveries, {}, required, {}, "The delivery"),
    )


def _find_matching_columns(df: DataFrame, *names: str) -> list[str]:
    lowercase_names = {name.lower() for name in names}
    return [column for column in df.columns if column.lower() in lowercase_names]


def _build_trip_select_exprs(
    raw: DataFrame,
    raw_names: Mapping[str, str],
    required: Collection[str],
    defaults: Mapping[str, float],
    origin: str,
) -> list[str]:
    matches = {
        name: _find_matching_columns(raw, name, raw_names.get(name, name))
        for name in TRIP_SCHEMA
    }
    if missing := [name for name in required if not matches[name]]:
        raise MissingColumnsError(
            f"{origin} lacks required columns: {', '.join(missing)}"
        )
    float_columns = {
        name for name, data_type in raw.dtypes if data_type in ("float", "double")
    }
    select_exprs = []
    for name, data_type in TRIP_SCHEMA.items():
        if not matches[name]:
            value = defaults.get(name, "NULL")
        elif matches[name][0] in float_columns:
            # Spark orders NaN above every number, so a missing value left as NaN would pass any ">" filter.
            value = f"nanvl(`{matches[name][0]}`, NULL)"
        else:
            value = f"`{matches[name][0]}`"
        select_exprs.append(f"CAST({value} AS {data_type}) AS {name}")
    return select_exprs + [f"{bool(matches[name])} AS has_{name}" for name in defaults]
