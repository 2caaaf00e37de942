"""Ordinary least squares for many groups in one pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# A term is collinear if earlier terms leave less than this fraction of its variance unexplained,
# and constant if its variance is this small relative to its squared mean.
COLLINEARITY_TOLERANCE = 1e-10
ZERO_VARIANCE_TOLERANCE = 1e-24


def fit_least_squares(
    df: DataFrame, target: Column, terms: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``target`` on an intercept and ``terms``, dropping rows where any of them is missing.

    Returns one row per group: ``observations``, ``residual_variance``, ``is_unique``, and the arrays
    ``coefficients`` and ``std_errors``, intercept first. A constant or collinear term gets a
    coefficient of 0, in which case ``is_unique`` is false.

    The fit needs only means and covariances. The normal equations are solved with the sweep operator (Goodnight,
    "A Tutorial on the SWEEP Operator", 1979), which also yields the inverse needed for the standard errors.
    """
    names = [f"x{position}" for position in range(len(terms) + 1)]
    values = [
        value.cast("double").alias(name)
        for name, value in zip(names, [*terms.values(), target])
    ]
    means = [f"avg({name})" for name in names]
    covariances = [
        [f"covar_pop({min(left, right)}, {max(left, right)})" for right in names]
        for left in names
    ]
    # Second-moment matrix with the intercept (row and column 0) already swept.
    matrix = [["-1D", *means], *([mean, *row] for mean, row in zip(means, covariances))]
    moments = (
        df.select(*by, *values)
        .dropna(subset=names)
        .groupBy(*by)
        .agg(
            F.count("*").alias("observations"),
            F.array(*(F.expr(f"array({', '.join(row)})") for row in matrix)).alias(
                "moments"
            ),
        )
        .filter("observations > 0")
    )
    target_idx = len(terms) + 1
    swept = F.aggregate(
        F.sequence(F.lit(1), F.lit(len(terms))), F.col("moments"), _sweep
    )
    solved = moments.withColumn("swept", swept).select(
        *by,
        "observations",
        F.transform(F.slice("swept", 1, target_idx), lambda row: row[target_idx]).alias(
            "coefficients"
        ),
        F.transform(
            F.slice("swept", 1, target_idx), lambda row, k: F.abs(row[k])
        ).alias("inverse_diagonal"),
        F.greatest(F.col("swept")[target_idx][target_idx], F.lit(0.0)).alias(
            "mean_square"
        ),
    )
    rank = F.size(F.array_remove("inverse_diagonal", 0.0))
    mse_per_dof = F.try_divide("mean_square", F.col("observations") - rank)
    return solved.select(
        *by,
        "observations",
        (mse_per_dof * F.col("observations")).alias("residual_variance"),
        (rank == target_idx).alias("is_unique"),
        "coefficients",
        F.transform(
            "inverse_diagonal", lambda inverse: F.sqrt(mse_per_dof * inverse)
        ).alias("std_errors"),
    )


def coefficient_table(fits: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    """Explode each full-rank fit into one row per term, adding ``term``, ``coefficient`` and ``std_error``."""
    estimates = F.arrays_zip(F.lit([INTERCEPT, *terms]), "coefficients", "std_errors")
    full_rank_estimates = F.when(F.col("is_unique"), estimates)
    return fits.select(
        "*", F.inline(full_rank_estimates).alias("term", "coefficient", "std_error")
    )


def linear_prediction(terms: Mapping[str, Column]) -> Column:
    """Return the predicted value for rows that have been joined to their fit's ``coefficients``."""
    coefficients = F.col("coefficients")
    products = (
        coefficients[k] * value.cast("double")
        for k, value in enumerate(terms.values(), start=1)
    )
    return sum(products, start=coefficients[0])


def _sweep(matrix: Column, k: Column) -> Column:
    """Sweep term ``k`` into the model, or zero its row and column if it is constant or collinear."""
    pivot, original = matrix[k][k], F.col("moments")
    is_valid_pivot = (
        pivot
        > COLLINEARITY_TOLERANCE * original[k][k]
        + ZERO_VARIANCE_TOLERANCE * original[0][k] * original[0][k]
    )
    scale = F.when(is_valid_pivot, 1 / pivot).otherwise(0.0)

    def sweep_row(row: Column, i: Column) -> Column:
        return F.transform(
            row,
            lambda value, j: F.when((i == k) & (j == k), -scale)
            .when((i == k) | (j == k), value * scale)
            .otherwise(value - row[k] * matrix[k][j] * scale),
        )

    return F.transform(matrix, sweep_row)
