"""An additive model for categorical features: a global mean plus one learned effect per factor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero
from tollscope.runtime import broadcast_if_small

Factor = tuple[str, ...]


@dataclass(frozen=True)
class AdditiveModel:
    baseline: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    def __add__(self, other: AdditiveModel) -> AdditiveModel:
        return AdditiveModel(
            self.baseline + other.baseline, self.effects + other.effects
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null or unseen categories contribute no effect."""
        scored_df = df.withColumn("prediction", F.lit(self.baseline))
        for factor, effects_df in self.effects:
            scored_df = scored_df.join(effects_df, list(factor), "left")
            scored_df = scored_df.withColumn(
                "prediction", F.col("prediction") + coalesce_zero("effect")
            ).drop("effect")
        return scored_df


def fit_additive(
    aggregates_df: DataFrame,
    factors: Sequence[Factor],
    prior_rows: float,
    default: float,
) -> AdditiveModel:
    """Fit each factor in turn on the residuals of the previous factors.

    ``aggregates_df`` has one row per combination of categories, with the count in ``rows`` and the target sum in
    ``total``. It is read once per factor, so it should be checkpointed. Each effect is shrunk toward zero as if
    its category had ``prior_rows`` extra rows with zero residual. With no data, the model predicts ``default``.
    """
    mean = aggregates_df.agg(F.try_divide(F.sum("total"), F.sum("rows"))).first()[0]
    model = AdditiveModel(default if mean is None else mean)
    residual_sum = F.sum(F.col("total") - F.col("rows") * F.col("prediction"))
    effect = F.try_divide(residual_sum, F.sum("rows") + prior_rows).alias("effect")
    for factor in factors:
        effects_df = broadcast_if_small(
            model.predict(aggregates_df).groupBy(*factor).agg(effect)
        )
        model += AdditiveModel(0.0, ((factor, effects_df),))
    return model
