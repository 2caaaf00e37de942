"""Map correlation coefficients to human-readable interpretations."""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName, as_column


class CorrelationScale(NamedTuple):
    """Ordered (comparison, threshold, label) rules. An undefined correlation maps to ``otherwise``."""

    steps: tuple[tuple[Callable, float, str], ...]
    otherwise: str

    def read(self, correlation: ColumnOrName) -> Column:
        value = as_column(correlation)
        matches = [
            F.when(compare(value, threshold), label)
            for compare, threshold, label in self.steps
        ]
        return F.coalesce(*matches, F.lit(self.otherwise))


# Published rain elasticity labels. Downstream consumers of the result files match on these strings.
RAIN_REPORT_SCALE = CorrelationScale(
    (
        (operator.lt, -0.3, "ELASTIC - Demand decreases significantly with rain"),
        (operator.lt, -0.1, "MODERATELY ELASTIC - Demand decreases somewhat with rain"),
        (
            operator.gt,
            0.1,
            "INVERSE ELASTIC - Demand INCREASES with rain (people avoid walking)",
        ),
    ),
    "INELASTIC - Demand is insensitive to rain",
)
RAIN_BY_FLEET_SCALE = CorrelationScale(
    (
        (operator.lt, -0.3, "Elastic (rain significantly reduces demand)"),
        (operator.lt, -0.1, "Moderately elastic"),
        (operator.lt, 0.1, "Inelastic (rain has little effect)"),
    ),
    "Positive correlation (unusual - may indicate other factors)",
)
RAIN_DASHBOARD_SCALE = CorrelationScale(
    ((operator.lt, -0.3, "Elastic"), (operator.lt, -0.1, "Moderately elastic")),
    "Inelastic",
)
RAIN_BADGE_SCALE = CorrelationScale(((operator.lt, -0.1, "Elastic"),), "Inelastic")

# Indicates whether tips fall as the surcharge rises.
TIP_CROWDING_SCALE = CorrelationScale(
    ((operator.lt, -0.3, "NEGATIVE"), (operator.gt, 0.3, "POSITIVE")), "WEAK"
)


def extract_verdict_label(interpretation: ColumnOrName) -> Column:
    """Extract ``LABEL`` from a ``LABEL - explanation`` string."""
    return F.substring_index(interpretation, " - ", 1)
