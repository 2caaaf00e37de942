"""The thresholds, dates and weights that define the audit."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

YELLOW = "yellow"
GREEN = "green"
FLEETS = (YELLOW, GREEN)

# IDs of the taxi zones that make up the toll zone, used when a data folder has no toll zone table.
DEFAULT_TOLL_ZONE_IDS = (
    4,
    12,
    13,
    24,
    41,
    42,
    43,
    45,
    48,
    50,
    68,
    74,
    75,
    79,
    87,
    88,
    90,
    100,
    103,
    104,
    105,
    107,
    113,
    114,
    116,
    120,
    125,
    127,
    128,
    137,
    140,
    141,
    142,
    143,
    144,
    148,
    151,
    152,
    153,
    158,
    161,
    162,
    163,
    164,
    166,
    170,
    186,
    194,
    202,
    209,
    211,
    224,
    229,
    230,
    231,
    232,
    233,
    234,
    236,
    237,
    238,
    239,
    243,
    244,
    246,
    249,
    261,
    262,
    263,
)


class Period(NamedTuple):
    """A date range, inclusive of both ends."""

    first: date
    last: date

    @classmethod
    def months(cls, year: int, first_month: int = 1, last_month: int = 12) -> Period:
        last_day = calendar.monthrange(year, last_month)[1]
        return cls(date(year, first_month, 1), date(year, last_month, last_day))


@dataclass(frozen=True)
class Settings:
    """Configurable audit parameters. Derive variants with ``dataclasses.replace``."""

    # The audit year, its last published month, and the toll's start date.
    audit_year: int = 2025
    last_published_month: int = 11
    toll_start: date = date(2025, 1, 5)

    # Ghost trip thresholds: implausible speed, a high fare for a very short duration, or a fare with no distance.
    ghost_speed_mph: float = 65.0
    teleport_seconds: float = 60.0
    teleport_fare: float = 20.0
    stationary_miles: float = 0.0
    stationary_fare: float = 0.0

    # Exclusive bounds on the trips included in traffic metrics.
    traffic_min_seconds: float = 36.0
    traffic_max_seconds: float = 10800.0
    traffic_max_mph: float = 65.0

    # Minimum precipitation for a rainy day and a heavy-rain day, and the proposed heavy-rain surcharge.
    rainy_mm: float = 1.0
    heavy_rain_mm: float = 10.0
    rain_surcharge: float = 1.5

    # The site whose saved API responses are the fallback when a data folder has no daily weather.
    weather_site: int | None = None

    # The surcharge a vendor owes per unpaid trip, in FLEETS order.
    surcharge_rates: tuple[float, ...] = (2.5, 2.75)

    # Weights of the prior Decembers, oldest first, used to impute an unpublished December.
    december_weights: tuple[float, ...] = (0.3, 0.7)

    # The boroughs listed in zone reports, with the central borough first.
    boroughs: tuple[str, ...] = (
        "Calderune",
        "Brenmoor",
        "Quillhaven",
        "Ostravel",
        "Tarnisle and Westbank",
        "Skyreach",
    )

    @property
    def base_year(self) -> int:
        """The baseline year: the last year before the toll."""
        return self.audit_year - 1

    @property
    def quarter_before(self) -> Period:
        return Period.months(self.base_year, last_month=3)

    @property
    def quarter_after(self) -> Period:
        return Period.months(self.audit_year, last_month=3)

    def published_months(self, year: int) -> Period:
        """Return the period of ``year`` that matches the audit year's published months."""
        return Period.months(year, last_month=self.last_published_month)

    @property
    def december(self) -> date:
        return date(self.audit_year, 12, 1)

    @property
    def december_sources(self) -> dict[date, float]:
        """The imputation weight of each prior December, keyed by its first day."""
        first_year = self.audit_year - len(self.december_weights)
        return {
            date(year, 12, 1): weight
            for year, weight in enumerate(self.december_weights, first_year)
        }


DEFAULT_SETTINGS = Settings()
