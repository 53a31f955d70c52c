"""Column expressions shared by the operators (all built-in Spark functions)."""

from touchline.functions.labels import (
    channel, day_first_label, year_first_label, iso_week, iso_year, campaign_label,
)
from touchline.functions.numbers import rounded_percent, fraction, fraction_or_zero

__all__ = [
    "channel", "day_first_label", "year_first_label", "iso_week", "iso_year",
    "campaign_label", "rounded_percent", "fraction", "fraction_or_zero",
]
