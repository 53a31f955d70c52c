"""Labels of reports: traffic channels, campaign labels and day texts.

Day labels are formatted from a ``DATE`` (never from a timestamp) so that no
session time zone or daylight-saving gap can move a visit to another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules


def channel(source: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a raw traffic source to its channel.

    Rules are tried in order; a rule matches when the source contains one of
    its patterns (case-sensitive substring). Unmatched sources are kept as
    they are and NULL stays NULL.
    """
    expr = None
    for patterns, name in rules.channel_rules:
        test = None
        for pattern in patterns:
            hit = source.contains(pattern)
            test = hit if test is None else (test | hit)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return source if expr is None else expr.otherwise(source)


def campaign_label(campaign: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The campaign, or the label for untagged traffic when it is NULL."""
    return F.coalesce(campaign, F.lit(rules.missing_campaign_label))


def day_first_label(day: Column) -> Column:
    """A ``DATE`` as ``dd-MM-yyyy`` text."""
    return F.date_format(day, "dd-MM-yyyy")


def year_first_label(day: Column) -> Column:
    """A ``DATE`` as ``yyyy-MM-dd`` text."""
    return F.date_format(day, "yyyy-MM-dd")


def iso_week(day: Column) -> Column:
    """ISO 8601 week number (1-53) of a day, as BIGINT."""
    return F.weekofyear(day).cast("bigint")


def iso_year(day: Column) -> Column:
    """ISO 8601 week-numbering year of a day, as BIGINT."""
    return F.extract(F.lit("YEAROFWEEK"), day).cast("bigint")


_MICROS_PER_DAY = 86_400_000_000


def interval_micros(interval: Column) -> Column:
    """A day-to-second interval as whole microseconds (BIGINT), exactly."""
    return (F.extract(F.lit("DAY"), interval).cast("bigint") * _MICROS_PER_DAY
            + F.extract(F.lit("HOUR"), interval).cast("bigint") * 3_600_000_000
            + F.extract(F.lit("MINUTE"), interval).cast("bigint") * 60_000_000
            + (F.extract(F.lit("SECOND"), interval) * 1_000_000).cast("bigint"))

