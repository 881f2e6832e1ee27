"""Reporting periods, derived from a game's `yyyy-MM` archive month rather than its date."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"\d{4}-(?:0[1-9]|1[0-2])"
ALL_TIME = "all"
FIRST_QUARTERLY_YEAR = 2021


def month_patterns(selection: int | str) -> list[str]:
    """Expand a selection into `yyyy-MM` glob patterns, where `*` matches any text.

    A selection is a year, a quarter such as `2023q1`, a month, or a glob pattern.
    """
    text = f"{selection:04d}" if isinstance(selection, int) else selection
    if re.fullmatch(r"\d{4}", text):
        return [f"{text}-*"]
    if re.fullmatch(r"\d{4}q[1-4]", text):
        return [f"{text[:4]}-{3 * int(text[-1]) - offset:02d}" for offset in (2, 1, 0)]
    if re.fullmatch(rf"{MONTH_PATTERN}|[\d-]*\*[\d*-]*", text):
        return [text]
    raise ValueError(
        f"{selection!r} is not a year, a quarter, a month or a pattern of months"
    )


def year_label(month: Column) -> Column:
    """Extract the year as a string, e.g. `2021` from `2021-07`."""
    return F.substring(month, 1, 4)


def extract_year(month: Column) -> Column:
    """Extract the year as an integer, e.g. 2021 from `2021-07`."""
    return year_label(month).try_cast("int")


def format_year(year: Column) -> Column:
    """Format an integer year as a zero-padded, four-digit string."""
    return F.lpad(year.cast("string"), 4, "0")


def _month_of_year(month: Column) -> Column:
    return F.substring(month, 6, 2).try_cast("int")


def month_number(month: Column) -> Column:
    """Return the number of months since year zero, so that months can be subtracted."""
    return extract_year(month) * 12 + _month_of_year(month) - 1


def format_month(month_index: Column) -> Column:
    """Format a `month_number` value as `yyyy-MM`."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def quarter_label(month: Column) -> Column:
    """Return the month's quarter label, e.g. `2021q3` for `2021-07`."""
    return F.concat(
        year_label(month), F.lit("q"), F.ceil(_month_of_year(month) / 3).cast("string")
    )


def report_period(month: Column, quarterly_from: int = FIRST_QUARTERLY_YEAR) -> Column:
    """Return the year for the low-volume years before `quarterly_from`, otherwise the quarter."""
    return F.when(extract_year(month) < quarterly_from, year_label(month)).otherwise(
        quarter_label(month)
    )
