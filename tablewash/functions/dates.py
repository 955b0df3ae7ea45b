"""Date string parsing and age calculations.

Formats such as ``DD.MM.YYYY`` are fixed-width. Parsing by format is stricter than Spark's casts, which accept
``2024`` or trailing characters, and does not depend on the session's ANSI or parser settings.
"""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import ColumnOrName, as_column, matches

ISO_FORMAT = "YYYY-MM-DD"
DOT_FORMAT = "DD.MM.YYYY"
SLASH_FORMAT = "DD/MM/YYYY"


def matches_date_format(text: ColumnOrName, date_format: str) -> Column:
    """Check whether the string matches the format, even if it is not a valid calendar date."""
    return matches(text, _format_to_regex(date_format))


def parse_date(text: ColumnOrName, layouts: Sequence[str]) -> Column:
    """Parse the string using the given formats, returning null unless it is a valid date in years 1-9999."""
    return F.coalesce(
        *(_to_iso_string(text, date_format) for date_format in layouts)
    ).try_cast("date")


def full_years_between(start: ColumnOrName, end: datetime.date) -> Column:
    """Return the number of full years from ``start`` to ``end``, negative if ``start`` is later.

    A year is complete on its anniversary. For 29 February, that is 1 March in non-leap years.
    """
    start_yyyymmdd = (
        F.year(start).cast("long") * 10_000 + F.month(start) * 100 + F.dayofmonth(start)
    )
    end_yyyymmdd = end.year * 10_000 + end.month * 100 + end.day
    return ((end_yyyymmdd - start_yyyymmdd) / 10_000).cast("int")


def is_younger_than(
    birth_date: ColumnOrName, years: int, as_of: datetime.date
) -> Column:
    """Check whether the birth date is strictly after ``as_of`` minus the given number of years."""
    return as_column(birth_date) > F.add_months(F.lit(as_of), -12 * years)


def _format_to_regex(date_format: str, year: str = "[0-9]{4}") -> str:
    return re.sub("MM|DD", "[0-9]{2}", re.escape(date_format)).replace("YYYY", year)


def _to_iso_string(text: ColumnOrName, date_format: str) -> Column:
    """Reformat a matching string as YYYY-MM-DD, or return null. Rejects year 0, which Spark would accept."""
    fields = (
        F.substring(text, date_format.index(field) + 1, len(field))
        for field in ISO_FORMAT.split("-")
    )
    iso_string = (
        as_column(text) if date_format == ISO_FORMAT else F.concat_ws("-", *fields)
    )
    return F.when(
        matches(text, _format_to_regex(date_format, year="(?!0000)[0-9]{4}")),
        iso_string,
    )
