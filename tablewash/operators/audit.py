"""Row-level data quality audits. Each returns the invalid rows unchanged, including duplicates.

Audits are plain filters and never shuffle. A predicate that evaluates to null is not a violation, and a
multi-column audit returns a row if any of its columns is invalid.
"""

import datetime
import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewash.functions import contact, dates, text
from tablewash.operators.reshape import unpivot_columns

Audit = Callable[[DataFrame, Sequence[str]], DataFrame]


def find_invalid_rows(
    df: DataFrame, columns: Sequence[str], is_invalid: Callable[[Column], Column]
) -> DataFrame:
    """Return rows where ``is_invalid`` is true for any of the columns. Use this to build custom audits."""
    return df.filter(
        functools.reduce(
            operator.or_, (is_invalid(F.col(column)) for column in columns)
        )
    )


def find_invalid_cells(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    audit: Audit,
    value_type: DataType | str = "string",
) -> DataFrame:
    """Run a row audit and return ``row_id``, ``column_name`` and ``raw_value`` for each invalid cell.

    The audit runs first on whole rows to allow predicate pushdown, then on the unpivoted cells of the matching rows.
    """
    invalid_rows = audit(df, columns).select(F.col(id_column).alias("row_id"), *columns)
    return audit(
        unpivot_columns(invalid_rows, columns, ["row_id"], value_type), ["raw_value"]
    )


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null value."""
    return find_invalid_rows(df, columns, F.isnull)


def blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with an empty or space-only string. Nulls are not reported."""
    return find_invalid_rows(df, columns, text.is_blank)


def missing_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null or blank string."""
    return find_invalid_rows(df, columns, text.is_missing)


def untrimmed_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with leading or trailing spaces in a value."""
    return find_invalid_rows(df, columns, text.is_untrimmed)


def marker_rows(df: DataFrame, columns: Sequence[str], marker: str) -> DataFrame:
    """Return rows with a value that contains ``marker`` as a literal substring."""
    return find_invalid_rows(df, columns, lambda value: value.contains(marker))


def double_space_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with consecutive spaces in a value."""
    return marker_rows(df, columns, "  ")


def sentinel_rows(
    df: DataFrame, columns: Sequence[str], sentinel: str | Column
) -> DataFrame:
    """Return rows with a value equal to the ``sentinel`` placeholder."""
    return find_invalid_rows(df, columns, lambda value: value == sentinel)


def forbidden_char_rows(
    df: DataFrame, columns: Sequence[str], characters: str
) -> DataFrame:
    """Return rows containing any of the forbidden ``characters``, such as ``0-9`` in a name."""
    return find_invalid_rows(
        df, columns, lambda value: text.contains_any_char(value, characters)
    )


def outside_alphabet_rows(
    df: DataFrame, columns: Sequence[str], alphabet: str
) -> DataFrame:
    """Return rows containing a character that is not in ``alphabet``."""
    return find_invalid_rows(
        df, columns, lambda value: text.contains_chars_outside(value, alphabet)
    )


def unnormalized_rows(
    df: DataFrame,
    columns: Sequence[str],
    normalize: Callable[[Column], Column] = text.normalized,
) -> DataFrame:
    """Return rows with a value that differs from its normalized form."""
    return find_invalid_rows(
        df, columns, lambda value: text.is_unnormalized(value, normalize)
    )


def invalid_emails(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a malformed email address, including empty and untrimmed values."""
    return find_invalid_rows(df, columns, contact.is_malformed_email)


def digit_count_violations(
    df: DataFrame, columns: Sequence[str], fewest: int, most: int
) -> DataFrame:
    """Return rows with a value that has fewer than ``fewest`` or more than ``most`` digits."""
    return find_invalid_rows(
        df, columns, lambda value: contact.has_digit_count_outside(value, fewest, most)
    )


def invalid_phones(
    df: DataFrame, columns: Sequence[str], prefix: str, length: int, exempt: str
) -> DataFrame:
    """Return rows with a phone number that is neither ``exempt`` nor ``prefix`` followed by ``length`` digits."""
    return find_invalid_rows(
        df,
        columns,
        lambda value: contact.is_nonstandard_phone(value, prefix, length, exempt),
    )


def invalid_postal_codes(
    df: DataFrame, columns: Sequence[str], pattern: str
) -> DataFrame:
    """Return rows with a postal code that does not fully match ``pattern``."""
    return find_invalid_rows(df, columns, lambda value: ~text.matches(value, pattern))


def non_iso_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a value not formatted as YYYY-MM-DD. Only the format is checked, so ``2024-13-45`` passes."""
    return find_invalid_rows(
        df, columns, lambda value: ~dates.matches_date_format(value, dates.ISO_FORMAT)
    )


def below_bound_rows(
    df: DataFrame, columns: Sequence[str], bound: int, *, inclusive: bool
) -> DataFrame:
    """Return rows with a value below ``bound``, including equal values if ``inclusive`` is set."""
    return find_invalid_rows(
        df, columns, lambda value: value <= bound if inclusive else value < bound
    )


def implausible_dates(
    df: DataFrame,
    columns: Sequence[str],
    earliest: datetime.date,
    latest: datetime.date | None = None,
) -> DataFrame:
    """Return rows with a date before ``earliest`` or after ``latest``. Dates equal to either bound are valid."""
    if latest is None:
        return find_invalid_rows(df, columns, lambda value: value < earliest)
    return find_invalid_rows(
        df, columns, lambda value: ~value.between(earliest, latest)
    )


def find_underage_rows(
    df: DataFrame, birth_column: str, min_age: int, as_of: datetime.date
) -> DataFrame:
    """Return rows with a birth date strictly after ``as_of`` minus ``min_age`` years."""
    return df.filter(dates.is_younger_than(birth_column, min_age, as_of))


def find_missing_required_values(
    df: DataFrame, column: str, condition: Column, *, blank_is_missing: bool = True
) -> DataFrame:
    """Return rows where ``condition`` is true and ``column`` is missing a value."""
    return df.filter(
        condition & (text.is_missing(column) if blank_is_missing else F.isnull(column))
    )


def find_date_order_violations(
    df: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Return rows where the ISO date string in ``end_column`` precedes ``start_column``, skipping unparseable values."""
    return df.filter(
        dates.parse_date(end_column, [dates.ISO_FORMAT]) < F.col(start_column)
    )


def unexplained_zero_prices(
    df: DataFrame, price_column: str, discount_percent_column: str
) -> DataFrame:
    """Return rows with a zero price and a discount below 100%."""
    return df.filter(
        (F.col(price_column) == 0) & (F.col(discount_percent_column) < 100)
    )
