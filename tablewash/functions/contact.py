"""Validation expressions for email addresses and phone numbers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import ColumnOrName, as_column, digits, matches

# A well-formed address: local part, domain and a top-level domain of at least two letters, all ASCII.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def is_malformed_email(email: ColumnOrName) -> Column:
    """Check whether the address fails to fully match ``EMAIL_PATTERN``."""
    return ~matches(email, EMAIL_PATTERN)


def has_digit_count_outside(phone: ColumnOrName, fewest: int, most: int) -> Column:
    """Check whether the phone number's digit count is outside the given inclusive range."""
    return ~F.length(digits(phone)).between(fewest, most)


def extract_national_number(phone: ColumnOrName, length: int) -> Column:
    """Return the last ``length`` digits of the phone number, or null if it has fewer."""
    last_digits = F.substring(digits(phone), -length, length)
    return F.when(F.length(last_digits) == length, last_digits)


def is_nonstandard_phone(
    phone: ColumnOrName, prefix: str, length: int, exempt: str
) -> Column:
    """Check whether the phone number is neither ``exempt`` nor ``prefix`` followed by exactly ``length`` digits."""
    return (as_column(phone) != exempt) & ~matches(
        phone, f"{re.escape(prefix)}[0-9]{{{length}}}"
    )
