"""String predicates and transformations.

Trimming removes only the space character U+0020, and digits are ASCII only. Unless documented otherwise,
predicates return null for null input, so filters drop those rows.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def normalized(text: ColumnOrName) -> Column:
    """Trim and lowercase the string for comparison."""
    return F.lower(F.trim(text))


def is_unnormalized(
    text: ColumnOrName, normalize: Callable[[ColumnOrName], Column] = normalized
) -> Column:
    """Check whether the string differs from its normalized form."""
    return as_column(text) != normalize(text)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return F.trim(text) == ""


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or contains only spaces."""
    return F.isnull(text) | is_blank(text)


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether the string is null or empty."""
    return F.isnull(text) | (as_column(text) == "")


def is_untrimmed(text: ColumnOrName) -> Column:
    """Check whether the string has leading or trailing spaces."""
    return as_column(text) != F.trim(text)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def contains_any_char(text: ColumnOrName, characters: str) -> Column:
    """Check whether the string contains any of ``characters``, a regex character class without brackets."""
    return as_column(text).rlike(f"[{characters}]")


def contains_chars_outside(text: ColumnOrName, characters: str) -> Column:
    """Check whether the string contains a character outside the given regex character class."""
    return as_column(text).rlike(f"[^{characters}]")


def digits(text: ColumnOrName) -> Column:
    """Remove all non-digit characters from the string."""
    return F.regexp_replace(text, "[^0-9]+", "")


def shape(text: ColumnOrName) -> Column:
    """Build a pattern mask by replacing each digit with ``9`` and each ASCII letter with ``a``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "a")


def utf8_hex(text: ColumnOrName) -> Column:
    """Encode the string's UTF-8 bytes as lowercase hexadecimal."""
    return F.lower(F.hex(as_column(text).cast("binary")))


def generate_typo_variants(name: ColumnOrName) -> Column:
    """Return the lowercase name plus variants with the last character dropped or any one character doubled."""
    lowercase = F.lower(name)
    positions = F.sequence(F.lit(1), F.length(lowercase))
    doubled_variants = F.transform(
        positions,
        lambda pos: F.concat(F.left(lowercase, pos), F.substr(lowercase, pos)),
    )
    return F.array_union(
        F.array(lowercase, F.left(lowercase, F.length(lowercase) - 1)), doubled_variants
    )


def words(text: ColumnOrName) -> Column:
    """Extract distinct lowercase words of at least two letters. Null input yields an empty array."""
    lowercase = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercase, F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    )
