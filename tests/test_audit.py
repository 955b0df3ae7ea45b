from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tablewash.operators import audit
from tablewash.plans.conventions import NAME_ALPHABET, POSTAL_CODE_PATTERN
from tests.support import assert_rows

# Audit name -> (check, invalid values, valid values). Addresses and numbers are synthetic.
TEXT_AUDITS = {
    "null": (audit.null_rows, [None], ["", " "]),
    "blank": (audit.blank_rows, ["", "  "], [None, "\t", "\N{NO-BREAK SPACE}"]),
    "missing": (audit.missing_rows, [None, "", "  "], ["\t", "a"]),
    "untrimmed": (audit.untrimmed_rows, [" a", "a ", " "], [None, "", "a b", "\ta\n"]),
    "double space": (audit.double_space_rows, ["a  b", "  "], [None, "a \tb"]),
    "marker": (
        partial(audit.marker_rows, marker="_dup@"),
        ["a_dup@x"],
        [None, "axdup@x", "a_DUP@x"],
    ),
    "sentinel": (
        partial(audit.sentinel_rows, sentinel="unknown"),
        ["unknown"],
        [None, "Unknown"],
    ),
    "forbidden": (
        partial(audit.forbidden_char_rows, characters="0-9"),
        ["Ann4"],
        [None, "", "Ann٤"],
    ),
    "alphabet": (
        partial(audit.outside_alphabet_rows, alphabet=NAME_ALPHABET),
        ["Ewa#", "Z\N{COMBINING DOT ABOVE}ak", "Ewa\n"],
        [None, "", "O'Neil-Żak ×"],
    ),
    "unnormalized": (audit.unnormalized_rows, ["Ż", " a"], [None, "ż\t"]),
    "upper case": (
        partial(audit.unnormalized_rows, normalize=F.lower),
        ["Ż"],
        [None, " a"],
    ),
    "email": (
        audit.invalid_emails,
        ["", " a@x.example", "a@x.example\n", "a@x.e"],
        [None, "A.b+c@x-y.example"],
    ),
    "digit count": (
        partial(audit.digit_count_violations, fewest=9, most=15),
        ["0" * 8, "0" * 16, "unknown"],
        [None, "000-000-000", "0" * 15],
    ),
    "phone": (
        partial(audit.invalid_phones, prefix="+48", length=9, exempt="unknown"),
        ["000000001", "+48000000001\n", ""],
        [None, "unknown", "+48000000001"],
    ),
    "postal code": (
        partial(audit.invalid_postal_codes, pattern=POSTAL_CODE_PATTERN),
        ["00001", " 00-001", "00-001\n"],
        [None, "00-001"],
    ),
    "date shape": (audit.non_iso_dates, ["08.09.2024", ""], [None, "2024-13-45"]),
}


@pytest.mark.parametrize("name", TEXT_AUDITS)
def test_text_audit_returns_only_invalid_rows_including_duplicates(frame, name):
    check, invalid_values, valid_values = TEXT_AUDITS[name]
    assert_rows(
        check(frame("value string", invalid_values * 2 + valid_values), ["value"]),
        invalid_values * 2,
    )


def test_reports_invalid_rows_once_and_invalid_cells_individually(frame):
    df = frame(
        "id long, a string, b string",
        [(1, " x", "y "), (2, None, " y"), (3, "x", None)],
    )
    assert_rows(audit.untrimmed_rows(df, ["a", "b"]).select("id"), [1, 2])
    assert_rows(
        audit.find_invalid_cells(df, "id", ["a", "b"], audit.untrimmed_rows),
        [(1, "a", " x"), (1, "b", "y "), (2, "b", " y")],
    )


def test_boundary_value_is_flagged_only_when_inclusive(frame):
    df = frame("n int", [-1, 0, 1, None])
    assert_rows(audit.below_bound_rows(df, ["n"], 0, inclusive=True), [-1, 0])
    assert_rows(audit.below_bound_rows(df, ["n"], 0, inclusive=False), [-1])


def test_boundary_dates_are_valid(frame):
    days = [date(2008, 8, day) for day in (17, 18, 19, 20)]
    df = frame("day date", [*days, None])
    assert_rows(
        audit.implausible_dates(df, ["day"], days[1], days[2]), [days[0], days[3]]
    )
    assert_rows(audit.implausible_dates(df, ["day"], days[1]), [days[0]])
    assert_rows(audit.find_underage_rows(df, "day", 18, date(2026, 8, 19)), [days[3]])


def test_value_is_not_required_when_condition_is_null(frame):
    df = frame(
        "member boolean, email string",
        [(True, None), (True, " "), (True, "x"), (False, None), (None, None)],
    )
    assert_rows(
        audit.find_missing_required_values(df, "email", F.col("member")),
        [(True, None), (True, " ")],
    )
    assert_rows(
        audit.find_missing_required_values(
            df, "email", F.col("member"), blank_is_missing=False
        ),
        [(True, None)],
    )


def test_date_order_check_skips_unparseable_dates(frame):
    date_strings = ["1999-12-31", "2000-01-01", "31.12.1999", "1999-13-45", None]
    df = frame(
        "born date, registered string",
        [(date(2000, 1, 1), value) for value in date_strings],
    )
    assert_rows(
        audit.find_date_order_violations(df, "born", "registered").select("registered"),
        ["1999-12-31"],
    )


def test_zero_price_is_valid_with_full_discount(frame):
    df = frame(
        "price int, discount int", [(0, 99), (0, 100), (0, None), (-1, 0), (None, 0)]
    )
    assert_rows(audit.unexplained_zero_prices(df, "price", "discount"), [(0, 99)])
