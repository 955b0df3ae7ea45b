from datetime import date

import pytest

from tablewash.functions import dates, text
from tablewash.functions.hashing import multiset_digest
from tablewash.plans.conventions import DATE_LAYOUTS
from tests.support import rows


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_dates_in_exact_formats(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        "2024-09-08": date(2024, 9, 8),
        "08.09.2024": date(2024, 9, 8),
        "26/12/2024": date(2024, 12, 26),
        "29.02.2000": date(2000, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                None,
                "",
                "29.02.1900",
                "12/26/2024",
                "0000-01-01",
                "2024",
                "2024-9-8",
                "08.09/2024",
            ]
        ),
        **dict.fromkeys(
            [" 2024-09-08", "2024-09-08\n", "2024-09-08 junk", "２０２４-09-08"]
        ),
    }
    df = frame("value string", expected)
    assert (
        dict(rows(df.select("value", dates.parse_date("value", DATE_LAYOUTS))))
        == expected
    )


def test_full_years_between_increments_on_anniversary(frame):
    expected = {
        date(2004, 2, 28): 19,
        date(2004, 2, 29): 18,
        date(2023, 2, 28): 0,
        date(2024, 2, 27): 0,
        date(2024, 2, 28): -1,
        None: None,
    }
    df = frame("born date", expected)
    assert (
        dict(
            rows(df.select("born", dates.full_years_between("born", date(2023, 2, 28))))
        )
        == expected
    )


def test_text_transforms(frame):
    df = frame("value string", [" Ał-07٣\t "])
    transforms = (text.normalized, text.digits, text.shape, text.words)
    assert rows(df.select(*(transform("value") for transform in transforms))) == [
        ("ał-07٣\t", "07", " ał-99٣\t ", ["ał"])
    ]


def test_utf8_hex_is_lowercase(frame):
    assert rows(
        frame("value string", ["ł\\", "", None]).select(text.utf8_hex("value"))
    ) == ["c5825c", "", None]


def test_typo_variants_drop_last_letter_or_double_a_letter(frame):
    typos = frame("city string", ["Łoo"]).select(text.generate_typo_variants("city"))
    assert rows(typos) == [["łoo", "ło", "łłoo", "łooo"]]


def test_digest_ignores_row_order_but_not_multiplicity_or_null_position(frame):
    groups = {
        "base": [(1, None), (2, 2), (2, 2)],
        "reordered": [(2, 2), (1, None), (2, 2)],
        "recounted": [(1, None), (1, None), (2, 2)],
        "null moved": [(None, 1), (2, 2), (2, 2)],
    }
    df = frame(
        "name string, a int, b int",
        [(name, *row) for name, members in groups.items() for row in members],
    )
    digests = dict(rows(df.groupBy("name").agg(multiset_digest(["a", "b"]))))
    assert {name for name in groups if digests[name] == digests["base"]} == {
        "base",
        "reordered",
    }
