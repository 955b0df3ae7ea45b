from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from tablewash.operators import repair
from tablewash.plans.catalogue import CATEGORY_SYNONYMS
from tablewash.plans.conventions import (
    DATE_LAYOUTS,
    DAY_FIRST_LAYOUTS,
    POSTAL_CODE_PATTERN,
)
from tests.support import assert_rows, rows

# Each case is (repair function, {input: expected output}, unchanged inputs). Emails and phone numbers are synthetic.
TEXT_REPAIRS = {
    "email": (
        repair.normalize_email,
        {" Ż@X.example ": "ż@x.example", " ": ""},
        [None, "no-at\t"],
    ),
    "missing": (
        partial(repair.fill_missing, sentinel="unknown"),
        {None: "unknown", "": "unknown"},
        [" "],
    ),
    "phone": (
        partial(repair.normalize_phone, prefix="+48", length=9),
        {
            "000-600-700": "+48000600700",
            "+49 000600700": "+48000600700",
            "000600700 w. 12": "+48060070012",
        },
        [None, "unknown", "1234 5678", "٠٠٠٦٠٠٧٠٠"],
    ),
    "postal code": (
        partial(repair.mark_invalid, pattern=POSTAL_CODE_PATTERN, sentinel="?"),
        {" 00-001": "?", "00-001\n": "?", "": "?"},
        [None, "00-001"],
    ),
    "blank": (repair.blank_to_null, {"": None, "  ": None}, [None, " Card", "\t"]),
    "padding": (
        lambda df, column: repair.trim_columns(df, [column]),
        {" A 1 ": "A 1", " ": ""},
        [None, "\tA\N{NO-BREAK SPACE}"],
    ),
    "dates": (
        partial(repair.normalize_dates, layouts=DAY_FIRST_LAYOUTS),
        {"08.09.2024": "2024-09-08", "26/12/0024": "0024-12-26"},
        [None, "2024-09-08", "31.02.2024", "2024/09/08"],
    ),
    "synonyms": (
        partial(repair.map_synonyms, synonyms=CATEGORY_SYNONYMS),
        {" Beauty ": "Uroda", "MODA MĘSKA": "Moda męska"},
        [None, "Garden ", "moda meska"],
    ),
}


@pytest.mark.parametrize("name", TEXT_REPAIRS)
def test_text_repair_is_correct_and_idempotent(frame, name):
    repair_fn, changed, unchanged = TEXT_REPAIRS[name]
    expected = [*changed.items(), *zip(unchanged, unchanged, strict=True)]
    repaired_df = repair_fn(
        frame("original string, value string", [(old, old) for old, _ in expected]),
        "value",
    )
    assert_rows(repaired_df, expected)
    assert_rows(repair_fn(repaired_df, "value"), expected)


def test_clamp_min_preserves_nulls(frame):
    assert rows(repair.clamp_min(frame("stock int", [-3, 0, 2, None]), "stock", 0)) == [
        0,
        0,
        2,
        None,
    ]


def test_map_values_ignores_case_but_does_not_trim(frame):
    mapping_df = frame(
        "entry long, variant string, canonical string",
        [
            (2, "łąkow", "Later"),
            (1, "łąkow", "Łąkowo"),
            (3, "nic", None),
            (4, None, "Null"),
        ],
    )
    cities_df = frame("city string", ["ŁĄKOW", " łąkow", "Nic", None])
    mapped_df = repair.map_values(
        cities_df, "city", repair.build_mapping_table(mapping_df, "entry")
    )
    assert_rows(mapped_df, ["Łąkowo", " łąkow", "Nic", None])


def test_flag_rows_reuses_column_and_preserves_existing_flags(frame):
    flagged_df = repair.flag_rows(
        frame("price int", [0, 5, 9, None]), F.col("price") <= 0, "flag"
    )
    reflagged_df = repair.flag_rows(flagged_df, F.col("price") > 8, "flag")
    assert rows(reflagged_df) == [(0, True), (5, False), (9, True), (None, False)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_raises_on_invalid_value_regardless_of_ansi_mode(
    frame, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="31.02.2024"):
        repair.retype_column(
            frame("day string", ["31.02.2024"]), "day", DateType(), layouts=DATE_LAYOUTS
        ).collect()


def test_cast_preserves_nulls_and_is_noop_on_typed_column(frame):
    typed_df = repair.retype_column(
        frame("day string", ["2024-09-08", None]), "day", DateType()
    )
    assert rows(typed_df) == [date(2024, 9, 8), None]
    assert repair.retype_column(typed_df, "day", DateType()) is typed_df
    assert repair.normalize_dates(typed_df, "day", DATE_LAYOUTS) is typed_df


def test_lenient_cast_returns_null_for_invalid_value(frame):
    assert rows(
        repair.retype_column(
            frame("n string", ["7", "seven"]), "n", IntegerType(), "null"
        )
    ) == [7, None]
