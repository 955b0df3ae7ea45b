from pyspark.sql import functions as F

from tablewash.operators import profile
from tests.support import assert_rows, rows


def test_value_counts_sort_by_count_or_by_value(frame):
    df = frame("value string", ["b", "b", "b", None, None, "a"])
    assert rows(profile.value_counts(df, "value", order="count")) == [
        ("b", 3),
        (None, 2),
        ("a", 1),
    ]
    assert rows(profile.value_counts(df, "value", order="value")) == [
        ("a", 1),
        ("b", 3),
        (None, 2),
    ]


def test_duplicates_count_rows_and_variants_count_distinct_spellings(frame):
    df = frame("name string", ["Ola", "Ola", " OLA", "Ewa", "Ewa", None, None])
    assert_rows(
        profile.find_normalized_duplicates(df, "name"), [("ola", 3), ("ewa", 2)]
    )
    assert_rows(
        profile.find_normalized_duplicates(df, "name", drop_nulls=False),
        [("ola", 3), ("ewa", 2), (None, 2)],
    )
    assert_rows(profile.find_spelling_variants(df, "name"), [("ola", 2)])


def test_count_violations_ignores_null_conditions_but_counts_duplicate_null_keys(frame):
    df = frame("n int", [-1, -1, 2, None, None, None])
    counts = profile.count_violations(
        df, {"negative": F.col("n") < 0}, unique=("surplus", ["n"])
    )
    assert_rows(counts, [("negative", 2, 6), ("surplus", 3, 6)])
