"""Data quality audits that report violations in the raw tables without modifying them.

Duplicate rows are reported once per occurrence. Multi-table audits identify each invalid cell by
``table_name``, ``row_id`` (the value of the table's first column) and ``column_name``.
"""

import datetime
import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewash.functions import contact, dates, text
from tablewash.operators import audit, integrity, profile, ranking
from tablewash.operators.repair import blank_to_null
from tablewash.operators.reshape import (
    unpivot_columns,
    label_violations,
    select_columns,
    union_with_label,
    union_all,
)
from tablewash.plans import conventions as shop
from tablewash.plans.customers import (
    has_alias_email,
    has_nonstandard_phone,
    has_valid_postal_code,
    repair_phone_and_postal_code,
)
from tablewash.plans.orders import requires_payment
from tablewash.session import resolve_run_date, run_concurrently
from tablewash.sources.delivery import (
    Delivery,
    Source,
    id_column,
    open_delivery,
    read_table,
)
from tablewash.sources.output import OutputFolder
from tablewash.sources.schemas import DATE, KEYED_TABLES, MONEY, TEXT

MALFORMED_DATE_SAMPLE_SIZE = 20

# Columns checked by the multi-table audits, keyed by table name.
NAME_COLUMNS = {"raw_customers": ["first_name", "last_name"]}
LABEL_COLUMNS = {
    "raw_customers": ["city"],
    "raw_products": ["product_name", "category", "brand"],
}
REQUIRED_COLUMNS = NAME_COLUMNS | {
    "raw_orders": ["customer_id", "order_date", "payment_method"],
    "raw_order_items": ["order_id", "product_id", "quantity", "unit_price_at_order"],
    "raw_products": ["unit_price", "unit_cost", "launch_date", "is_active"],
}
TRIM_CHECK_COLUMNS = {
    "raw_customers": ["first_name", "last_name", "email", "postal_code"],
    "raw_products": ["product_name", "category", "brand"],
    "raw_inventory": ["warehouse_location"],
}
DATE_STRING_COLUMNS = {
    "raw_customers": ["registration_date"],
    "raw_orders": ["order_date"],
}
AMOUNT_COLUMNS = {
    "raw_order_items": ["quantity", "unit_price_at_order"],
    "raw_products": ["unit_price", "unit_cost"],
}
STOCK_COLUMNS = {"raw_inventory": ["stock_quantity"]}


def duplicate_ids(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List duplicate IDs within each table."""
    raw = open_delivery(spark, data_dir)
    duplicates = {
        name: profile.find_duplicate_keys(raw[name], id_column(name)).toDF(
            "row_id", "n_rows"
        )
        for name in KEYED_TABLES
    }
    return union_with_label(duplicates, "table_name")


def null_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List null values in required columns."""
    return _find_invalid_cells(
        open_delivery(spark, data_dir), REQUIRED_COLUMNS, audit.null_rows
    ).drop("raw_value")


def missing_text(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List blank customer names, and null or blank cities, product names, categories and brands.

    Null customer names are reported by ``null_values``.
    """
    raw = open_delivery(spark, data_dir)
    findings = union_all(
        [
            _find_invalid_cells(raw, NAME_COLUMNS, audit.blank_rows),
            _find_invalid_cells(raw, LABEL_COLUMNS, audit.missing_rows),
        ]
    )
    return findings.withColumn(
        "kind", F.when(F.isnull("raw_value"), "null").otherwise("blank")
    ).drop("raw_value")


def untrimmed_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List values with leading or trailing spaces."""
    return _find_invalid_cells(
        open_delivery(spark, data_dir), TRIM_CHECK_COLUMNS, audit.untrimmed_rows
    )


def double_spaced_names(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List products whose name contains consecutive spaces."""
    names = select_columns(
        read_table(spark, data_dir, "raw_products"), ["product_id", "product_name"]
    )
    return audit.double_space_rows(names, ["product_name"])


def forbidden_characters(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List customer names with digits or disallowed characters, and phone numbers with letters.

    Each value is reported once per violated rule.
    """
    customers = read_table(spark, data_dir, "raw_customers")
    is_phone = F.col("column_name") == "phone"
    rules = {
        "digit": ~is_phone & text.contains_any_char("raw_value", "0-9"),
        "outside_alphabet": ~is_phone
        & text.contains_chars_outside("raw_value", shop.NAME_ALPHABET),
        "letter": is_phone & text.contains_any_char("raw_value", "A-Za-z"),
    }
    unpivoted = unpivot_columns(
        customers, ["first_name", "last_name", "phone"], ["customer_id"]
    )
    return label_violations(unpivoted, rules).select(
        "customer_id", "column_name", "rule", "raw_value"
    )


def email_findings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List emails that are malformed, unnormalized or marked as an alias, with a flag for each check."""
    email = F.col("email")
    flagged = read_table(spark, data_dir, "raw_customers").select(
        "customer_id",
        "email",
        contact.is_malformed_email(email).alias("malformed"),
        text.is_unnormalized(email, F.lower).alias("has_upper"),
        text.is_unnormalized(email).alias("unnormalized"),
        has_alias_email().alias("is_alias"),
    )
    return flagged.filter("malformed OR has_upper OR unnormalized OR is_alias")


def phone_findings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List every phone number with its extracted digits, flagging invalid lengths and nonstandard formats."""
    phones = select_columns(
        read_table(spark, data_dir, "raw_customers"), ["customer_id", "phone"]
    )
    flags = {
        "bad_length": contact.has_digit_count_outside("phone", *shop.PHONE_DIGIT_RANGE),
        "nonstandard": has_nonstandard_phone(),
    }
    return profile.with_digits(phones, "phone", "digits").withColumns(flags)


def invalid_postal_codes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List customers whose raw postal code does not match the national format."""
    postal_codes = select_columns(
        read_table(spark, data_dir, "raw_customers"), ["customer_id", "postal_code"]
    )
    return audit.invalid_postal_codes(
        postal_codes, ["postal_code"], shop.POSTAL_CODE_PATTERN
    )


def non_iso_dates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List registration and order dates that are not in YYYY-MM-DD format."""
    return _find_invalid_cells(
        open_delivery(spark, data_dir), DATE_STRING_COLUMNS, audit.non_iso_dates
    )


def sample_malformed_dates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the first 20 orders with a non-ISO date, and the first 20 still malformed after date repair."""
    order_dates = select_columns(
        read_table(spark, data_dir, "raw_orders"), ["order_id", "order_date"]
    )
    is_malformed = ~dates.matches_date_format("order_date", dates.ISO_FORMAT)
    rules = {
        "before": is_malformed,
        "after": is_malformed
        & dates.parse_date("order_date", shop.DAY_FIRST_LAYOUTS).isNull(),
    }
    samples = {
        stage: ranking.sample_violations(
            order_dates, "order_id", rule, MALFORMED_DATE_SAMPLE_SIZE
        )
        for stage, rule in rules.items()
    }
    return union_with_label(samples, "stage")


def sentinel_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List phone numbers and postal codes that cleaning replaces with sentinels, so they can be re-collected."""
    sentinels = {
        "phone": shop.UNKNOWN_PHONE,
        "postal_code": shop.UNVERIFIED_POSTAL_CODE,
    }
    customers = read_table(spark, data_dir, "raw_customers").withColumn(
        "raw", F.struct(*sentinels)
    )
    repaired = repair_phone_and_postal_code(customers)
    return union_all(
        audit.sentinel_rows(repaired, [column], sentinel).select(
            "customer_id",
            F.lit(column).alias("column_name"),
            F.lit(sentinel).alias("sentinel"),
            F.col(f"raw.{column}").alias("raw_value"),
        )
        for column, sentinel in sentinels.items()
    )


def below_bound_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List non-positive quantities, prices and costs, and negative stock levels."""
    raw = open_delivery(spark, data_dir)
    find_non_positive = partial(audit.below_bound_rows, bound=0, inclusive=True)
    find_negative = partial(audit.below_bound_rows, bound=0, inclusive=False)
    return union_all(
        [
            _find_invalid_cells(raw, AMOUNT_COLUMNS, find_non_positive, MONEY),
            _find_invalid_cells(raw, STOCK_COLUMNS, find_negative, MONEY),
        ]
    )


def implausible_dates(
    spark: SparkSession, data_dir: Source, run_date: datetime.date | None = None
) -> DataFrame:
    """List birth dates before 1900, and product launch dates before 1990 or after the run date."""
    raw = open_delivery(spark, data_dir)

    def find_out_of_range(
        table: str, column: str, earliest: datetime.date, latest: datetime.date | None
    ) -> DataFrame:
        check = partial(audit.implausible_dates, earliest=earliest, latest=latest)
        violation_type = F.when(F.col("raw_value") < earliest, "too_early").otherwise(
            "future"
        )
        return _find_invalid_cells(raw, {table: [column]}, check, DATE).withColumn(
            "problem", violation_type
        )

    birth_findings = find_out_of_range(
        "raw_customers", "birth_date", shop.EARLIEST_BIRTH, None
    )
    launch_findings = find_out_of_range(
        "raw_products",
        "launch_date",
        shop.EARLIEST_LAUNCH,
        resolve_run_date(spark, run_date),
    )
    return union_all([birth_findings, launch_findings])


def underage_customers(
    spark: SparkSession, data_dir: Source, run_date: datetime.date | None = None
) -> DataFrame:
    """List customers who are under 18 on the run date."""
    customers = read_table(spark, data_dir, "raw_customers")
    return audit.find_underage_rows(
        customers, "birth_date", shop.ADULT_AGE, resolve_run_date(spark, run_date)
    )


def loyalty_without_email(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List loyalty members with no email address."""
    return audit.find_missing_required_values(
        read_table(spark, data_dir, "raw_customers"), "email", F.col("loyalty_member")
    )


def orders_without_payment(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List non-cancelled orders with no payment method."""
    orders = read_table(spark, data_dir, "raw_orders")
    return blank_to_null(
        audit.find_missing_required_values(
            orders, "payment_method", requires_payment()
        ),
        "payment_method",
    )


def registered_before_birth(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List customers whose ISO registration date is before their birth date."""
    customers = read_table(spark, data_dir, "raw_customers")
    violations = audit.find_date_order_violations(
        customers, "birth_date", "registration_date"
    )
    return select_columns(
        violations, ["customer_id", "registration_date", "birth_date"]
    )


def unexplained_zero_prices(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List order items priced at zero without a full discount."""
    order_items = read_table(spark, data_dir, "raw_order_items")
    return audit.unexplained_zero_prices(
        order_items, "unit_price_at_order", "discount_pct"
    )


def orphan_order_items(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List order items whose product ID is null or missing from the catalogue."""
    raw = open_delivery(spark, data_dir)
    return integrity.find_orphan_rows(
        raw["raw_order_items"], raw["raw_products"], "product_id"
    )


def audit_shop(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Run all row audits, write one findings table per audit and return the finding counts.

    Findings do not fail the job, and they overwrite those of previous runs. One scan per table materializes
    the rows that violate any rule, and most audits read only that subset.
    """
    raw = open_delivery(spark, data_dir)
    run_date = resolve_run_date(spark, run_date)
    invalid_rows, orphans = run_concurrently(
        spark,
        partial(_filter_invalid_rows, raw, run_date),
        partial(orphan_order_items, spark, raw),
    )
    # These audits read the full tables: they either compare rows with each other or, since most phone numbers
    # are free-form, would let most rows through the prefilter.
    full_table_audits = {
        "duplicate_ids": partial(duplicate_ids, spark, raw),
        "orphan_order_items": orphans,
        "phone_findings": partial(_find_invalid_phones, spark, raw),
    }
    row_level_audits = {
        "null_values": null_values,
        "missing_text": missing_text,
        "untrimmed_values": untrimmed_values,
        "double_spaced_names": double_spaced_names,
        "forbidden_characters": forbidden_characters,
        "email_findings": email_findings,
        "invalid_postal_codes": invalid_postal_codes,
        "non_iso_dates": non_iso_dates,
        "below_bound_values": below_bound_values,
        "implausible_dates": partial(implausible_dates, run_date=run_date),
        "underage_customers": partial(underage_customers, run_date=run_date),
        "loyalty_without_email": loyalty_without_email,
        "orders_without_payment": orders_without_payment,
        "registered_before_birth": registered_before_birth,
        "unexplained_zero_prices": unexplained_zero_prices,
    }
    findings = full_table_audits | {
        name: partial(audit_fn, spark, invalid_rows)
        for name, audit_fn in row_level_audits.items()
    }
    published = OutputFolder(spark, output_dir).publish_all(findings)
    return union_with_label(
        {
            name: df.agg(F.count("*").alias("n_findings"))
            for name, df in published.items()
        },
        "audit_name",
    )


def _filter_invalid_rows(raw: Delivery, run_date: datetime.date) -> Delivery:
    """Materialize the rows that violate any rule and return them as a ``Delivery``."""
    rules = _build_violation_conditions(run_date)

    def filter_violations(table: str) -> DataFrame:
        return raw[table].filter(reduce(operator.or_, rules[table]))

    materialized = OutputFolder(raw.spark).publish_all(
        {table: partial(filter_violations, table) for table in rules}
    )
    return raw.with_tables(**materialized)


def _build_violation_conditions(run_date: datetime.date) -> dict[str, list[Column]]:
    """Build the violation predicates for the row-level audits, keyed by table name."""
    rules = {
        "raw_customers": [
            text.contains_any_char("phone", "A-Za-z"),
            contact.is_malformed_email("email")
            | text.is_unnormalized("email")
            | has_alias_email(),
            ~has_valid_postal_code(),
            F.col("birth_date") < shop.EARLIEST_BIRTH,
            dates.is_younger_than("birth_date", shop.ADULT_AGE, run_date),
            dates.parse_date("registration_date", [dates.ISO_FORMAT])
            < F.col("birth_date"),
            F.col("loyalty_member") & text.is_missing("email"),
        ],
        "raw_orders": [requires_payment() & text.is_missing("payment_method")],
        "raw_order_items": [],
        "raw_products": [
            F.col("product_name").contains("  "),
            ~F.col("launch_date").between(shop.EARLIEST_LAUNCH, run_date),
        ],
        "raw_inventory": [],
    }
    multi_table_checks = [
        (REQUIRED_COLUMNS, F.isnull),
        (
            NAME_COLUMNS,
            lambda column: text.is_blank(column)
            | text.contains_chars_outside(column, shop.NAME_ALPHABET),
        ),
        (LABEL_COLUMNS, text.is_missing),
        (TRIM_CHECK_COLUMNS, text.is_untrimmed),
        (
            DATE_STRING_COLUMNS,
            lambda column: ~dates.matches_date_format(column, dates.ISO_FORMAT),
        ),
        (AMOUNT_COLUMNS, lambda column: F.col(column) <= 0),
        (STOCK_COLUMNS, lambda column: F.col(column) < 0),
    ]
    for columns_by_table, is_invalid in multi_table_checks:
        for table, columns in columns_by_table.items():
            rules[table] += map(is_invalid, columns)
    return rules


def _find_invalid_phones(spark: SparkSession, data_dir: Source) -> DataFrame:
    return phone_findings(spark, data_dir).filter("bad_length OR nonstandard")


def _find_invalid_cells(
    raw: Delivery,
    columns_by_table: Mapping[str, Sequence[str]],
    check: audit.Audit,
    value_type: DataType = TEXT,
) -> DataFrame:
    """Return the cells in the given columns that fail the check, scanning each table once."""
    findings = {
        table: audit.find_invalid_cells(
            raw[table], id_column(table), columns, check, value_type
        )
        for table, columns in columns_by_table.items()
    }
    return union_with_label(findings, "table_name")
