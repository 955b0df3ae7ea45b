"""Master data jobs that build a golden record per customer and standardize label spellings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text
from tablewash.operators import dedup, profile, repair
from tablewash.operators.graph import resolve_id_chains
from tablewash.operators.joins import lookup_join
from tablewash.operators.reshape import unpivot_columns, union_with_label
from tablewash.operators.verify import require_no_violations
from tablewash.plans import conventions as shop
from tablewash.plans import customers
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.sources.delivery import Delivery
from tablewash.sources.output import OutputFolder, Tables
from tablewash.sources.scratch import materialize

# Customer field groups and their columns. Each group is filled independently of the others.
FIELD_GROUPS = {
    "phone": ["phone"],
    "address": ["city", "postal_code"],
    "birth": ["birth_date"],
}

# Label columns by table. Columns with the same name share canonical spellings across tables.
LABEL_COLUMNS = {
    "raw_customers": ["marketing_channel"],
    "raw_orders": ["marketing_channel", "order_status", "payment_method"],
    "raw_products": ["brand"],
    "raw_inventory": ["warehouse_location"],
}


def consolidate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``consolidated_customers``, filling each clean customer's missing values from its merged accounts.

    A customer's own valid phone, address or birth date is kept. Otherwise the value comes from the earliest
    registered merged account with a valid one, and ``<group>_from`` records the source account. Accounts that share
    only a missing or placeholder email may belong to different people, so they are not used as sources.
    """
    pipeline = CleaningPipeline(Delivery(spark, data_dir))
    final_id_map = resolve_id_chains(customers.build_id_map(pipeline.merges())).select(
        "old_id", "new_id"
    )
    merged_accounts = lookup_join(
        pipeline.raw["raw_customers"], final_id_map, {"customer_id": "old_id"}, "inner"
    )
    merged_accounts = dedup.dedup_entities(
        merged_accounts, "customer_id", ["customer_id"]
    )
    merged_accounts = customers.repair_contacts(
        merged_accounts, pipeline.raw["city_mapping"]
    )

    sort_key = F.struct(
        F.isnull("registration_date"), "registration_date", "customer_id"
    )
    first_valid_aggs = (
        F.min_by(
            _build_fill_candidate(group),
            F.when(_build_fill_candidate(group).isNotNull(), sort_key),
        ).alias(group)
        for group in FIELD_GROUPS
    )
    fill_values = merged_accounts.groupBy("new_id").agg(
        F.struct(F.count("*").alias("n_donors"), *first_valid_aggs).alias("gift")
    )
    fallback = F.when(
        F.col("email").contains("@") & (F.col("email") != shop.PLACEHOLDER_EMAIL),
        F.col("gift"),
    )

    output_columns = [
        F.col("customer_id"),
        F.coalesce(fallback["n_donors"], F.lit(0)).alias("n_donors"),
    ]
    for group, columns in FIELD_GROUPS.items():
        best_candidate = F.coalesce(_build_fill_candidate(group), fallback[group])
        output_columns += [
            F.coalesce(best_candidate[column], column).alias(column)
            for column in columns
        ]
        output_columns.append(best_candidate["customer_id"].alias(f"{group}_from"))
    golden_records = lookup_join(
        pipeline.customers(), fill_values, {"customer_id": "new_id"}
    ).select(*output_columns)
    return OutputFolder(spark, output_dir).publish(
        "consolidated_customers", golden_records
    )


def unify_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize brands, channels, statuses, payment methods and locations, and return the value mappings.

    Variants that differ only in case or surrounding spaces map to the most frequent spelling, with ties broken by
    byte order. Blank values are unchanged. Writes ``label_dictionary`` and the four ``unified_<table>`` tables after
    verifying that every label has a single spelling.
    """
    raw = Delivery(spark, data_dir)
    label_values = _unpivot_labels({table: raw[table] for table in LABEL_COLUMNS})
    label_counts = materialize(
        profile.value_counts(label_values, "raw_value", ["table_name", "column_name"]),
        "label_counts",
    )
    spelling_counts = label_counts.groupBy(
        "column_name", F.trim("raw_value").alias("spelling")
    ).agg(F.sum("n_rows").alias("n"))
    most_frequent = F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias(
        "canonical"
    )
    label_groups = spelling_counts.groupBy(
        "column_name", F.lower("spelling").alias("variant")
    )
    label_mapping = materialize(label_groups.agg(most_frequent), "label_dictionary")

    def standardize_table(table: str) -> DataFrame:
        df = raw[table]
        for column in LABEL_COLUMNS[table]:
            df = repair.map_values(
                df,
                column,
                label_mapping.filter(F.col("column_name") == column),
                text.normalized,
            )
        return df

    def verify_no_variants(written: Tables) -> None:
        written_labels = _unpivot_labels(
            {table: written[name] for table, name in output_names.items()}
        )
        require_no_violations(
            profile.find_spelling_variants(
                written_labels, "raw_value", ["column_name"]
            ),
            "labels still have several forms",
        )

    output_names = {table: table.replace("raw_", "unified_") for table in LABEL_COLUMNS}
    tables = {"label_dictionary": label_mapping} | {
        name: standardize_table(table) for table, name in output_names.items()
    }
    OutputFolder(spark, output_dir).publish_all(tables, verify_no_variants)
    report = lookup_join(
        label_counts.withColumn("variant", text.normalized("raw_value")),
        label_mapping,
        ["column_name", "variant"],
    )
    return report.select(
        "table_name", "column_name", "raw_value", "canonical", "n_rows"
    )


def _build_fill_candidate(group: str) -> Column:
    """Build a struct of a repaired account's field group values and id, or null if the values are invalid."""
    validity_checks = {
        "phone": ~customers.has_nonstandard_phone()
        & (F.col("phone") != shop.UNKNOWN_PHONE),
        "address": ~text.is_missing("city")
        & (F.col("postal_code") != shop.UNVERIFIED_POSTAL_CODE),
        "birth": F.isnotnull("birth_date"),
    }
    return F.when(validity_checks[group], F.struct(*FIELD_GROUPS[group], "customer_id"))


def _unpivot_labels(tables: Tables) -> DataFrame:
    label_values = union_with_label(
        {
            table: unpivot_columns(df, LABEL_COLUMNS[table])
            for table, df in tables.items()
        },
        "table_name",
    )
    return label_values.filter(~text.is_missing("raw_value"))
