"""Idempotent incremental loads into existing tables. Rerunning a job inserts no additional rows.

Each job targets the table in its output folder, which is initialized from the delivery on the first run.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.errors import DataQualityError
from tablewash.operators import audit, dedup, inserts, repair
from tablewash.operators.joins import lookup_join
from tablewash.plans import order_items
from tablewash.plans.conventions import MAX_CITY_LENGTH
from tablewash.plans.customers import SURVIVOR_ORDER, email_match_key
from tablewash.session import resolve_run_date
from tablewash.sources.delivery import Delivery
from tablewash.sources.output import OutputFolder
from tablewash.sources.scratch import materialize


def extend_city_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new spelling variants into ``city_mapping`` and return it with the new rows flagged as ``added``.

    Existing entries are never updated, and only the first new pair for each variant is inserted. Pairs with a null or
    overlong value go to ``city_pair_quarantine``. Lookups use lowercase keys, so variants that are not lowercase
    are reported in ``unreachable_variants``.
    """
    raw = Delivery(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return add_city_mappings(
        output,
        output.read_or("city_mapping", raw["city_mapping"]),
        raw["new_city_pairs"],
    )


def add_city_mappings(
    output: OutputFolder, mapping: DataFrame, new_pairs: DataFrame
) -> DataFrame:
    """Insert ``new_pairs`` into the given city mapping and publish the result. See ``extend_city_mapping``."""
    has_valid_length = (F.length("variant") <= MAX_CITY_LENGTH) & (
        F.length("canonical") <= MAX_CITY_LENGTH
    )
    accepted, rejected = inserts.split_rows(new_pairs, has_valid_length)
    existing = mapping.withColumn("added", F.lit(False))
    incoming = repair.build_mapping_table(accepted, "entry_no")
    updated_mapping = materialize(
        inserts.insert_if_absent(existing, incoming, "variant", {"added": True}),
        "dictionary",
    )
    tables = {
        "city_mapping": updated_mapping.drop("added"),
        "city_pair_quarantine": rejected,
        "unreachable_variants": audit.unnormalized_rows(
            updated_mapping, ["variant"], F.lower
        ),
    }
    output.publish_all(tables)
    return updated_mapping


def append_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Append new returns to ``returns``, continuing its id sequence, and return the table.

    Lines that an interrupted run inserted but did not delete from the source are skipped. The append runs a
    second time to verify the write and must find no new rows.
    """
    raw = Delivery(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    run_date = resolve_run_date(spark, run_date)
    output.open_for_appends("returns", lambda: raw["earlier_returns"])
    returned_lines, _ = order_items.split_returns(raw["raw_order_items"])
    returned_lines = materialize(
        returned_lines.select("order_item_id", "quantity").distinct(), "returned_lines"
    )
    _append_new_returns(output, returned_lines, run_date)
    if _append_new_returns(output, returned_lines, run_date):
        raise DataQualityError("the returns table lost rows while it was appended to")
    return output.read("returns")


def merge_signups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert sign-ups that match no existing account into ``customer_accounts``, including their origin.

    Writes and returns ``signup_id_map``, which maps each sign-up to its target account and the first applicable
    action: ``id_exists``, ``matched`` (by email), ``inserted``, or ``batch_duplicate`` (of an earlier sign-up in
    the batch). Existing accounts are never updated, and the map is published only after the accounts it references.
    """
    raw = Delivery(spark, data_dir)
    output = OutputFolder(spark, output_dir)

    def build_initial_accounts() -> DataFrame:
        return repair.add_column_default(
            raw["raw_customers"].distinct(), "origin", F.lit(None).cast("string")
        )

    accounts = output.open_for_appends("customer_accounts", build_initial_accounts)
    signups = materialize(
        _match_accounts(raw["customer_signups"].distinct(), accounts), "signups"
    )

    unmatched = signups.filter(F.isnull("action"))
    earliest_signups = unmatched.groupBy("email_key").agg(
        dedup.first_id("customer_id", ["signed_up_at"]).alias("first_id")
    )
    target_id = F.coalesce("target_id", "first_id", "customer_id")
    unmatched_action = F.when(target_id == F.col("customer_id"), "inserted").otherwise(
        "batch_duplicate"
    )
    resolved_signups = lookup_join(signups, earliest_signups, "email_key").withColumns(
        {"action": F.coalesce("action", unmatched_action), "target_id": target_id}
    )
    output.append(
        "customer_accounts", resolved_signups.filter(F.col("action") == "inserted")
    )
    return output.publish(
        "signup_id_map",
        resolved_signups.select("customer_id", "origin", "action", "target_id"),
    )


def _append_new_returns(
    output: OutputFolder, returned_lines: DataFrame, run_date: datetime.date
) -> bool:
    """Append lines that are not yet in the returns table, and return whether any were appended."""
    returns = output.read("returns")
    new_lines = inserts.find_new_rows(returned_lines, returns, "order_item_id")
    if new_lines.isEmpty():
        return False
    max_id = returns.agg(F.max("return_id")).first()[0] or 0
    output.append(
        "returns", order_items.build_returns(new_lines, run_date, first_id=max_id + 1)
    )
    return True


def _match_accounts(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``email_key`` to the sign-ups, and set ``action`` and ``target_id`` where an existing account matches."""
    signups, accounts = (
        df.withColumn("email_key", email_match_key()) for df in (signups, accounts)
    )

    def build_account_lookup(join_key: str, account_id_agg: Column) -> DataFrame:
        # The batch is much smaller than the customer table, so semi-join on its keys before aggregating.
        return (
            lookup_join(
                accounts, signups.select(join_key).distinct(), join_key, "left_semi"
            )
            .groupBy(join_key)
            .agg(account_id_agg)
        )

    id_matches = build_account_lookup(
        "customer_id", F.min("customer_id").alias("same_id")
    )
    email_matches = build_account_lookup(
        "email_key", dedup.first_id("customer_id", SURVIVOR_ORDER).alias("same_email")
    )
    action = F.when(F.isnotnull("same_id"), "id_exists").when(
        F.isnotnull("same_email"), "matched"
    )
    return lookup_join(
        lookup_join(signups, id_matches, "customer_id"), email_matches, "email_key"
    ).select(
        *signups.columns,
        action.alias("action"),
        F.coalesce("same_id", "same_email").alias("target_id")
    )
