"""Customer deduplication: merge previews, alternative strategies and entity resolution. Duplicate rows count once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text
from tablewash.operators import dedup, graph, integrity
from tablewash.operators.joins import lookup_join
from tablewash.operators.repair import normalize_email
from tablewash.operators.reshape import unpivot_columns, union_all
from tablewash.operators.similarity import fuzzy_match_within_blocks
from tablewash.operators.verify import require_no_violations
from tablewash.plans import customers
from tablewash.plans.cleaning import CleaningPipeline
from tablewash.plans.customers import SURVIVOR_ORDER
from tablewash.sources.delivery import Delivery, read_table
from tablewash.sources.output import OutputFolder, Tables
from tablewash.sources.scratch import materialize


def rank_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by ranking the accounts for each email by ``SURVIVOR_ORDER``. Rank 1 is the survivor."""
    accounts = customers.select_merge_columns(
        read_table(spark, data_dir, "raw_customers")
    )
    ranked = dedup.rank_duplicates(accounts, "customer_id", ["email"], SURVIVOR_ORDER)
    return ranked.select(
        "customer_id", F.col("email").alias("email_key"), "dup_rank", "group_size"
    )


def customer_id_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``customer_id_map``, the old and new ids from the email and alias merges, for remapping foreign keys.

    Each row is a single hop, so a new id may also appear as an old id.
    """
    merges = customers.find_merges(read_table(spark, data_dir, "raw_customers"))
    return OutputFolder(spark, output_dir).publish(
        "customer_id_map", customers.build_id_map(merges)
    )


def merge_customers_keep_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate accounts by email, keeping those with a missing email so that no order is orphaned.

    Writes ``merged_customers`` and ``merged_orders`` after verifying that the merge created no orphans. Returns
    each surviving customer with its post-merge account and order counts.
    """
    raw = Delivery(spark, data_dir)
    accounts = normalize_email(raw["raw_customers"], "email")
    id_map = dedup.survivor_map(
        accounts, "customer_id", ["email"], SURVIVOR_ORDER, missing_keys="keep"
    )
    id_map = materialize(id_map.select("old_id", "new_id"), "moves")
    tables = {
        "merged_customers": dedup.dedup_entities(
            accounts, "customer_id", ["email"], SURVIVOR_ORDER, missing_keys="keep"
        ),
        "merged_orders": dedup.remap_keys(
            raw["raw_orders"], "customer_id", id_map
        ).distinct(),
    }

    def verify_no_new_orphans(written: Tables) -> None:
        orphan_keys = integrity.dangling_keys(
            written["merged_orders"], written["merged_customers"], "customer_id"
        )
        new_orphan_keys = lookup_join(
            accounts.select("customer_id"), orphan_keys, "customer_id", "left_semi"
        )
        require_no_violations(
            new_orphan_keys, "the merge left orders without a customer"
        )

    written = OutputFolder(spark, output_dir).publish_all(tables, verify_no_new_orphans)
    account_counts = id_map.groupBy(F.col("new_id").alias("customer_id")).agg(
        (F.count("*") + 1).alias("n_accounts")
    )
    order_counts = (
        written["merged_orders"]
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_orders"))
    )
    return (
        written["merged_customers"]
        .select("customer_id", F.col("email").alias("email_key"))
        .join(account_counts, "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .fillna({"n_accounts": 1, "n_orders": 0})
    )


def resolve_alias_chains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve aliases transitively to map each merged account to its final surviving account.

    The cleaning job resolves only one alias hop, so an order can still reference a removed customer. This job writes
    fully remapped ``resolved_orders`` and returns each old id with its final id, hop count and order count.
    """
    raw = Delivery(spark, data_dir)
    id_map = customers.build_id_map(CleaningPipeline(raw).merges())
    # Every mapping targets a survivor of the email merge, so only alias mappings can extend a chain.
    resolved_aliases = graph.resolve_id_chains(
        id_map.filter(F.col("step") == "alias")
    ).toDF("via_id", "final_id", "more_hops")
    final_id_map = lookup_join(id_map, resolved_aliases, {"new_id": "via_id"}).select(
        "old_id",
        F.coalesce("final_id", "new_id").alias("new_id"),
        (F.coalesce("more_hops", F.lit(0)) + 1).cast("int").alias("hops"),
    )
    final_id_map = materialize(final_id_map, "chains")
    resolved_orders = dedup.remap_keys(
        raw["raw_orders"], "customer_id", final_id_map
    ).distinct()
    OutputFolder(spark, output_dir).publish("resolved_orders", resolved_orders)

    affected_orders = lookup_join(
        raw["raw_orders"], final_id_map, {"customer_id": "old_id"}, "left_semi"
    )
    order_counts = affected_orders.groupBy(F.col("customer_id").alias("old_id")).agg(
        F.count_distinct("order_id").alias("n_orders")
    )
    return (
        final_id_map.join(order_counts, "old_id", "left")
        .fillna({"n_orders": 0})
        .withColumnRenamed("new_id", "final_id")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into connected components by shared email or phone number.

    The cluster id is the lowest customer id in the cluster. Each account is linked only to the first account with
    the same value, so the edge count stays linear even when thousands of accounts share a placeholder.
    """
    accounts = read_table(spark, data_dir, "raw_customers").select(
        "customer_id",
        customers.email_match_key().alias("email"),
        customers.phone_match_key().alias("phone"),
    )
    contacts = unpivot_columns(accounts, ["email", "phone"], ["customer_id"])
    edges = dedup.survivor_map(contacts, "customer_id", ["column_name", "raw_value"])
    clusters = graph.connected_components(
        edges.select(F.col("old_id").alias("a"), F.col("new_id").alias("b"))
    )
    customer_ids = accounts.select("customer_id").distinct()
    return customer_ids.join(
        clusters, F.col("customer_id") == F.col("node"), "left"
    ).select(
        "customer_id",
        F.coalesce("component_id", "customer_id").alias("cluster_id"),
        F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with the same birth date and postal code, a fuzzy name match, and no shared email.

    Distinct names and distinct emails are compared first, then joined back to their accounts. The cost
    therefore scales with the number of output pairs, regardless of how many accounts share a placeholder
    date, a name or an email.
    """
    blocking_keys = ["birth_date", "postal_code"]
    has_full_name = ~text.is_blank("first_name") & ~text.is_blank("last_name")
    accounts = read_table(spark, data_dir, "raw_customers").filter(
        has_full_name & customers.has_valid_postal_code()
    )
    accounts = dedup.contested_rows(accounts, "customer_id", blocking_keys).select(
        *blocking_keys,
        F.concat_ws(
            " ", text.normalized("first_name"), text.normalized("last_name")
        ).alias("name"),
        F.coalesce(text.normalized("email"), F.lit("")).alias("email"),
        "customer_id",
    )
    accounts = materialize(accounts.distinct(), "accounts")

    exact_matches = accounts.select(
        *blocking_keys, F.col("name").alias("name_a"), F.col("name").alias("name_b")
    ).distinct()
    pairs = union_all(
        [
            fuzzy_match_within_blocks(accounts, blocking_keys, "name"),
            exact_matches.withColumn("distance", F.lit(0)),
        ]
    )
    pairs = _expand_pairs(
        pairs, accounts.drop("customer_id").distinct(), blocking_keys, ["name"], "email"
    )
    pairs = pairs.filter(
        (F.col("email_a") != F.col("email_b")) | (F.col("email_a") == "")
    )
    pairs = _expand_pairs(
        pairs, accounts, blocking_keys, ["name", "email"], "customer_id"
    )
    # Drop the self-pairs and mirrored pairs produced by exact name matches.
    pairs = pairs.filter(
        (F.col("distance") > 0) | (F.col("customer_id_a") < F.col("customer_id_b"))
    )
    return pairs.select(
        F.least("customer_id_a", "customer_id_b").alias("customer_id_a"),
        F.greatest("customer_id_a", "customer_id_b").alias("customer_id_b"),
        F.col("distance").alias("name_distance"),
    )


def _expand_pairs(
    pairs: DataFrame,
    members: DataFrame,
    blocking_keys: list[str],
    group_keys: list[str],
    member_col: str,
) -> DataFrame:
    """Expand pairs of groups into pairs of their members, adding ``<member_col>_a`` and ``<member_col>_b``."""
    for side in ("a", "b"):
        side_members = members.withColumnsRenamed(
            {column: f"{column}_{side}" for column in [*group_keys, member_col]}
        )
        pairs = lookup_join(
            side_members,
            pairs,
            [*blocking_keys, *(f"{key}_{side}" for key in group_keys)],
            "inner",
        )
    return pairs
