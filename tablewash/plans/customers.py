"""Clean customer contact data and merge duplicate accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions import contact, text
from tablewash.operators import dedup, repair
from tablewash.operators.joins import lookup_join
from tablewash.operators.reshape import union_all
from tablewash.plans import conventions as shop
from tablewash.sources.scratch import materialize

# Among accounts that share an email, the earliest registered survives. Dates are compared as strings.
SURVIVOR_ORDER = ["registration_date"]

# Reason codes for removed accounts.
SAME_EMAIL = "same_email"
NULL_EMAIL = "null_email"
ALIAS = "alias"


def has_valid_postal_code() -> Column:
    """Return whether the postal code matches the national format."""
    return text.matches("postal_code", shop.POSTAL_CODE_PATTERN)


def has_nonstandard_phone() -> Column:
    """Return whether the phone number is neither in the national format nor the placeholder."""
    return contact.is_nonstandard_phone(
        "phone", shop.PHONE_PREFIX, shop.PHONE_LENGTH, shop.UNKNOWN_PHONE
    )


def has_alias_email() -> Column:
    """Return whether the email contains the alias marker of a technical duplicate."""
    return F.col("email").contains(shop.ALIAS_MARKER)


def email_match_key() -> Column:
    """Return the normalized email as a match key, or null if it is missing or blank."""
    return F.nullif(text.normalized("email"), F.lit(""))


def phone_match_key() -> Column:
    """Return the national phone number as a match key, or null if none can be extracted."""
    return contact.extract_national_number("phone", shop.PHONE_LENGTH)


def repair_phone_and_postal_code(customers: DataFrame) -> DataFrame:
    """Normalize phones to the national format, and use placeholders for missing phones and malformed postal codes."""
    return (
        customers.transform(repair.fill_missing, "phone", shop.UNKNOWN_PHONE)
        .transform(
            repair.normalize_phone, "phone", shop.PHONE_PREFIX, shop.PHONE_LENGTH
        )
        .transform(
            repair.mark_invalid,
            "postal_code",
            shop.POSTAL_CODE_PATTERN,
            shop.UNVERIFIED_POSTAL_CODE,
        )
    )


def repair_contacts(customers: DataFrame, city_mapping: DataFrame) -> DataFrame:
    """Clean the email, phone, postal code and city of every row, without merging accounts."""
    return (
        customers.transform(repair.normalize_email, "email")
        .transform(repair_phone_and_postal_code)
        .transform(repair.map_values, "city", city_mapping)
    )


def select_merge_columns(customers: DataFrame) -> DataFrame:
    """Select the columns needed to identify merges and normalize the email."""
    return repair.normalize_email(
        customers.select("customer_id", "email", *SURVIVOR_ORDER), "email"
    )


def find_merges(customers: DataFrame) -> DataFrame:
    """Return the accounts removed by merging, as ``email``, ``old_id``, ``new_id``, ``reason``, ``heir_id``.

    The first pass keeps one account per normalized email. The second merges any survivor whose email is an
    alias of another survivor's into that account. ``new_id`` is the direct replacement from the pass that
    removed the account, and ``heir_id`` is the final owner of its orders after both passes.

    All null emails form one group. Its non-surviving accounts are removed, but they are not known to be the
    same person, so they have no replacement: both ids are null.
    """
    accounts = select_merge_columns(customers)
    survivors = _find_candidate_survivors(accounts)
    aliases = dedup.build_alias_map(
        survivors, "survivor_id", "email", shop.ALIAS_MARKER, "@"
    )
    candidates = lookup_join(accounts, survivors, "email", "inner", nulls_match=True)
    candidates = lookup_join(
        candidates,
        aliases.select("email", F.col("new_id").alias("original_id")),
        "email",
    )

    has_email = F.isnotnull("email")
    is_duplicate = F.col("customer_id") != F.col("survivor_id")
    merges = candidates.filter(is_duplicate | F.isnotnull("original_id")).select(
        "email",
        F.col("customer_id").alias("old_id"),
        F.when(~is_duplicate, F.col("original_id"))
        .when(has_email, F.col("survivor_id"))
        .alias("new_id"),
        F.when(~is_duplicate, ALIAS)
        .when(has_email, SAME_EMAIL)
        .otherwise(NULL_EMAIL)
        .alias("reason"),
        F.when(has_email, F.coalesce("original_id", "survivor_id")).alias("heir_id"),
    )
    return merges.distinct()


def build_id_map(merges: DataFrame) -> DataFrame:
    """Map ``old_id`` to ``new_id`` for each replaced account, with the merge pass as ``step``."""
    step = F.when(F.col("reason") == ALIAS, "alias").otherwise("email")
    return merges.filter(F.isnotnull("new_id")).select(
        "old_id", "new_id", step.alias("step")
    )


def merge_accounts(customers: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the accounts that survive both merge passes, with all contact data except the city cleaned."""
    return (
        customers.transform(repair.normalize_email, "email")
        .transform(
            dedup.dedup_entities,
            "customer_id",
            ["email"],
            SURVIVOR_ORDER,
            missing_keys="group",
        )
        .transform(dedup.drop_aliases, "email", merges.filter(F.col("reason") == ALIAS))
        .transform(repair_phone_and_postal_code)
    )


def _find_candidate_survivors(accounts: DataFrame) -> DataFrame:
    """Return the ``survivor_id`` for each merge candidate email: duplicates, aliases and their originals.

    Each alias adds an extra row for itself and one for its original. A single aggregation then finds all three
    kinds as emails that occur more than once, which avoids a self-join on all accounts.
    """
    original_email = F.replace("email", F.lit(shop.ALIAS_MARKER), F.lit("@"))
    extra_rows = accounts.filter(has_alias_email()).select(
        F.explode(F.array("email", original_email)).alias("email")
    )
    emails = union_all([accounts, extra_rows]).groupBy("email")
    emails = emails.agg(
        dedup.first_id("customer_id", SURVIVOR_ORDER).alias("survivor_id"),
        F.count("*").alias("n"),
    )
    return materialize(
        emails.filter((F.col("n") > 1) & F.isnotnull("survivor_id")).drop("n"),
        "survivors",
    )
