"""Duplicate account detection based on the record linkage model of Fellegi and Sunter (1969).

Each account pair is reduced to an agreement pattern over five fields. Match probabilities are estimated from pairs
that share an email, and non-match probabilities from random pairs. A two-class model would mistake relatives for
matches, so they form a third class that agrees like matches on surname, phone and address and like non-matches
elsewhere. A pair's score is the expected fraction of matches among all pairs with its pattern.

Spark generates, compares and scores the pairs. Fitting uses only the counts of a few hundred patterns.
Candidate selection and scores depend on account attributes, not on account ids.
"""

import functools
import itertools
import math
import operator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions import text
from tablewash.functions.hashing import row_hash
from tablewash.operators.joins import lookup_join
from tablewash.operators.reshape import union_all
from tablewash.operators.similarity import fuzzy_match_within_blocks
from tablewash.plans.customers import (
    has_valid_postal_code,
    email_match_key,
    phone_match_key,
)
from tablewash.session import run_concurrently
from tablewash.sources.schemas import CUSTOMERS
from tablewash.sources.scratch import materialize

FIELDS = ("first_name", "last_name", "phone", "address", "birth_date")
HOUSEHOLD_FIELDS = ("last_name", "phone", "address")
AGREEMENT_LEVELS = ("same", "similar", "different", "unknown")
MAX_NAME_EDIT_DISTANCE = 2

NAME_COLUMNS = ("first_name", "last_name")
IDENTIFYING_COLUMNS = ("phone", "birth_date", "postal_code")
PROFILE_COLUMNS = (*NAME_COLUMNS, *IDENTIFYING_COLUMNS, "city")
SURNAME_PREFIX_LENGTH = 4

# Profiles that match on every column of any rule are candidates. The last two rules catch shortened first
# names and double-barrelled surnames.
BLOCKING_RULES = (
    *itertools.combinations((*NAME_COLUMNS, *IDENTIFYING_COLUMNS), 3),
    ("birth_date", "initial", "last_name"),
    ("birth_date", "first_name", "surname_start"),
)

MAX_ACCOUNTS_PER_PERSON = 10

# Pseudocounts per agreement level, so that matches agree and non-matches differ when training data is sparse.
_MATCH_PRIOR_COUNTS = (4.0, 0.5, 0.1, 0.5)
_NON_MATCH_PRIOR_COUNTS = (0.01, 0.01, 4.0, 0.5)

_ACCOUNTS_PER_BUCKET = 1000
_EM_ITERATIONS = 50


class AgreementPatterns(NamedTuple):
    """Distinct agreement patterns (one row of per-field levels each) and their pair counts."""

    levels: np.ndarray
    counts: np.ndarray


class PairClass(NamedTuple):
    """The number of pairs in a class and the probability of each agreement level for each field."""

    size: float
    shares: np.ndarray


def score_account_pairs(
    customers: DataFrame, max_accounts_per_person: int = MAX_ACCOUNTS_PER_PERSON
) -> DataFrame:
    """Return candidate pairs that share no email, with ``match_probability`` and per-field agreement levels.

    Two profiles are candidates if they match on one of the ``BLOCKING_RULES``, or share a phone, birth date or
    postal code and have full names within two edits. All such pairs are scored; a placeholder phone alone never
    creates a pair. Accounts with identical profiles share one representative. Each account is paired with the
    representatives of its own profile and of each candidate profile, avoiding quadratic growth in pairs.

    ``max_accounts_per_person`` only affects training: an email shared by more accounts is treated as a
    placeholder, and its pairs are not used as match examples.
    """
    accounts = materialize(_normalize_accounts(customers), "accounts")
    n_accounts = accounts.count()
    candidates = _compare(
        _join_accounts(_generate_candidate_pairs(accounts), accounts)
    ).filter(F.isnull("shared_email"))
    candidates = materialize(candidates, "account_pairs")
    matches = _join_accounts(
        _generate_email_pairs(accounts, max_accounts_per_person), accounts
    )
    samples = (
        matches.select(_agreement_levels()),
        _sample_random_pairs(accounts, n_accounts).select(_agreement_levels()),
        candidates,
    )
    patterns = run_concurrently(
        customers.sparkSession,
        *(functools.partial(_count_patterns, sample) for sample in samples),
    )

    expected_counts = [
        _expected_pair_count(pair_class)
        for pair_class in fit_pair_classes(*patterns, n_accounts=n_accounts)
    ]
    return candidates.select(
        "customer_id_a",
        "customer_id_b",
        (expected_counts[0] / sum(expected_counts)).alias("match_probability"),
        *(F.get(F.lit(list(AGREEMENT_LEVELS)), field).alias(field) for field in FIELDS),
    )


def fit_pair_classes(
    matches: AgreementPatterns,
    non_matches: AgreementPatterns,
    candidates: AgreementPatterns,
    n_accounts: int,
) -> list[PairClass]:
    """Fit the match, relative and non-match classes, estimating the first two class sizes from the candidates.

    Uses expectation maximization. The non-match size is fixed because nearly all account pairs are non-matches.
    """
    match_probs = _estimate_level_probabilities(matches, _MATCH_PRIOR_COUNTS)
    non_match_probs = _estimate_level_probabilities(
        non_matches, _NON_MATCH_PRIOR_COUNTS
    )
    household_probs = np.where(
        np.isin(FIELDS, HOUSEHOLD_FIELDS)[:, np.newaxis], match_probs, non_match_probs
    )
    level_probs = np.stack([match_probs, household_probs, non_match_probs])
    likelihoods = level_probs[:, np.arange(len(FIELDS)), candidates.levels].prod(axis=2)
    class_sizes = np.array([1.0, 1.0, n_accounts * (n_accounts - 1) / 2])
    for _ in range(_EM_ITERATIONS):
        expected_counts = class_sizes[:, np.newaxis] * likelihoods
        class_sizes[:2] = (
            1 + (expected_counts[:2] / expected_counts.sum(axis=0)) @ candidates.counts
        )
    return [
        PairClass(float(size), probs)
        for size, probs in zip(class_sizes, level_probs, strict=True)
    ]


def _estimate_level_probabilities(
    patterns: AgreementPatterns, prior_counts: tuple[float, ...]
) -> np.ndarray:
    smoothed_counts = (
        np.einsum(
            "p,pfl->fl", patterns.counts, np.eye(len(AGREEMENT_LEVELS))[patterns.levels]
        )
        + prior_counts
    )
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)


def _expected_pair_count(pair_class: PairClass) -> Column:
    """Return the expected number of pairs in this class with the row's agreement pattern."""
    field_probs = (
        F.get(F.lit(level_probs.tolist()), field)
        for field, level_probs in zip(FIELDS, pair_class.shares, strict=True)
    )
    return math.prod(field_probs, start=pair_class.size)


def _normalize_accounts(customers: DataFrame) -> DataFrame:
    """Normalize and deduplicate accounts, setting unusable values to null and adding a content hash as ``lot``."""
    normalized_columns = (
        F.nullif(text.normalized(name), F.lit("")).alias(name)
        for name in ("first_name", "last_name", "city")
    )
    return customers.select(
        "customer_id",
        *normalized_columns,
        email_match_key().alias("email"),
        phone_match_key().alias("phone"),
        F.when(has_valid_postal_code(), F.col("postal_code")).alias("postal_code"),
        "birth_date",
        row_hash(CUSTOMERS.names[1:]).alias("lot"),
    ).distinct()


def _generate_candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Return candidate pairs as ``id_a`` and ``id_b``. Pairs are unordered and may be duplicated."""
    representative_id = F.min_by("customer_id", F.struct("lot", "customer_id")).alias(
        "id"
    )
    comparable_accounts = accounts.dropna(
        thresh=len(BLOCKING_RULES[0]), subset=[*NAME_COLUMNS, *IDENTIFYING_COLUMNS]
    )
    profiles = materialize(
        comparable_accounts.groupBy(*PROFILE_COLUMNS).agg(representative_id), "profiles"
    )
    members = lookup_join(
        comparable_accounts, profiles, PROFILE_COLUMNS, "inner", nulls_match=True
    ).select("id", "customer_id")
    profile_pairs = _generate_profile_pairs(profiles).select(
        F.stack(F.lit(2), "id_a", "id_b", "id_b", "id_a").alias("id", "id_b")
    )
    profile_pairs = profile_pairs.union(profiles.select("id", "id")).distinct()
    return (
        lookup_join(members, profile_pairs, "id", "inner")
        .withColumnRenamed("customer_id", "id_a")
        .filter("id_a <> id_b")
    )


def _generate_profile_pairs(profiles: DataFrame) -> DataFrame:
    name_prefixes = {
        "initial": F.substring("first_name", 1, 1),
        "surname_start": F.substring("last_name", 1, SURNAME_PREFIX_LENGTH),
    }
    blocking_keys = F.explode(F.array(*map(_blocking_key, BLOCKING_RULES)))
    block_pairs = _generate_block_pairs(
        profiles.withColumns(name_prefixes).select("id", blocking_keys.alias("block"))
    )

    fuzzy_blocking_keys = F.explode(
        F.array(*(_blocking_key((column,)) for column in IDENTIFYING_COLUMNS))
    )
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    blocked_names = profiles.select(
        fuzzy_blocking_keys.alias("block"), full_name.alias("name"), "id"
    ).dropna()
    fuzzy_pairs = fuzzy_match_within_blocks(blocked_names, ["block"], "name")
    for side in "ab":
        id_lookup = blocked_names.toDF("block", f"name_{side}", f"id_{side}").hint(
            "merge"
        )
        fuzzy_pairs = fuzzy_pairs.join(id_lookup, ["block", f"name_{side}"])
    return union_all([block_pairs, fuzzy_pairs.select("id_a", "id_b")])


def _generate_email_pairs(accounts: DataFrame, max_accounts: int) -> DataFrame:
    members = accounts.select("customer_id", "email").toDF("id", "block")
    eligible_blocks = (
        members.groupBy("block").count().filter(F.col("count").between(2, max_accounts))
    )
    return _generate_block_pairs(
        lookup_join(members, eligible_blocks, "block", "left_semi")
    )


def _generate_block_pairs(members: DataFrame) -> DataFrame:
    """Self-join on ``block`` to return all pairs of ``id`` values within each block."""
    a, b = (members.dropna().withColumnRenamed("id", f"id_{side}") for side in "ab")
    # Force a sort-merge join to prevent a broadcast: Spark's size estimates ignore that a profile is in many blocks.
    return a.join(b.hint("merge"), "block").filter("id_a < id_b").drop("block")


def _join_accounts(id_pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate id pairs and join their accounts as structs ``a`` and ``b``, with the lower id first."""
    pairs = (
        id_pairs.select(F.least("id_a", "id_b"), F.greatest("id_a", "id_b"))
        .toDF("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            accounts.select("customer_id", F.struct("*").alias(side)),
            {f"id_{side}": "customer_id"},
        )
    return pairs


def _blocking_key(columns: tuple[str, ...]) -> Column:
    """Return a hash of the column names and values, or null if any value is null."""
    all_non_null = functools.reduce(operator.and_, map(F.isnotnull, columns))
    return F.when(all_non_null, F.xxhash64(F.lit(" ".join(columns)), *columns))


def _sample_random_pairs(accounts: DataFrame, n_accounts: int) -> DataFrame:
    """Pair each distinct account's profile (``a``) with the next in its bucket (``b``), ordered by content hash."""
    bucketed = accounts.select(
        *PROFILE_COLUMNS,
        "lot",
        F.pmod("lot", n_accounts // _ACCOUNTS_PER_BUCKET + 1).alias("draw"),
    )
    # Repartition by bucket so that deduplication and the window share a single shuffle.
    deduplicated = bucketed.repartition("draw").distinct()
    profile = F.struct(*PROFILE_COLUMNS)
    bucket_window = Window.partitionBy("draw").orderBy("lot")
    return deduplicated.select(
        profile.alias("a"), F.lead(profile).over(bucket_window).alias("b")
    ).filter(F.isnotnull("b"))


def _compare(pairs: DataFrame) -> DataFrame:
    """Return each pair's ids, ``shared_email`` (if any) and agreement levels."""
    return pairs.select(
        F.col("a.customer_id").alias("customer_id_a"),
        F.col("b.customer_id").alias("customer_id_b"),
        F.when(_is_exact_match("email"), F.col("a.email")).alias("shared_email"),
        *_agreement_levels(),
    )


def _agreement_levels() -> list[Column]:
    """Return one column per field with the pair's index into ``AGREEMENT_LEVELS``."""
    return [
        _agreement_level(
            _is_exact_match("first_name"), similar=_is_fuzzy_match("first_name")
        ).alias("first_name"),
        _agreement_level(
            _is_exact_match("last_name"), similar=_is_fuzzy_match("last_name")
        ).alias("last_name"),
        _agreement_level(_is_exact_match("phone"), similar=F.lit(False)).alias("phone"),
        _agreement_level(
            _is_exact_match("postal_code"), similar=_is_exact_match("city")
        ).alias("address"),
        _agreement_level(_is_exact_match("birth_date"), similar=F.lit(False)).alias(
            "birth_date"
        ),
    ]


def _is_exact_match(column: str) -> Column:
    return F.col(f"a.{column}") == F.col(f"b.{column}")


def _is_fuzzy_match(column: str) -> Column:
    """Check whether the names are within the edit distance limit or one is a prefix, as in double-barrelled names."""
    a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
    return (
        a.startswith(b)
        | b.startswith(a)
        | (F.levenshtein(a, b, MAX_NAME_EDIT_DISTANCE) >= 0)
    )


def _agreement_level(same: Column, similar: Column) -> Column:
    return (
        F.when(same, AGREEMENT_LEVELS.index("same"))
        .when(similar, AGREEMENT_LEVELS.index("similar"))
        .when(~same, AGREEMENT_LEVELS.index("different"))
        .otherwise(AGREEMENT_LEVELS.index("unknown"))
    )


def _count_patterns(pairs: DataFrame) -> AgreementPatterns:
    pattern_counts = np.array(
        sorted(map(tuple, pairs.groupBy(*FIELDS).count().collect())), dtype=np.int64
    )
    pattern_counts = pattern_counts.reshape(-1, len(FIELDS) + 1)
    return AgreementPatterns(
        levels=pattern_counts[:, :-1], counts=pattern_counts[:, -1]
    )
