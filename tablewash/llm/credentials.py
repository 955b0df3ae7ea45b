"""Detect secrets and distinguish leaked credentials from examples by their prevalence in the corpus.

A tutorial key appears in many owners' repositories, while a real key belongs to one owner, however often that
owner has copied it. Each candidate is therefore hashed, and distinct repositories and owners are counted per
hash across the corpus. Plaintext secrets are never shuffled, stored or returned.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.documents import document_key
from tablewash.llm.spans import attach_spans, drop_overlapping_spans, find_spans
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

# Patterns that are always reported: assignments to credential-like names, cloud access key ids and long hex strings.
BASE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
BASE_KINDS = tuple(BASE_PATTERNS)
KINDS = (*BASE_KINDS, "opaque")

MIN_ASSIGNED_LENGTH = 6

# A value is an example if it meets the owner threshold, or has multiple owners and meets the repository threshold.
EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 10

# Any other long token containing a digit is also a candidate.
_OPAQUE_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}"
)

_VALUE_CHARACTERS = f"{string.ascii_letters}{string.digits}+/_.=-"

# Minimum entropy, in bits per character, for live values and opaque tokens respectively.
_LIVE_ENTROPY, _OPAQUE_ENTROPY = 2.5, 4.0

# Common placeholders for real secrets.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx"
)


def scan_secrets(
    docs: DataFrame,
    owner_column: str,
    repository_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    example_repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``start``, ``end``, ``kind``, ``verdict``, ``n_owners``,
    ``n_repositories`` and ``secret_sha256``.

    The verdict is ``example`` for a widely copied value, ``placeholder`` for one that does not look generated,
    ``live`` for one with a single owner, and ``shared`` otherwise. Matches of ``BASE_PATTERNS`` are reported
    regardless of verdict. An ``opaque`` token is reported only if it is live and overlaps no base match.

    Offsets are in code points, with an exclusive end. Null or empty text has no secrets. Null counts as one
    distinct owner, or as one distinct repository per owner. All rows are preserved regardless of id, and
    duplicate rows do not affect the counts. Other columns are preserved, but an existing ``secrets`` is replaced.
    """
    key = F.struct(
        document_key(id_column, text_column).alias("document"),
        F.col(owner_column).alias("owner"),
        F.col(repository_column).alias("repository"),
    )
    texts = docs.select(key.alias("key"), F.col(text_column).alias("text"))
    matches = find_spans(
        texts, {**BASE_PATTERNS, "opaque": _OPAQUE_PATTERN}, _build_match_attributes()
    )
    candidates = materialize(
        drop_overlapping_spans(matches.filter("valid"), "opaque"), "secret-candidates"
    )

    secret_locations = candidates.select(
        "secret_sha256", "key.owner", "key.repository"
    ).distinct()
    repositories_per_owner = secret_locations.groupBy("secret_sha256", "owner").count()
    prevalence = repositories_per_owner.groupBy("secret_sha256").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )

    num_owners = F.col("n_owners")
    is_example = (num_owners >= example_owner_threshold) | (
        (num_owners > 1) & (F.col("n_repositories") >= example_repository_threshold)
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(num_owners == 1, "live")
    )
    classified = lookup_join(
        candidates, prevalence, "secret_sha256", "inner"
    ).withColumn("verdict", verdict.otherwise("shared"))
    reported = classified.filter(
        (F.col("kind") != "opaque") | (F.col("verdict") == "live")
    )
    columns = [
        "key",
        "start",
        "end",
        "kind",
        "verdict",
        "n_owners",
        "n_repositories",
        "secret_sha256",
    ]
    return attach_spans(docs, key, reported.select(*columns), "secrets")


def _build_match_attributes() -> dict[str, Column]:
    kind = F.col("kind")
    value = F.when(
        kind == "assign", F.regexp_extract("match", BASE_PATTERNS["assign"], 2)
    ).otherwise(F.col("match"))
    is_opaque = (
        value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & (_entropy(value) >= _OPAQUE_ENTROPY)
    )
    return {
        "valid": F.when(kind == "opaque", is_opaque).otherwise(
            F.length(value) >= MIN_ASSIGNED_LENGTH
        ),
        "looks_live": (_entropy(value) >= _LIVE_ENTROPY)
        & ~value.rlike(_PLACEHOLDER_PATTERN),
        "secret_sha256": F.sha2(F.rtrim(value, F.lit(".")), 256),
    }


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a non-empty value, in bits per character.

    Iterates over the alphabet to avoid splitting a very large value into characters.
    """

    def compute_entropy(text: Column) -> Column:
        def add_entropy_term(acc: Column, character: Column) -> Column:
            probability = 1 - F.length(F.replace(text, character)) / F.length(text)
            return F.when(
                F.contains(text, character), acc - probability * F.log2(probability)
            ).otherwise(acc)

        return F.aggregate(
            F.split(F.lit(_VALUE_CHARACTERS), ""), F.lit(0.0), add_entropy_term
        )

    # Wrap the value in an array so it is evaluated once instead of once per character.
    return F.transform(F.array(value), compute_entropy)[0]
