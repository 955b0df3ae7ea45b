"""All keys and passwords in this module are synthetic test data."""

import hashlib
import random
import re

from tablewash.llm import queries
from tablewash.llm.credentials import scan_secrets
from tests.llm.corpora import make_edge_case_texts, write_corpus
from tests.support import assert_rows

# Secret kind -> (regex, capture group to check, minimum length of that group).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"==: \"'é😀\nx.",
    "ToKen",
    "api_key",
    "toKen",
    "secret=",
    "AKIA",
    "QWERTY12",
    "0123456789ab",
    "1234",
]


def brute_force_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    counts = (
        sum(span[1] == rule_index for span in spans) for rule_index in range(len(RULES))
    )
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_rule_based_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *make_edge_case_texts(),
        *((100 + i % 900, "".join(rng.choices(FRAGMENTS, k=25))) for i in range(1000)),
        *[(None, "secret=token = abcdefgh password=......")] * 2,
        (20, "ab12" * 50_000),
    ]
    report = queries.secret_spans(spark, write_corpus(tmp_path, texts))
    assert_rows(
        report.select(report.columns[:5]),
        [(doc_id, *brute_force_scan(text or "")) for doc_id, text in texts],
    )


def test_ownership_separates_examples_from_live_credentials(corpus):
    repos_by_text = {
        "token=k8Jq2mZp01": [("ann", f"repo{n}") for n in range(30)],
        "token=tutorial42x": [("ann", "a"), ("bob", "a"), (None, None)],
        "token=v3ndorK3y9": [("ann", "a"), ("bob", "b")] * 20,
        "token=t3mplat3K9z": [
            (owner, f"repo{n}") for owner in ("ann", "bob") for n in range(5)
        ],
        "password=changeme": [("ann", "a")],
        "use Zx9Qw8Er7Ty6Ui5Op4As3Df2 here": [("ann", "a")],
        "use Mn1Bv2Cx3Zl4Kj5Hg6Fd7Sa8 here": [("ann", "a"), ("bob", "b"), ("cy", "c")],
        "see src/main/java/com/shop/v2/orders": [("ann", "a")],
    }
    rows = [
        (text, *owner_repo)
        for text, repos in repos_by_text.items()
        for owner_repo in repos
    ]
    docs = corpus(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, owner string, repo string",
    )
    scanned = scan_secrets(docs, "owner", "repo").collect()
    assert len(scanned) == len(rows)
    assert {
        row.text: (s.kind, s.verdict, s.n_owners, s.n_repositories)
        for row in scanned
        for s in row.secrets
    } == {
        "token=k8Jq2mZp01": ("assign", "live", 1, 30),
        "token=tutorial42x": ("assign", "example", 3, 3),
        "token=v3ndorK3y9": ("assign", "shared", 2, 2),
        "token=t3mplat3K9z": ("assign", "example", 2, 10),
        "password=changeme": ("assign", "placeholder", 1, 1),
        "use Zx9Qw8Er7Ty6Ui5Op4As3Df2 here": ("opaque", "live", 1, 1),
    }
