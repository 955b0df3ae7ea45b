"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re

from tablewash.llm import queries
from tablewash.llm.personal_data import find_personal_data
from tests.llm.corpora import make_edge_case_texts, write_corpus
from tests.support import assert_rows, physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@..+-_ ()é😀\na",
    "a@b.c",
    "1.2",
    "255.0",
    "0256",
    "4111 1111-1111 1111",
    "+1 (555) 010",
    "9999",
]


def is_valid(kind, value):
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_scan(text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(kind, match[0])
        ]
        for kind, pattern in PATTERNS.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_seed_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *make_edge_case_texts(),
        *((100 + i % 400, "".join(rng.choices(FRAGMENTS, k=14))) for i in range(500)),
        *[(None, "a@b.c_d@e.f 1.2.3.4.5.6.7.8")] * 2,
        (20, "7 " * 20_000 + "a@b" + ".c" * 20_000),
        (21, "10.0.0.1, " * 5000),
    ]
    report = queries.personal_data_spans(spark, write_corpus(tmp_path, texts))
    assert not re.search("Python|Arrow|Pandas", physical_plan(report))
    assert_rows(
        report.drop("spans"),
        [(doc_id, *brute_force_scan(text or "")) for doc_id, text in texts],
    )


def test_bootstrapping_discovers_new_identifiers_and_contexts_from_seeds(corpus):
    seeds = [f"+1 555 010 {n:04}" for n in range(90)]
    unseen = [f"555/010-{n:04}" for n in range(9)]
    texts = [
        *(f"Ring {number} today" for number in seeds + unseen),
        *(f"Fax: {number}." for number in [*unseen, "0800-FAXME"]),
        *(f"Order {number} shipped" for number in [seeds[0], *range(700_000, 700_009)]),
        *["Write to ann@mail.example now"] * 50,
        "Write to form-27B now",
    ]
    scanned = find_personal_data(corpus(list(enumerate(texts)))).collect()
    inferred = {
        (row.text[s.start : s.end], s.kind)
        for row in scanned
        for s in row.personal_data
        if s.confidence < 1
    }
    assert inferred == {(number, "likely_phone") for number in [*unseen, "0800-FAXME"]}
    assert {(row.kind, row.key) for row in scanned} == {("extra", "extra")}


def find_low_confidence_matches(corpus, texts):
    scanned = find_personal_data(corpus(list(enumerate(texts)))).collect()
    return {
        row.text[s.start : s.end]
        for row in scanned
        for s in row.personal_data
        if s.confidence < 1
    }


def test_only_values_incompatible_with_pii_type_lower_context_confidence(corpus):
    seeds = [f"+1 555 010 {n:04}" for n in range(50)]
    local_numbers = [f"555-{n:04}" for n in range(500)]
    texts = [
        *(f"call me on {number}" for number in seeds + local_numbers),
        *(f"my number is {number}" for number in seeds),
        *(f"the invoice is {number}" for number in range(70_000_000, 70_000_050)),
        *(
            f"sent from {origin}"
            for origin in seeds + [f"{year}-08-19" for year in range(1970, 2020)]
        ),
    ]
    inferred = find_low_confidence_matches(corpus, texts)
    assert len(inferred) == 500 and inferred == set(local_numbers)


def test_bootstrapping_converges_on_long_context_chain(corpus):
    numbers = [f"+1 555 010 {n:04}" for n in range(100)] + [
        f"555-{n:04}" for n in range(800)
    ]
    texts = [
        f"step{'x' * hop} {number}"
        for hop in range(8)
        for number in numbers[100 * hop : 100 * hop + 200]
    ]
    inferred = find_low_confidence_matches(corpus, texts)
    assert len(inferred) == 800 and inferred == set(numbers[100:])
