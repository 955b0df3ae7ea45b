"""Test that similarity joins return exactly the same pairs as a brute-force comparison."""

import random
import re
from datetime import date
from itertools import combinations, product

import pytest

from tablewash.jobs.duplicate_customers import near_duplicate_customers
from tablewash.operators import similarity
from tests.support import (
    assert_rows,
    edit_distance,
    count_shuffled_rows,
    read_parquet_rows,
)


def make_similar_texts(seed):
    """Generate clusters of strings, each within three edits of a base string, for a range of lengths."""
    rng = random.Random(seed)
    alphabet = "abł😀"
    texts = set()
    for length in [*range(15), 25, 60]:
        base_text = "".join(rng.choices(alphabet, k=length))
        for _ in range(10):
            text = base_text
            for _ in range(rng.randint(0, 3)):
                position = rng.randint(0, len(text))
                text = (
                    text[:position]
                    + rng.choice(["", *alphabet])
                    + text[position + rng.randint(0, 1) :]
                )
            texts.add(text)
    return sorted(texts)


def filter_close_pairs(pairs):
    scored_pairs = (
        (a, b, edit_distance(a, b)) for a, b in pairs if abs(len(a) - len(b)) <= 2
    )
    return [pair for pair in scored_pairs if pair[2] <= 2]


@pytest.mark.parametrize("seed", [1, 2])
def test_fuzzy_join_matches_brute_force(frame, seed):
    texts = make_similar_texts(seed)
    matches_df = similarity.fuzzy_join(
        frame("a string", [*texts, None]), "a", frame("b string", [*texts, None]), "b"
    )
    assert_rows(matches_df, filter_close_pairs(product(texts, texts)))


@pytest.mark.parametrize("small_block", [0, 32, 1000])
def test_indexed_and_pairwise_blocks_match_brute_force(frame, small_block):
    blocks = {1: make_similar_texts(3), 2: ["ola", "olaf", "ewa"], 3: ["ola"]}
    records = [(block, text) for block, texts in blocks.items() for text in texts]
    df = frame(
        "block int, name string",
        [*records * 2, (None, "ola"), (None, "ala"), (2, None)],
    )

    matches_df = similarity.fuzzy_match_within_blocks(
        df, ["block"], "name", small_block
    )

    assert_rows(
        matches_df,
        [
            (block, *pair)
            for block in blocks
            for pair in filter_close_pairs(combinations(sorted(blocks[block]), 2))
        ],
    )


@pytest.mark.parametrize("tile_size", [2, 40, 1000])
def test_finds_all_pairs_across_tiles_and_in_oversized_blocks(
    frame, monkeypatch, tile_size
):
    monkeypatch.setattr(similarity, "_MATCHES_PER_BATCH", 500)
    short_texts = (
        "".join(chars) for length in range(8) for chars in product("a\0", repeat=length)
    )
    texts = sorted({*make_similar_texts(5), *short_texts})
    df = frame(
        "day date, code string, name string",
        [(date(2000, 1, 1), "x", text) for text in texts],
    )

    matches_df = similarity.fuzzy_match_within_blocks(
        df, ["day", "code"], "name", tile_size=tile_size
    )

    assert_rows(
        matches_df,
        [
            (date(2000, 1, 1), "x", *pair)
            for pair in filter_close_pairs(combinations(texts, 2))
        ],
    )


def test_large_blocks_have_bounded_shuffle_amplification(frame):
    rng = random.Random(6)
    records = [
        (i % 4, "".join(rng.choices("abcdefghijklmnop", k=18))) for i in range(2000)
    ]
    typo = (0, records[0][1] + "x")

    matches_df = similarity.fuzzy_match_within_blocks(
        frame("block int, name string", [*records, typo]), ["block"], "name"
    )

    assert_rows(matches_df, [(*records[0], typo[1], 1)])
    assert len(records) <= count_shuffled_rows(matches_df) < 10 * len(records)


@pytest.fixture(scope="module")
def crowded_delivery(deliver):
    # Synthetic accounts that share the same placeholder birth date and postal code.
    rng = random.Random(4)
    surnames = make_similar_texts(4)[::2]
    accounts = [
        {
            "customer_id": i,
            "first_name": rng.choice(["Ola", " OLA", "Ala"]),
            "last_name": rng.choice(surnames),
            "email": rng.choice(
                [
                    None,
                    "",
                    " ",
                    "filler@x.example",
                    "FILLER@x.example ",
                    f"{i}@x.example",
                ]
            ),
            "postal_code": "00-000",
            "birth_date": date(1900, 1, 1),
        }
        for i in range(250)
    ]
    return deliver(raw_customers=accounts + accounts[:30])


@pytest.mark.parametrize(
    "delivery",
    ["small_delivery", "awkward_delivery", "crowded_delivery", "empty_delivery"],
)
def test_near_duplicate_customers(request, spark, delivery):
    data_dir = request.getfixturevalue(delivery)
    accounts = {}
    for row in read_parquet_rows(data_dir, "raw_customers"):
        first, last, email = (
            (row[name] or "").strip(" ").lower()
            for name in ("first_name", "last_name", "email")
        )
        if (
            first
            and last
            and row["birth_date"]
            and re.fullmatch("[0-9]{2}-[0-9]{3}", row["postal_code"] or "")
        ):
            accounts[row["customer_id"]] = (
                (row["birth_date"], row["postal_code"]),
                f"{first} {last}",
                email,
            )
    expected = [
        (id_a, id_b, distance)
        for (id_a, a), (id_b, b) in combinations(sorted(accounts.items()), 2)
        if a[0] == b[0] and not (a[2] and a[2] == b[2])
        for _, _, distance in filter_close_pairs([(a[1], b[1])])
    ]
    assert_rows(near_duplicate_customers(spark, data_dir), expected)
