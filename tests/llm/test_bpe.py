import hashlib
import itertools
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.llm import bpe, queries
from tablewash.llm.pretokenizer import Pretokenizer
from tablewash.llm.vocabulary import read_vocabulary, resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_texts
from tests.support import assert_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

FRAGMENTS = [
    *"'''   \n\t\x1c\x85 　stmdlreS1²!é😀東",
    "re",
    "ve",
    "ll",
    "ab" * 20,
    "=" * 33,
    "<|endoftext|>",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=20
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(resolve_tokenizer_path(queries.TOKEN_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_pretokenizer_matches_reference_regex():
    pretokenizer = Pretokenizer()

    @given(BATCHES)
    @settings(deadline=None, database=None, max_examples=300)
    def check(texts):
        expected = [
            [piece.encode() for piece in regex.findall(PATTERN, text)] for text in texts
        ]
        assert (
            pretokenizer(pa.array(["before", *texts], pa.string())[1:]).to_pylist()
            == expected
        )

    check()


def test_token_ids_match_tiktoken_before_and_after_cache_fills(
    vocabulary, expected_ids
):
    encoder = bpe.Encoder(vocabulary, cache_bytes=300)

    @given(BATCHES)
    @settings(deadline=None, database=None, max_examples=60)
    def check(texts):
        assert encoder(pa.array(texts, pa.string())).field(
            "token_ids"
        ).to_pylist() == list(map(expected_ids, texts))

    check()


def test_tokenization_round_trips_every_row(corpus, expected_ids):
    def compute_expected(text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    texts = make_edge_case_texts()
    tokens_df = queries.tokenize(corpus(texts)).drop("token_ids", "token_offsets")
    assert_rows(
        tokens_df, [(doc_id, *compute_expected(text or "")) for doc_id, text in texts]
    )


def test_decodes_arbitrary_byte_ranges_from_offsets(spark, frame, vocabulary):
    ranges = list(itertools.combinations(range(0, 22, 2), 2))
    cases = [(text, *bounds) for text in ("They're naïve 😀", "") for bounds in ranges]
    encoded_df = bpe.encode(
        frame("text string, first int, last int", cases), vocabulary
    )
    decoded_col = bpe.decode_range(spark, vocabulary, F.col("first"), F.col("last"))
    decoded_df = encoded_df.select("text", "first", "last", decoded_col)
    assert_rows(
        decoded_df,
        [(text, start, end, text.encode()[start:end]) for text, start, end in cases],
    )


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_vocabulary(tmp_path / "ranks")
