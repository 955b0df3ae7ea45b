"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "_KEY_",
    "_lookup__key",
    "_result",
    "_rank",
    "_copies",
    "_number",
    "row",
    "id",
    "score",
    "size",
    "copies",
    "kept",
    "fingerprint",
    "token_ids",
    "kind",
    "start",
    "block",
    "count",
    "a.b",
)


def prose(
    seed,
    n_words,
    syllables=(
        "an",
        "be",
        "cor",
        "di",
        "el",
        "fa",
        "go",
        "hu",
        "is",
        "jo",
        "ka",
        "lum",
    ),
):
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_texts():
    """Return (doc_id, text) rows with nulls, ties, duplicate rows and IDs, unusual whitespace and very long text."""
    common_text = prose(1, 120)
    long_text = prose(2, 30_000)
    return [
        (1, common_text),
        (1, common_text),
        (2, common_text.upper()),
        (3, common_text.replace(" ", " \t\n", 7)),
        (4, None),
        (5, ""),
        (6, " \n\x0b\x0c\r"),
        (7, "one"),
        (7, "two words"),
        (8, "ÉCOLE naïve 😀 東京\x00\x1c"),
        (9, "école naïve 😀 東京\x00\x1c"),
        (10, long_text),
        (11, f"prefixed {long_text}"),
        (12, "x" * 5000),
        (-(2**63), prose(3, 60)),
        (2**63 - 2, prose(3, 60)),
        (None, common_text),
        (None, prose(4, 70)),
        (None, None),
    ]


def write_corpus(corpus_dir, texts, labels=()):
    """Write (doc_id, text) rows and (doc_id, toxic) labels as Parquet and return the corpus directory."""
    ids = pa.array([row[0] for row in texts], pa.int64())
    bodies = pa.array([row[1] for row in texts], pa.string())
    sources = pa.array(
        [None if i % 5 == 4 else f"source{i % 2}" for i in range(len(texts))],
        pa.string(),
    )
    columns = {"doc_id": ids, "text": bodies, "lang": sources, "source": sources}
    pq.write_table(pa.table(columns), corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table(list(zip(*labels, strict=True)) or [[], []], schema=schema),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)
