"""Vocabulary loading for public byte-level tokenizers."""

import base64
import os
from pathlib import Path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str | Path) -> list[bytes]:
    """Read tokens in rank order from a file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    tokens = [tokens_by_rank.get(rank) for rank in range(len(tokens_by_rank))]
    unique_tokens = set(tokens) - {None}
    if len(unique_tokens) < len(tokens) or not unique_tokens >= {
        bytes([byte]) for byte in range(256)
    }:
        raise ValueError(
            f"{path} must rank distinct tokens from 0 without gaps, every single byte among them"
        )
    return tokens
