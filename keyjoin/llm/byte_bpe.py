"""Token ids of a byte-level BPE vocabulary stored as ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# The vocabulary's split pattern: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# tiktoken fails on some 1,000,000 blanks in a row. A run twice as long as this holds a whole block of blanks.
BLANKS = 100_000


@lru_cache(maxsize=2)
def encoding(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    """The encoding in ``folder``, or in the folder that ``TOKENIZER_DIR`` names on this machine.

    The ids are those of ``byte_bpe_50k.json`` beside it. Strings of special
    tokens are ordinary text.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def patient_encoding(folder: str | None = None, name: str = "byte_bpe_50k.json") -> Tokenizer:
    """The same encoding for texts of any kind, at several times the cost."""
    found = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    found.encode_special_tokens = True
    return found


def encode(text: str, folder: str | None = None) -> list[int]:
    """Token ids of ``text``, however long its white space."""
    if len(text) > BLANKS and any(text[at : at + BLANKS].isspace() for at in range(0, len(text), BLANKS)):
        return patient_encoding(folder).encode(text, add_special_tokens=False).ids
    return encoding(folder).encode_ordinary(text)
