"""Token ids of whole texts from a byte-level BPE rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

END_OF_TEXT = "<|endoftext|>"

# The published split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A tokenizer file's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, path: str) -> np.ndarray:
    """Unsigned 32-bit ids; the end-of-text marker in a text is one token."""
    return np.frombuffer(encoding(path).encode_to_numpy(text, allowed_special="all"), np.uint32)
