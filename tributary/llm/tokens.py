"""Byte-level BPE ids of texts, from a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

# The split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = ("<|endoftext|>", 50256)


@lru_cache(maxsize=2)
def byte_bpe(folder: str | None = None):
    """A tiktoken encoding that gives the ids of ``byte_bpe_50k.json``.

    It reads the same vocabulary as ranks (``byte_bpe_50k.tiktoken``) and encodes about four times as
    fast. ``folder`` defaults to the environment variable TOKENIZER_DIR of the process that encodes.
    """
    import tiktoken

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict([END_OF_TEXT]))


# The split pattern gives up on white space of this length, since it tries every end of it.
_LONG_SPACE = re.compile(r"[^\S\x1C-\x1F]{10000,}")


def encode(encoding, text: str):
    """The ids of ``text`` as a numpy array of uint32."""
    import numpy as np

    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The last character of the run goes with what follows.
        end = run.end() - (run.end() < len(text))
        parts.append(_encode_plain(encoding, text[at : run.start()]))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    rest = _encode_plain(encoding, text[at:])
    return np.concatenate([*parts, rest]) if parts else rest


def _encode_plain(encoding, text: str):
    return encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
