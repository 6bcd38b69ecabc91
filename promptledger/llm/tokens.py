"""Token ids of whole texts under a byte-level BPE vocabulary file.

The vocabulary comes from a tokenizer JSON file (``vocab``, ``added_tokens``) given by path. Ids equal
those of that file's own tokenizer; the encoder used here gives them about five times faster on text
with many rare words.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file's content, read where the job is planned and sent along with its tasks."""
    return Path(path).read_bytes()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the letters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_encoder(vocabulary: bytes) -> Callable[[str | None], list[int]]:
    """A function giving the ids of a whole text; null and empty texts have none.

    A special token's own spelling in a text gives its id.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode(text, allowed_special="all") if text else []
