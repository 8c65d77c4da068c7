"""Turn texts into ids of a byte-level vocabulary."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np

#: How byte-level vocabularies of this kind split a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
END_OF_TEXT = "<|endoftext|>"
RUN_OF_BLANKS = re.compile(r"\s\s")


def byte_encoder(vocabulary_file: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (unsigned 32-bit).

    ``vocabulary_file`` holds a base64 byte string and its id per line; the next free id
    stands for the end-of-text sign. The last blank of a run belongs to the next word.
    Looking ahead for that is slow, so texts without such runs are split without it.
    """
    import tiktoken

    with open(vocabulary_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: max(ranks.values()) + 1}
    single, runs = (tiktoken.Encoding("bytes", pat_str=WORDS + blanks, mergeable_ranks=ranks, special_tokens=special)
                    for blanks in (r"|\s+", r"|\s+(?!\S)|\s+"))

    def encode(text: str) -> np.ndarray:
        return (runs if RUN_OF_BLANKS.search(text) else single).encode_to_numpy(text, allowed_special="all")

    return encode
