"""Turn texts into ids of a lower-case word vocabulary, encoding each distinct word of a block once.

A block of texts is split into words in arrays. Equal words get equal numbers, one of each
is encoded, and the ids are handed out to all places where the word stands.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

WORD_END = "</w>"
BLANK, LETTER, DIGIT, SIGN = range(4)
CHARS = [chr(c) for c in range(256)]
BLANKS = " \t\n\r\x0b\x0c\x85\xa0"
LOWER = "".join(" " if c in BLANKS else c.lower() for c in CHARS).encode("latin-1")
KIND = np.array([BLANK if c in BLANKS else LETTER if c.isalpha() else DIGIT if c.isnumeric() else SIGN
                 for c in CHARS], dtype=np.uint8)
#: Endings that form a word with the apostrophe before them.
SHORT_ENDINGS = np.frombuffer(b"stmd", dtype=np.uint8)
LONG_ENDINGS = np.frombuffer(b"revell", dtype="<u2")
BLOCK_BYTES = 4_000_000
COMPARED_BYTES = 32  # longer words are rare and taken as they are
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
SPLIT_AT_BLANKS = re.compile(r"[^ \t\n\r\x0b\x0c]+")


def word_bounds(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words of a lower-case block that blanks surround.

    A word is a run of letters, a single digit, a run of other signs, or an ending
    like ``'s`` where no other sign stands before the apostrophe.
    """
    kind = KIND[block]
    cut = np.ones(len(block), dtype=bool)
    cut[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    quote = np.flatnonzero(block == ord("'"))
    quote = quote[kind[quote - 1] != SIGN]
    pair = block[quote + 1].astype(np.uint16) | block[quote + 2].astype(np.uint16) << 8
    for ending, size in ((np.isin(block[quote + 1], SHORT_ENDINGS), 1), (np.isin(pair, LONG_ENDINGS), 2)):
        cut[quote[ending] + 1] = False
        cut[quote[ending] + 1 + size] = True
    at = np.flatnonzero(cut)
    words = np.flatnonzero(kind[at] != BLANK)
    return at[words], at[words + 1]


def number_words(block: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal for equal words (but for very long ones, which all differ)."""
    size = end - start
    eight = np.ndarray(len(block) - 7, dtype="<u8", buffer=block, strides=(1,))  # the 8 bytes from each place on
    number = np.minimum(size, COMPARED_BYTES + 1)
    for at in range(0, COMPARED_BYTES, 8):
        longer = np.flatnonzero((size > at) & (size <= COMPARED_BYTES))
        if not len(longer):
            break
        part = eight[start[longer] + at] & LOW_BYTES[np.minimum(size[longer] - at, 8)]
        codes, found = pd.factorize(part)
        # Words that ended earlier keep numbers below those given now.
        number[longer] = pd.factorize(number[longer] * len(found) + codes)[0] + number.max() + 1
    alone = np.flatnonzero(size > COMPARED_BYTES)
    number[alone] = number.max(initial=0) + 1 + np.arange(len(alone))
    return pd.factorize(number)[0]


def blocks_of(texts: list[tuple[int, bytes]]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Numbered texts, or parts of long ones that end at a blank, in blocks of bounded size."""
    places, parts, size = [], [], 0
    for i, text in texts:
        at = 0
        while at < len(text):
            end = text.rfind(b" ", at + 1, at + BLOCK_BYTES) if len(text) - at > BLOCK_BYTES else len(text)
            end = end if end > 0 else len(text)
            if parts and size + end - at > BLOCK_BYTES:
                yield places, parts
                places, parts, size = [], [], 0
            places.append(i)
            parts.append(text[at:end])
            size += end - at
            at = end
    if parts:
        yield places, parts


def word_encoding(tokenizer_file: str):
    """The vocabulary as a byte encoding in which a blank closes each word.

    Ids are ranks of merges, so merging by rank gives the ids of the original merge list.
    Vocabularies of this kind write printable bytes as themselves, others from sign 256 on.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [c for c in range(256) if 33 <= c < 127 or 161 <= c and c != 173]
    others = [c for c in range(256) if c not in printable]
    byte_of = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token.removesuffix(WORD_END))) + b" " * token.endswith(WORD_END): i
             for token, i in vocabulary.items() if not token.startswith("<|")}
    closes_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    closes_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}), closes_word


def text_encoder(tokenizer_file: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit numbers.

    ``tokenizer_file`` must hold a byte-pair vocabulary that lower-cases and closes words
    with ``</w>``. Texts beyond Latin-1, or with what could be a special token, go through
    the tokenizer itself, blank by blank, since splitting them here could change their ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoding, closes_word = word_encoding(tokenizer_file)

    def encode_block(texts: list[bytes]) -> list[bytes]:
        lower = b" " + b" ".join(texts).translate(LOWER) + b" " * 8
        block = np.frombuffer(lower, dtype=np.uint8)
        start, end = word_bounds(block)
        number = number_words(block, start, end)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))  # numbers rise as words appear
        words = b" ".join(map(lower.__getitem__, map(slice, start[first].tolist(), end[first].tolist())))
        ids = encoding.encode_to_numpy(words.decode("latin-1") + " ").astype("<u4")
        stop = np.flatnonzero(closes_word[ids]) + 1
        count = np.diff(stop, prepend=0)
        sizes = count[number]
        upto = np.cumsum(sizes)
        stream = ids[np.repeat((stop - count)[number] - upto + sizes, sizes) + np.arange(sizes.sum())].tobytes()
        ends = np.cumsum([len(t) + 1 for t in texts])
        at = np.concatenate([[0], upto])[np.searchsorted(start, ends)] * 4
        return [stream[a:b] for a, b in zip([0, *at.tolist()], at.tolist(), strict=False)]

    def encode_others(texts: list[str]) -> list[bytes]:
        split = [SPLIT_AT_BLANKS.findall(t) for t in texts]
        new = list(set().union(*split))
        ids = [np.array(e.ids, dtype="<u4").tobytes()
               for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        known = dict(zip(new, ids, strict=True))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def encode(texts: list[str]) -> list[bytes]:
        done = [b""] * len(texts)
        plain, others = [], []
        for i, text in enumerate(texts):
            try:
                coded = text.encode("latin-1")
            except UnicodeEncodeError:
                coded = None
            if coded is None or b"<|" in coded:
                others.append(i)
            else:
                plain.append((i, coded))
        for places, parts in blocks_of(plain):
            for i, ids in zip(places, encode_block(parts), strict=True):
                done[i] += ids
        for i, ids in zip(others, encode_others([texts[i] for i in others]), strict=True):
            done[i] = ids
        return done

    return encode
