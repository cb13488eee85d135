"""Byte-level BPE encoders and decoders for use inside tasks; each worker loads a vocabulary once."""

from __future__ import annotations

import base64
import gc
import os
import re
from array import array
from collections.abc import Callable
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice
from urllib.parse import urlsplit

import numpy as np
import regex

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = 150_000  # pieces, and as many words, whose ids a worker remembers
LONG_TEXT = 1 << 20  # characters from which on a text's pieces are not listed at once

_pieces = regex.compile(SPLIT_PATTERN)
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with the white space before them.
_words = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")

_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: The character that stands for each byte in a byte-level vocabulary.
BYTE_SYMBOLS = {byte: chr(byte) for byte in _SHOWN} | {
    byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)) - _SHOWN))}


def ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every range, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file of the folder, which defaults to the environment variable TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if urlsplit(path).scheme not in ("", "file"):
        raise ValueError("vocabulary files must lie at the same local path on every machine")
    return path


@lru_cache(maxsize=2)
def json_encoder(path: str) -> Callable[[str], list[int]]:
    """Encoder for a byte-level vocabulary of the ``tokenizers`` library; special tokens' strings are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@contextmanager
def no_cycle_search():
    """Keeps Python from searching for reference cycles again and again among many remembered results."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


class Remembered(dict):
    """Results by key, computed when first asked for.

    At most two generations of ``size`` results are held: a full one becomes the old one, whose results come over when they are
    asked for again, so that frequent ones stay.
    """

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self._compute, self._size, self._old = compute, size, {}

    def __missing__(self, key):
        found = self._old.get(key)
        if found is None:
            found = self._compute(key)
        if len(self) >= self._size:
            self._old = dict(self)
            self.clear()
        self[key] = found
        return found


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> Callable[[str], bytes]:
    """As ``json_encoder``, but with the ids as bytes (unsigned, 32 bits) and each frequent word encoded only once.

    The vocabulary must be byte-level and cut texts by ``SPLIT_PATTERN``.  That pattern always cuts where white space follows
    something else, so the ids of a text are those of its words, and those of a word are those of its pieces.
    """
    from tokenizers import Tokenizer

    merged = Tokenizer.from_file(path).model.tokenize

    def encode_piece(piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        symbols = piece.replace(" ", BYTE_SYMBOLS[32]) if plain else piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return array("I", [token.id for token in merged(symbols)]).tobytes()

    pieces = Remembered(encode_piece, PIECES).__getitem__

    def encode_word(word: str) -> bytes:
        if word.isascii() and word.removeprefix(" ").isalpha():  # a single piece
            return pieces(word)
        return b"".join(map(pieces, _pieces.findall(word)))

    words = Remembered(encode_word, PIECES).__getitem__

    def encode(text: str) -> bytes:
        if len(text) < LONG_TEXT:
            return b"".join(map(words, _words.findall(text)))
        found, parts = (m[0] for m in _words.finditer(text)), []
        while part := b"".join(map(words, islice(found, 1 << 16))):
            parts.append(part)
        return b"".join(parts)

    return encode


@lru_cache(maxsize=2)
def ranked_tokens(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> Callable[[str], list[int]]:
    """Encoder for a file of ranks as read by ``tiktoken``."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranked_tokens(path),
                             special_tokens={}).encode_ordinary


@lru_cache(maxsize=2)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens of a file of ranks, with the start and size of each id."""
    tokens = ranked_tokens(path)
    parts = [b""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        parts[rank] = token
    sizes = np.array([len(p) for p in parts])
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode(ids: np.ndarray, path: str) -> bytes:
    """The bytes that the ids stand for."""
    data, starts, sizes = token_bytes(path)
    return ranges(data, starts[ids], sizes[ids]).tobytes()
