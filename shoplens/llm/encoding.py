"""Token ids of whole texts, encoded chunk by chunk.

A text is cut before its blanks. Tokenizers split a text into words, numbers, other signs
and white space before they merge, and no such piece spans two chunks, so the ids of a text
are those of its chunks in turn. Most chunks of a corpus are repeats: each worker encodes a
chunk once and looks its ids up afterwards.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoplens.llm.workers import worker_cache

# The characters of Unicode's White_Space property, as a character class.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A run of other characters with the one blank before it, or white space.
CHUNK = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

# A blank that can share a piece with the white space after it.
WIDE_GAP = re.compile(f" (?:[{WHITE_SPACE}]|\\Z)")

# How byte-level tokenizers split a text: words, numbers, contractions, other signs, white space.
PIECES = (
    r" ?[\p{L}]+| ?[\p{N}]+|'(?:[stmd]|re|ve|ll)"
    rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)

# Characters outside the blocks on whose letters and digits all versions of Unicode agree.
UNSETTLED = re.compile(r"[^\0-\u052f\u1e00-\u206f\u20a0-\u9fff\uac00-\ud7a3]")

# Chunks a worker remembers before it starts afresh, and their characters at most; these bound
# its memory, not the result.
REMEMBERED, LONGEST = 600_000, 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def settled_pattern(pattern: str) -> re.Pattern:
    """``pattern`` for texts without UNSETTLED characters, its letters and digits spelt out.

    ``re`` finds a character of such a class by one look into a table. The classes must
    stand in brackets.
    """
    members = {"L": "", "N": ""}
    for kind, run in itertools.groupby(map(chr, range(0xD7A4)), lambda c: unicodedata.category(c)[0]):
        if kind in members:
            first, *_, last = itertools.chain.from_iterable((c, c) for c in run)
            members[kind] += f"{first}-{last}"
    return re.compile(pattern.replace(r"\p{L}", members["L"]).replace(r"\p{N}", members["N"]).replace(r"\s", WHITE_SPACE))


class _KnownIds(dict):
    """Ids of chunks as bytes; a chunk is split and encoded when it is first looked up."""

    def __init__(self, split: Callable[[str], list[str]], encode_piece: Callable[[str], Iterable[int]], remembered: int):
        self._split, self._encode_piece, self._remembered = split, encode_piece, remembered

    def __missing__(self, chunk: str) -> bytes:
        pieces = self._split(chunk)
        if len(pieces) == 1:
            return self._keep(chunk, pieces[0])
        return self._remember(chunk, b"".join([self.get(piece) or self._keep(piece, piece) for piece in pieces]))

    def _keep(self, chunk: str, piece: str) -> bytes:
        return self._remember(chunk, array("I", self._encode_piece(piece)).tobytes())

    def _remember(self, chunk: str, ids: bytes) -> bytes:
        if len(chunk) <= LONGEST:
            if len(self) >= self._remembered:
                self.clear()
            self[chunk] = ids
        return ids


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, chunk by chunk.

    ``cut`` gives the chunks of a text, ``split`` the pieces of a chunk and ``encode_piece``
    the ids of a piece. The ids of up to ``remembered`` chunks and pieces are kept.
    """

    def __init__(
        self,
        cut: Callable[[str], list[str]],
        split: Callable[[str], list[str]],
        encode_piece: Callable[[str], Iterable[int]],
        remembered: int = REMEMBERED,
    ):
        self._cut, self._ids = cut, _KnownIds(split, encode_piece, remembered)

    def encode(self, texts: Iterable[str]) -> Iterable[bytes]:
        for text in texts:
            yield b"".join(map(self._ids.__getitem__, self._cut(text)))


def cut_before_blanks(text: str) -> list[str]:
    """The chunks of ``text`` for tokenizers that keep a blank with the word after it."""
    if "\0" in text or WIDE_GAP.search(text):
        return CHUNK.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def cut_lower_case(text: str) -> list[str]:
    """The lower-case chunks of ``text`` for tokenizers that drop white space.

    Chunks with UNSETTLED characters stay as they are, for the tokenizer to lower.
    """
    if text.isascii():
        return text.lower().split(" ")
    if UNSETTLED.search(text):
        return [c if UNSETTLED.search(c) else _lower(c) for c in text.split(" ")]
    return _lower(text).split(" ")


def _lower(text: str) -> str:
    # The tokenizer lower-cases letter by letter, so a final sigma becomes a plain one.
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


def json_encoder(path: str) -> Encoder:
    """The encoder of a ``tokenizers`` JSON file; strings of special tokens are plain text."""
    return worker_cache(path, lambda: _load_encoder(path))


def _load_encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    cut, pattern = cut_before_blanks, PIECES
    if tokenizer.model.end_of_word_suffix:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)["pre_tokenizer"]["pretokenizers"]
        cut, pattern = cut_lower_case, rules[0]["pattern"]["Regex"]
    find, merge = settled_pattern(pattern).findall, tokenizer.model.tokenize
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def split(chunk: str) -> list[str]:
        if chunk.isascii():
            return [chunk] if chunk.isalpha() else find(chunk)
        return [chunk] if UNSETTLED.search(chunk) else find(chunk)

    def encode(piece: str) -> list[int]:
        if piece.isascii() and piece.isprintable():
            return [token.id for token in merge(piece.replace(" ", "\u0120"))]
        if UNSETTLED.search(piece):
            return tokenizer.encode(piece, add_special_tokens=False).ids
        return [token.id for token in merge(spell(piece)[0][0])]

    return Encoder(cut, split, encode)
