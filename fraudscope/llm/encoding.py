"""Whole-text encoding with a byte-level BPE tokenizer file, fast on repeated words.

The tokenizers library encodes; this module only remembers what it returned.
A byte-level tokenizer with the usual split pattern never lets a token cross
from a printing character to a space, so a text may be cut at its single spaces
and the ids of the parts joined. Each worker keeps a bounded memory of parts.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then ASCII punctuation without the apostrophe, which can begin a token of letters.
_WORD = re.compile(f"([{_LETTERS}]*)([!-&(-/:-@\\[-`{{-~]*)")
_CUT = re.compile(r"(?<=\S)(?= \S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_tokenizer(spark: SparkSession, path: str):
    """Broadcast the file's text (a few MB at most), so that workers need no shared folder."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class _Memo(dict):
    """A dictionary that fills itself. Once it holds ``limit`` entries, those not
    asked for again while it fills anew are forgotten."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= 40:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class _Uneven(Exception):
    """White space beside a space: the text can't be cut at every space."""


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """``ids(text)``: the token ids of a whole text as little-endian unsigned 32-bit integers.

    With ``plain``, the strings of special tokens are text like any other.
    """

    def __init__(self, tokenizer_json: str, limit: int = 400_000, plain: bool = False):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain
        self.gives_back_bytes = self._tokenizer.normalizer is None
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.n_ids = self._tokenizer.get_vocab_size()
        self._model, self._letters = self._tokenizer.model, byte_letters()
        self._packed = [i.to_bytes(4, "little") for i in range(self.n_ids)]
        self._newline = self._library("\n")
        self._after_space = _Memo(lambda part: self._part(" ", part), limit)
        self._at_start = _Memo(lambda part: self._part("", part), limit // 8)

    def _library(self, text: str) -> bytes:
        return b"".join([self._packed[i] for i in self._tokenizer.encode(text, add_special_tokens=False).ids])

    def _word(self, word: str) -> bytes:
        """Ids of what the split pattern leaves whole."""
        letters = word.encode().decode("latin-1").translate(self._letters)
        return b"".join([self._packed[t.id] for t in self._model.tokenize(letters)])

    def _part(self, before: str, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _Uneven
        memo = self._after_space if before else self._at_start
        if m := _WORD.fullmatch(part):
            return memo[m[1]] + self._at_start[m[2]] if m[1] and m[2] else self._word(before + part)
        lines = part.split("\n")
        if len(lines) > 1 and all(x and not any(map(str.isspace, x)) for x in lines):
            return self._newline.join([memo[lines[0]], *(self._at_start[x] for x in lines[1:])])
        return self._library(before + part)

    def ids(self, text: str | None, spaced: bool = False) -> bytes:
        """The ids of ``text``, with a space before it if ``spaced``; none for an empty text."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return (self._after_space if spaced else self._at_start)[first] + b"".join(map(self._after_space.__getitem__, rest))
        except _Uneven:
            return b"".join(map(self._library, _CUT.split(" " + text if spaced else text)))

    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        values = {letter: byte for byte, letter in self._letters.items()}
        tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self.n_ids)]
        return [bytes(values[x] for x in t) if all(x in values for x in t) else t.encode() for t in tokens]


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, plain: bool = False) -> TextEncoder:
    """One encoder for each tokenizer and worker process."""
    return TextEncoder(tokenizer_json, plain=plain)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Small pieces of each batch, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
