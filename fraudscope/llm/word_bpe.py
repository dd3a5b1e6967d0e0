"""BPE encoding of words by a walk over their trie.

In a BPE encoding every token pair is what merging gives for the two tokens'
letters alone, and each prefix of a word has one encoding. So the last token of
a prefix, with the encoding of what precedes that token, is the encoding of the
prefix. New words are inserted into a trie and the walk hands each node's last
token down: what words have in common is encoded once.

For tokenizer files with lower-cased text, word ends and no decoder. Whatever is
not plain letters, digits and ASCII marks is normalised and split by the tokenizers
library. Null and empty texts have no tokens.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import byte_letters, ship_tokenizer, slices

_PLAIN = re.compile("[\t-\r!-~À-ÖØ-öø-ÿ]*")
_SPLIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\\sa-zß-öø-ÿ0-9]+")


class WordEncoder:
    """Encodes texts whose tokenizer drops white space and marks word ends."""

    def __init__(self, tokenizer_json: str, limit: int = 400_000):
        from tokenizers import Tokenizer

        self._tokenizer, self.limit = Tokenizer.from_str(tokenizer_json), limit
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self._end = model["end_of_word_suffix"]
        self._vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._letters = byte_letters()
        self._longest = max(8, *map(len, self._vocab))
        self._words: dict[str, tuple[str, str, int]] = {}
        self._parts: dict[str, tuple[str, str, int]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._last: dict[str, str] = {}

    def _merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: join the pair of lowest rank until none is left."""
        while len(symbols) > 1:
            rank, at = min((self._ranks.get(p, 1 << 30), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 30:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self._end)
        return [*body[:-1], body[-1] + token[len(body):]]

    def _meet(self, left: str, right: str) -> bool:
        """Whether the letters of two neighbouring tokens merge to just these two."""
        pair = (left, right)
        if len(self._pairs) >= 2 * self.limit:
            self._pairs.clear()
        known = self._pairs[pair] = (pair not in self._ranks and
                                     self._merge(self._symbols(left) + self._symbols(right)) == [left, right])
        return known

    def _last_token(self, tail: str, last: list[str]) -> str:
        """The last token of a prefix, given those of all shorter ones and as many of its letters as a token can have."""
        vocab, pairs, letters = self._vocab, self._pairs, len(last)
        skipped = max(0, letters - self._longest)
        for start in range(skipped, letters):
            token = tail[start - skipped:]
            if token in vocab:
                known = pairs.get((last[start], token)) if start else self._alone(token)
                if self._meet(last[start], token) if known is None else known:
                    return token
        raise ValueError(f"the vocabulary has no token that ends {tail!r}")

    def _alone(self, token: str) -> bool:
        symbols = self._symbols(token)
        return len(symbols) == 1 or self._merge(symbols) == [token]

    def encode_words(self, words: set[str]) -> dict[str, list[str]]:
        """The tokens of each word, given in byte letters."""
        root: dict = {}
        for word in words:
            node = root
            for letter in word[:-1]:
                node = node.setdefault(letter, {})
            node[word[-1] + self._end] = word
        if len(self._last) > self.limit:
            self._last.clear()
        out: dict[str, list[str]] = {}
        last: list[str] = []  # last[i]: the last token of the path's first i letters
        stack: list[tuple] = [(root, "", 0)]
        while stack:
            node, tail, depth = stack.pop()
            del last[depth:]
            if isinstance(node, str):
                last.append(self._last_token(tail, last))
                tokens, at = [], depth
                while at:
                    tokens.append(last[at])
                    at -= len(last[at]) - (len(self._end) if at == depth else 0)
                out[node] = tokens[::-1]
                continue
            if not depth:
                last.append("")
            elif depth > 8:
                last.append(self._last_token(tail, last))
            elif (known := self._last.get(tail)) is not None:
                last.append(known)
            else:
                last.append(self._last_token(tail, last))
                self._last[tail] = last[-1]
            kept = tail if depth < self._longest else tail[1:]
            stack += [(child, kept + letter, depth + 1) for letter, child in node.items()]
        return out

    def _split(self, part: str) -> list[str]:
        """Words of a part without white space at a space: what the tokenizer would encode alone."""
        if _PLAIN.fullmatch(part):
            found = _SPLIT.findall(part.lower())
        else:
            text = self._tokenizer.normalizer.normalize_str(part)
            return [w for w, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return [w if w.isascii() else w.encode().decode("latin-1").translate(self._letters) for w in found]

    def learn(self, texts: list[str]) -> None:
        """Encode the parts of these texts that are new."""
        parts = {p for t in texts for p in t.split(" ")}
        if len(self._parts) > self.limit:  # keep what is in use
            self._parts = {p: self._parts[p] for p in parts if p in self._parts}
        if len(self._words) > self.limit:
            self._words = {}
        pieces = {p: self._split(p) if not any(x in p for x in self._special) else [
            w for x in self._cut_special.split(p) if x for w in ([x] if x in self._special else self._split(x))]
            for p in parts if p not in self._parts}
        for special, number in self._special.items():
            self._words[special] = (str(number), special, 1)
        known = self._words
        for word, tokens in self.encode_words({w for found in pieces.values() for w in found if w not in known}).items():
            known[word] = (" ".join([str(self._vocab[t]) for t in tokens]), " ".join(tokens), len(tokens))
        for part, found in pieces.items():
            if len(found) == 1:
                self._parts[part] = known[found[0]]
            else:
                each = [known[w] for w in found]
                self._parts[part] = (" ".join([k[0] for k in each]), " ".join([k[1] for k in each]), sum([k[2] for k in each]))

    def encode(self, text: str) -> tuple[str, str, int]:
        """Space-joined ids, the decoded text and the number of tokens; call ``learn`` first."""
        ids, decoded, n = zip(*map(self._parts.__getitem__, text.split(" ")), strict=True)
        if 0 in n:  # parts without a token take no separator
            ids, decoded = filter(None, ids), filter(None, decoded)
        return " ".join(ids), " ".join(decoded), sum(n)


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process."""
    return WordEncoder(tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every row: decimal ids joined by spaces, and the text they decode to."""
    shipped = ship_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped.value)
        for batch in slices(batches, 2048):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            encoder.learn(texts)
            ids, decoded, n = zip(*map(encoder.encode, texts), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                                              pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])

    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids string, decoded string"))
