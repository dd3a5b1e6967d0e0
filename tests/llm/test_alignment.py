"""Aligned tokens against a plain comparison of all token pairs, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from fraudscope.llm import alignment
from fraudscope.llm.encoding import byte_letters, tokenizer_file


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_give_the_same_links(work):
    rng = random.Random(work)
    for _ in range(100):
        size = rng.randint(1, 50)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(0, size - 1)), size}) for _ in "ab")
        want = [(i, j, int(x == y)) for i, x in enumerate(a) for j, y in enumerate(b)
                if max([0, *a][i], [0, *b][j]) < min(x, y)]
        assert list(zip(*alignment.overlaps(np.array(a), np.array(b), work))) == want


def plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    """The same result by comparing every token of one tokenizer with every token of the other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    values = {letter: byte for byte, letter in byte_letters().items()}
    links, groups, sizes = {}, {}, {}
    for key, text in texts.items():
        a = [(i, bytes(values[x] for x in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or any(b"".join(t for _, t in x) != (" " + text).encode() for x in (a, b)):
            a = b = []
        ends_a, ends_b = ([sum(len(t) for _, t in x[:i + 1]) for i in range(len(x))] for x in (a, b))
        links[key] = [(a[i][0], b[j][0]) for i in range(len(a)) for j in range(len(b))
                      if max([0, *ends_a][i], [0, *ends_b][j]) < min(ends_a[i], ends_b[j])]
        cuts = [0, *sorted({*ends_a} & {*ends_b})]
        groups[key] = ";".join("|".join(",".join(str(i) for (i, _), e in zip(x, ends) if s < e <= stop) for x, ends in ((a, ends_a), (b, ends_b)))
                               for s, stop in zip(cuts, cuts[1:]))
        sizes[key] = (len(a), len(b), len(cuts) - 1, len(links[key]))
    count = Counter(p for found in links.values() for p in set(found))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return {k: (*sizes[k], groups[k], sum(count[p] == most[p[0]] for p in links[k]), sum(count[p] for p in links[k])) for k in texts}


def test_texts_match_a_plain_comparison(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    parts = ["river", "Straße", "naïve", "don't", "  ", "\n", "12345", "<|endoftext|>", "😀", "tokenization", "a" * 30, "</s>", "x\t", "été,", "漢字"]
    texts = {i: " ".join(rng.choices(parts, k=rng.randint(1, 25))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "with ▁ inside", 66: "with▁size", 63: texts[0], 64: " led by a space", 65: "\x00"}
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 10**9)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    path = f"{tmp_path}/aligned"
    alignment.align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).write.parquet(path)
    found = alignment.rate_links(spark.read.parquet(path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(texts) and len(found) == len(texts)
    assert alignment.rate_links(spark.read.parquet(path).where("false")).count() == 0


def test_query_returns_digests(spark):
    from fraudscope.llm.queries import align_tokenizers

    found = align_tokenizers(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001")
    rows = found.where("n_a > 0").limit(50).collect()
    assert found.columns[-1] == "groups_sha256" and all(len(r.groups_sha256) == 64 and r.n_groups <= r.n_links for r in rows)
