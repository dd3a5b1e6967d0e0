"""Near words against a plain comparison, on made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fraudscope.llm import spelling


def near(a: str, b: str) -> bool:
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:])


@pytest.mark.parametrize("seed", range(10))
def test_index_finds_words_with_the_same_ending(seed):
    rng = random.Random(seed)
    words = sorted({"".join(rng.choices("abé"[:2 + seed % 2], k=rng.randint(5, 9))) for _ in range(150)})
    exact = np.array([len(w) // 2 for w in words])
    q, w = spelling.near_words(words, words, exact)
    want = {(a, b) for a in words for b in words if near(a, b) and b.endswith(a[len(a) - len(a) // 2:])}
    assert {(words[a], words[b]) for a, b in zip(q, w)} == want and len(q) == len(want)


def test_words_of_divided_blocks_meet(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)  # also shared by the planning code in this process
    rng = random.Random(5)
    words = {"".join(rng.choices("ab", k=rng.randint(5, 8))): rng.randint(3, 9) for _ in range(150)}
    found = spelling.near_word_summary(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    want = {w: [(-words[v], v) for v in words if near(w, v)] for w in words}
    assert {r.word: (r.n_near, r.near, r.near_n) for r in found} == {
        w: (len(v), min(v)[1], -min(v)[0]) for w, v in want.items() if v}


def test_forms_lead_to_a_root(spark):
    texts = ["Spelling spelling " * 20, "speling " * 8 + "SPELING", "spelng " * 4, None, "", "ab " * 50, "window window window"]
    docs = spark.createDataFrame([(t, 1) for t in [*texts, "spelng"]], "text string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert found == {"spelling": (None, "spelling", 40, 1, None), "speling": ("spelling", "spelling", 9, 2, 40),
                     "spelng": (None, "spelng", 5, 1, None), "window": (None, "window", 3, 0, None)}
    more = docs.union(spark.createDataFrame([("speling " * 3, 1)], docs.schema))
    found = {r.word: (r.form, r.root) for r in spelling.spelling_variants(more).collect()}
    assert found["spelng"] == ("speling", "spelling")
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def test_very_long_words(spark):
    words = ["a" * 3000, "b" + "a" * 3000, "c" * 2999]
    found = spelling.near_word_summary(spark.createDataFrame([(w, 3) for w in words], "word string, n long")).collect()
    assert {r.word[0]: r.near[0] for r in found} == {"a": "b", "b": "a"}
