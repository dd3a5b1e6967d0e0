"""Spelling variants: words of a corpus that lie one letter apart, grouped under the commonest form.

Two words that differ by one inserted, deleted or replaced letter share at least
one half of the word exactly. Every word is therefore looked up twice in an
FM-index of the vocabulary: its second half is matched from the end of a word,
then the search goes on to the front and may take one error; the same is done on
reversed words for the first half. A state of the search is an interval of
suffix ranks, and all words of a block move through it together.

Words meet by an ending that every exact half contains: of a word with n letters
the last (n - 1) / 2. An ending with many words is divided into blocks, each asked
by all words that ask for the ending, so an index holds about ``BLOCK_WORDS``. No
pair of words is built that isn't near.

Null and empty texts hold no words. Repeated rows count each time. An empty table,
or one without frequent words, gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words that one index holds.
BLOCK_WORDS = 20_000


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for every run of ``LETTERS`` in the texts, with A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))).alias("run"))
    cased = runs.groupBy("run").agg(F.count("*").alias("n"))
    return (cased.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _points(words: list[str]) -> np.ndarray:
    """Code points of the words, a zero before each and at the end."""
    return np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)


class WordIndex:
    """FM-index over distinct words in code-point order, each between delimiters."""

    def __init__(self, words: list[str]):
        text = _points(words)
        self.size, self.symbols = len(text), np.unique(text)[1:]
        # Delimiters rank by their position. So words keep their order, and no suffix is compared past its word.
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends), text + len(words) + 1)
        reach = 1
        while True:
            after = np.concatenate([rank[reach:], np.zeros(min(reach, self.size), np.int64)])
            order = np.lexsort((after, rank))
            new = np.concatenate([[True], (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)])
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(new)
            if new.all():
                break
            reach *= 2
        self.before = text[order - 1]  # the letter in front of each suffix, in suffix order
        places = np.argsort(self.before, kind="stable")
        self.keys = self.before[places] * self.size + places

    def extend(self, letter: np.ndarray | int, at: np.ndarray) -> np.ndarray:
        """Where an end of a suffix interval moves when ``letter`` is put in front."""
        return np.searchsorted(self.keys, letter * self.size + at)

    def fronts(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for every letter that stands in front of the suffixes of each interval.

        A short interval is read through; for a long one all letters are offered, whether they occur or not.
        """
        width = high - low
        wide = np.flatnonzero(width > 2 * len(self.symbols))
        width[wide] = 0
        at = np.repeat(low - np.concatenate([[0], np.cumsum(width)[:-1]]), width) + np.arange(width.sum())
        seen = np.unique(np.repeat(np.arange(len(low)), width) << 21 | self.before[at])
        which, letter = seen >> 21, seen & (1 << 21) - 1
        real = letter > 0
        return (np.concatenate([which[real], np.repeat(wide, len(self.symbols))]),
                np.concatenate([letter[real], np.tile(self.symbols, len(wide))]))


def near_words(words: list[str], queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, word) of all pairs one letter apart whose last ``exact`` letters of the query agree.

    ``words`` must be distinct and in code-point order.
    """
    index, letters = WordIndex(words), _points(queries)
    last, length = np.flatnonzero(letters == 0)[1:] - 1, np.fromiter(map(len, queries), np.int64, len(queries))
    none = np.zeros((3, 0), np.int64)
    # States are columns of (query, low, high): ``clean`` ones have met no error yet, ``spent`` ones have.
    clean, spent, found = np.array([np.arange(len(queries)), [0] * len(queries), [len(words) + 1] * len(queries)]), none, []

    def matched(states: np.ndarray, done: int) -> np.ndarray:
        q, low, high = states[:, length[states[0]] > done]
        letter = letters[last[q] - done]
        states = np.array([q, index.extend(letter, low), index.extend(letter, high)])
        return states[:, states[1] < states[2]]

    done = 0
    while clean.size or spent.size:
        changed = none
        open_now = clean[:, exact[clean[0]] <= done]
        if open_now.size:
            which, letter = index.fronts(open_now[1], open_now[2])
            q, low, high = open_now[:, which]
            other = np.array([q, index.extend(letter, low), index.extend(letter, high)])
            real = other[1] < other[2]
            other, letter = other[:, real], letter[real]
            spent = np.concatenate([spent, other], axis=1)  # the word has a letter more
            inside = length[other[0]] > done
            other, letter = other[:, inside], letter[inside]
            replaced = other[:, letters[last[other[0]] - done] != letter]
            changed = np.concatenate([replaced, open_now[:, length[open_now[0]] > done]], axis=1)  # or one less
        q, low, high = spent[:, length[spent[0]] == done]
        start, stop = index.extend(0, low), index.extend(0, high)
        found.append(np.array([q, start - 1])[:, start < stop])
        clean, spent = matched(clean, done), np.concatenate([matched(spent, done), changed], axis=1)
        order = np.lexsort(spent)
        spent = spent[:, order[np.concatenate([[True], np.diff(spent[:, order]).any(axis=0)])[:len(order)]]]
        done += 1
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else none
    return pairs[0], pairs[1]


def _search_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The near words of a block, summed up for every word that asks: their number and the commonest."""
    reverse = bool(rows["reversed"].iat[0])
    stored = rows[rows["stored"]].sort_values("shown")
    # Words with the same ending follow each other, since they look up the same intervals.
    asking = rows.drop_duplicates("shown").sort_values("shown", key=lambda shown: shown.str[::-1])
    words, queries = stored["shown"].tolist(), asking["shown"].tolist()
    length = asking["shown"].str.len().to_numpy(np.int64)
    # The halves make up the word: its second one in reading order, its first one in words read backwards.
    exact = length // 2 if reverse else length - length // 2
    q, w = near_words(words, queries, exact) if words else (np.zeros(0, np.int64),) * 2
    if reverse:  # pairs that also agree in the second half were found in reading order
        rest = (length - exact).tolist()
        new = np.array([not words[b].startswith(queries[a][:rest[a]]) for a, b in zip(q.tolist(), w.tolist(), strict=True)], bool)
        q, w = q[new], w[new]
    pairs = pd.DataFrame({"word": asking["word"].to_numpy()[q], "near": stored["word"].to_numpy()[w], "near_n": stored["n"].to_numpy()[w]})
    pairs = pairs.sort_values(["near_n", "near"], ascending=[False, True])
    best = pairs.drop_duplicates("word").set_index("word")
    best["n_near"] = pairs.groupby("word").size()
    return best.reset_index()[["word", "n_near", "near", "near_n"]]


def near_word_summary(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words are near each one, and the commonest of them (ties: the first in code-point order).

    ``words`` holds distinct words of two letters or more with their counts ``n``; words without near ones are absent.
    """
    ways = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed"))
    shown = ways.withColumn("shown", F.when(F.col("reversed"), F.reverse("word")).otherwise(F.col("word")))
    # A word stands under one ending and asks for those of words with a letter less, as many and a letter more.
    size, half = F.length("shown"), lambda n: F.floor(n / 2).cast("int")
    lengths = F.array_distinct(F.array(half(size - 2), half(size - 1), half(size)))
    keyed = shown.withColumn("letters", F.explode(lengths)).withColumns({
        "ending": F.right("shown", "letters"), "holds": F.col("letters") == half(size - 1)})
    # At most one row for each ``BLOCK_WORDS`` words.
    large = (keyed.where("holds").groupBy("reversed", "ending").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks"))
             .where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    asked = keyed.join(F.broadcast(large), ["reversed", "ending"], "left").withColumns({
        "own": F.pmod(F.xxhash64("word"), blocks), "block": F.explode(F.sequence(F.lit(0), blocks - 1))})
    shards = max(1, math.ceil(words.count() / BLOCK_WORDS))
    rows = asked.select("reversed", F.pmod(F.xxhash64("ending", "block"), F.lit(shards)).alias("shard"), "word", "n", "shown",
                        (F.col("holds") & (F.col("own") == F.col("block"))).alias("stored"))
    found = (rows.repartition(4 * shards, "reversed", "shard").groupBy("reversed", "shard")
             .applyInPandas(_search_block, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Every frequent word with its ``form`` and ``root``.

    ``form`` is the commonest word one letter away if it is at least ``ratio``
    times as common, else null; ``root`` is where the forms lead in the end, the
    word itself if it has none. With them come the word's count ``n``, the number
    of words near it ``n_near`` and the form's count ``form_n``. ``ratio`` must be
    above 1, so that forms can't lead in a circle.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "words")
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    words = stored(count_words(docs, text, min_letters, min_count))
    common = F.col("near_n") >= ratio * F.col("n")
    known = stored(words.join(near_word_summary(words), "word", "left").select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")))
    # A form is ``ratio`` times as common as its word, which bounds the steps to the root; each round doubles those taken.
    roots, most = known.where("form IS NOT NULL").select("word", F.col("form").alias("root")), words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
