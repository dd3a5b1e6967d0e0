"""Line-first quality cleaning, in DataFrame expressions only.

Every line of a text is judged on its own: punctuation (symbols or exclamation
marks between the words, or a long line without any punctuation), navigation
(menus of short entries between separators) and boilerplate (legal and site
phrases). Failing lines are removed, and a text that loses too much of itself
that way is rejected as a whole. A second set of counts describes the whole
text before cleaning and rejects very short and very repetitive texts.

A null or empty text has no words: all counts are 0, the cleaned text is empty
and the document is rejected as too short. Repeated rows are judged alike, each
on its own, and columns that the input already has are kept unless the result
has one of the same name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
SEPARATORS = "|»›•·"
WORD = r"[^\x20\x09-\x0D]"
#: Phrases of site furniture and legal notices, lower case.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy",
    "use cookies", "enable javascript", "lorem ipsum", "click here", "subscribe to our newsletter",
    "licensed under", "permission is hereby granted", "without warranty",
)


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once and not at every mention."""
    return F.transform(F.array(value), body)[0]


def spaced(text: Column) -> Column:
    """The text with each ASCII white-space character as one space; empty for null."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.coalesce(text, F.lit("")))


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more.

    Windows are sorted by hash together with their position, so that equal ones
    become neighbours; the cost is that of a sort however repetitive the text is.
    A first sort, of numbers that hold part of the hash and the position, finds
    the few windows worth sorting by the whole hash.
    """
    bits = 20
    low = (1 << bits) - 1
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]))

    def likely(h: Column) -> Column:
        """Positions of windows that share most of their hash with another; all in a huge text."""
        packed = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
        near = lambda x, y: F.coalesce(F.shiftright(x.bitwiseXOR(y), bits) == 0, F.lit(False))
        found = _let(packed, lambda s: F.transform(
            F.filter(s, lambda x, j: near(x, F.get(s, j + 1)) | near(x, F.get(s, j - 1))),
            lambda x: x.bitwiseAND(F.lit(low)).cast("int")))
        return F.when(F.size(h) <= low, found).otherwise(F.transform(h, lambda x, i: i))

    def again(h: Column) -> Column:
        ranked = F.sort_array(F.transform(likely(h), lambda i: F.struct(F.get(h, i).alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        return F.sort_array(_let(ranked, lambda r: F.transform(
            F.filter(r, lambda x, j: same(x, F.get(r, j + 1)) | same(x, F.get(r, j - 1))), lambda x: x["i"])))

    # Each start covers `size` words, or fewer when the next one begins before its end.
    return _let(_let(hashes, again), lambda s: F.aggregate(
        F.transform(s, lambda p, j: F.least(F.get(s, j + 1) - p, F.lit(size))), F.lit(0), lambda total, n: total + n))


def line_fails(line: Column) -> Column:
    """Whether a line is noise, a menu, boilerplate or a long run of words without punctuation."""
    length = F.length(line)
    noise = 10 * F.regexp_count(line, F.lit("[#*$%&<>!]")) > length
    menu = _let(F.regexp_count(line, F.lit(f"[{SEPARATORS}]")), lambda n: (n >= 2) & (25 * n > length))
    boilerplate = _let(F.lower(line), lambda x: reduce(
        lambda a, b: a | b, [F.contains(x, F.lit(p)) for p in BOILERPLATE]))
    unpunctuated = (length > 200) & ~line.rlike("[.,;:!?…。，、！？]")
    return noise | menu | unpunctuated | boilerplate


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _with_once(frame: DataFrame, own: list[Column], **columns: Column) -> DataFrame:
    """``own`` and new columns, each computed once per row.

    They pass through a generator of one row, since a filter on a plain
    projection would be pushed below it and repeat every expression it mentions.
    """
    return frame.select(*own, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: float = 0.5,
                max_lost: float = 0.3) -> DataFrame:
    """Judge each row's text by its lines and add the verdict.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word, equal to an earlier line) and ``n_repeat_words`` describe
    the text as it came; ``base_failed`` is true below ``min_words`` words or with
    more than ``max_repeated`` of them in repeated three-word windows.
    ``lost_share`` is the share of characters in failing lines, ``clean_text``
    the text without them, and ``kept`` is true for a text that passes the counts
    and loses at most ``max_lost``.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_share", "clean_text",
             "base_failed", "kept")
    own = [F.col(_quoted(c)) for c in docs.columns if c not in added]
    whole = F.coalesce(docs[text], F.lit(""))
    parts = _with_once(docs, own, _text=whole, _pieces=F.split(spaced(whole), " "),
                       _lines=F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD)))
    judged = _with_once(
        parts, own, _text=F.col("_text"), _n_pieces=F.size("_pieces"), _words=F.filter("_pieces", lambda w: w != ""),
        _lines=F.col("_lines"), _good=F.filter("_lines", lambda x: ~line_fails(x)))
    chars = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + F.length(x))
    counted = _with_once(
        judged, own, n_words=F.size("_words").cast("long"),
        word_chars=(F.length("_text") - F.col("_n_pieces") + 1).cast("long"),
        n_symbols=F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=repeated_window_words(F.col("_words")).cast("long"),
        lost_share=F.coalesce(F.lit(1.0) - F.try_divide(chars("_good"), chars("_lines")), F.lit(0.0)),
        clean_text=F.array_join("_good", "\n"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return counted.select("*", failed.alias("base_failed"), (~failed & (F.col("lost_share") <= max_lost)).alias("kept"))
