"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, keys and passwords below are made up for these tests.
"""

from __future__ import annotations

import collections
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fraudscope.llm import encoding, language, line_cleaning, packing, repeated_windows, secret_scan, simhash
from fraudscope.llm import token_files, url_filter, word_bpe
from fraudscope.llm.inner_product import top_inner_products
from fraudscope.llm.repeated_windows import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, marks string, kept boolean"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ärger", "naïve", "x<|endoftext|>", "it's", "日本", "42", "a,", "b.\nc", "end.", "Zoë"]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(25)]
    passage = " ".join(f"w{i}" for i in range(60))
    odd = [None, "", " ", "\n\t ", "one", "one two", "a  b \n c", "The " * 90, passage, "pre " + passage + " post",
           passage + "\n" + passage, base[0], base[0], base[1] + " more", "\x1cctrl\x85 a", "x" * 5000]
    return base + odd


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with columns whose names clash with those that operators add."""
    rows = [(i, t, "en", "own", True) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_line_cleaning_counts(docs, empty):
    got = by_id(line_cleaning.clean_lines(docs))
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        assert row.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
    assert line_cleaning.clean_lines(empty).count() == 0


def test_line_cleaning_rejects_menus_and_keeps_prose(spark):
    prose = ". ".join(f"Sentence{i} has word{i} and number {i * i}" for i in range(20)) + "."
    menu = " | ".join(f"entry{i}" for i in range(80))
    rows = by_id(line_cleaning.clean_lines(spark.createDataFrame(
        [(1, prose), (2, menu), (3, prose + "\nAll rights reserved.")], "doc_id bigint, text string")))
    assert [rows[i].kept for i in (1, 2, 3)] == [True, False, True]
    assert rows[3].clean_text == prose


def test_near_duplicate_groups(docs, empty):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [fingerprint(t) for t in _texts()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = by_id(simhash.near_duplicate_groups(docs))
    assert [got[i].fingerprint % 2 ** 64 for i in range(len(prints))] == prints
    assert [got[i].component_id for i in range(len(prints))] == group
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_divided_shards_lose_no_link(spark):
    rng = np.random.default_rng(2)
    values = {int(7) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (300, 2))}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = simhash.near_links(prints, 3, shard_limit=20)
    whole = simhash.near_links(prints, 3)
    groups = [{(r.node, r.component) for r in simhash.connected_components(x).collect()} for x in (links, whole)]
    assert groups[0] == groups[1] and groups[0]


def test_links_count_all_64_bits(spark):
    rng = np.random.default_rng(3)
    bases = [int(x) for x in rng.integers(0, 1 << 64, 100, np.uint64)]
    values = sorted({b ^ flip for b in bases for flip in (0, 1 << 63 | 1, 1 << 62 | 1 << 63 | 1 << 20)})
    signed = [v - (v >> 63 << 64) for v in values]
    group = list(range(len(values)))
    for _ in range(3):
        group = [min(group[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= 3) for v in values]
    pairs = list(simhash.BKTree(np.array(signed)).search(np.array(signed), 3))
    assert sum(len(a) for a, _ in pairs) == sum((v ^ w).bit_count() <= 3 for v in values for w in values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 3)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    same = lambda names: {frozenset(i for i, x in enumerate(names) if x == n) for n in names}
    assert same([found.get(v, v) for v in signed]) == same(group)


def test_repeated_windows(docs, empty):
    got, seen = by_id(remove_repeats(docs)), set()
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))
        assert got[i].kept_text == " ".join(w for w, g in zip(words, gone) if not g)
    assert remove_repeats(empty).count() == 0


def test_common_phrase_fills_no_bucket(spark):
    rng = random.Random(6)
    fresh = lambda n: " ".join(f"u{rng.getrandbits(60)}" for _ in range(n))
    phrases = [fresh(6) for _ in range(3000)]
    phrase = phrases[int(repeated_windows.Words([p.encode() for p in phrases], 6).minimisers().argmin())]
    texts = [f"{fresh(14)} {phrase} {fresh(14)}" for _ in range(400)]
    texts += [fresh(3) + " " + texts[5], texts[9]]  # repeats whose windows hold the phrase
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7).persist()
    largest = lambda limit: repeated_windows._bucketed(rows, 20, 20, limit).groupBy("bucket").count().agg(F.max("count")).first()[0]
    assert largest(1000) >= 400 and largest(50) <= 50
    spans = [{(r.doc_id, r.start + i) for r in repeated_windows.repeated_spans(rows, bucket_strings=n).collect()
              for i in range(r.windows)} for n in (50, 1000)]
    assert spans[0] == spans[1] == {(400, 3 + i) for i in range(15)} | {(401, i) for i in range(15)}


@pytest.fixture(scope="module")
def byte_tokenizer():
    from tokenizers import Tokenizer

    path = encoding.tokenizer_file("byte_bpe_50k.json")
    return path, Tokenizer.from_file(path)


def test_token_files_round_trip(spark, docs, empty, byte_tokenizer, tmp_path):
    path, tokenizer = byte_tokenizer
    token_files.write_token_files(docs, f"{tmp_path}/ids", path, end_id=2, block_tokens=500)
    got, start = by_id(token_files.read_token_files(spark, f"{tmp_path}/ids")), 0
    for i, text in enumerate(_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("n,step", [(1, 5), (500, 900), (5000, 3), (3000, 1)])
def test_elias_fano_select(n, step):
    rng = np.random.default_rng(n)
    values = np.cumsum(rng.integers(0, step, n))
    stored = token_files.EliasFano.encode(values)
    assert stored.select(np.arange(n)).tolist() == values.tolist()
    for some in ([0], [n - 1], rng.integers(0, n, 7)):  # any order, repeats included
        assert stored.select(np.array(some)).tolist() == values[some].tolist()
    assert 8 * len(stored.high) <= 3 * n + 8 * token_files.STRIDE


def test_packing_holds_every_id_once(docs, empty, byte_tokenizer):
    path, tokenizer = byte_tokenizer
    pieces = packing.pack_documents(docs, path, end_id=1, limits=packing.Limits(256, 16, 256)).collect()
    for i, text in enumerate(_texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256 and len(parts) <= 16
    assert packing.pack_documents(empty, path, end_id=1).count() == 0


def test_packing_keeps_every_limit_without_cuts():
    rng = np.random.default_rng(4)
    tokens = rng.integers(1, 100, 400)
    loss = rng.integers(0, tokens + 1)
    limits = packing.Limits(100, 3, 60)
    loss = np.minimum(loss, 60)
    placed = packing.place(tokens, loss, limits, cut=False)
    assert sorted(p.example for p in placed) == list(range(400))
    for sequence in {p.sequence for p in placed}:
        inside = [p.example for p in placed if p.sequence == sequence]
        assert tokens[inside].sum() <= 100 and loss[inside].sum() <= 60 and len(inside) <= 3


def test_loss_bearing_tokens_are_limited(spark, byte_tokenizer):
    # Made-up instruction data: questions of many lengths, and answers that take the last tokens.
    rows = [(i, "word " * (7 * i % 90), None if i % 11 == 0 else 5 * i % 60) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, answer int")
    limits = packing.Limits(128, 6, 40)
    pieces = packing.pack_documents(df, byte_tokenizer[0], end_id=1, limits=limits, loss="answer").collect()
    used = collections.defaultdict(lambda: np.zeros(3, int))
    for p in pieces:
        answer = rows[p.doc_id][2]
        quiet = p.doc_tokens - min(p.doc_tokens if answer is None else answer, p.doc_tokens)
        used[p.sequence_id] += (p.length, 1, max(0, p.start + p.length - max(p.start, quiet)))
    assert all((x <= limits).all() for x in used.values()) and max(x[2] for x in used.values()) == 40
    assert sum(x[0] for x in used.values()) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_very_long_words_are_encoded_like_short_ones():
    from tokenizers import Tokenizer

    path = encoding.tokenizer_file("word_bpe_49k.json")
    word = "".join(random.Random(2).choices("etaoinshrdlu", k=300_000))
    with open(path, encoding="utf-8") as file:
        encoder = word_bpe.WordEncoder(file.read())
    started = time.monotonic()
    encoder.learn([word])
    assert time.monotonic() - started < 30
    assert encoder.encode(word)[0].split() == [str(i) for i in Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids]


def test_word_bpe_equals_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = encoding.tokenizer_file("word_bpe_49k.json")
    tokenizer, got = Tokenizer.from_file(path), by_id(word_bpe.encode_and_decode(docs, path))
    for i, text in enumerate(_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids) == (len(ids), " ".join(map(str, ids)))
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_and_decode(empty, path).count() == 0


def test_secrets():
    random_key = "q7Zt2LmX9vB4nR8sK1wY6cJ3"  # made up
    text = f'é password = "hunter22" AKIA{"A1B2" * 4} {"0af9" * 6} bearer {random_key} key zzzzzzzzzzzzzzzzzzzzzzzz1'
    found = secret_scan.find_secrets(text)
    assert [secret_scan.KINDS[s.kind] for s in found] == ["assign", "access", "hex", "novel"]
    assert text[found[0].start:found[0].end] == 'password = "hunter22'
    assert text[found[3].start:found[3].end] == random_key
    assert random_key not in secret_scan.redact(text, found)
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("token: ab") == []


def test_repeated_and_hex_secrets():
    rng = random.Random(8)
    token = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40))  # made up
    text = "".join(f'curl -H "Authorization: Bearer {token}" https://example.org/{x}\n' for x in ("users", "orders"))
    found = secret_scan.find_secrets(text)
    assert [text[s.start:s.end] for s in found] == [token, token]
    assert token not in secret_scan.redact(text, found)
    upper = "".join(rng.choices("0123456789ABCDEF", k=128))  # made up
    assert [s.end - s.start for s in secret_scan.find_secrets(f"private key {upper}")] == [128]
    assert secret_scan.find_secrets("key " + "item-0001-" * 12 + "x") == []


def test_secrets_that_are_easily_missed():
    rng = random.Random(11)
    key = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=36))  # made up
    parts = ".".join("".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=k)) for k in (24, 40, 43))
    for text in (f"bearer {key} " + "and so on, line by line. " * 40 + f"It reads {key} again.",
                 f"secret for service-account-production-europe: {key}", f'"signing key":\n        "{key}"', f"Bearer {parts}"):
        left = secret_scan.redact(text, secret_scan.find_secrets(text))
        assert key not in left and not any(p in left for p in parts.split(".")), left
    plain = "The secret is in configuration-of-the-database-2024 and its documentation/page/number/12."
    assert secret_scan.find_secrets(plain) == []


def test_secret_patterns_match_a_plain_search():
    """Texts of random pieces, searched letter by letter."""
    rng = random.Random(12)
    pieces = ["password", "PassWord", "api_key", "apikey", "token", '"', "'", " ", "  ", ":", "=", "AKIA", "A1B2C3D4", "0af9c2", "é", "\n", "x", "/+_.", "hunter"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def run(text: str, at: int, allowed: str) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assigned(text: str, at: int) -> tuple[int, int] | None:
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(word)].lower() == word and text[at:at + len(word)].isascii():
                i = at + len(word)
                i += text[i:i + 1] in ("'", '"') and i < len(text)
                i = run(text, i, " ")
                if text[i:i + 1] not in (":", "=") or i >= len(text):
                    return None
                i = run(text, i + 1, " ")
                i += text[i:i + 1] in ("'", '"') and i < len(text)
                end = run(text, i, letters + "+/_.=-")
                return (end, end - i) if end > i else None
        return None

    for _ in range(400):
        text, want, at = "".join(rng.choices(pieces, k=rng.randint(1, 40))), [], {"assign": 0, "access": 0, "hex": 0}
        for i in range(len(text)):
            if i >= at["assign"] and (hit := assigned(text, i)):
                at["assign"] = hit[0]
                want += [(i, 0, hit[0])] if hit[1] >= 6 else []
            if i >= at["access"] and text.startswith("AKIA", i) and (end := run(text, i + 4, letters[:26] + letters[52:])) > i + 4:
                at["access"] = end
                want += [(i, 1, end)] if end - i >= 20 else []
            if i >= at["hex"] and (end := run(text, i, "0123456789abcdef")) > i:
                at["hex"] = end
                want += [(i, 2, end)] if end - i >= 24 else []
        assert [tuple(s) for s in secret_scan.find_secrets(text) if s.kind < 3] == sorted(want), text


def test_languages_on_texts_held_out(spark, small_dir, empty):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = language.train(docs.where(~held))
    found = language.identify(docs.where(held), model).join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.9
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert language.train(empty).predict("text") == ("und", 0.0)


def test_url_rules_and_model(spark):
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "bad.org/x/")]
    urls = [f"http://site{i}.org/articles/{i}" for i in range(60)] + [f"http://bad.org/x/casino-{i}" for i in range(60)]
    odd = [None, "no scheme", "HTTP://A.ORG", "http://b.net/articles/7", "http://c.net/x/casino-9", "u://H.org/a?b#c"]
    rows = {r.page_id: r for r in url_filter.filter_urls(
        spark.createDataFrame(list(enumerate(urls + odd)), "page_id bigint, url string"), rules).collect()}
    assert len(rows) == 126 and rows[0].rule == "org/" and rows[60].rule == "bad.org/x/"
    assert [(rows[i].host, rows[i].path) for i in (120, 121, 122, 125)] == [("", ""), ("", ""), ("a.org", ""), ("h.org", "/a")]
    assert rows[122].rule is None and rows[123].verdict == "allow" and rows[124].verdict == "block"


def test_url_scores_use_exact_counts(spark):
    rng = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    urls = [f"http://{host}/{''.join(rng.choices(letters, k=60))}" for host in ("a.org", "b.net", "c.com") for _ in range(1500)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    held = {r.page_id for r in frame.where("pmod(xxhash64(url), 5) = 0").collect()}
    runs, contexts = ([collections.Counter(), collections.Counter()] for _ in range(2))
    places = lambda u: [(f"<<<<<{u}>"[i - 5:i], f"<<<<<{u}>"[i]) for i in range(5, len(u) + 6)]
    for i, url in enumerate(urls[:3000]):
        for before, letter in places(url) if i not in held else ():
            for k in range(6):
                runs[i < 1500][before[5 - k:] + letter] += 1
                contexts[i < 1500][before[5 - k:]] += 1

    def log_likelihood(url, kind):
        total = 0.0
        for before, letter in places(url):
            p = 1 / 256
            for k in range(6):
                p = (runs[kind][before[5 - k:] + letter] + 4 * p) / (contexts[kind][before[5 - k:]] + 4)
            total += np.log(p)
        return total / (len(url) + 1)

    rules = [url_filter.Rule("allow", "a.org/"), url_filter.Rule("block", "b.net/")]
    got = {r.page_id: r.score for r in url_filter.filter_urls(frame, rules).where("rule IS NULL").collect()}
    assert sorted(got) == list(range(3000, 4500))
    for i in range(3000, 3200):
        assert got[i] == pytest.approx(log_likelihood(urls[i], True) - log_likelihood(urls[i], False), abs=1e-9)


def test_inner_products(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(0, 1, (300, 12)) * rng.uniform(0.1, 3, (300, 1))
    vectors[7] = vectors[8]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 12), (303, [float("inf")] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = top_inner_products(df, F.col("vec_id") % 20 == 0, k=5, cell_rows=80, block_rows=6).collect()
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = {(q, rank + 1, j, int(whole[q] @ whole[j])) for q in range(0, 300, 20) for rank, j in enumerate(
        sorted((j for j in range(300) if j != q), key=lambda j: (-(whole[q] @ whole[j]), j))[:5])}
    assert {tuple(r) for r in got} == want
    copies = df.union(df).union(df.where("vec_id % 3 = 0"))
    got = top_inner_products(copies, F.col("vec_id") % 20 == 0, k=5, cell_rows=80, block_rows=6).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert top_inner_products(df.where("vec_id < 0"), F.lit(True)).count() == 0
