"""Operators with an exactly defined result, against plain-Python versions."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tidepool.llm import fingerprints, personal, queries, repeats, tokens, vectors, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \t\n", "one", "A b c\x1cd é ÉA", "x" * 9000, "ß y\x0bz " * 80, "w " * 200, "a b c d e " * 30]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up for the tests: repeated rows, repeated and null ids, and a further column."""
    rows = [(i, t, "z") for i, t in enumerate(ODD_TEXTS)] + [(3, "one", "z"), (3, "two", "z"), (None, "a b c d e " * 9, None), (20, "A B  c", "q")]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string")


def table(spark, data_dir, name, size="sf0.001"):
    return spark.read.parquet(f"{data_dir}/{size}/{name}.parquet")


def without_repeats(texts, window):
    lists = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in lists for i in range(len(w) - window + 1))
    out = []
    for w in lists:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        out.append((len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return out


@pytest.mark.parametrize("window", [1, 4, 35])
def test_repeats_of_odd_texts(spark, odd_docs, window):
    rows = odd_docs.collect()
    want = [(r["doc_id"], *x) for r, x in zip(rows, without_repeats([r["text"] for r in rows], window))]
    assert sorted(map(tuple, repeats.remove_repeats(spark, odd_docs, window=window).collect()), key=repr) == sorted(want, key=repr)


def test_repeats_of_whole_table(spark, data_dir):
    rows = table(spark, data_dir, "documents").select("doc_id", "text").collect()
    want = {r["doc_id"]: (n, gone, hashlib.sha256(kept.encode()).hexdigest())
            for r, (n, gone, kept) in zip(rows, without_repeats([r["text"] for r in rows], 35))}
    assert {r[0]: tuple(r[1:4]) for r in queries.repeated_passages(spark, f"{data_dir}/sf0.001").collect()} == want


def by_definition(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, m.end()) for k, (name, rule, fits) in enumerate(rules) for m in re.finditer(rule, text or "") if fits(m[0])]
    return [f"{rules[k][0]}:{a}:{b}" for a, k, b in sorted(found)]


#: Made up for the tests; none of these belongs to anyone.
PERSONAL = ["a@b.c@d.e x@y ..@-.- a@b..c a%b@c.d.", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3.456 001.02.3.4 1.2.3", "4111 1111-1111 1111 4111  1111 1111 1111",
            "+1 (555) 010-9999. +12 +1234567890123456 ++49 30 1234567", "é 4111111111111111@x.yz +1.2.3.4.5.6.7.8.9", "0" * 5000 + " " + "a" * 5000 + "@", "@" * 3000, None, ""]


def test_personal_data_of_odd_texts():
    for text in PERSONAL:
        assert [f"{k}:{a}:{b}" for a, k, b in personal.find_spans(text or "") if k in personal.BASE_KINDS] == by_definition(text)


def test_personal_data_of_whole_table(spark, data_dir):
    want = {}
    for r in table(spark, data_dir, "documents", "sf0.01").select("doc_id", "text").collect():
        spans = by_definition(r["text"])
        want[r["doc_id"]] = (*(sum(s.startswith(k) for s in spans) for k in personal.BASE_KINDS), hashlib.sha256(",".join(spans).encode()).hexdigest())
    assert {r[0]: tuple(r[1:6]) for r in queries.personal_data(spark, f"{data_dir}/sf0.01").collect()} == want


def test_masked_text(spark):
    # made up: login, account number, key and address
    rows = [("see ftp://ann:pw1@host.example/x", "see ftp://<LOGIN>/x"), ("IBAN: GB82 WEST 1234 5698 7654 32.", "IBAN: <ACCOUNT>."),
            ("password = hunter22222", "password = <SECRET>"), ("mail bo@example.com now", "mail <EMAIL> now"), (None, None), ("", "")]
    found = personal.find_personal_data(spark.createDataFrame(rows, "text string, want string")).collect()
    assert [r["masked"] for r in found] == [r["want"] for r in found] and len(found) == len(rows)


def test_account_numbers_before_other_words():
    # made up from the examples that banks publish
    for number, after in [("DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"), ("DE89 3704 0044 0532 0130 00", " 2 days"), ("DE89370400440532013000", "BIC"),
                          ("GB82 WEST 1234 5698 7654 32", " SWIFT"), ("NO93 8601 1117 947", " AND MORE"), ("FR14 2004 1010 0505 0001 3M02 606", ".")]:
        text = f"IBAN {number}{after}"
        assert personal.mask(text, [s for s in personal.find_spans(text) if s[1] == "account"]) == f"IBAN <ACCOUNT>{after}"


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made.no_truncation()
    made.no_padding()
    return made


def test_tokens_of_odd_texts(tokenizer):
    random = np.random.default_rng(1)
    texts = [t or "" for t in ODD_TEXTS] + [
        "".join(random.choice(list("abcdeé'!1中İſK "), 3000, p=[0.0769] * 13 + [0.0003])) for _ in range(20)] + [
        "<|startoftext|>Hi<|endoftext|> <|END|> don't I'LL é 　x y ​ \x00 \x85z 👍🏽", "ab" * 20_000, "<|endoftext|>" * 3]
    words = tokens.WordEncoder(queries.tokenizer_json(), leaf=100)
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == want
        assert words.decode(words.encode(text)) == tokenizer.decode(want, skip_special_tokens=False)


def test_tokens_of_whole_table(spark, data_dir, tokenizer):
    want = {}
    for r in table(spark, data_dir, "documents", "sf0.01").select("doc_id", "text").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        want[r["doc_id"]] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                             hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest())
    assert {r[0]: tuple(r[1:4]) for r in queries.token_ids(spark, f"{data_dir}/sf0.01").collect()} == want


def components(ids, pairs):
    up = {i: i for i in ids}
    def root(x):
        while up[x] != x:
            x = up[x]
        return x
    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        up[b] = a
    return {i: root(i) for i in ids}


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_whole_table(spark, data_dir):
    rows = table(spark, data_dir, "documents", "sf0.01").select("doc_id", "text").collect()
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in rows}
    ids = sorted(prints)
    groups = components(ids, [(a, b) for i, a in enumerate(ids) for b in ids[:i] if (prints[a] ^ prints[b]).bit_count() <= 3])
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in queries.near_duplicate_groups(spark, f"{data_dir}/sf0.01").collect()}
    assert found == {i: (prints[i], groups[i]) for i in ids}


def test_fingerprints_of_odd_texts(spark, odd_docs):
    found = fingerprints.near_duplicates(spark, odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert Counter(r["fingerprint"] % 2**64 for r in found) == Counter(plain_fingerprint(r["text"]) for r in odd_docs.collect())
    assert sum(r["kept"] for r in found if r["fingerprint"] == 0) == 1


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_near_pairs_are_complete(spark, distance):
    random = np.random.default_rng(distance)
    base = [int(x) for x in random.integers(0, 2**63, 60)]
    values = sorted({b ^ sum(1 << int(k) for k in random.choice(64, n, replace=False)) for b in base for n in range(5)} | {0, 2**64 - 1})
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    found = fingerprints.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance).collect()
    want = {tuple(sorted((a, b))) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= distance}
    assert {tuple(r) for r in found} == want


def linked(rows):
    """(n_links, component_id) of (id, label, vector) rows, by all cosines of a label."""
    units = {}
    for i, label, v in rows:
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            units[i] = (label, np.array(v, float) / np.linalg.norm(np.array(v, float)))
    ids = sorted(units)
    pairs = [(a, b) for i, a in enumerate(ids) for b in ids[:i]
             if units[a][0] == units[b][0] and len(units[a][1]) == len(units[b][1]) and units[a][1] @ units[b][1] >= 0.98]
    count, groups = Counter(x for p in pairs for x in p), components([r[0] for r in rows], pairs)
    return {r[0]: (count[r[0]], groups[r[0]]) for r in rows}


def test_vector_links_of_whole_table(spark, data_dir):
    rows = table(spark, data_dir, "embeddings", "sf0.1").select("vec_id", "label", "embedding").collect()
    want = linked(rows)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in queries.vector_links(spark, f"{data_dir}/sf0.1").collect()}
    assert found.keys() == want.keys()
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in want.values())


def test_vector_links_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 1, [1.0, 0.0]), (2, 1, [2.0, 0.0]), (3, 2, [1.0, 0.0]), (4, None, [1.0, 0.0]), (5, 1, None), (6, 1, [0.0, 0.0]), (7, 1, [nan, 1.0]),
            (8, 1, [inf, 1.0]), (9, 1, [None, 1.0]), (10, 1, []), (11, 1, [1.0]), (12, 1, [3.0]), (13, 1, [1.0, 0.01]), (14, 1, [-1.0, 0.0])]
    found = vectors.link_vectors(spark, spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == linked(rows)
    assert vectors.link_vectors(spark, spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


def test_passages_with_equal_hashes_differ_by_digest(spark):
    # made up: two words of 4,096 letters whose polynomial hashes agree for any base, since a and b follow the parity of the place's bits
    letters = ["ab"[bin(i).count("1") % 2] for i in range(4096)]
    one, other = "".join(letters), "".join({"a": "b", "b": "a"}[x] for x in letters)
    table = pa.array([one, other])
    _, _, found = next(words.slices(table))
    assert found.hashes()[0] == found.hashes()[1]
    docs = spark.createDataFrame([(1, f"{one} x y z"), (2, f"{other} x y z"), (3, f"{other}  x\ny z")], "doc_id long, text string")
    gone = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(spark, docs, window=4).collect()}
    assert gone == {1: 0, 2: 4, 3: 4}
