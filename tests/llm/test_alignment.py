"""Token alignment against a version that looks at every byte."""

import hashlib
import os
from bisect import bisect_right
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidepool.llm import alignment, queries
from tidepool.llm.tokens import LETTERS

ODD = [None, "", " ", "a", "  two  spaces ", "tab\there \t\t  mixed\r\n\r\n;\r x\n\n\ny", "</s> <|endoftext|> <s><0x41>", "a▁b is not given back",
       "日本語 テキスト שלום 🎉🎉 é́", "x" * 3000, "ab1" * 900, "It's 12345 o'clock!!! \xa0 \x85 end", " \n \n", "\x00\x1c?", "The same text.", "The same text."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def by_definition(texts, files):
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    back = {letter: byte for byte, letter in LETTERS.items()}
    a_bytes = lambda i: bytes(back[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    rows, every = [], Counter()
    for text in texts:
        sides = []
        for ids, spell in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes), (b.encode(text or ""), b_bytes)):
            ends = np.cumsum([len(spell(i)) for i in ids]).tolist()
            sides.append((ids, ends, b"".join(map(spell, ids))))
        if not text or any(s[2] != (" " + text).encode() for s in sides):
            rows.append((0, 0, [], ""))
            continue
        (x, x_ends, _), (y, y_ends, _) = sides
        common = sorted({*x_ends} & {*y_ends})
        places = [[bisect_right(ends, c) for c in [0, *common]] for _, ends, _ in sides]
        groups = ["|".join(",".join(map(str, ids[p[k]:p[k + 1]])) for (ids, _, _), p in zip(sides, places)) for k in range(len(common))]
        owners = [[i for i, ids_ends in enumerate(zip([0, *ends], ends)) for _ in range(*ids_ends)] for ends in (x_ends, y_ends)]  # of each byte
        links = [(x[i], y[j]) for i, j in dict.fromkeys(zip(*owners))]
        every.update(links)
        rows.append((len(x), len(y), links, ";".join(groups)))
    highest = Counter()
    for (_, j), n in every.items():
        highest[j] = max(highest[j], n)
    return [(n_a, n_b, len(g.split(";")) if g else 0, len(links), sum(every[x] == highest[x[1]] for x in links), sum(every[x] for x in links), g) for n_a, n_b, links, g in rows]


def test_odd_texts(spark, files):
    # made up: a null and a repeated id, and a column named like an added one
    rows = [(i if i != 3 else None, t, "z") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows + rows[4:6], "doc_id int, text string, links string").repartition(3)
    found = alignment.align_corpus(spark, docs, *files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    want = by_definition([r[1] for r in rows + rows[4:6]], files)
    got = sorted((tuple(r[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) for r in found.collect()), key=repr)
    assert got == sorted(((r[0], *w) for r, w in zip(rows + rows[4:6], want)), key=repr)


def test_a_slice_is_aligned_in_pieces(files, monkeypatch):
    """Few texts are in memory at once, and the links are still counted over the whole slice."""
    both, texts = alignment.Encoder(*files), pa.array(ODD * 2)
    whole = alignment.align_slice(both, [], texts, "s")
    aligned, sizes = alignment.Aligned, []
    monkeypatch.setattr(alignment, "Aligned", lambda e, t: sizes.append((len(t), sum(map(len, t)))) or aligned(e, t))
    monkeypatch.setattr(alignment, "PIECE", 50)
    assert alignment.align_slice(both, [], texts, "s").equals(whole)
    assert len(sizes) > 5 and all(n == 1 or size <= 50 + n for n, size in sizes)


def test_new_words_are_encoded_in_a_row(files):
    """A call for every new word costs more than its tokens."""
    both, calls = alignment.Encoder(*files), []
    encode = both.bytewise.encode_ordinary
    both.bytewise = SimpleNamespace(encode_ordinary=lambda text: calls.append(text) or encode(text))
    text = "".join(f" w{i}ord" for i in range(1000)) + "\n\nlast  "
    (a, n_a), _ = both.encode([text])
    assert len(calls) == 2 and n_a.tolist() == [len(a)]
    assert a.tolist() == both.exact.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, files):
    assert alignment.align_corpus(spark, spark.createDataFrame([], "doc_id int, text string"), *files).collect() == []


def test_common_ends_are_found_by_halving():
    r = np.random.default_rng(5)
    for _ in range(200):
        a, b = (np.flatnonzero(r.random(300) < p) + 1 for p in r.uniform(0.02, 0.9, 2))
        stops = np.unique(np.append(r.integers(1, 301, 4), 301))
        a, b = np.union1d(a, stops), np.union1d(b, stops)
        first = np.searchsorted(a, [0, *stops], "right")
        assert a[alignment.shared_cuts(a, b, first)].tolist() == np.intersect1d(a, b).tolist()


def test_whole_table(spark, data_dir, files):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    want = {r["doc_id"]: (*w[:6], w[6] and hashlib.sha256(w[6].encode()).hexdigest()) for r, w in zip(rows, by_definition([r["text"] for r in rows], files))}
    assert {r[0]: tuple(r[1:]) for r in queries.token_alignment(spark, f"{data_dir}/sf0.001").collect()} == want
