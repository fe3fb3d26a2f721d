"""Byte-pair encoding and decoding with a word-wise tokenizer.

The tokenizers meant here drop white space and never join text across it, so
a text's tokens are those of its words in a row. Words recur, so each Python
worker remembers a bounded number of them.

A long text without white space is encoded as a tree: its leaves are encoded
on their own, in parallel, and joined in pairs. A join cuts through tokens, so
the text around it is encoded again in a growing window until the window has
a token in common with the left side and one with the right side, or reaches
the end of that side. Byte-pair encoding is decided between neighbours: a row
of tokens in which every two neighbours stay apart is the encoding. With a
common token on each side, all neighbours come from one encoding or another,
and the joined row is exactly that of the whole text.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of a leaf, and of the first window on each side of a join.
LEAF, WINDOW = 4096, 32
#: Words remembered by a worker, and bytes of the longest of them.
REMEMBERED, SHORT = 400_000, 64
#: Most words: small letters of a to z or à to ÿ, then punctuation. The two parts are never merged.
PLAIN = re.compile(rb"((?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
#: How byte-level vocabularies write bytes: printable Latin-1 characters as themselves, the others from U+0100 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = {b: chr(b) for b in PRINTED} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*PRINTED}))}


class WordEncoder(dict):
    """Ids (little-endian 32-bit) of words, found on first use."""

    def __init__(self, tokenizer_json: str, leaf: int = LEAF):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None or "</w>" not in tokenizer_json:
            raise ValueError("a tokenizer with word ends and without a decoder is needed")
        self.leaf = leaf
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = re.compile("(" + "|".join(re.escape(t.content) for t in added.values()) + ")") if added else None
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.sizes = np.array([len(n.removesuffix("</w>")) for n in self.names])  # one character stands for one byte

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > self.leaf:
            found = self.as_bytes(self.encode_long(word.decode()))
        elif (plain := PLAIN.fullmatch(word.lower())) and plain[2]:
            found = self[plain[1]] + self[plain[2]]
        elif plain:
            found = self.as_bytes(t.id for t in self.tokenizer.model.tokenize(plain[0].decode("latin-1").translate(LETTERS)))
        else:
            found = self.as_bytes(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    @staticmethod
    def as_bytes(ids) -> bytes:
        return array("I", ids).tobytes() if sys.byteorder == "little" else np.fromiter(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        data = text.encode()
        if b"<|" not in data:  # no special token to miss; capitals count as small letters anyway
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_long(self, text: str) -> list[int]:
        """The ids of a text of any length without ASCII white space."""
        ids = []
        for part in self.special.split(text) if self.special else [text]:
            if self.special and self.special.fullmatch(part):
                ids.append(self.tokenizer.token_to_id(part))
            else:
                for piece in self.tokenizer.normalizer.normalize_str(part).split(" "):
                    ids += self.tree(piece.encode())
        return ids

    def tree(self, text: bytes) -> list[int]:
        def edge(i: int) -> int:
            while 0 < i < len(text) and text[i] & 0xC0 == 0x80:  # never inside a character
                i -= 1
            return min(max(i, 0), len(text))

        cuts = sorted({edge(i) for i in range(0, len(text), self.leaf)} | {len(text)})
        leaves = self.tokenizer.encode_batch([text[a:b].decode() for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        rows = [(a, b, x.ids) for a, b, x in zip(cuts, cuts[1:], leaves)]
        while len(rows) > 1:
            pairs = [self.join(text, edge, *rows[i], *rows[i + 1]) for i in range(0, len(rows) - 1, 2)]
            rows = pairs + rows[len(pairs) * 2:]
        return rows[0][2] if rows else []

    def join(self, text: bytes, edge, low: int, middle: int, left: list[int], _: int, high: int, right: list[int]):
        """(low, high, ids of text[low:high]) from the ids of text[low:middle] and text[middle:high]."""
        def places(ids: list[int], start: int) -> list[tuple[int, int]]:
            return list(zip((start + np.cumsum(self.sizes[ids]) if ids else []), ids))

        width = WINDOW
        before, after = places(left, low), places(right, middle)
        while True:
            a, b = max(low, edge(middle - width)), min(high, edge(middle + width))
            window = self.tokenizer.encode(text[a:b].decode(), add_special_tokens=False).ids
            if a == low and b == high:
                return low, high, window
            seen = {x: i for i, x in enumerate(places(window, a))}
            i = 0 if a == low else next((i for i in range(len(before) - 1, -1, -1) if before[i] in seen), None) if before[-1][0] > a else None
            j = len(after) if b == high else next((j for j, x in enumerate(after) if x in seen), None)
            if i is not None and j is not None:
                first = 0 if a == low else seen[before[i]]
                last = len(window) if b == high else seen[after[j]]
                if first <= last:
                    return low, high, (left[:i] if a != low else []) + window[first:last] + right[j:]
            width *= 2


_encoders: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def encode_and_decode(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """`docs` with ids (binary: little-endian unsigned 32-bit integers) and
    decoded (the text that decoding these ids gives).

    `tokenizer_json` is the content of a tokenizer file. Special tokens are
    not added, but recognised where a text spells them. A null text counts as
    empty and has no ids. Columns named ids or decoded are replaced. Repeated
    rows stay, and no rows give no rows.
    """
    kept = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_json)
        for batch in batches:
            *columns, texts = batch.columns
            for i in range(0, len(texts), 500):
                ids = [words.encode(t.as_py() or "") for t in texts[i:i + 500]]
                yield pa.RecordBatch.from_arrays(
                    [c[i:i + 500] for c in columns] + [pa.array(ids, pa.binary()), pa.array(map(words.decode, ids), pa.string())],
                    names=[str(k) for k in range(len(columns) + 2)])

    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col))
    source = source.toDF(*map(str, range(len(kept) + 1)))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
                       + [f"`{len(kept)}` binary, `{len(kept) + 1}` string"])
    return source.mapInArrow(run, schema).toDF(*kept, "ids", "decoded")
