"""Which tokens of two tokenizers stand for each other.

Both tokenizers cut the same bytes into tokens. Where tokens of both end at
one byte, the text can be cut. A common end near the middle of a text is found
by bisecting the other tokenizer's ends, then both halves are searched in the
same way. A part without a common end inside is a group: its tokens belong
together. All texts of a piece are searched at once, one level of halves after
the other.

Tokens are linked where their bytes overlap. How often two ids are linked in
the whole corpus tells good matches from chance. These counts are joined to
*slices* of documents, each with a list of its distinct links: frequent links
then cost one row for each slice and not one for each occurrence, and no table
of all links has to fit a task.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.tokens import LETTERS
from tidepool.session import scratch

#: Links are counted in slices of about this many characters; a longer text is a slice of its own.
SLICE = 1 << 20
#: Characters of a slice that are aligned at once. Only these are in memory as Python strings.
PIECE = 1 << 18
#: Most parts of texts, and tokens of them, that a worker remembers from slice to slice.
REMEMBERED, REMEMBERED_TOKENS = 200_000, 1_600_000
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that all Unicode versions of the last ten years class alike.
SETTLED = re.compile("[\x00-\u024f\u0400-\u0523\u2010-\u2027\u4e00-\u9fa5]*")
#: Spaces and line feeds with what follows. No token of either kind begins before them and ends after them.
PART = re.compile("[ \n]+[^ \n]*")
#: Other white space, which the first tokenizer may join with spaces before it.
OTHER_WHITE = re.compile("[\t\x0b-\r\x85\xa0]")


class Encoder(dict):
    """Both tokenizers. Maps parts of texts to numbers; `ids` has the tokens of
    all parts in a row. Words recur, so most parts are only looked up."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        super().__init__()
        self.exact = Tokenizer.from_str(tokenizer_json)
        self.exact.encode_special_tokens = True
        self.exact.no_truncation()
        self.exact.no_padding()
        made = json.loads(tokenizer_json)
        special = {t["content"] for t in made["added_tokens"]}
        back = {letter: byte for byte, letter in LETTERS.items()}
        ranks = {bytes(map(back.__getitem__, t)): i for t, i in made["model"]["vocab"].items() if t not in special}
        self.bytewise = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(self.exact.get_vocab_size(), np.int64)
        self.a_sizes[[*ranks.values()]] = [*map(len, ranks)]
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.spelled = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i).replace("▁", " ")
            if re.search("[^ \n][ \n]| \n", piece):
                raise ValueError(f"the piece {piece!r} spans words")
            self.spelled.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.encode())
        self.b_sizes = np.array([*map(len, self.spelled)], np.int64)
        self.names = names(len(self.a_sizes)), names(len(self.b_sizes))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.ends = (array("i"), array("i")), (array("q", [0]), array("q", [0]))
        self.altered: set[int] = set()  # parts whose pieces spell something else

    def learn(self, parts: list[str]) -> None:
        """Number new parts and keep their tokens."""
        # no token goes on from a part's last letter into the next part, so these are encoded in a row
        parts = sorted(parts, key=lambda p: p[-1].isspace())
        closed = bisect_left(parts, True, key=lambda p: p[-1].isspace())
        # the piece tokenizer puts a space before what it gets
        pieces = self.pieces.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
        for part, found in zip(parts, pieces):
            if part[0] != " ":
                del found[0]
            elif part == " ":
                found.append(self.pieces.piece_to_id("▁"))
        text = "".join(parts)
        spelling = text.encode()
        stops = np.cumsum([*map(len, parts if len(spelling) == len(text) else map(str.encode, parts))])
        b = np.fromiter(chain.from_iterable(pieces), np.int32)
        b_stops = np.cumsum([*map(len, pieces)])
        if b"".join(map(self.spelled.__getitem__, b.tolist())) != spelling or (np.append(0, np.cumsum(self.b_sizes[b]))[b_stops] != stops).any():
            self.altered.update(len(self) + i for i, (part, found) in enumerate(zip(parts, pieces))
                                if b"".join(map(self.spelled.__getitem__, found)) != part.encode())
        a = np.array(self.bytewise.encode_ordinary("".join(parts[:closed])) + [*chain.from_iterable(map(self.bytewise.encode_ordinary, parts[closed:]))], np.int32)
        a_stops = np.searchsorted(np.cumsum(self.a_sizes[a]), stops) + 1
        self.update(zip(parts, range(len(self), len(self) + len(parts))))
        for ids, ends, found, found_stops in zip(self.ids, self.ends, (a, b), (a_stops, b_stops)):
            ids.frombytes(found.tobytes())
            ends.frombytes((ends[-1] + found_stops).astype(np.int64).tobytes())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers, the ids of all texts in a row and how many each
        has. Texts begin with a space, or are empty; one that its pieces don't
        give back exactly has no ids."""
        if len(self) > REMEMBERED or max(map(len, self.ids)) > REMEMBERED_TOKENS:
            self.forget()
        cut = [*map(PART.findall, texts)]
        counts = np.array([*map(len, cut)], np.int64)
        cut = [*chain.from_iterable(cut)]
        every = np.fromiter(map(self.get, cut, repeat(-1)), np.int64, len(cut))
        if len(new := np.flatnonzero(every < 0)):
            unknown = [*map(cut.__getitem__, new.tolist())]
            self.learn([*dict.fromkeys(unknown)])
            every[new] = [*map(self.__getitem__, unknown)]
        if self.altered:
            of = np.repeat(np.arange(len(texts)), counts)
            lost = np.bincount(of[np.isin(every, [*self.altered])], minlength=len(texts)) > 0
            every, counts = every[~lost[of]], np.where(lost, 0, counts)
        stops, out = np.concatenate([[0], np.cumsum(counts)]), []
        for ids, ends in zip(self.ids, self.ends):
            ends = np.frombuffer(ends, np.int64)
            sizes = np.diff(ends)[every]
            total = np.concatenate([[0], np.cumsum(sizes)])
            out.append((np.frombuffer(ids, np.int32)[ranges(ends[every], sizes)], np.diff(total[stops])))
        odd = [i for i, t in enumerate(texts) if counts[i] and (OTHER_WHITE.search(t) or not SETTLED.fullmatch(t))]
        if odd:
            rows = np.split(out[0][0], np.cumsum(out[0][1])[:-1])
            for i in odd:  # the libraries may class unsettled characters differently
                rows[i] = np.array(self.bytewise.encode_ordinary(texts[i]) if SETTLED.fullmatch(texts[i])
                                   else self.exact.encode(texts[i], add_special_tokens=False).ids, np.int32)
            out[0] = np.concatenate(rows), np.array([*map(len, rows)])
        return out


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def nearest_common(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval low:high of `a`, the place next to its middle whose
    value is also in `b`, or -1. Both arrays rise."""
    middle = (low + high) >> 1
    at = np.where(b[np.searchsorted(b, a[middle])] == a[middle], middle, -1)
    left, near, far = np.flatnonzero(at < 0), 1, 2
    while len(left := left[(middle[left] - near >= low[left]) | (middle[left] + near < high[left])]):
        steps = np.arange(near, far)
        places = middle[left, None] + np.stack([-steps, steps], 1).ravel()
        inside = (places >= low[left, None]) & (places < high[left, None])
        values = a[np.where(inside, places, low[left, None])]
        common = inside & (b[np.searchsorted(b, values)] == values)
        hit = common.any(1)
        at[left[hit]] = places[hit, common.argmax(1)[hit]]
        left, near, far = left[~hit], far, far * 2
    return at


def shared_cuts(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The places in `a` whose ends are also in `b`. Text t has the ends
    first[t]:first[t + 1] of `a`; its last one is always common."""
    cut = np.zeros(len(a), bool)
    cut[first[1:][first[1:] > first[:-1]] - 1] = True
    low, high = first[:-1], first[1:] - 1
    while len(low):
        at = nearest_common(a, b, low, high)
        low, high, at = low[at >= 0], high[at >= 0], at[at >= 0]
        cut[at] = True
        low, high = np.concatenate([low, at + 1]), np.concatenate([at, high])
        low, high = low[low < high], high[low < high]
    return np.flatnonzero(cut)


class Aligned:
    """Groups and links of several texts."""

    def __init__(self, encoder: Encoder, texts: list[str]):
        (self.a, self.n_a), (self.b, self.n_b) = encoder.encode(texts)
        a_sizes, b_sizes = encoder.a_sizes, encoder.b_sizes
        first = np.concatenate([[0], np.cumsum(self.n_a)])
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        cuts = shared_cuts(a_ends, b_ends, first)
        self.n_groups = np.diff(np.searchsorted(cuts, first))
        self.a_stops, self.b_stops = cuts + 1, np.searchsorted(b_ends, a_ends[cuts]) + 1
        self.a_size, self.b_size = np.diff(self.a_stops, prepend=0), np.diff(self.b_stops, prepend=0)
        # a token alone on its side meets all tokens of its group
        low, high = np.repeat(self.b_stops - self.b_size, self.a_size), np.repeat(self.b_stops, self.a_size)
        both = np.flatnonzero(np.repeat((self.a_size > 1) & (self.b_size > 1), self.a_size))
        low[both] = np.searchsorted(b_ends, a_ends[both] - a_sizes[self.a[both]], "right")
        high[both] = np.searchsorted(b_ends, a_ends[both]) + 1
        self.links = np.repeat(self.a.astype(np.int64) << 32, high - low) | self.b[ranges(low, high - low)]
        total = np.concatenate([[0], np.cumsum(high - low)])
        self.n_links = np.diff(total[first])

    def groups(self, a_names: list[str], b_names: list[str]) -> list[str]:
        """The groups of each text, such as ``1,2|3;4|5,6``. The names of an id
        are its number before a comma, before a bar and before a semicolon."""
        order = np.empty(len(a_names) and len(self.a) + len(self.b), np.int64)
        n = len(a_names) // 3
        ends = np.zeros(len(self.a), np.int64)
        ends[self.a_stops - 1] = n
        order[np.arange(len(self.a)) + np.repeat(self.b_stops - self.b_size, self.a_size)] = self.a + ends
        ends = np.zeros(len(self.b), np.int64)
        ends[self.b_stops - 1] = 2 * (len(b_names) // 3)
        order[np.arange(len(self.b)) + np.repeat(self.a_stops, self.b_size)] = self.b + ends + len(a_names)
        names, stops = a_names + b_names, np.concatenate([[0], np.cumsum(self.n_a + self.n_b)]).tolist()
        return ["".join(map(names.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(stops, stops[1:])]


def names(n: int) -> list[str]:
    return [f"{i}{mark}" for mark in ",|;" for i in range(n)]


_made: dict[int, Encoder] = {}


def encoder(tokenizer_json: str, piece_model: bytes) -> Encoder:
    """The encoder of this worker process, kept between tasks."""
    key = hash((tokenizer_json, piece_model))
    if key not in _made:
        _made[key] = Encoder(tokenizer_json, piece_model)
    return _made[key]


def text_slices(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Rows of at most so many characters, or of one longer text."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if len(texts):
        yield start, len(texts)


#: Columns that `align` adds.
ADDED = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups": "string", "slice": "string",
         "links": "binary", "pairs": "array<bigint>", "counts": "array<bigint>"}


def align_slice(both: Encoder, columns: list[pa.Array], texts: pa.Array, name: str) -> pa.RecordBatch:
    """The rows of `align` for one slice, which is worked on in pieces."""
    numbers, links, groups = [], [], []
    for i, j in text_slices(texts, PIECE):
        found = Aligned(both, [" " + t if t else "" for t in texts[i:j].to_pylist()])
        numbers.append((found.n_a, found.n_b, found.n_groups, found.n_links))
        links.append(found.links)
        groups += found.groups(*both.names)
    numbers = [*map(np.concatenate, zip(*numbers))]
    pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    stops = np.concatenate([[0], np.cumsum(numbers[-1])])
    packed = places.astype("<u4").tobytes()
    listed = lambda x: pa.array([x] + [None] * (len(texts) - 1), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        columns + [*map(pa.array, numbers)] + [pa.array(groups), pa.array([name] * len(texts)),
         pa.array([packed[4 * s:4 * e] for s, e in zip(stops, stops[1:])], pa.binary()), listed(pairs), listed(counts)],
        names=[str(k) for k in range(len(columns) + len(ADDED))])


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes, text_col: str = "text") -> DataFrame:
    """The other columns of `docs` with n_a, n_b, n_groups, n_links and groups
    (see `Aligned.groups`), and for `count_links` the slice, the document's
    links as places in its slice's list, and on the first row of a slice that
    list with the number of each link in the slice.

    A space is put before every text. A null or empty text, and one that a
    tokenizer does not give back exactly, has no tokens: zeros and ''.
    """
    kept = [c for c in docs.columns if c != text_col and c.lower() not in (*ADDED, "n_best", "count_sum")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, made = encoder(tokenizer_json, piece_model), 0
        for batch in batches:
            *columns, texts = batch.columns
            for i, j in text_slices(texts, SLICE):
                made += 1
                yield align_slice(both, [c[i:j] for c in columns], texts[i:j], f"{TaskContext.get().partitionId()}-{made}")

    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`")).toDF(*map(str, range(len(kept) + 1)))
    types = [f.dataType.simpleString() for f in source.schema.fields[:-1]] + [*ADDED.values()]
    return source.mapInArrow(run, ", ".join(f"`{i}` {t}" for i, t in enumerate(types))).toDF(*kept, *ADDED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace the links of an `align` table, which must be stored, by n_best
    and count_sum: how many of a document's links are the most frequent ones of
    their second id in the whole table (ties included), and the sum of the
    frequencies of all its links."""
    own = aligned.filter("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "_p")).select(
        "slice", "place", F.col("_p.pairs").alias("pair"), F.col("_p.counts").alias("n"))
    total = own.groupBy("pair").agg(F.sum("n").alias("total"))
    second = lambda: F.col("pair").bitwiseAND(0xFFFFFFFF)
    # one row for each id of the second vocabulary
    highest = F.broadcast(total.groupBy(second().alias("second")).agg(F.max("total").alias("highest")))
    scored = own.drop("n").join(total, "pair").join(highest, second() == F.col("second")).select(
        F.col("slice").alias("of"), "place", "total", (F.col("total") == F.col("highest")).alias("best"))
    rows = aligned.drop("pairs", "counts")
    kept = [c for c in rows.columns if c not in ("slice", "links")]

    def join(docs: pa.Table, links: pa.Table) -> pa.Table:
        totals, best = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
        places = links["place"].to_numpy()
        totals[places], best[places] = links["total"].to_numpy(), links["best"].to_numpy()
        found = [np.frombuffer(x.as_py(), "<u4") for x in docs["links"]]
        return docs.select(kept).append_column("n_best", pa.array([int(best[x].sum()) for x in found], pa.int64())).append_column(
            "count_sum", pa.array([int(totals[x].sum()) for x in found], pa.int64()))

    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept] + ["n_best bigint", "count_sum bigint"])
    return rows.groupBy("slice").cogroup(scored.groupBy("of")).applyInArrow(join, schema)


def align_corpus(spark: SparkSession, docs: DataFrame, tokenizer_json: str, piece_model: bytes, text_col: str = "text",
                 digest: bool = False) -> DataFrame:
    """Align the tokens of all documents and count their links.

    Returns the other columns of `docs` with n_a, n_b, n_groups, n_links,
    groups, n_best and count_sum; columns of these names, or of those that
    `align` adds, are replaced. Every row is its own document: repeated rows and repeated or
    null ids count as often as they come, and no rows give no rows. With
    `digest`, groups holds its SHA-256 in hex ('' without tokens), which is
    much smaller. A text of any length is handled whole, in memory.
    """
    with scratch(spark, "alignment") as tables:
        found = align(docs, tokenizer_json, piece_model, text_col)
        if digest:
            found = found.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
        return count_links(tables.keep(found)).checkpoint()
