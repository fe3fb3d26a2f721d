"""Remove passages that occur more than once in a corpus, word for word.

The corpus is seen as a De Bruijn graph: every run of `window` consecutive
words is an edge, and an edge seen twice is a repeated passage. A corpus has
about as many edges as words, so they are never all moved. Instead:

1. Each edge is named by an anchor, the word k-mer of least hash inside it.
   Consecutive edges mostly share their anchor; such a path has no branch
   inside its document and travels as one row with one hash. There are about
   14 times fewer paths than edges.
2. Spark joins bring paths with equal anchors together. Equal paths compact
   into one: all their edges are repeated. A path whose anchor no other path
   has is unique, and so are all its edges.
3. Only where different paths share an anchor, that is, where the graph
   branches, one source of each distinct path is opened into its edges, read
   again at its coordinates in the source text, and compared edge by edge.

Passages count as equal where two unlike 64-bit hashes of their words agree, the
second taken from the text at their coordinates.

Every step aggregates before it shuffles or joins tables without grouping a
key's rows, so a passage that a third of the corpus shares is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidepool.llm.words import Words, sequence_hashes, slices
from tidepool.session import scratch

ANCHOR_WORDS = 8
#: Low bits of an anchor's rank that hold its place, so that the first of equal ones wins.
PLACE = np.uint64((1 << 28) - 1)

PATHS = "doc long, digest long, start int, edges int, anchor long, path long, proof long"
EDGES = "doc long, digest long, start int, copies long, anchor long, edge long, proof long"


def least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each `reach` consecutive values."""
    size = 1
    while size * 2 <= reach:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - (reach - size)], values[reach - size:]) if size < reach else values


def paths_of(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """(text, first word in the text, number of edges, anchor, hash, digest) of every path."""
    k = min(ANCHOR_WORDS, window)
    h = words.hashes()
    edges = len(h) - window + 1
    if edges < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    at = np.arange(len(h) - k + 1)
    kmers = sequence_hashes(h, at, at + k)
    place = (least_in_reach((kmers & ~PLACE) | at.astype(np.uint64), window - k + 1) & PLACE).astype(np.int64)
    text = np.searchsorted(words.first, np.arange(edges), "right") - 1
    inside = np.arange(edges) + window <= words.first[text + 1]
    begins = np.ones(edges, bool)
    begins[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    begins = np.flatnonzero(begins)
    length = np.diff(np.append(begins, edges))
    begins, length = begins[inside[begins]], length[inside[begins]]
    return (text[begins], begins - words.first[text[begins]], length, kmers[place[begins]],
            sequence_hashes(h, begins, begins + length + window - 1), words.digests(begins, begins + length + window - 1))


def find_paths(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, digest = batch["doc"].to_numpy(), batch["digest"].to_numpy()
            for i, _, words in slices(batch["text"]):
                text, start, edges, anchor, path, proof = paths_of(words, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[i + text]), pa.array(digest[i + text]), pa.array(start.astype(np.int32)),
                     pa.array(edges.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)), pa.array(proof.view(np.int64))],
                    names=["doc", "digest", "start", "edges", "anchor", "path", "proof"])
    return run


def open_paths(window: int):
    """The edges of the paths that a text's row lists in `wanted`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, digest = batch["doc"].to_numpy(), batch["digest"].to_numpy()
            wanted = batch["wanted"]
            counts = np.diff(wanted.offsets.to_numpy())
            start, edges, copies, anchor = (x.to_numpy() for x in wanted.flatten().flatten())
            row = np.repeat(np.arange(len(counts)), counts)
            for i, j, words in slices(batch["text"]):
                a, b = np.searchsorted(row, (i, j))
                n = edges[a:b]
                own = np.repeat(np.arange(a, b), n)
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                place = start[own] + within
                first = words.first[row[own] - i] + place
                edge = sequence_hashes(words.hashes(), first, first + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[row[own]]), pa.array(digest[row[own]]), pa.array(place.astype(np.int32)),
                     pa.array(copies[own]), pa.array(anchor[own]), pa.array(edge.view(np.int64)),
                     pa.array(words.digests(first, first + window).view(np.int64))],
                    names=["doc", "digest", "start", "copies", "anchor", "edge", "proof"])
    return run


def cut_spans(window: int):
    """Texts without the words that the listed edges cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"].fill_null([])
            counts = np.diff(spans.offsets.to_numpy())
            start, edges = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
            row = np.repeat(np.arange(len(counts)), counts)
            kept, total, removed = [], [], []
            for i, j, words in slices(batch["text"]):
                a, b = np.searchsorted(row, (i, j))
                begin = words.first[row[a:b] - i] + start[a:b]
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + edges[a:b] + window - 1, -1)
                keep = np.cumsum(depth[:-1]) == 0
                blob = words.text.tobytes()
                for t in range(j - i):
                    p, q = words.first[t], words.first[t + 1]
                    if keep[p:q].all():
                        left = blob[words.bounds[t]:words.bounds[t + 1]].split()
                    else:
                        own = np.flatnonzero(keep[p:q]) + p
                        left = [blob[s:e] for s, e in zip(words.starts[own].tolist(), words.ends[own].tolist())]
                    kept.append(b" ".join(left).decode())
                    total.append(int(q - p))
                    removed.append(int(q - p) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "kept"])
    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 35) -> DataFrame:
    """Every text without the words that lie in a repeated window.

    A window is `window` consecutive words of one text; it is repeated if the
    same words in the same order also start anywhere else, in this text or
    another. Returns `id_col`, n_words, n_removed and kept (the other words,
    joined by single spaces), one row for each input row.

    A null text counts as empty, and a text shorter than the window keeps all
    its words. Rows with equal ids are texts of their own; rows that are equal
    in full are copies of each other. Null ids and further columns of any name
    do no harm.
    """
    number = F.col(id_col).cast("long") if isinstance(docs.schema[id_col].dataType, IntegralType) else F.xxhash64(id_col)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(number, F.lit(0)).cast("long").alias("doc"),
                         F.xxhash64(text_col).alias("digest"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = source.select("doc", "digest", "text")
    with scratch(spark, "repeats") as tables:
        paths = tables.keep(texts.mapInArrow(find_paths(window), PATHS))
        anchors = tables.keep(
            paths.groupBy("anchor").agg(F.count("*").alias("n"), *[f(c).alias(f"{c}_{n}") for c in ("path", "proof") for f, n in ((F.min, "a"), (F.max, "b"))])
            .filter("n > 1").select("anchor", F.expr("path_a != path_b or proof_a != proof_b").alias("branches")))
        shared = tables.keep(paths.join(anchors, "anchor"))
        branching = shared.filter("branches")
        distinct = tables.keep(branching.groupBy("anchor", "path", "proof").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "digest", "start", "edges")).alias("source")))
        wanted = distinct.select("source.*", "copies", "anchor").groupBy("doc", "digest").agg(
            F.collect_list(F.struct("start", "edges", "copies", "anchor")).alias("wanted"))
        edges = tables.keep(texts.join(wanted, ["doc", "digest"]).mapInArrow(open_paths(window), EDGES))
        coordinate = F.xxhash64("doc", "digest", "start")
        met = tables.keep(edges.groupBy("anchor", "edge", "proof").agg(F.min(coordinate).alias("a"), F.max(coordinate).alias("b"))
                          .filter("a != b").select("anchor", "edge", "proof"))
        spans = (
            shared.filter("not branches").select("doc", "digest", "start", "edges")
            .unionByName(branching.join(distinct.filter("copies > 1").select("anchor", "path", "proof"), ["anchor", "path", "proof"])
                         .select("doc", "digest", "start", "edges"))
            .unionByName(edges.filter("copies = 1").join(met, ["anchor", "edge", "proof"])
                         .select("doc", "digest", "start", F.lit(1).alias("edges")))
        )
        found = spans.groupBy("doc", "digest").agg(F.collect_list(F.struct("start", "edges")).alias("spans")).checkpoint()
    return (
        source.join(found, ["doc", "digest"], "left").select("id", "text", "spans")
        .mapInArrow(cut_spans(window), f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", id_col)
    )
