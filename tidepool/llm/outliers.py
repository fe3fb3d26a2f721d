"""Quality rules, and an isolation forest over what the rules measure.

A rule with a fixed limit sees one statistic at a time. An isolation forest
sees their combination: each tree splits the documents at random values of
random statistics until they stand alone. Unusual documents stand alone after
few splits, so a short mean path marks them. How short is too short is read off
labelled documents: the limit that parts good from bad best, while it costs no
more than a stated share of the good ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import BYTE_VALUES, Words, sequence_hashes, slices
from tidepool.session import scratch

SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
DIGITS, CAPITALS = (np.isin(np.arange(256), np.arange(ord(a), ord(b) + 1)) for a, b in ("09", "AZ"))
#: What is counted in each text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits", "n_capitals", "n_distinct")
#: How many rates `statistics` makes of them.
STATISTICS = 9


def sums(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many are true in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(found)])[bounds])


def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal one comes earlier in the same text, and
    whether there is any other equal one there."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later, any_other = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order[1:]] = same
    any_other[order[1:]] |= same
    any_other[order[:-1]] |= same
    return later, any_other


def count_texts(words: Words) -> dict[str, np.ndarray]:
    """`COUNTS` of several texts. Equal hashes of 64 bits count as equal words and lines."""
    text, bounds, n = words.text, words.bounds, len(words.bounds) - 1
    first, of_word = words.first, np.repeat(np.arange(n), np.diff(words.first))
    hashes = words.hashes()
    windows = np.flatnonzero(of_word[2:] == of_word[:-2])
    _, doubled = repeats(of_word[windows], sequence_hashes(hashes, windows, windows + 3))
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[windows[doubled] + k] = True
    breaks = np.flatnonzero(text == 10)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(text)]
    ends = np.minimum(np.append(starts[1:], len(text)), np.append(breaks, len(text))[np.searchsorted(breaks, starts)])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    of_line = np.searchsorted(bounds, starts, "right") - 1
    per_text = lambda of, found: np.bincount(of[found], minlength=n)
    return {
        "n_words": np.diff(first), "n_lines": np.bincount(of_line, minlength=n),
        "word_chars": sums((text & 0xC0 != 0x80) & (text != 32) & ((text < 9) | (text > 13)), bounds), "n_symbols": sums(SYMBOLS[text], bounds),
        "n_digits": sums(DIGITS[text], bounds), "n_capitals": sums(CAPITALS[text], bounds), "n_repeat_words": per_text(of_word, covered),
        "n_dup_lines": per_text(of_line, repeats(of_line, sequence_hashes(BYTE_VALUES[text], starts, ends))[0]),
        "n_distinct": per_text(of_word, ~repeats(of_word, hashes)[0])}


def count_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of `docs` and `COUNTS`; columns of these names are replaced."""
    kept = [c for c in docs.columns if c != text_col and c.lower() not in COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, texts = batch.columns
            for i, j, words in slices(texts):
                found = count_texts(words)
                yield pa.RecordBatch.from_arrays([c[i:j] for c in columns] + [pa.array(found[c], pa.int64()) for c in COUNTS],
                                                 names=[str(k) for k in range(len(columns) + len(COUNTS))])

    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`")).toDF(*map(str, range(len(kept) + 1)))
    types = [f.dataType.simpleString() for f in source.schema.fields[:-1]] + ["bigint"] * len(COUNTS)
    return source.mapInArrow(run, ", ".join(f"`{i}` {t}" for i, t in enumerate(types))).toDF(*kept, *COUNTS)


def statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of rates for each text, from its counts."""
    c = {k: v.astype(float) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log(words), c["word_chars"] / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
                     np.log(words / lines), c["n_digits"] / chars, c["n_capitals"] / chars, c["n_distinct"] / words], 1)


def mean_path(n: float) -> float:
    """Mean path that would part `n` more rows: that of a failed search in a binary tree."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


class Forest:
    """Trees that all rows of `data` grow. Every node with different rows in it is
    split at a random value of a random statistic, down to `depth` levels; the rows
    left together in an end count as the mean path that would part them. Growing
    needs only the number of rows and the range of each statistic in every node
    of a level (`Ranges`), so rows may be spread over tasks.

    The children of node i of a tree are 2i + 1 and 2i + 2; at an end `which` is -1.
    """

    def __init__(self, data: np.ndarray | None = None, trees: int = 128, depth: int = 8, seed: int = 1):
        size = 2 ** (depth + 1) - 1
        self.depth, self.level, self.random = depth, 0, np.random.default_rng(seed)
        self.which, self.value = np.full((trees, size), -1), np.zeros((trees, size))
        self.length = np.tile(np.floor(np.log2(np.arange(size) + 1)), (trees, 1))
        while data is not None and self.level <= depth:
            ranges = Ranges(self, data.shape[1])
            ranges.add(data)
            self.grow(*ranges.found())

    def nodes(self, tree: int, data: np.ndarray) -> np.ndarray:
        """The node of a tree that each row has come to."""
        at, rows = np.zeros(len(data), int), np.arange(len(data))
        for _ in range(self.level):
            which = self.which[tree, at]
            right = data[rows, which] > self.value[tree, at]
            at = np.where(which >= 0, 2 * at + 1 + right, at)
        return at

    def grow(self, at: np.ndarray, n: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Add a level, from what the nodes of the last one hold. `at` numbers them over all trees."""
        trees, nodes = np.divmod(at, self.which.shape[1])
        self.length[trees, nodes] = self.level + np.array([mean_path(k) for k in n])
        if self.level < self.depth:
            draws = np.where(low < high, self.random.random(low.shape), -1)
            which, rows = draws.argmax(1), np.arange(len(at))
            self.which[trees, nodes] = np.where(draws.max(1, initial=-1) >= 0, which, -1)
            self.value[trees, nodes] = self.random.uniform(low[rows, which], high[rows, which])
        self.level += 1

    def paths(self, data: np.ndarray) -> np.ndarray:
        """Mean path length of each row: short for unusual ones."""
        return sum(self.length[t, self.nodes(t, data)] for t in range(len(self.which))) / len(self.which)


class Ranges:
    """Rows, and the least and greatest of each statistic, in the nodes of a forest's last level."""

    def __init__(self, forest: Forest, statistics: int):
        self.forest, self.first = forest, 2 ** forest.level - 1
        shape = len(forest.which), self.first + 1
        self.n, self.low, self.high = np.zeros(shape, int), np.full((*shape, statistics), np.inf), np.full((*shape, statistics), -np.inf)

    def add(self, data: np.ndarray) -> None:
        for tree in range(len(self.n)):
            at = self.forest.nodes(tree, data) - self.first
            order = np.argsort(at, kind="stable")
            order = order[np.searchsorted(at[order], 0):]  # others have ended above this level
            if len(order):
                node, starts, n = np.unique(at[order], return_index=True, return_counts=True)
                self.n[tree, node] += n
                self.low[tree, node] = np.minimum(self.low[tree, node], np.minimum.reduceat(data[order], starts))
                self.high[tree, node] = np.maximum(self.high[tree, node], np.maximum.reduceat(data[order], starts))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes with rows, numbered over all trees, and what they hold."""
        tree, node = np.nonzero(self.n)
        return tree * self.forest.which.shape[1] + self.first + node, self.n[tree, node], self.low[tree, node], self.high[tree, node]


def read_statistics(batch: pa.RecordBatch) -> np.ndarray:
    return statistics({c: batch.column(c).to_numpy() for c in COUNTS})


def grow_forest(counted: DataFrame) -> Forest:
    """A forest of all rows of `counted`. Each level is one pass over them; the
    driver gets one row for each node, however many documents there are."""
    forest, lows, highs = Forest(), [f"low{i}" for i in range(STATISTICS)], [f"high{i}" for i in range(STATISTICS)]
    schema = ", ".join(["at long", "n long", *[f"{c} double" for c in lows + highs]])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = Ranges(forest, STATISTICS)
        for batch in batches:
            ranges.add(read_statistics(batch))
        at, n, low, high = ranges.found()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, n, *low.T, *high.T)], names=["at", "n", *lows, *highs])

    while forest.level <= forest.depth:
        nodes = counted.select(*COUNTS).mapInArrow(measure, schema).groupBy("at").agg(
            F.sum("n").alias("n"), *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs]).toPandas().sort_values("at")
        forest.grow(nodes["at"].to_numpy(int), nodes["n"].to_numpy(int), nodes[lows].to_numpy(float), nodes[highs].to_numpy(float))
    return forest


def limit(paths: np.ndarray, good: np.ndarray, bad: np.ndarray, most_lost: float) -> float:
    """The path length below which documents are dropped: it parts good from
    bad best among those that drop at most `most_lost` of the good ones. `good`
    and `bad` count the documents of each length in `paths`, which rise."""
    if not good.sum() or not bad.sum():
        return -np.inf
    lost, caught = np.cumsum(good) / good.sum(), np.cumsum(bad) / bad.sum()
    gain = np.where(lost <= most_lost, caught - lost, -1)
    best = int(gain.argmax())
    return float(paths[best] + paths[min(best + 1, len(paths) - 1)]) / 2 if gain[best] > 0 else -np.inf


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, most_lost: float = 0.05) -> DataFrame:
    """`docs` without the text, with `COUNTS`, path (mean path length, to three
    decimals), base_failed (under 50 words, or over half of them in repeated runs
    of three) and kept: passes these rules and is no outlier.

    `labels` has doc_id and quality (1: good). All documents that pass the rules
    grow the forest, and all labelled ones among them set its limit; without good
    and bad ones only the rules decide. A null text has no words. Repeated rows
    are judged alike, and no rows give no rows.
    """
    with scratch(spark, "quality") as tables:
        counted = tables.keep(count_documents(docs)).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).drop("path", "kept")
        forest = grow_forest(counted.filter("not base_failed"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.paths(read_statistics(batch)).round(3))], names=[*batch.schema.names, "path"])

        types = [f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema.fields]
        judged = tables.keep(counted.mapInArrow(run, ", ".join([*types, "path double"])))
        known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(F.col("quality") == 1).alias("good"))
        lengths = judged.filter("not base_failed").join(known, "doc_id").groupBy("path").agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("path")
        least = limit(*[lengths[c].to_numpy() for c in ("path", "good", "bad")], most_lost)
        return judged.withColumn("kept", ~F.col("base_failed") & (F.col("path") >= F.lit(least))).checkpoint()
